"""Tests for template inference and article extraction. All sites are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from lapledger.llm import html_extraction
from lapledger.llm.html_extraction import extract_main_text
from lapledger.llm.html_templates import infer_templates
from lapledger.llm.queries import page_main_texts
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    assert_same_multiset,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

PAGE_SCHEMA = "url string, html string, article string"

# The first four layouts have no semantic tags or class names, so extraction must rely on their inferred templates.
LAYOUTS = {
    "named": '<div class="k">{menu}</div><div class="w"><div class="m"><h1>{title}</h1>{body}<p>{notice}</p>'
    '<div class="s">Pass it on!</div><ul class="r">{menu}</ul>{comments}</div><div class="t">{teaser}</div></div>',
    "unnamed": "<div>{menu}</div><div><div><p>{teaser}</p></div><div><h1>{title}</h1><div>{body}</div></div></div>"
    "<div>{notice} {notice} {notice} {notice} {notice}</div>",
    "table": "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{teaser}<tr><td>{notice}</table><div>{comments}</div>",
    "soup": '<div class="a"><div class="b"><h1>{title}</h1>{loose}</div><div class="c">{thread}</div></div>',
    "semantic": "<form><header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>"
    '{body}<div class="x ad-slot">{teaser}</div></article><section id="comments">{comments}</section></main></form>',
}


def generate_site_pages(layout, num_pages=12):
    for page_id in range(num_pages):
        seed = f"{layout}{page_id}"
        blocks = [
            prose(seed, 5),
            *(prose(f"{seed}-{i}", 50) for i in range(2 + page_id % 4)),
        ]
        blocks += ["A line that half of the articles have."] * (page_id % 2)
        comments = (
            f"{prose(f'{seed}n{i}', 2)}</div><p>{prose(f'{seed}c{i}', 90)}"
            for i in range(page_id % 7)
        )
        parts = {
            "menu": "".join(
                f'<li><a href="/{word}">{word}</a>'
                for word in prose(f"{seed}m", 3 + page_id % 3).split()
            ),
            "title": blocks[0],
            "body": "".join(f"<p>{block}</p>" for block in blocks[1:]),
            "loose": "".join(f"<div>{block}</div>" for block in blocks[1:]),
            "thread": "".join(
                f"<p>{prose(f'{seed}r{i}', 80)}" for i in range(3 + page_id % 5)
            ),
            "notice": prose("notice", 60),
            "teaser": prose(f"{seed}t", 25),
            "comments": "".join(
                f'<div class="e"><div class="u">{comment}</p></div>'
                for comment in comments
            ),
        }
        yield f"https://{layout}.example.com/{page_id}", LAYOUTS[layout].format(
            **parts
        ), "\n".join(blocks)


def assert_extracts(pages_df, templates_df=None):
    rows = extract_main_text(pages_df, templates_df).collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        assert row.text == row.article, row.url
    return rows


@pytest.mark.parametrize("broadcast_tokens", [0, html_extraction.MAX_BROADCAST_KEYS])
def test_extracts_articles_from_all_layouts(cluster, monkeypatch, broadcast_tokens):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_KEYS", broadcast_tokens)
    assert_extracts(
        create_documents_df(
            cluster,
            [page for layout in LAYOUTS for page in generate_site_pages(layout)],
            PAGE_SCHEMA,
        )
    )


def test_skewed_host_spans_multiple_partitions_without_broadcast(cluster, monkeypatch):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_KEYS", 0)
    pages_df = create_documents_df(cluster, generate_site_pages("named"), PAGE_SCHEMA)
    skewed_df = pages_df.withColumn(
        "url",
        F.expr("explode(transform(sequence(1, 500), no -> concat(url, '?', no)))"),
    )
    result_df = extract_main_text(skewed_df, infer_templates(pages_df)).withColumn(
        "task", F.spark_partition_id()
    )
    match_counts = [
        count
        for _, count in result_df.groupBy("task")
        .agg(F.expr("count_if(text = article)"))
        .collect()
    ]
    assert sum(match_counts) == 6_000 and len(match_counts) > 2


def test_inferred_template_has_nested_classes_and_applies_to_unseen_page(spark):
    *training_pages, unseen_page = generate_site_pages("named", 13)
    templates_df = infer_templates(
        create_documents_df(spark, training_pages, PAGE_SCHEMA)
    )
    rows = templates_df.collect()
    by_label = {row.label: row for row in rows}
    assert (
        len(
            {
                by_label[label].class_id
                for label in ("", "div.k", "div.m", "h1", "div.t")
            }
        )
        == 1
    )
    assert (
        by_label["div.e"].class_id == by_label["div.u"].class_id
        and by_label["div.e"].role == "records"
    )
    assert (by_label["div.e"].parent_class, by_label[""].parent_class) == (
        by_label[""].class_id,
        None,
    )
    assert [row.role for row in rows].count("fixed text") == 2

    assert_extracts(
        create_documents_df(spark, [unseen_page], PAGE_SCHEMA), templates_df
    )
    assert (
        "Pass it on!"
        in extract_main_text(create_documents_df(spark, [unseen_page], PAGE_SCHEMA))
        .first()
        .text
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    url, page, article = next(generate_site_pages("semantic"))
    page, article = (
        page.replace("</article>", "<blockquote>Quoted.</blockquote></article>"),
        f"{article}\nQuoted.",
    )
    duplicates = [
        (dup_url, page, article)
        for i in range(8)
        for dup_url in (f"{url}?v={i}", f"http://mirror.test/{i}")
    ]
    assert_extracts(
        create_documents_df(
            spark,
            [*list(generate_site_pages("semantic"))[1:], *duplicates],
            PAGE_SCHEMA,
        )
    )


def test_extracts_edge_case_pages_without_template(spark):
    long_text = prose("long", 70_000)
    cases = {
        None: "",
        "": "",
        "<html><head><title>Only</title></head><nav>Home</nav></html>": "",
        "plain < text & more": "plain < text & more",
        "<P title='a>b'>A &amp;lt; <b>b</b>old\n\t&#233;&nbsp;x<BR/>next<p>last": "A &lt; bold é x\nnext\nlast",
        '<script>"</p><p>"</script><!-- <p>no --><p>yes<div hidden>no</div><style>p{': "yes",
        "<div>" * 5_000 + "deep" + "</span></table>" * 5_000: "deep",
        "text" + "<a b='" * 20_000: "text",
        f"<article><p>{long_text}</article><footer>no": long_text,
    }
    rows = [
        (url, *case) for case in cases.items() for url in (None, None, "not an address")
    ]
    assert_conflicting_columns_preserved(
        assert_extracts(
            with_conflicting_columns(create_documents_df(spark, rows, PAGE_SCHEMA))
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(create_documents_df(spark, [], PAGE_SCHEMA)).collect() == []
    )


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page in spark.read.parquet(f"{medium_dir}/pages.parquet").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_multiset(
        map(tuple, page_main_texts(spark, medium_dir).collect()), expected
    )
