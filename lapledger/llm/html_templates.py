"""Infer each host's page template from token equivalence classes (Arasu and Garcia-Molina, 2003).

A token is an element path, or the text at such a path. Its occurrence vector holds its count on each
of the host's pages. Tokens generated by the same part of a template share a vector, which rarely
happens by chance for frequent tokens. Vectors are stored as a sum of per-page hashes, which allows
partial aggregation before the shuffle and avoids collecting a large host's pages in one task.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapledger.llm.arrays import decoded
from lapledger.llm.outline import Outline
from lapledger.operators.joins import broadcast_if_small, lookup
from lapledger.sources.folders import checkpoint_dataframe
from lapledger.sources.tables import materialize_scratch_table

# Minimum number and fraction of a host's pages that a template token must appear on.
MIN_PAGES, MIN_SHARE = 4, 0.2
FIXED_TEXT = "fixed text"
SLOT = "slot"
RECORDS = "records"

_PAGE_BATCH_SIZE = 500
_DOMINANT_SHARE = 0.9
_NUMERIC_COLUMNS = ("token", "parent", "count", "prose", "link_chars")
_TOKEN_SCHEMA = pa.schema(
    dict.fromkeys(("host", "label"), pa.string())
    | dict.fromkeys(("page", "place", *_NUMERIC_COLUMNS), pa.int64())
)
_TEMPLATE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("host", "label", "role"), pa.string()),
        **dict.fromkeys(
            ("token", "parent", "class_id", "parent_class", "pages"), pa.int64()
        ),
        **dict.fromkeys(("prose", "link_chars"), pa.float64()),
    }
)


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname, or an empty string if the URL is null or has no host."""
    host = F.regexp_extract(
        url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer each host's template from the ``url`` and ``html`` columns, returning one row per template token.

    ``class_id`` and ``parent_class`` define the hierarchy. ``role`` is ``fixed text``, ``slot`` for an element
    with page-specific content, or ``records`` for repeated entries such as comments. ``prose`` and
    ``link_chars`` are mean character counts per page. Pages without a host or HTML are skipped.
    Hosts with too few pages, or with identical text on every page, get no template.
    """
    sources = pages.select(
        extract_host(F.col("url")).alias("host"),
        F.xxhash64("url", "html").alias("page"),
        "html",
    )
    sources = sources.where("host != '' AND html != ''").withColumn(
        "html", F.col("html").cast("binary")
    )
    tokens = materialize_scratch_table(
        sources.mapInArrow(_tokenize_pages, from_arrow_schema(_TOKEN_SCHEMA))
    )
    classes = checkpoint_dataframe(_find_frequent_classes(tokens, min_pages, min_share))
    # Group size is bounded: a host has at most (mean tokens per page) / min_share frequent tokens.
    by_host = classes.join(_check_token_order(tokens, classes), "token").groupBy("host")
    return checkpoint_dataframe(
        by_host.applyInArrow(_nest_classes, from_arrow_schema(_TEMPLATE_SCHEMA))
    )


def _tokenize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PAGE_BATCH_SIZE):
            chunk = batch.slice(offset, _PAGE_BATCH_SIZE)
            rows = []
            for host, page, html in zip(
                chunk["host"].to_pylist(),
                chunk["page"].to_pylist(),
                decoded(chunk["html"]),
            ):
                page_tokens = enumerate(_tokenize_outline(Outline(html, host)))
                rows += [
                    (host, label, page, position, *values)
                    for position, (label, *values) in page_tokens
                ]
            yield pa.record_batch(list(zip(*rows)), schema=_TOKEN_SCHEMA)


def _tokenize_outline(outline: Outline) -> Iterator[tuple]:
    """Yield the label (None for text tokens) and ``_NUMERIC_COLUMNS`` values of each distinct token.

    Boilerplate elements do not contribute to character counts.
    """
    content_blocks = [
        block for block in outline.blocks if not block.element.is_furniture
    ]
    char_counts = outline.subtree_sums(
        (block.element, len(block.text)) for block in content_blocks
    )
    link_char_counts = outline.subtree_sums(
        (block.element, block.link_chars) for block in content_blocks
    )
    for el in outline.elements:
        yield el.label, el.token, el.parent and el.parent.token, el.count, char_counts[
            el
        ] - link_char_counts[el], link_char_counts[el]
    blocks_by_token = defaultdict(list)
    for block in outline.blocks:
        blocks_by_token[block.token].append(block)
    for token, blocks in blocks_by_token.items():
        element, text, link_chars = blocks[0]
        weight = 0 if element.is_furniture else len(blocks)
        yield None, token, element.token, len(blocks), weight * (
            len(text) - link_chars
        ), weight * link_chars


def _find_frequent_classes(
    tokens: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    occurrence_vector = F.sum(F.xxhash64("page", "count").cast("decimal(28, 0)"))
    sums = (F.sum(name).alias(name) for name in ("count", "prose", "link_chars"))
    token_stats = tokens.groupBy("token", "parent", "host", "label")
    token_stats = token_stats.agg(
        F.xxhash64(occurrence_vector).alias("class_id"),
        F.count("*").alias("pages"),
        *sums
    )
    token_stats = checkpoint_dataframe(token_stats.where(F.col("pages") >= min_pages))
    host_page_counts = token_stats.where("parent IS NULL").select(
        "host", F.col("pages").alias("host_pages")
    )
    token_stats = lookup(
        token_stats, broadcast_if_small(host_page_counts), ["host"], "inner"
    )
    return token_stats.where(F.col("pages") >= min_share * F.col("host_pages"))


def _check_token_order(tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """Flag each token as ``ordered`` if its rank among same-class siblings is identical on every page."""
    members = lookup(
        tokens,
        broadcast_if_small(classes.select("token", "class_id")),
        ["token"],
        "inner",
    )
    members = members.select("page", "class_id", "parent", "token", "place").distinct()
    ranks = members.withColumn(
        "rank",
        F.rank().over(
            Window.partitionBy("page", "class_id", "parent").orderBy("place")
        ),
    )
    return ranks.groupBy("token").agg((F.min("rank") == F.max("rank")).alias("ordered"))


def _nest_classes(frequent: pa.Table) -> pa.Table:
    """Return the tokens of one host's valid classes: those nested in a single parent class via element tokens."""
    children = defaultdict(list)
    for row in frequent.to_pylist():
        children[row["parent"]].append(row)
    (root,) = children[None]
    root |= {"around": frozenset(), "vector": root["class_id"]}
    rows = [root]
    parent_candidates = defaultdict(set, {root["class_id"]: {None}})
    text_rooted = set()
    for parent in rows:
        for row in children[parent["token"]]:
            row |= {
                "around": parent["around"] | {parent["class_id"]},
                "vector": row["class_id"],
                "outer": parent,
            }
            # Move a token with inconsistent sibling order into its own class, along with its same-class descendants.
            if not row["ordered"]:
                row["class_id"] = row["token"]
            elif row["vector"] == parent["vector"]:
                row["class_id"] = parent["class_id"]
            if row["class_id"] not in row["around"]:
                parent_candidates[row["class_id"]].add(parent["class_id"])
                if row["label"] is None:
                    text_rooted.add(row["class_id"])
            rows.append(row)
    parent_classes = {
        class_id: ids.pop()
        for class_id, ids in parent_candidates.items()
        if len(ids) == 1 and class_id not in text_rooted
    }

    template = [row for row in rows if row["class_id"] in parent_classes]
    _exclude_from_article([row for row in template if row["label"] is None], FIXED_TEXT)
    if root["prose"] <= 0:
        return _TEMPLATE_SCHEMA.empty_table()
    records = [
        row
        for row in template
        if row["label"] and _is_record(row, children[row["token"]])
    ]
    records = [
        row
        for row in records
        if row["around"].isdisjoint(other["class_id"] for other in records)
    ]
    if sum(row["prose"] for row in records) < _DOMINANT_SHARE * root["prose"]:
        _exclude_from_article(records, RECORDS)
    for row in template:
        row |= {name: row[name] / row["pages"] for name in ("prose", "link_chars")}
        row |= {
            "parent_class": parent_classes[row["class_id"]],
            "role": row.get("role", SLOT),
        }
    return pa.Table.from_pylist(template, _TEMPLATE_SCHEMA)


def _exclude_from_article(rows: list[dict], role: str) -> None:
    """Assign each token a non-article ``role`` and subtract its character counts from itself and its ancestors."""
    for row in rows:
        row["role"], prose_chars, link_chars = role, row["prose"], row["link_chars"]
        while row:
            row["prose"] -= prose_chars
            row["link_chars"] -= link_chars
            row = row.get("outer")


def _is_record(row: dict, children: list[dict]) -> bool:
    """Return whether the element repeats within pages with fixed fields, unlike article sections, whose fields vary."""
    fields = [
        child
        for child in children
        if child["label"] and child["class_id"] == row["class_id"]
    ]
    is_repeated = row["count"] > row["pages"] and row["label"].startswith(
        ("div", "li", "article")
    )
    return (
        is_repeated
        and len(fields) > 1
        and sum(field["prose"] for field in fields) >= _DOMINANT_SHARE * row["prose"]
    )
