"""Tests for license detection and inheritance within a directory tree. All files are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F

from lapledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lapledger.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_same_multiset,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.sessions import get_physical_plan

FILE_SCHEMA = "path string, text string"


def make_license_header(license_text):
    lines = [
        "Copyright 2020 Jo Example. All rights reserved.",
        "",
        *license_text.split("\n"),
    ]
    return "".join(f" * {line}\n" for line in lines) + f" */\n{prose(1, 300)}"


def test_detects_every_template_in_header_comment(spark):
    rows = [
        (spdx_id, make_license_header(text))
        for spdx_id, texts in TEMPLATES.items()
        for text in texts
    ]
    assert [
        row
        for row in scan_licenses(
            create_documents_df(spark, rows, FILE_SCHEMA)
        ).collect()
        if row.license != row.path
    ] == []


def test_detects_license_variants_and_ignores_incidental_mentions(spark):
    expected = {
        f"{prose(2, 9000)}\n# Distributed under the MIT licence": "MIT",
        "Available under the GNU General Public License v2.0": "GPL-2.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": "CC0-1.0",
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "LGPL-2.0",
        "MOZILLA PUBLIC LICENSE\nVersion 1.1": "MPL-1.1",
        "You need a driving license to rent a car.": None,
        "See the license.": None,
        "Ask for permission before you enter.": None,
    }
    rows = scan_licenses(
        create_documents_df(
            spark, [(str(i), text) for i, text in enumerate(expected)], FILE_SCHEMA
        )
    ).collect()
    assert [row.license for row in sorted(rows)] == list(expected.values())


def test_detects_notices_without_license_keyword_and_avoids_false_positives(spark):
    expected = {
        "CC-BY-NC 4.0": "CC-BY-NC-4.0",
        "cc-by-sa": "CC-BY-SA-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "Mit.": "ISC",
        "DER!! MIT!! UND!!": "ISC",
        "The by nd.": "ISC",
    }
    rows = [
        ("LICENSE", "ISC License"),
        *((line, f"{prose(3, 90)}\n{line}\n{prose(4, 90)}") for line in expected),
    ]
    actual = (
        scan_licenses(create_documents_df(spark, rows, FILE_SCHEMA))
        .select("path", "license")
        .collect()
    )
    assert dict(actual) == {"LICENSE": "ISC", **expected}


@pytest.mark.parametrize("min_similarity", [0.2, 0.5, 1.0])
def test_custom_templates_match_all_passages_meeting_min_similarity(
    spark, min_similarity
):
    templates = {
        "A": ["do as you like with it"],
        "B": ["buy me a beer if you like"],
        "C": ["strictly internal use"],
    }
    template_texts = [template for (template,) in templates.values()]
    rng = random.Random(7)
    words = " ".join([*template_texts, prose(5, 4)]).split()
    texts = [
        *template_texts,
        *(" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(200)),
    ]
    texts += [
        " ".join(words[start : start + length])
        for start in range(len(words))
        for length in range(1, 9)
    ]

    def extract_terms(text):
        return text.split() + list(map(" ".join, pairwise(text.split())))

    def vectorise(text):
        doc_freq = Counter(
            term for template in template_texts for term in set(extract_terms(template))
        )
        term_freq = Counter(extract_terms(text))
        vector = {
            term: (1 + math.log(n)) * math.log(1 + 3 / (doc_freq[term] or 1))
            for term, n in term_freq.items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    def cosine_similarity(text, template):
        return round(
            sum(
                weight * vectorise(template).get(term, 0)
                for term, weight in vectorise(text).items()
            ),
            9,
        )

    best_scores = {
        text: max(cosine_similarity(text, template) for template in template_texts)
        for text in texts
    }
    result_df = scan_licenses(
        create_documents_df(spark, [(text, text) for text in best_scores], FILE_SCHEMA),
        templates,
        min_similarity,
    )
    actual = dict(
        result_df.dropna(subset="license").select("path", "similarity").collect()
    )
    assert actual == pytest.approx(
        {text: score for text, score in best_scores.items() if score >= min_similarity}
    )


def test_tie_break_prefers_project_license_over_bundled_license(spark):
    titles = {
        name: TEMPLATES[name][0] for name in ("Apache-2.0", "BSD-3-Clause", "MIT")
    }
    rows = [
        (project, f"{titles[project]}\n\nBundled code:\n\n{titles[bundled]}")
        for project, bundled in permutations(titles, 2)
    ]
    actual = scan_licenses(create_documents_df(spark, rows, FILE_SCHEMA)).collect()
    assert len(actual) == len(rows) and all(row.license == row.path for row in actual)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "A": ["license one one for all"],
        "B": ["license two for some"],
        "C": ["three"],
    }
    text = "license one for all all of us"

    def extract_terms(text):
        words = re.findall(r"\w+", text)
        return words + list(map(" ".join, pairwise(words)))

    def vectorise(text):
        doc_freq = Counter(
            term
            for (template,) in templates.values()
            for term in set(extract_terms(template))
        )
        term_freq = Counter(extract_terms(text))
        vector = {
            term: (1 + math.log(n)) * math.log(1 + 3 / (doc_freq[term] or 1))
            for term, n in term_freq.items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    cosine = sum(
        weight * vectorise(templates["A"][0]).get(term, 0)
        for term, weight in vectorise(text).items()
    )
    row = scan_licenses(
        create_documents_df(spark, [("file", text)], FILE_SCHEMA), templates
    ).first()
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine))


def test_files_inherit_from_nearest_ancestor_with_license_file(cluster):
    mit = TEMPLATES["MIT"][2]
    apache = TEMPLATES["Apache-2.0"][2]
    cases = [
        ("app/LICENSE", mit, "MIT", "app/LICENSE"),
        ("app/a/b/c/deep.py", None, "MIT", "app/LICENSE"),
        ("app/a/b/c/deep.py", None, "MIT", "app/LICENSE"),
        ("/app//a/own.py", apache, "Apache-2.0", "/app//a/own.py"),
        ("/app//a/license.py", "", "MIT", "app/LICENSE"),
        ("app/lib/COPYING.txt", apache, "Apache-2.0", "app/lib/COPYING.txt"),
        ("app/lib/LICENSE-MIT", mit, "MIT", "app/lib/LICENSE-MIT"),
        ("app/lib/x/tie.c", "int x;", "Apache-2.0", "app/lib/COPYING.txt"),
        ("app/odd/licence.md", None, UNKNOWN_LICENSE, "app/odd/licence.md"),
        ("app/odd/z.c", "int z;", UNKNOWN_LICENSE, "app/odd/licence.md"),
        ("apple/main.py", "pass", None, None),
        (None, mit, "MIT", None),
        *((None, text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(cluster, [row[:2] for row in cases], FILE_SCHEMA)
        )
    )
    rows = result_df.collect()
    expected = [
        (path, name, license_path, name and license_path != path)
        for path, _, name, license_path in cases
    ]
    assert_same_multiset(
        ((row.path, row.license, row.license_path, row.inherited) for row in rows),
        expected,
    )
    assert_conflicting_columns_preserved(rows)
    assert "Python" not in get_physical_plan(result_df)


def test_root_license_applies_to_all_files_and_empty_input_returns_no_rows(spark):
    rows = scan_licenses(
        create_documents_df(
            spark, [("LICENSE", "ISC License"), ("a/b", "")], FILE_SCHEMA
        )
    ).collect()
    assert [row.license for row in rows] == ["ISC", "ISC"]
    assert scan_licenses(create_documents_df(spark, [], FILE_SCHEMA)).collect() == []


def test_detects_license_notices_in_sample_corpus(spark, medium_dir):
    markers = {
        "Apache": "Apache-2.0",
        "MIT Lic": "MIT",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
        "rights": ALL_RIGHTS_RESERVED,
    }
    files_df = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn(
        "path", F.col("doc_id").cast("string")
    )
    actual = dict(scan_licenses(files_df).select("doc_id", "license").collect())
    for row in files_df.collect():
        assert actual[row.doc_id] in (
            [name for marker, name in markers.items() if marker in row.text] or [None]
        )
    assert set(actual.values()) == {None, *markers.values()}
