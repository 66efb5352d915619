"""Tests comparing the backtracking encoder with naive BPE and the tokenizers library."""

import hashlib
import os
import random
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from lapledger.errors import InputError
from lapledger.llm import bpe
from lapledger.llm.backtracking import BacktrackingEncoder
from lapledger.llm.queries import TOKENIZER_FILE, load_vocabulary, token_round_trip
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.sessions import get_physical_plan


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def apply_merges(word, merges):
    tokens = list(word.encode())
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        rank, position = min(candidates)
        tokens[position : position + 2] = [256 + rank]
    return tokens


@pytest.mark.parametrize("seed", range(10))
def test_encoder_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    id_to_token = {97: "a", 98: "b"}
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            list(id_to_token),
            [1 / len(token) ** 2 for token in id_to_token.values()],
            k=2,
        )
        if id_to_token[left] + id_to_token[right] not in id_to_token.values():
            id_to_token[256 + len(merges)] = id_to_token[left] + id_to_token[right]
            merges.append((left, right))
    encoder = BacktrackingEncoder(merges)
    for length in range(60):
        word = "".join(rng.choices("aab", k=length))
        assert encoder.encode(word) == apply_merges(word, merges)


def test_encoding_matches_tokenizers_on_edge_case_and_random_texts(
    spark, vocabulary, library
):
    rng = random.Random(1)
    fragments = [
        "'s",
        "'LL",
        "'re",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "12",
        "²",
        "the",
        "é",
        "...",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, " " * 20_000, "=" * 20_001, "<|endoftext|"]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [
        "'s ".join(chars[start : start + 4096 : 3])
        for start in range(0, len(chars), 4096)
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in [*texts, "one"]])
    )
    rows = bpe.round_trip(df, vocabulary).collect()
    assert len(rows) == len(texts) + 1
    for row, expected in zip(
        rows,
        library.encode_batch(
            [row.text or "" for row in rows], add_special_tokens=False
        ),
    ):
        assert row.ids == expected.ids and row.decoded == (row.text or "")
    assert_conflicting_columns_preserved(rows)


def test_decoding_matches_tokenizers_on_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(limit) for _ in range(40)] for limit in (256, 50_300) * 50
    ] + [[], None, [-1, None, 50_256]]
    for row in bpe.decode(
        create_documents_df(spark, zip(id_lists), "ids array<int>"), vocabulary
    ).collect():
        non_negative_ids = [
            token_id
            for token_id in row.ids or []
            if token_id is not None and token_id >= 0
        ]
        assert row.decoded == library.decode(
            non_negative_ids, skip_special_tokens=False
        )


def test_standalone_encode_and_empty_input(spark, vocabulary):
    assert bpe.encode(
        create_documents_df(spark, [(1, "Hello world")]), vocabulary
    ).first().ids == [15496, 995]
    assert bpe.round_trip(create_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_corpus_digests_match_tokenizers(spark, small_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        expected.append(
            (
                row.doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(row.text),
            )
        )
    report_df = token_round_trip(spark, small_dir)
    assert sorted(map(tuple, report_df.collect())) == sorted(expected)
    assert get_physical_plan(report_df).count(
        "encode_texts("
    ) == 1 and "Exchange" not in get_physical_plan(report_df)
