"""Encode text to byte-level BPE token ids and decode it again, without a shuffle."""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.errors import InputError
from lapledger.llm.arrays import (
    decoded,
    sizes_to_offsets,
    concat_ranges,
    slices_by_weight,
)
from lapledger.llm.backtracking import NUM_BYTE_TOKENS, BacktrackingEncoder
from lapledger.llm.corpus import pack_columns, text_or_empty, unpack_columns

# Byte-level pre-tokenization pattern. It splits text into words that are encoded independently.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
# Letters and digits assigned after Unicode 16, which the tokenizers library does not classify as such.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Bytes that map to their own code point in vocabulary files. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Each task clears its word cache once the word count or total word bytes reach these limits.
MAX_KNOWN_WORDS = 500_000
MAX_KNOWN_BYTES = 16 << 20
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model: ``merges`` and ``ids`` in rank order, and an offset table for each id's bytes."""

    merges: np.ndarray
    ids: np.ndarray
    added_tokens: dict[str, int]
    token_bytes: np.ndarray
    offsets: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``tokenizers`` JSON file. The file is read only on the driver."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise InputError(
            f"{path} is not a byte-level BPE tokenizer without normalisation, affixes or dropout"
        )
    remapped = (byte for byte in range(NUM_BYTE_TOKENS) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(code): byte for code, byte in enumerate(remapped, 256)
    }
    ids = spec["model"]["vocab"]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*sorted(char_to_byte, key=char_to_byte.get), *map("".join, pairs)]
        )
    }
    merges = np.array(
        [[ranks.get(token, len(ranks)) for token in pair] for pair in pairs], np.int32
    ).reshape(-1, 2)
    if (
        len(ranks) < NUM_BYTE_TOKENS + len(pairs)
        or (merges.T >= np.arange(NUM_BYTE_TOKENS, len(ranks))).any()
    ):
        raise InputError(
            f"each merge in {path} must make a new token from earlier ones"
        )

    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in ids.items()
        if token not in added_tokens
    }
    id_to_bytes |= {
        token_id: content.encode() for content, token_id in added_tokens.items()
    }
    table = [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    token_bytes = np.frombuffer(b"".join(table), np.uint8)
    offsets = sizes_to_offsets(list(map(len, table)))
    return Vocabulary(
        merges,
        np.array([ids[token] for token in ranks], np.int32),
        added_tokens,
        token_bytes,
        offsets,
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Null or empty text gives an empty array.

    Special tokens are never inserted, but any that appear literally in the text are mapped to their ids.
    """
    return documents.withColumn(
        "ids", _encode_and_transform(vocabulary, "array<int>", lambda ids: ids)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in slices_by_weight(
                ids.value_lengths().fill_null(0), _SLICE_BYTES
            ):
                yield _decode(vocabulary, ids[batch_slice])

    return df.withColumn("decoded", decode_ids("ids"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, so callers can check that tokenization is lossless."""

    def with_decoded(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [ids, _decode(vocabulary, ids)], ["ids", "decoded"]
        )

    packed = pack_columns(
        documents,
        both=_encode_and_transform(
            vocabulary, "ids array<int>, decoded string", with_decoded
        ),
    )
    return unpack_columns(packed, ids=F.col("both.ids"), decoded=F.col("both.decoded"))


def _encode_and_transform(
    vocabulary: Vocabulary, schema: str, transform: Callable[[pa.Array], pa.Array]
) -> Column:
    @F.arrow_udf(schema)
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _TextEncoder(vocabulary)
        for texts in batches:
            for batch_slice in slices_by_weight(pc.binary_length(texts), _SLICE_BYTES):
                rows = list(map(encoder.packed_ids, decoded(texts[batch_slice])))
                ids = np.frombuffer(b"".join(rows), np.int32)
                yield transform(
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(list(map(len, rows))) // ids.itemsize, ids
                    )
                )

    return encode_texts(text_or_empty().cast("binary"))


class _WordEncodingCache(dict):
    """Bounded cache of packed token ids by word. Words are encoded on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoder = BacktrackingEncoder(vocabulary.merges.tolist())
        self._ids = vocabulary.ids.tolist()
        self._bytes = 0

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_KNOWN_WORDS or self._bytes >= MAX_KNOWN_BYTES:
            self.clear()
            self._bytes = 0
        byte_chars = word.encode().decode("latin-1")
        self._bytes += len(byte_chars)
        ids = self[word] = array(
            "i", map(self._ids.__getitem__, self._encoder.encode(byte_chars))
        ).tobytes()
        return ids


class _TextEncoder:
    """Encodes text after splitting it on added tokens and then into words.

    It has no reference cycles, so it is freed when its task ends.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._known = _WordEncodingCache(vocabulary)
        self._added = {
            content: array("i", [token_id]).tobytes()
            for content, token_id in vocabulary.added_tokens.items()
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")

        recent_ranges = re.sub(
            r"\s*([0-9A-F]+)\s*",
            lambda match: chr(int(match[1], 16)),
            _RECENT_CODE_POINTS,
        )
        self._recent = re.compile(
            f"[{recent_ranges[0]}-{recent_ranges[-1]}](?<=[{recent_ranges}])"
        )
        self._words = regex.compile(
            _PRETOKENIZER_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}")
        )
        unicode16_pattern = _PRETOKENIZER_PATTERN.format(
            letter=rf"[\p{{L}}--[{recent_ranges}]]",
            digit=rf"[\p{{N}}--[{recent_ranges}]]",
        )
        self._careful_words = regex.compile(unicode16_pattern, regex.V1)

    def packed_ids(self, text: str) -> bytes:
        pattern = self._careful_words if self._recent.search(text) else self._words
        segments = self._added_pattern.split(text)
        word_lists = (
            pattern.findall(segment, concurrent=False) for segment in segments[::2]
        )
        segments[::2] = [
            b"".join(map(self._known.__getitem__, words)) for words in word_lists
        ]
        segments[1::2] = map(self._added.get, segments[1::2])
        return b"".join(segments)


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
    starts, stops = (
        vocabulary.offsets.take(indices, mode="clip") for indices in (ids, ids + 1)
    )
    content = vocabulary.token_bytes[concat_ranges(starts, stops - starts)].tobytes()
    row_offsets = sizes_to_offsets(stops - starts)[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0))
    ].tolist()
    return pa.array(
        [
            content[start:stop].decode("utf-8", "replace")
            for start, stop in pairwise(row_offsets)
        ],
        pa.string(),
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = list(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
