"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Only fingerprints are shuffled, and they are deduplicated first, so exact copies add no search cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapledger.llm.bk_trees import BITS, find_near_duplicate_edges
from lapledger.llm.components import connected_components
from lapledger.llm.corpus import (
    DOCUMENT_KEY,
    pack_with_document_key,
    text_or_empty,
    unpack_columns,
)
from lapledger.operators.joins import lookup, salted_lookup
from lapledger.sources.folders import checkpoint_dataframe

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Largest batch whose per-bit counts are guaranteed to fit in uint16.
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash as the strict bitwise majority of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A shingle is ``shingle_words`` words joined by spaces, and duplicates
    are counted. A text with fewer words forms one shingle. Null text or text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash((text.as_py() or b"").lower().split(), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its group.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Texts without words form one group. A group whose ids are all null has a null id.
    """
    fingerprints = _compute_fingerprints(
        pack_with_document_key(documents), shingle_words
    )
    components = checkpoint_dataframe(
        _with_component_roots(fingerprints, F.min("doc_id"), max_distance)
    )
    component_ids = components.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = salted_lookup(
        components, component_ids, ["root"], "inner", "fingerprint"
    ).select("fingerprint", "component_id")
    document_groups = salted_lookup(
        fingerprints, groups, ["fingerprint"], "inner", "doc"
    )
    return document_groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the first document, per group as defined by ``find_near_duplicate_groups``."""
    packed_df = pack_with_document_key(documents)
    components = _with_component_roots(
        _compute_fingerprints(packed_df, shingle_words),
        F.min(F.struct(*DOCUMENT_KEY)),
        max_distance,
    )
    canonical_keys = (
        components.groupBy("root")
        .agg(F.min("first").alias("keeper"))
        .select("keeper.*")
    )
    return unpack_columns(
        packed_df.dropDuplicates(DOCUMENT_KEY).join(
            canonical_keys, DOCUMENT_KEY, "semi"
        )
    )


def _compute_fingerprints(packed_df: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(text_or_empty("row.text"), shingle_words).alias(
        "fingerprint"
    )
    return checkpoint_dataframe(
        packed_df.select("row.doc_id", *DOCUMENT_KEY, fingerprint_col)
    )


def _with_component_roots(
    fingerprints: DataFrame, first_doc_agg: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document and its component's ``root`` fingerprint."""
    distinct_df = checkpoint_dataframe(
        fingerprints.groupBy("fingerprint").agg(first_doc_agg.alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return lookup(distinct_df, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()
