"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.errors import InputError
from lapledger.llm import bpe, quality
from lapledger.llm.corpus import text_or_empty
from lapledger.llm.html_extraction import extract_main_text
from lapledger.llm.line_dedup import remove_repeated_lines
from lapledger.llm.mixing import MixConfig, plan_mix
from lapledger.llm.neighbours import build_forest
from lapledger.llm.simhash import find_near_duplicate_groups
from lapledger.llm.substring_dedup import remove_repeated_substrings
from lapledger.llm.toxicity_training import MAX_TRAINING_ROWS, fit_toxicity
from lapledger.sources.folders import exists, join_path
from lapledger.sources.tables import read_table, replace_table

TOXIC_FROM_SCORE = 0.7
NEIGHBOURS, QUERY_ID_STEP = 20, 20
TOKENIZER_FILE = "byte_bpe_50k.json"


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score every document for toxicity using a grammar model trained with one third of the labels held out."""
    documents = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels", "doc_id", "toxic")
    model = fit_toxicity(documents, labels.filter(~_is_holdout()), max_training_rows)
    predicted = (F.col("score") >= TOXIC_FROM_SCORE).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, "clauses"
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize each document's quality metrics and rule failures, then apply the multilingual policy."""
    metrics_df = _materialize_quality_metrics(spark, data_dir, out_dir)
    return quality.apply_policy(
        metrics_df.withColumn("base_failed", ~quality.BASE.passed())
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report per policy how many documents and words each rule filters out, or would filter out if enabled."""
    return quality.compute_rule_ablations(
        _materialize_quality_metrics(spark, data_dir, out_dir)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of 100-byte substrings and report the removed spans and a hash of the result."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def source_mix(
    spark: SparkSession, data_dir: str, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Plan how many words of each document to train on, so that the sources meet their target weights."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text", "source"),
        recipe,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using the template shared by pages from the same host."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of repeated runs of lines and return every document with its remaining text."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return deduplicated.withColumn("n_runs", F.size("removed_runs").cast("long"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document with BPE, reporting hashes of the token ids and the decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return bpe.round_trip(documents, load_vocabulary(tokenizer_file)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for every 20th id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return build_forest(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index's recall against the exact neighbours for each query in ``nearest_embeddings``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return build_forest(vectors).recall(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read a table from ``data_dir``, selecting ``columns`` if given and all columns otherwise."""
    path = join_path(data_dir, f"{table}.parquet")
    if not exists(spark, path):
        raise InputError(f"table {table} is missing: nothing at {path}")
    df = read_table(spark, path)
    if missing := [name for name in columns if name not in df.columns]:
        raise InputError(f"table {table} lacks column {', '.join(missing)}")
    return df.select(*columns) if columns else df


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary at ``path``, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {TOKENIZER_FILE}"
        )
    return bpe.read_vocabulary(
        path or join_path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _materialize_quality_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    metrics_df = quality.with_quality_metrics(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return replace_table(metrics_df.drop("text"), out_dir, "quality_ledger")
