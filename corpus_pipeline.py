"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
regardless of their names; stages that can shorten text also recompute ``n_chars``. Texts are read in full
regardless of length, null IDs sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm import bpe, quality
from lapledger.llm.corpus import WORD_PATTERN, pack_columns, unpack_columns
from lapledger.llm.line_dedup import remove_repeated_lines
from lapledger.llm.mixing import mix_documents
from lapledger.llm.queries import load_vocabulary, read_corpus_table
from lapledger.llm.simhash import drop_near_duplicates
from lapledger.sources.folders import resolve_output_folder
from lapledger.sources.tables import replace_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that fail the multilingual quality policy, including null and empty texts."""
    metrics_df = quality.with_quality_metrics(pack_columns(docs, text=F.col("text")))
    return unpack_columns(quality.apply_policy(metrics_df).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents this leaves with no words.

    Null and empty texts pass through. Duplicate rows of a document are kept or dropped together.
    """
    deduped_df = remove_repeated_lines(_pack_original_columns(docs))
    return _restore_original_columns(
        deduped_df.filter(
            (F.size("removed_runs") == 0) | F.col("text").rlike(WORD_PATTERN)
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row for the first document in each group.

    Duplicate rows are kept at most once, and all texts with no words form a single group.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents so each source reaches its target share of words.

    Null is treated as its own source, duplicate rows count separately, and texts with no words are dropped.
    """
    return _restore_original_columns(
        mix_documents(_pack_original_columns(docs, "source"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and flag whether the round trip is lossless, treating null as empty."""
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "source", "text"), load_vocabulary()
    )
    return encoded_df.selectExpr(
        "doc_id",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS is_lossless",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a Parquet table that the next stage reads."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_folder = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), output_folder, name)
    return docs


def _pack_original_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack all columns into an ``original`` struct so operators cannot overwrite them. Its text is a placeholder."""
    return docs.select(
        "doc_id",
        "text",
        *extra_cols,
        F.struct("*").withField("text", F.lit("")).alias("original")
    )


def _restore_original_columns(df: DataFrame) -> DataFrame:
    """Unpack the original columns, using the updated ``text`` and recomputing ``n_chars``."""
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    names = df.schema["original"].dataType.names
    return df.select(
        *(updated_cols.get(name, F.col("original")[name]).alias(name) for name in names)
    )
