"""Upsert incoming result records into the typed results table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.ordering import with_running_totals
from lapledger.operators.skew import NO_SKEW
from lapledger.plans.common import cast_result_columns
from lapledger.plans.exchange.ingest import (
    OK,
    RESULT_FIELDS,
    filter_data_lines,
    parse_result_lines,
)
from lapledger.sources.csv_files import read_numbered_lines
from lapledger.sources.folders import (
    checkpoint_dataframe,
    join_path,
    resolve_output_folder,
)
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.raw import RawTables


def get_result_store(spark: SparkSession, out_dir: str | None) -> KeyedTable:
    """Return the typed results table, which tracks each row's last change type and source line."""
    return KeyedTable(
        spark,
        join_path(resolve_output_folder(spark, out_dir), "results_current"),
        ["result_id"],
    )


def load_results(store: KeyedTable, results: DataFrame) -> None:
    """Overwrite ``store`` with the raw results, cast to their types and marked as unchanged."""
    change_cols = (
        F.lit("kept").alias("change_kind"),
        F.lit(None).cast("bigint").alias("line_id"),
    )
    store.replace(cast_result_columns(results).select(*RESULT_FIELDS, *change_cols))


def upsert_lines(store: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert the latest valid line for each result and return the written rows.

    A line never overwrites a row from the same or a later line, so batches can be replayed or arrive out of order.
    """
    valid = parse_result_lines(lines).filter(F.col("verdict") == OK)
    latest_line = F.max(F.struct("line_id", *RESULT_FIELDS)).alias("line")
    latest = checkpoint_dataframe(
        valid.groupBy("result_id").agg(latest_line).select("line.*")
    )
    stored = store.read(matching=latest).selectExpr(
        "result_id", "change_kind AS stored_kind", "line_id AS stored_id"
    )
    changes = lookup(latest, stored, ["result_id"], skew=NO_SKEW).filter(
        "stored_id IS NULL OR stored_id < line_id"
    )
    change_kind = F.when(
        F.col("stored_kind").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    return store.upsert(
        changes.select(*RESULT_FIELDS, change_kind.alias("change_kind"), "line_id")
    )


def with_stable_line_ids(store: KeyedTable, lines: DataFrame) -> DataFrame:
    """Assign stable line ids that increase monotonically across batches.

    A manifest table next to ``store`` records each file's id offset. Files are identified by name and
    content hash, so a redelivered file reuses its ids and cannot overwrite a later update.
    """
    manifest = KeyedTable(store.spark, f"{store.path}_files", ["file_name", "digest"])
    digest = F.bit_xor(F.xxhash64("line_no", "line_text")).alias("digest")
    new_files = files = checkpoint_dataframe(
        lines.groupBy("file_name").agg(digest, F.count("*").alias("lines"))
    )
    if manifest.version() < 0:
        (last_id,) = store.read().agg(F.max("line_id")).first()
    else:
        (last_id,) = manifest.read().selectExpr("max(ids_before + lines)").first()
        new_files = files.join(manifest.read(), manifest.keys, "anti")
    line_totals = with_running_totals(new_files, [], ["file_name"], ["lines"])
    manifest.upsert(
        line_totals.selectExpr(
            *files.columns, f"{last_id or 0}L + running_lines - lines AS ids_before"
        )
    )
    offsets = manifest.read(matching=files).select("file_name", "ids_before")
    return lookup(lines, offsets, ["file_name"]).withColumn(
        "line_id", F.expr("ids_before + line_no")
    )


def results_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert all incoming result lines, running the initial load first if the table is new.

    Previously unseen files in ``csv_dir`` are treated as the newest batch, ordered by file name.
    """
    raw = RawTables(spark, data_dir)
    store = get_result_store(spark, out_dir)
    if store.version() < 0:
        load_results(store, raw.results)
    lines = (
        with_stable_line_ids(store, read_numbered_lines(spark, csv_dir))
        if csv_dir
        else raw.read("result_lines")
    )
    upsert_lines(store, filter_data_lines(lines))
    return store.read()
