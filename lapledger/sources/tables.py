"""Read and write plain Parquet tables, and build small DataFrames from model parameters."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.sources.folders import (
    escape_glob,
    join_path,
    resolve_output_folder,
    create_scratch_folder,
    staged_folder,
)

_log = logging.getLogger(__name__)

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet table at ``path`` without glob expansion. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(escape_glob(path))


def replace_table(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``rows`` as table ``name`` and read it back. An existing table is kept until the write succeeds."""
    spark = rows.sparkSession
    folder = resolve_output_folder(spark, out_dir)
    _log.info("writing %s", join_path(folder, name))
    with staged_folder(spark, folder, name) as staging_path:
        rows.write.parquet(staging_path)
    return read_table(spark, join_path(folder, name), rows.schema)


def materialize_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in the shared folder and clean up its upstream shuffle files.

    Unlike a checkpoint, the table is compressed and columnar, which suits data as large as the input.
    """
    spark = df.sparkSession
    path = join_path(create_scratch_folder(spark), "rows")
    previous_setting = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous_setting)
    return read_table(spark, path, df.schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as coefficients. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
