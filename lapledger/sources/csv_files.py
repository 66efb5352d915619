"""CSV I/O: read input files as numbered lines, and read and write tables in a round-trip-safe dialect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.operators.groups import with_group_aggregates
from lapledger.operators.joins import lookup
from lapledger.operators.ordering import with_running_totals
from lapledger.sources.folders import (
    checkpoint_dataframe,
    get_path_depth,
    escape_glob,
    split_path,
    staged_folder,
)

# Quotes are doubled; nothing else is escaped or trimmed. Nulls and empty strings are both written as empty fields.
_DIALECT = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop next to quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": "",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header per partition, replacing existing output only after the write succeeds."""
    with staged_folder(df.sparkSession, *split_path(path)) as staging_path:
        df.write.options(**_DIALECT).csv(staging_path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``, failing on any header or value that does not match ``schema``."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(escape_glob(path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` as ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    ``file_name`` is relative to ``path``. ``line_no`` starts at 1 in each file, and ``line_id`` numbers
    lines across all files in file name order. Large files are read in multiple splits; line numbers
    are derived from per-split line counts.
    """
    path_parts = F.split(
        F.regexp_replace("_metadata.file_path", r"^[^:/]+:(//[^/]*)?/", ""), "/"
    )
    relative_parts = F.slice(
        path_parts,
        F.least(F.lit(get_path_depth(spark, path) + 1), F.size(path_parts)),
        F.size(path_parts),
    )
    file_name = F.url_decode(
        F.replace(F.array_join(relative_parts, "/"), F.lit("+"), F.lit("%2B"))
    )
    split_keys = ["file_name", "piece_start"]
    lines_df = checkpoint_dataframe(
        spark.read.text(escape_glob(path), recursiveFileLookup=True).select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("piece_start"),
            F.monotonically_increasing_id().alias("read_no"),
            F.col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.max("read_no").alias("last_read_no"), F.count("*").alias("lines")
    )
    splits_df = with_running_totals(splits_df, [], split_keys, ["lines"])
    splits_df = with_group_aggregates(
        splits_df, ["file_name"], {"before_file": F.expr("min(running_lines - lines)")}
    )
    line_id = F.col("running_lines") - (F.col("last_read_no") - F.col("read_no"))
    line_no = (line_id - F.col("before_file")).cast("int")
    numbered_df = lookup(lines_df, splits_df, split_keys).withColumns(
        {"line_id": line_id, "line_no": line_no}
    )
    return numbered_df.select("line_id", "file_name", "line_no", "line_text")
