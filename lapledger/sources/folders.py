"""Path and file system utilities for storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
STAGING_FOLDER = "_staging"
REPLACED_FOLDER = "_replaced"


def join_path(base_path: str, *parts: str) -> str:
    """Append path components to a local path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def split_path(path: str) -> tuple[str, str]:
    """Split a local path or URI into its parent folder and base name."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return parent if separator else ".", name


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for checkpoints and intermediate tables.

    Falls back to a local temporary folder only in local mode. Sets the checkpoint directory if it is unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="lapledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        str(out_dir)
        if out_dir
        else join_path(get_shared_folder(spark), f"lapledger-{uuid.uuid4().hex}")
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder, to be deleted when the application exits."""
    folder = resolve_output_folder(spark, None)
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def staged_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging path and rename it to ``<parent>/<name>`` only if the block succeeds.

    An existing target is moved to ``<parent>/_replaced``; nothing is ever deleted.
    """
    unique_name = f"{name}-{uuid.uuid4().hex}"
    staging_path = join_path(parent, STAGING_FOLDER, unique_name)
    target_path = join_path(parent, name)
    yield staging_path
    if exists(spark, target_path):
        _move(spark, target_path, join_path(parent, REPLACED_FOLDER, unique_name))
    _move(spark, staging_path, target_path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, preserving its partitioning and row order.

    Downstream steps read the checkpoint, which survives executor loss.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def partition_count(checkpointed_df: DataFrame) -> int:
    """Return the number of partitions of a checkpointed DataFrame without triggering a Spark job."""
    return checkpointed_df.rdd.getNumPartitions()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern. Intended for small listings."""
    fs, hadoop_path = _resolve(spark, join_path(escape_glob(folder), pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of ``path``."""
    fs, hadoop_path = _resolve(spark, str(path))
    return fs.makeQualified(hadoop_path).depth()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It appears atomically on every file system, so it can commit a write."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash of the path, size and modification time of all files in ``paths``, without opening them."""
    files_df = spark.read.load(
        list(map(escape_glob, paths)), "binaryFile", recursiveFileLookup=True
    )
    (digest,) = files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return digest or "0"


def read_parquet_column_names(df: DataFrame) -> list[str]:
    """Return the column names in the first Parquet file of ``df``, or ``df.columns`` if it has none. Runs no job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return df.columns
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), path
    )
    return [
        field.getName()
        for field in footer.getFileMetaData().getSchema().getFields().toArray()
    ]


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
