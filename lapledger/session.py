"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution uses runtime statistics to choose broadcast joins or split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up a checkpoint once no DataFrame in this application references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their transformations, so cache generated code for reuse across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing each expression's call site and rendering each plan update take longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("lapledger").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], max_workers: int = 8
) -> list:
    """Run independent steps concurrently so that a step with low parallelism does not leave executors idle.

    Returns the results in submission order. Steps inherit the caller's job group and scheduler pool.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
