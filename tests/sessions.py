"""Helpers for creating Spark sessions with config overrides and inspecting physical plans."""

import contextlib
import io
import threading

from pyspark.sql import DataFrame, SparkSession

# stdout is shared across threads, so only one thread may redirect it at a time.
_STDOUT_LOCK = threading.Lock()


def with_settings(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def with_cluster_settings(
    spark: SparkSession, settings: dict[str, object] | None = None
) -> SparkSession:
    """Create a session that mimics large-table plans by disabling auto-broadcast and partition coalescing."""
    defaults = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return with_settings(spark, {**defaults, **(settings or {})})


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. After ``df.collect()``, this is the final adaptive execution plan."""
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]
