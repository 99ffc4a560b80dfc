"""Spark session settings that the jobs depend on."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a long-running stream would fill the shared directory with its checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A nightly run exceeds the default of 100 cached classes, and many are reused across jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Applied while writing or defining a table.
WRITE_SETTINGS = {
    # The default timestamp encoding has no min/max statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Column names can come from uploads, so a name like ${env:HOME} must not be substituted.
    "spark.sql.variable.substitute": "false",
}

MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 10_000_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; spark-submit sets a missing master."""
    builder = SparkSession.builder.appName("meterline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC so timezone-naive meter timestamps are not shifted."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for an uncoalesced shuffle, at most one per core in local mode."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )


def get_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows for each task to sort and write."""
    rows_per_partition = math.ceil(total_rows / get_shuffle_partitions(spark))
    return min(max(rows_per_partition, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently on one session and return their results in order.

    Steps inherit the caller's job group. If one fails, its error is raised after all have finished.
    """
    # Wrap all steps, or the first write to finish would reset the settings while others still run.
    with settings(spark, WRITE_SETTINGS), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
