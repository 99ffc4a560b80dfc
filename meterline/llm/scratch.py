"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from meterline.operators.staging import checkpoint_to_parquet
from meterline.session import settings

_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # After a checkpoint, unneeded shuffle files would use disk until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Enable zstd, skew join optimization and shuffle file cleanup for a step's final write."""
    with settings(spark, _STEP_SETTINGS):
        yield


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to Parquet in the session's shared scratch directory."""
    with step_settings(df.sparkSession):
        return checkpoint_to_parquet(df)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and compute a count or sum metric in the same pass."""
    observation = Observation()
    return (
        stored(df.observe(observation, metric.alias("figure"))),
        observation.get["figure"] or 0,
    )
