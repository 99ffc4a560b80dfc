"""Materialize DataFrames for reuse, in a way that tolerates executor loss."""

from pyspark.sql import Column, DataFrame, Observation

from meterline.session import WRITE_SETTINGS, settings
from meterline.sources import folders


def checkpointed(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Use for aggregates and iterative algorithms."""
    folders.get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the rows and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    return checkpointed(observed), observation.get


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing a scratch Parquet table. Use for large or wide DataFrames."""
    spark = rows.sparkSession
    path = f"{folders.create_scratch_dir(spark)}/rows"
    with settings(spark, WRITE_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
