"""Deduplicate redelivered messages, however late they arrive, without in-memory state.

Duplicates of a message have the same `received_at`. Seen IDs are therefore stored as Parquet
partitioned by received date, and each batch is checked only against the partitions for its dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, to_date

from meterline.operators.joins import prefilter_by_key_hash
from meterline.operators.staging import checkpointed, checkpoint_with_metrics
from meterline.sources import folders

_DEDUP_KEY = ["message_id"]
_SEEN_SCHEMA = "message_id long, received_date date, batch_no int"


def deduplicate_messages(
    batch_df: DataFrame, seen_ids_dir: str, batch_no: int
) -> DataFrame:
    """Return the distinct messages not seen in earlier batches, and record their IDs as seen.

    IDs recorded by a previous attempt at this batch are ignored, so a replay returns the same rows.
    """
    spark = batch_df.sparkSession
    received_date = to_date("received_at").alias("received_date")
    deduped_df, metrics = checkpoint_with_metrics(
        batch_df.dropDuplicates(_DEDUP_KEY),
        dates=collect_set(received_date.cast("string")),
    )
    batch_partitions = {f"received_date={day}" for day in metrics["dates"]}
    if existing_partitions := batch_partitions.intersection(
        folders.list_child_names(spark, seen_ids_dir)
    ):
        reader = spark.read.schema(_SEEN_SCHEMA).option("basePath", seen_ids_dir)
        seen_df = reader.parquet(
            *[f"{seen_ids_dir}/{name}" for name in existing_partitions]
        )
        candidates_df = prefilter_by_key_hash(
            seen_df.filter(col("batch_no") < batch_no), deduped_df, _DEDUP_KEY
        )
        deduped_df = checkpointed(
            deduped_df.join(candidates_df, _DEDUP_KEY, "left_anti")
        )

    ids_df = deduped_df.select(
        *_DEDUP_KEY, received_date, lit(batch_no).alias("batch_no")
    )
    writer = ids_df.hint("rebalance", "received_date").write.partitionBy(
        "received_date", "batch_no"
    )
    writer.parquet(seen_ids_dir, mode="append")
    return deduped_df
