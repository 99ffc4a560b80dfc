"""Assign consecutive, globally ordered row numbers without a single-partition sort."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from meterline.operators.joins import broadcast_if_small, join_null_safe
from meterline.operators.running import with_preceding_sum
from meterline.operators.staging import checkpoint_with_metrics, checkpoint_to_parquet
from meterline.session import get_rows_per_task

_MIN_BUCKETS_PER_TASK = 4
_BUCKETS_PER_BLOCK = 4096
_ID_BLOCK_BITS = 20

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_POSITION_BITS = 33


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    bucket: Column,
    offset: int = 0,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Prepend a row number column starting at `offset + 1`, in ascending order with nulls first.

    Ties in `order_by` are broken by the remaining columns, so the result is deterministic, even
    across task retries. `bucket` must be a non-null integer that is non-decreasing in the sort
    order, such as the minute of a leading timestamp.

    A narrow first pass counts the rows in each bucket to compute its starting offset. Rows are then
    shuffled once into balanced partitions, each with a contiguous range of whole buckets. A bucket
    too large for one task is split further, even if all its rows are duplicates.
    """
    sort_cols = [
        *order_by,
        *(column for column in df.columns if column not in order_by),
    ]
    bucket_sizes, metrics = checkpoint_with_metrics(
        df.groupBy(bucket.alias("_bucket")).agg(count("*").alias("_size")),
        total=F.sum("_size"),
        largest=F.max("_size"),
    )
    total_rows = metrics["total"] or 1
    max_bucket_size = metrics["largest"] or 1
    rows_per_task = rows_per_task or get_rows_per_task(df.sparkSession, total_rows)
    num_partitions = math.ceil(total_rows / rows_per_task)

    fits_in_task = col("_size") <= rows_per_task
    all_buckets_fit = max_bucket_size <= rows_per_task
    if not all_buckets_fit:
        max_bucket_size = (
            bucket_sizes.filter(fits_in_task).agg(F.max("_size")).first()[0]
            or rows_per_task
        )

    # Merge small adjacent buckets to keep the offset table small.
    merged_bits = int(
        math.log2(max(rows_per_task / (max_bucket_size * _MIN_BUCKETS_PER_TASK), 1))
    )
    bucket_offsets = broadcast_if_small(
        _compute_bucket_offsets(bucket_sizes, merged_bits, rows_per_task)
    )
    bucketed_df = df.withColumn("_bucket", shiftright(bucket, merged_bits))
    projection = [(col("_number") + offset).alias(output_col), *df.columns]

    regular_df = bucketed_df.join(bucket_offsets.filter(fits_in_task), "_bucket")
    numbered_df = _number_whole_buckets(regular_df, sort_cols, num_partitions).select(
        *projection
    )
    if all_buckets_fit:
        return numbered_df
    skewed_df = bucketed_df.join(bucket_offsets.filter(~fits_in_task), "_bucket")
    return numbered_df.union(
        _number_split_buckets(skewed_df, sort_cols, num_partitions).select(*projection)
    )


def with_copy_numbers(
    df: DataFrame, output_col: str, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Number the rows for each key from 1, ordered by a unique integer id. Null keys compare equal.

    Rows are ranked within blocks of ids, so no single task sorts all the duplicates of a hot key.
    """
    blocked_df = df.withColumn("_block", shiftright(id_col, _ID_BLOCK_BITS))
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    block_offsets = blocked_df.groupBy(*keys, "_block").agg(
        (cumulative_count - count("*")).alias("_before")
    )
    rank_in_block = row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(id_col)
    )
    joined_df = join_null_safe(blocked_df, block_offsets, [*keys, "_block"])
    return joined_df.select(
        *df.columns, (col("_before") + rank_in_block).alias(output_col)
    )


def _compute_bucket_offsets(
    bucket_sizes: DataFrame, merged_bits: int, rows_per_task: int
) -> DataFrame:
    """Return each bucket's size, row offset, target partition and that partition's row offset."""
    merged_sizes = bucket_sizes.groupBy(
        shiftright("_bucket", merged_bits).alias("_bucket")
    ).agg(F.sum("_size").alias("_size"))
    block = floor(col("_bucket") / _BUCKETS_PER_BLOCK)
    return (
        with_preceding_sum(merged_sizes, "_before", "_size", "_bucket", block)
        .withColumn("_task", floor(col("_before") / rows_per_task).cast("int"))
        .withColumn("_before_task", F.min("_before").over(Window.partitionBy("_task")))
    )


def _position_in_partition() -> Column:
    return monotonically_increasing_id() % 2**_POSITION_BITS + 1


def _number_whole_buckets(
    df: DataFrame, sort_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    sorted_df = df.repartitionById(num_partitions, "_task").sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.withColumn(
        "_number", col("_before_task") + _position_in_partition()
    )


def _number_split_buckets(
    df: DataFrame, sort_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    # Salt with the input partition id so duplicates can span ranges and task retries produce the
    # same salts. Range boundaries are sampled, so checkpoint the partitions before counting them.
    partitioned_df = checkpoint_to_parquet(
        df.withColumn("_salt", spark_partition_id())
        .repartitionByRange(num_partitions, *sort_cols, "_salt")
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_position": _position_in_partition()}
        )
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("_bucket").orderBy("_range")
    )
    range_offsets = partitioned_df.groupBy("_bucket", "_range").agg(
        (cumulative_count - F.max("_position")).alias("_shift")
    )
    joined_df = partitioned_df.join(
        broadcast_if_small(range_offsets), ["_bucket", "_range"]
    )
    return joined_df.withColumn(
        "_number", col("_before") + col("_shift") + col("_position")
    )
