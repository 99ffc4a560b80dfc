"""Single-pass, bounded-memory approximate aggregations using mergeable sketches.

A large table is read by hundreds of thousands of tasks, and each emits a sketch. They are merged in
two stages, so that no single task has to fetch them all.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from meterline.operators.reshape import explode_records

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
HLL_LOG_REGISTERS = 14
_MERGE_BUCKETS = 512


def _lane() -> Column:
    return pmod(spark_partition_id(), _MERGE_BUCKETS)


def sketch_item(*columns: str) -> Column:
    """Hash the columns into a sketch input value, or null if the first column is null."""
    # The sketch rejects doubles and timestamps and skips empty strings; hashing avoids both issues.
    return when(isnotnull(columns[0]), xxhash64(*columns))


def distinct_sketch(item: Column | str) -> Column:
    """Aggregate `sketch_item` values into a HyperLogLog sketch."""
    return hll_sketch_agg(item, HLL_LOG_REGISTERS)


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    hashed_cols = [sketch_item(name).alias(name) for name in columns]
    by_bucket = df.select(_lane().alias("_lane"), *hashed_cols).groupBy("_lane")
    bucket_sketches = by_bucket.agg(
        *[count(name).alias(f"count_{name}") for name in columns],
        *[distinct_sketch(name).alias(f"sketch_{name}") for name in columns],
    )
    merged = bucket_sketches.agg(
        *[F.sum(f"count_{name}").alias(f"count_{name}") for name in columns],
        *[hll_union_agg(f"sketch_{name}").alias(f"sketch_{name}") for name in columns],
    )
    return merged.select(
        explode_records(
            {
                "column_name": lit(name),
                "non_null_count": zeroifnull(f"count_{name}"),
                "distinct_estimate": hll_sketch_estimate(f"sketch_{name}"),
            }
            for name in columns
        )
    )


def heavy_hitters(df: DataFrame, item: Column, share: float) -> DataFrame:
    """Return items in more than `share` of the rows, with a count `estimate` and the exact `total`.

    A frequent-items sketch with m counters is off by at most 3.5 / m of the rows. It is sized for
    an error of `share` / 4, so every item above `share` is reported and none below `share` / 2.
    """
    num_counters = math.ceil(3.5 / (share / 4))
    num_candidates = math.ceil(2 / share)
    bucket_sketches = (
        df.select(_lane().alias("_lane"), item.alias("item"))
        .groupBy("_lane")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    # All buckets share one group key, so empty input yields no group and no sketch to evaluate.
    return (
        bucket_sketches.groupBy(col("total") > 0)
        .agg(F.sum("total").alias("total"), expr(top_k_expr).alias("top"))
        .select(inline("top").alias("item", "estimate"), "total")
        .filter(col("estimate") >= col("total") * (share * 3 / 4))
    )
