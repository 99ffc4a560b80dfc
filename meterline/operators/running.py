"""Compute running aggregates over a global ordering without a single-partition sort.

Rows are partitioned into ordered blocks that are scanned independently. Only one aggregate per
block passes through a global window, and the result is joined back to the subsequent blocks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, zeroifnull


def _with_block_aggregates(
    df: DataFrame,
    agg_fn: Callable[[str], Column],
    value_col: str,
    order_col: str,
    block: Column,
) -> DataFrame:
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocked_df = df.withColumn("_block", block)
    block_prefixes = (
        blocked_df.groupBy("_block")
        .agg(agg_fn(value_col).alias(value_col))
        .select(
            "_block",
            agg_fn(value_col)
            .over(preceding_window.orderBy("_block"))
            .alias("_carried"),
        )
    )
    local_prefix = agg_fn(value_col).over(
        preceding_window.partitionBy("_block").orderBy(order_col)
    )
    return blocked_df.withColumn("_within", local_prefix).join(
        block_prefixes, "_block", "left"
    )


def with_preceding_sum(
    df: DataFrame, output_col: str, value_col: str, order_col: str, block: Column
) -> DataFrame:
    """Add the sum of `value_col` over all preceding rows, or 0 for the first row.

    Ties are ordered arbitrarily. `block` must be non-null and non-decreasing in `order_col`.
    """
    partials = _with_block_aggregates(df, F.sum, value_col, order_col, block)
    total = zeroifnull("_within") + zeroifnull("_carried")
    return partials.select(*df.columns, total.alias(output_col))


def with_preceding_max(
    df: DataFrame, output_col: str, value_col: str, order_col: str, block: Column
) -> DataFrame:
    """Add the max `value_col` of all preceding rows, null for the first. See `with_preceding_sum`."""
    partials = _with_block_aggregates(df, F.max, value_col, order_col, block)
    return partials.select(
        *df.columns, greatest("_within", "_carried").alias(output_col)
    )
