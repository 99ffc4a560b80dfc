"""Compute exact quantiles per group without collecting a group's values in a single task."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    lit,
    log1p,
    nanvl,
    signum,
    try_divide,
    when,
)

from meterline.operators.joins import (
    broadcast_if_within_limit,
    join_null_safe,
    row_bytes,
)
from meterline.operators.staging import checkpointed, checkpoint_with_metrics

MAX_BAND_VALUES = 1_000_000

# Bands (histogram bins) are about 1.5% wide, so fewer than 100,000 cover the full range of doubles.
_BANDS_PER_LOG_UNIT = 64
_BANDS_PER_SPLIT = 4096


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
    max_band_values: int = MAX_BAND_VALUES,
) -> DataFrame:
    """Return one row per group with its keys, `value_count` and a column per named quantile.

    Quantile p is at zero-based position p * (n - 1) of the n sorted non-null values. Fractional
    positions are interpolated linearly, or take the lower value if `interpolate` is false.

    Equal values are counted before the shuffle. Only the bands containing the target positions are
    sorted, each independently, and none has more than `max_band_values` distinct values.
    """
    value = col(value_col)
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_count"))
    )
    positions = {
        name: (col("value_count") - 1) * float(p) for name, p in quantiles.items()
    }
    candidates = _narrow_to_quantile_bands(
        counts, group_cols, value_col, positions.values(), max_band_values
    )
    cumulative_count = F.sum("_count").over(
        Window.partitionBy(*group_cols, "_start").orderBy(value_col)
    )
    ranked_df = candidates.withColumn(
        "_first", col("_start") + cumulative_count - col("_count")
    )

    def compute_quantile(position: Column) -> Column:
        lower = F.max(when(_covers_position(floor(position)), value))
        if not interpolate:
            return lower
        upper = F.max(when(_covers_position(ceil(position)), value))
        return lower + (upper - lower) * (position - floor(position))

    return ranked_df.groupBy(*group_cols, "value_count").agg(
        *[
            compute_quantile(position).alias(name)
            for name, position in positions.items()
        ]
    )


def _covers_position(position: Column) -> Column:
    return position.between(col("_first"), col("_first") + col("_count") - 1)


def _narrow_to_quantile_bands(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Iterable[Column],
    max_band_values: int,
) -> DataFrame:
    """Filter counts to bands containing a position, adding `value_count` and each band's `_start`.

    The first histogram uses logarithmic bands. While any target band is oversized, the target bands
    are split into equal-width parts. This terminates as a split always separates the min and max.
    """
    value = nanvl(col(value_col).cast("double"), lit(math.inf))
    is_target = reduce(
        or_,
        [
            _covers_position(round_fn(pos))
            for pos in positions
            for round_fn in (floor, ceil)
        ],
    )
    count = col("_count")
    low = col("_low")
    high = col("_high")
    parent_window = Window.partitionBy(*group_cols, "_start")
    first_position = (
        col("_start") + F.sum(count).over(parent_window.orderBy("_band")) - count
    )

    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    keys = [*group_cols, "_start", "_band"]
    window_exprs = {
        "_first": first_position,
        "value_count": F.sum(count).over(parent_window),
    }
    counts = counts.withColumn("_start", lit(0).cast("long"))
    while True:
        counts = checkpointed(counts.withColumn("_band", band).drop("_low", "_high"))
        histogram = counts.groupBy(*keys).agg(
            F.sum(count).alias("_count"),
            F.count("*").alias("_values"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
        bands = histogram.withColumns(window_exprs).filter(is_target).drop("_count")
        bands, metrics = checkpoint_with_metrics(
            bands,
            total=F.sum(row_bytes(bands)),
            crowded=count_if((col("_values") > max_band_values) & (low < high)),
        )
        bands = broadcast_if_within_limit(bands.drop("_values"), metrics["total"] or 0)
        counts = join_null_safe(counts, bands, keys).drop("_start")
        counts = counts.withColumnRenamed("_first", "_start")
        if not metrics["crowded"]:
            return counts
        band = floor(try_divide(value - low, high - low) * _BANDS_PER_SPLIT)
        keys = [*group_cols, "value_count", "_start", "_band"]
        window_exprs = {"_first": first_position}
