"""Per-group outlier detection.

Group statistics are aggregated first and joined back, to avoid shuffling a whole group to one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, try_divide, when

from meterline.operators.joins import broadcast_if_small, join_null_safe
from meterline.operators.quantiles import exact_quantiles

# A value exactly on an IQR fence is not an outlier, regardless of floating-point rounding.
FENCE_TOLERANCE = 1e-6


def zscore_outliers(
    df: DataFrame, group_cols: Sequence[str], value_col: str, threshold: float = 3.0
) -> DataFrame:
    """Return rows more than `threshold` sample standard deviations from their group's mean."""
    group_stats = (
        df.groupBy(*group_cols)
        .agg(
            avg(value_col).alias("_mean"),
            stddev_samp(value_col).alias("_deviation"),
            # Skip constant groups: rounding can give them a tiny stddev and huge z-scores.
            (F.min(value_col) < F.max(value_col)).alias("_varies"),
        )
        .filter("_varies")
    )
    z_score = try_divide(col(value_col) - col("_mean"), col("_deviation"))
    with_stats = join_null_safe(df, broadcast_if_small(group_stats), group_cols)
    return with_stats.select(*df.columns, z_score.alias("z_score")).filter(
        F.abs("z_score") > threshold
    )


def iqr_outliers(
    df: DataFrame, group_cols: Sequence[str], value_col: str, multiplier: float = 1.5
) -> DataFrame:
    """Return rows more than `multiplier` times the IQR outside their group's exact quartiles."""
    quartiles = exact_quantiles(
        df, group_cols, value_col, {"q1": 0.25, "q3": 0.75}
    ).drop("value_count")
    margin = (col("q3") - col("q1")) * multiplier
    side = when(col(value_col) < col("q1") - margin - FENCE_TOLERANCE, "low").when(
        col(value_col) > col("q3") + margin + FENCE_TOLERANCE, "high"
    )
    with_quartiles = join_null_safe(df, broadcast_if_small(quartiles), group_cols)
    return with_quartiles.withColumn("side", side).dropna(subset="side")
