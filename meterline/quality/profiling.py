"""Column profiling: completeness, value frequencies and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    struct,
    trim,
    zeroifnull,
)

from meterline.operators.ranking import top_n_per_group
from meterline.operators.reshape import cells, name_at, explode_records, union_all
from meterline.operators.staging import checkpointed


def completeness(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute row, null and blank counts and the non-null ratio per group and column."""
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in columns
    ]
    counts = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        *[count(name).alias(f"filled_{name}") for name in columns],
        *[count_if(trim(name) == "").alias(f"blank_{name}") for name in string_columns],
    )
    column_metrics = (
        {
            "column_name": lit(name),
            "filled": col(f"filled_{name}"),
            "blank_count": (
                col(f"blank_{name}") if name in string_columns else lit(0).cast("long")
            ),
        }
        for name in columns
    )
    return counts.select(*by, "row_count", explode_records(column_metrics)).select(
        *by,
        "column_name",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
        "blank_count",
        (col("filled") / col("row_count")).alias("completeness"),
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, column and value. Values are cast to string and nulls are included."""
    unpivoted = df.select(*by, cells(col(name).cast("string") for name in columns))
    counts = unpivoted.groupBy(*by, "position", "value").agg(
        count("*").alias("row_count")
    )
    return counts.select(
        *by, name_at(columns).alias("column_name"), "value", "row_count"
    )


def top_values(df: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """Return each column's most frequent values and row share, breaking ties by byte order."""
    counts = checkpointed(value_counts(df, columns))
    frequency_order = [desc("row_count"), "value"]
    ranked = top_n_per_group(
        counts, ["column_name"], frequency_order, top_n, "value_rank"
    )
    total_rows = (
        counts.filter(col("column_name") == columns[0]).agg(F.sum("row_count")).scalar()
    )
    share = col("row_count") / total_rows
    return ranked.select(
        "column_name", "value_rank", "value", "row_count", share.alias("share")
    )


def distribution_drift(
    df: DataFrame, period_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Measure each column's distribution drift from the previous period, skipping the first period.

    `drift` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    counts = checkpointed(value_counts(df, columns, by=period_keys))
    # An unpartitioned window is safe here because its input has one row per period.
    period_window = Window.orderBy(*period_keys)
    periods = (
        counts.filter(col("column_name") == columns[0])
        .groupBy(*period_keys)
        .agg(F.sum("row_count").alias("period_rows"))
        .withColumn("is_first", row_number().over(period_window) == 1)
        .withColumn("following", lead(struct(*period_keys)).over(period_window))
    )
    shares = counts.join(periods, list(period_keys))
    share = col("row_count") / col("period_rows")
    current = shares.filter("NOT is_first").select(
        *period_keys, "column_name", "value", share.alias("now")
    )
    previous = shares.filter(isnotnull("following")).select(
        "following.*", "column_name", "value", share.alias("before")
    )
    share_diff = F.abs(zeroifnull("now") - zeroifnull("before"))
    return (
        union_all([current, previous])
        .groupBy(*period_keys, "column_name", "value")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .groupBy(*period_keys, "column_name")
        .agg(
            least(F.sum(share_diff) / 2, lit(1.0)).alias("drift"),
            count_if(isnull("before")).alias("new_values"),
            count_if(isnull("now")).alias("lost_values"),
        )
    )
