"""Frequent itemset mining over trip attributes."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    hour,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from meterline.operators.reshape import cells
from meterline.operators.staging import checkpoint_with_metrics
from meterline.session import get_shuffle_partitions


def trip_attributes() -> dict[str, Column]:
    """Return the integer attributes of a valid trip, keyed by their pattern label."""
    return {
        "vendor": col("vendor_key"),
        "payment": col("payment_type_key"),
        "rate": col("rate_code_key"),
        "type": col("trip_type_key"),
        "passengers": col("passenger_count"),
        "zone": col("pickup_zone_id"),
        "hour": hour("pickup_datetime"),
    }


def find_frequent_patterns(
    df: DataFrame, attributes: Mapping[str, Column], min_support_pct: float = 1
) -> DataFrame:
    """Find itemsets present in at least `min_support_pct` percent of rows, with support and lift.

    A single scan aggregates the rows into distinct combinations. An infrequent item cannot belong
    to a frequent itemset, so it is set to null and the combinations are aggregated again. Only then
    are they expanded into subsets. Each has up to 2^n subsets for n attributes, so keep n small.
    """
    names = list(attributes)
    attribute_cols = [
        value.cast("long").alias(name) for name, value in attributes.items()
    ]
    combinations, metrics = checkpoint_with_metrics(
        df.groupBy(*attribute_cols).count(), total=F.sum("count")
    )
    total = metrics["total"] or 0
    count_sum = F.sum("count").alias("count")
    is_frequent = col("count") * 100 >= total * min_support_pct

    # The collect is bounded: each attribute has at most 100 / min_support_pct frequent values.
    items = (
        combinations.select(cells(names), "count").dropna().groupBy("position", "value")
    )
    supports = {name: {} for name in names}
    for position, value, count in items.agg(count_sum).filter(is_frequent).collect():
        supports[names[position]][value] = count / total

    pruned = combinations.groupBy(
        *[
            when(col(name).isin(*supports[name]), col(name)).alias(name)
            for name in names
        ]
    ).agg(count_sum)
    patterns = (
        _explode_subsets(pruned, names)
        .groupBy(*names)
        .agg(count_sum)
        .filter(is_frequent)
    )
    support = col("count") / total
    expected_support = math.prod(_item_support(name, supports[name]) for name in names)
    return patterns.select(
        concat_ws(",", *[concat(lit(f"{name}="), name) for name in names]).alias(
            "pattern"
        ),
        sum(isnotnull(name).cast("int") for name in names).alias("item_count"),
        col("count").alias("trip_count"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _explode_subsets(combinations: DataFrame, names: list[str]) -> DataFrame:
    """Explode each row into the non-empty subsets of its non-null values, nulling the rest."""
    null_mask = sum(isnull(name).cast("int") * 2**bit for bit, name in enumerate(names))
    mask = col("mask")
    masked_cols = {
        name: when(mask.bitwiseAND(2**bit) > 0, col(name))
        for bit, name in enumerate(names)
    }
    return (
        combinations.repartition(
            get_shuffle_partitions(combinations.sparkSession), *names
        )
        .withColumn("mask", explode(sequence(lit(1), lit(2 ** len(names) - 1))))
        .filter(mask.bitwiseAND(null_mask) == 0)
        .withColumns(masked_cols)
    )


def _item_support(name: str, supports: Mapping[int, float]) -> Column:
    """Return the single-item support of the column's value, or 1 if it is not in the pattern."""
    support_expr = when(isnull(name), 1.0)
    for value, support in supports.items():
        support_expr = support_expr.when(col(name) == value, support)
    return support_expr
