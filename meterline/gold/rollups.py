"""Gold tables with subtotals.

A rollup or cube replicates each input row once per grouping set, so trips are pre-aggregated to
the finest grain to keep that expansion small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    grouping,
    grouping_id,
    lit,
    month,
    to_timestamp,
    trunc,
    try_divide,
    when,
)

from meterline.functions.calendar import (
    HOUR,
    calendar_attributes,
    is_weekend,
    time_period,
)
from meterline.functions.numbers import sum_or_zero
from meterline.functions.trips import ROLES, trip_date
from meterline.operators.joins import lookup_dimension
from meterline.operators.reshape import cells, name_at
from meterline.silver.locations import with_pickup_borough

CALENDAR_ROLLUP = "gold_calendar_rollup"
GEOGRAPHY_ROLLUP = "gold_geography_rollup"
KPI_CUBE = "gold_kpi_cube"
MONTHLY_GROWTH = "gold_monthly_growth"

CALENDAR_LEVELS = ("year", "quarter", "month", "day")
KPI_ATTRIBUTES = ("vendor_key", "payment_type_key", "time_period", "is_weekend")


def _sum_aggregates(**measures: Column | str) -> list[Column]:
    return [sum_or_zero(column).alias(name) for name, column in measures.items()]


def _reaggregate_sums(measures: dict) -> list[Column]:
    return _sum_aggregates(**{name: name for name in measures})


def _grouping_level(levels_finest_first: list[str]) -> Column:
    return name_at(levels_finest_first, bit_count(grouping_id())).alias("level")


def calendar_rollup(valid: DataFrame) -> DataFrame:
    """Sum trips, passengers, distance, revenue and tips by day, month, quarter, year and overall."""
    measures = {
        "trip_count": lit(1),
        "passengers": "passenger_count",
        "distance": "trip_distance",
        "revenue": "total_amount",
        "tips": "tip_amount",
    }
    daily_totals = valid.groupBy(trip_date()).agg(*_sum_aggregates(**measures))
    return (
        daily_totals.withColumns(calendar_attributes(to_timestamp("trip_date")))
        .rollup(*CALENDAR_LEVELS)
        .agg(
            _grouping_level([*reversed(CALENDAR_LEVELS), "all"]),
            *_reaggregate_sums(measures),
        )
        .select("level", *CALENDAR_LEVELS, *measures)
    )


def geography_rollup(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum trips, distance and revenue by zone, borough and overall, for pickups and for dropoffs.

    Trips in unknown zones are kept with null labels; `level` distinguishes them from subtotals.
    """
    measures = {
        "trip_count": lit(1),
        "distance": "trip_distance",
        "revenue": "total_amount",
    }
    endpoints = valid.select(
        "*", cells((f"{role}_zone_id" for role in ROLES), "zone_id")
    )
    zone_totals = endpoints.groupBy("position", "zone_id").agg(
        *_sum_aggregates(**measures)
    )
    labels = {"borough": "Borough", "location_id": "LocationID", "zone": "Zone"}
    enriched = lookup_dimension(zone_totals, "zone_id", zones, "LocationID", **labels)
    keys = ["role", "borough", "location_id", "zone"]
    level = (
        when(grouping("borough") == 1, "all")
        .when(grouping("location_id") == 1, "borough")
        .otherwise("zone")
    )
    return (
        enriched.withColumn("role", name_at(ROLES))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(level.alias("level"), *_reaggregate_sums(measures))
        .select("role", "level", *keys[1:], *measures)
    )


def kpi_cube(valid: DataFrame) -> DataFrame:
    """Compute KPIs for all 16 grouping sets of vendor, payment type, time period and weekend flag.

    `rolled_up` is a bitmask of the rolled-up attributes, which distinguishes subtotals from null
    keys. Ratios are computed from each group's sums, so they are correct at every level.
    """
    has_fare = col("fare_amount") > 0
    measures = {
        "trip_count": lit(1),
        "revenue": "total_amount",
        "miles": "trip_distance",
        "seconds": "duration_seconds",
        "tips": when(has_fare, col("tip_amount")),
        "fares": when(has_fare, col("fare_amount")),
    }
    enriched = valid.withColumns(
        {
            "time_period": time_period("pickup_datetime"),
            "is_weekend": is_weekend("pickup_datetime"),
        }
    )
    return (
        enriched.groupBy(*KPI_ATTRIBUTES)
        .agg(*_sum_aggregates(**measures))
        .cube(*KPI_ATTRIBUTES)
        .agg(grouping_id().cast("int").alias("rolled_up"), *_reaggregate_sums(measures))
        .select(
            *("rolled_up", *KPI_ATTRIBUTES, "trip_count", "revenue"),
            (col("revenue") / col("miles")).alias("revenue_per_mile"),
            (col("miles") * HOUR / col("seconds")).alias("mph"),
            try_divide(col("tips") * 100, "fares").alias("tip_percentage"),
        )
    )


def monthly_growth(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly revenue per borough, with year-to-date totals and MoM and YoY ratios."""
    monthly_totals = (
        with_pickup_borough(valid, zones)
        .groupBy("borough", trunc("pickup_datetime", "month").alias("month_start"))
        .agg(*_sum_aggregates(trip_count=lit(1), revenue="total_amount"))
    )
    year = F.year("month_start")
    month_window = Window.partitionBy("borough").orderBy(
        year * 12 + month("month_start")
    )

    def revenue_ratio(lag_months: int) -> Column:
        prior_revenue = F.sum("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return col("revenue") / prior_revenue

    ytd_window = Window.partitionBy("borough", year).orderBy("month_start")
    return monthly_totals.withColumns(
        {
            "ytd_revenue": F.sum("revenue").over(ytd_window),
            "month_ratio": revenue_ratio(1),
            "year_ratio": revenue_ratio(12),
        }
    )
