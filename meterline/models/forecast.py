"""Forecast each zone's daily trips as citywide demand times the zone's share of it.

Both factors are robust to citywide events such as storms and festivals: zone shares are unaffected
by them, and citywide demand is estimated with medians. Days with a volume spike, for example from
duplicate records, are excluded when estimating the shares.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from meterline.functions.numbers import sum_or_zero
from meterline.functions.trips import trip_date
from meterline.operators.reshape import union_all
from meterline.operators.staging import checkpointed
from meterline.silver.locations import filter_known_zones, zone_ids

PATTERN_DAYS = 26 * 7
LEVEL_DAYS = 3 * 7
SHARE_HALF_LIFE_DAYS = 180

# Prior strength, in trips, for shrinking a zone's adjustments towards the citywide pattern.
PRIOR_TRIPS = 100

# Prior strength, in trips, for shrinking the latest week's level towards the multi-week level.
LEVEL_PRIOR_TRIPS = 20_000

# A day is a spike if its trip count exceeds this multiple of the daily median.
SPIKE_FACTOR = 2


def _relative_weekday() -> Column:
    """Return the weekday relative to the first forecast day."""
    return pmod("day", lit(7)).alias("weekday")


def _estimate_city_demand(totals: DataFrame) -> DataFrame:
    """Estimate citywide trips per weekday: the half-year median, scaled to the recent level."""
    by_weekday = totals.filter(col("day") >= -PATTERN_DAYS).groupBy(_relative_weekday())
    pattern = by_weekday.agg(F.median("trips").alias("typical"))
    recent_days = sequence(col("weekday") - LEVEL_DAYS, col("weekday") - 7, lit(7))
    recent = pattern.withColumn("day", explode(recent_days)).join(totals, "day", "left")

    ratio = zeroifnull("trips") / col("typical")
    is_latest_week = col("day") >= -7
    base_level = F.median(ratio)
    latest_level = F.median(when(is_latest_week, ratio))
    latest_trips = sum_or_zero(when(is_latest_week, col("trips")))
    level = recent.agg(
        base_level
        + (latest_level - base_level)
        * latest_trips
        / (latest_trips + LEVEL_PRIOR_TRIPS)
    )
    return pattern.select(
        "weekday", (col("typical") * level.scalar()).alias("city_trips")
    )


def _drop_spike_days(history: DataFrame, totals: DataFrame) -> DataFrame:
    median = totals.filter(col("day") >= -PATTERN_DAYS).agg(F.median("trips")).scalar()
    return history.join(
        totals.filter(col("trips") > median * SPIKE_FACTOR), "day", "left_anti"
    )


def _estimate_zone_shares(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate shares per zone and weekday: long-run share adjusted for weekday and recent trend."""
    weight = F.pow(0.5, -col("day") / SHARE_HALF_LIFE_DAYS)
    weekday_spine = zone_ids(zones).withColumn(
        "day", explode(sequence(lit(-7), lit(-1)))
    )
    counts = (
        union_all([history, weekday_spine])
        .groupBy("zone_id", _relative_weekday())
        .agg(
            sum_or_zero(col("trips") * weight).alias("long"),
            sum_or_zero(when(col("day") >= -LEVEL_DAYS, col("trips"))).alias("recent"),
        )
    )
    zone_window = Window.partitionBy("zone_id")
    weekday_window = Window.partitionBy("weekday")
    totals = counts.withColumns(
        {
            "zone_long": F.sum("long").over(zone_window),
            "zone_recent": F.sum("recent").over(zone_window),
        }
    )
    long_run_share = try_divide("zone_long", F.sum("zone_long").over(weekday_window))

    def smoothed_ratio(observed_col: str) -> Column:
        expected = long_run_share * F.sum(observed_col).over(weekday_window)
        return (col(observed_col) + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)

    raw_shares = totals.withColumn(
        "raw", long_run_share * smoothed_ratio("long") * smoothed_ratio("zone_recent")
    )
    share = try_divide("raw", F.sum("raw").over(weekday_window))
    return raw_shares.select("zone_id", "weekday", share.alias("share"))


def forecast_demand(
    valid_trips: DataFrame, zones: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return actual, naive and forecast trip counts per known zone and day from `start`.

    The forecast uses only trips before `start`. The naive baseline repeats the preceding week.
    """
    pickups = filter_known_zones(valid_trips, zones, "pickup_zone_id").select(
        col("pickup_zone_id").alias("zone_id"),
        datediff(trip_date(), lit(start)).alias("day"),
    )
    daily = checkpointed(
        pickups.groupBy("zone_id", "day").agg(count("*").alias("trips"))
    )
    history = daily.filter("day < 0")
    totals = checkpointed(history.groupBy("day").agg(F.sum("trips").alias("trips")))
    shares = _estimate_zone_shares(_drop_spike_days(history, totals), zones)
    last_week = history.filter("day >= -7")
    naive = last_week.select(
        "zone_id", _relative_weekday(), col("trips").alias("naive")
    )
    return (
        zone_ids(zones)
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .select("*", _relative_weekday())
        .join(daily, ["zone_id", "day"], "left")
        .join(naive, ["zone_id", "weekday"], "left")
        .join(shares, ["zone_id", "weekday"], "left")
        .join(_estimate_city_demand(totals), "weekday", "left")
        .select(
            "zone_id",
            date_add(lit(start), "day").alias("forecast_date"),
            zeroifnull("trips").alias("actual_trips"),
            zeroifnull("naive").alias("naive_trips"),
            zeroifnull(col("share") * col("city_trips")).alias("forecast_trips"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of the naive baseline."""

    def rmse(column: str) -> Column:
        return sqrt(avg((col(column) - col("actual_trips")) ** 2))

    return forecast.agg(
        rmse("forecast_trips").alias("model_rmse"),
        rmse("naive_trips").alias("naive_rmse"),
    )
