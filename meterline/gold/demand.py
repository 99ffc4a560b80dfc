"""Taxi demand metrics by time and zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    hour,
    lead,
    lit,
    max_by,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from meterline.functions.calendar import DAY, HOUR, epoch_period
from meterline.functions.trips import ROLES
from meterline.operators.reshape import explode_records
from meterline.silver.locations import zone_ids


def hourly_net_flow(valid_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per lookup zone and hour of day, across all dates."""
    trip_events = valid_df.select(
        explode_records(
            {
                "zone_id": col(f"{role}_zone_id"),
                "hour_of_day": hour(f"{role}_datetime"),
                "is_pickup": lit(role == "pickup"),
            }
            for role in ROLES
        )
    )
    counts = trip_events.groupBy("zone_id", "hour_of_day").agg(
        count_if("is_pickup").alias("departures"),
        count_if(~col("is_pickup")).alias("arrivals"),
    )
    cumulative_window = Window.partitionBy("zone_id").orderBy("hour_of_day")
    return (
        zone_ids(zones)
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .join(counts, ["zone_id", "hour_of_day"], "left")
        .fillna(0, ["departures", "arrivals"])
        .withColumn("net_flow", col("arrivals") - col("departures"))
        .withColumn("running_net", F.sum("net_flow").over(cumulative_window))
    )


def demand_features(
    valid_df: DataFrame, lags: Sequence[int] = (1, 24, 168), mean_hours: int = 24
) -> DataFrame:
    """Count hourly pickups per zone and add lag features and a trailing mean.

    The windows use range frames over the epoch hour rather than row frames, so missing hours count
    as 0 without being materialized. Each zone's partition has one row per hour, regardless of trip
    volume.
    """
    hourly_counts = (
        valid_df.dropna(subset="pickup_zone_id")
        .groupBy("pickup_zone_id", epoch_period("pickup_datetime", HOUR).alias("hour"))
        .agg(count("*").alias("trip_count"))
    )
    zone_window = Window.partitionBy("pickup_zone_id").orderBy("hour")

    def sum_lagged_trips(max_lag: int, min_lag: int) -> Column:
        return zeroifnull(
            F.sum("trip_count").over(zone_window.rangeBetween(-max_lag, -min_lag))
        )

    return hourly_counts.select(
        col("pickup_zone_id").alias("zone_id"),
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "trip_count",
        *[sum_lagged_trips(lag, lag).alias(f"lag_{lag}h") for lag in lags],
        (sum_lagged_trips(mean_hours, 1) / mean_hours).alias(f"mean_{mean_hours}h"),
    )


def daily_peak_load(fact: DataFrame) -> DataFrame:
    """Compute each date's peak concurrent trips, earliest peak time and total trip seconds.

    Trips are split at midnight, so the sweep line starts from zero for each date and processes at
    most one row per second. Trips must last less than a day, which the default limits guarantee.
    """
    start = unix_seconds("pickup_datetime")
    end = unix_seconds("dropoff_datetime")
    next_midnight = (floor(start / DAY) + 1) * DAY
    events = fact.select(
        explode_records(
            [
                {"second": start, "change": lit(1)},
                {"second": when(end > next_midnight, next_midnight), "change": lit(1)},
                {"second": when(end != next_midnight, end), "change": lit(-1)},
            ]
        )
    )
    deltas = events.dropna().groupBy("second").agg(F.sum("change").alias("change"))
    day_window = Window.partitionBy("day").orderBy("second")
    interval_end = coalesce(lead("second").over(day_window), (col("day") + 1) * DAY)
    concurrency = deltas.withColumn("day", floor(col("second") / DAY)).withColumns(
        {
            "level": F.sum("change").over(day_window),
            "held": interval_end - col("second"),
        }
    )
    # Select the highest concurrency, breaking ties by the earliest second of the day.
    first_peak_second = max_by("second", col("level") * DAY - col("second"))
    daily_stats = concurrency.groupBy("day").agg(
        F.max("level").alias("peak_trips"),
        timestamp_seconds(first_peak_second).alias("peak_at"),
        F.sum(col("level") * col("held")).alias("busy_seconds"),
    )
    date = date_from_unix_date(col("day").cast("int"))
    return daily_stats.select(
        date.alias("trip_date"), "peak_trips", "peak_at", "busy_seconds"
    )
