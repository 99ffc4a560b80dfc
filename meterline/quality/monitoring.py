"""Detect missing or late data: stale vendors, reporting gaps and volume anomalies."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    month,
    row_number,
    sequence,
    sort_array,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from meterline.functions.calendar import DAY, HOUR, utc_literal
from meterline.functions.numbers import sum_or_zero
from meterline.functions.trips import PICKUP, trip_date
from meterline.operators.ranking import top_n_per_group
from meterline.operators.staging import checkpointed

LATE_AFTER = timedelta(days=8)
STALE_AFTER_HOURS = 168
WEEKS_COMPARED = 5
VOLUME_ANOMALY_FACTOR = 2


def vendor_freshness(trips: DataFrame, as_of: datetime) -> DataFrame:
    """Return each vendor's lag since its latest pickup, and its late and future-dated row counts.

    A pickup later than its landing time indicates clock skew and does not count toward freshness.
    """
    pickup = col(PICKUP)
    landed_at = col("landedAt")
    vendor_stats = trips.groupBy("vendorID").agg(
        count("*").alias("row_count"),
        F.max(landed_at).alias("last_landed"),
        count_if(pickup > landed_at).alias("future_rows"),
        count_if(pickup < landed_at - LATE_AFTER).alias("late_rows"),
        F.max(when(pickup <= landed_at, pickup)).alias("latest_pickup"),
    )
    lag_hours = (unix_micros(utc_literal(as_of)) - unix_micros("latest_pickup")) / (
        HOUR * 1e6
    )
    is_stale = coalesce(lag_hours > STALE_AFTER_HOURS, lit(True))
    return vendor_stats.withColumns({"lag_hours": lag_hours, "is_stale": is_stale})


def find_longest_pickup_gaps(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each vendor's longest pickup gaps, ignoring pickups outside their partition month.

    The data is heavily skewed toward one vendor, so a full per-vendor sort is avoided. Gaps are
    found within each day, which has at most 86,400 distinct seconds, then across day boundaries.
    """
    in_partition_month = (year(PICKUP) == col("puYear")) & (
        month(PICKUP) == col("puMonth")
    )
    pickup_seconds = (
        trips.filter(isnotnull("vendorID") & in_partition_month)
        .select("vendorID", unix_seconds(PICKUP).alias("end"))
        .distinct()
        .withColumn("day", floor(col("end") / DAY))
    )
    day_window = Window.partitionBy("vendorID", "day")
    longest_first = [(col("end") - col("start")).desc(), col("start")]
    candidates = checkpointed(
        pickup_seconds.withColumn("start", lag("end").over(day_window.orderBy("end")))
        .withColumn("last_of_day", F.max("end").over(day_window))
        .withColumn(
            "rank_in_day", row_number().over(day_window.orderBy(*longest_first))
        )
        .filter(isnull("start") | (col("rank_in_day") <= top_n))
    )
    cross_day_gaps = candidates.filter(isnull("start")).withColumn(
        "start", lag("last_of_day").over(Window.partitionBy("vendorID").orderBy("day"))
    )
    gaps = candidates.union(cross_day_gaps).dropna(subset="start")
    return top_n_per_group(gaps, ["vendorID"], longest_first, top_n, "gap_rank").select(
        "vendorID",
        "gap_rank",
        timestamp_seconds("start").alias("gap_start"),
        timestamp_seconds("end").alias("gap_end"),
        (col("end") - col("start")).alias("gap_seconds"),
    )


def detect_volume_anomalies(valid_trips: DataFrame, run_date: date) -> DataFrame:
    """Compare each date's trip count with the same weekday's median over the previous five weeks.

    Each count is exploded onto the later dates that use it as a baseline, so a date with no trips
    at all still gets a row.
    """
    daily_counts = valid_trips.groupBy(trip_date()).count()
    exploded = daily_counts.withColumn(
        "weeks", explode(sequence(lit(0), lit(WEEKS_COMPARED)))
    )
    current_count, *prior_counts = [
        sum_or_zero(when(col("weeks") == week_offset, col("count")))
        for week_offset in range(WEEKS_COMPARED + 1)
    ]
    median = sort_array(array(*prior_counts))[WEEKS_COMPARED // 2]
    actual = col("trip_count")
    expected = col("expected_trips")
    status = (
        when(expected == 0, "new")
        .when(actual * VOLUME_ANOMALY_FACTOR < expected, "low")
        .when(actual > expected * VOLUME_ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        exploded.groupBy(date_add("trip_date", col("weeks") * 7).alias("trip_date"))
        .agg(current_count.alias("trip_count"), median.alias("expected_trips"))
        .filter((col("trip_date") <= run_date) & ((actual > 0) | (expected > 0)))
        .withColumn("status", status)
    )
