"""Standard trip fact reports. All except `fact_summary` also accept valid trips with measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, col, count, desc, try_divide, when

from meterline.functions.numbers import sum_or_zero
from meterline.functions.trips import trip_date
from meterline.operators.bitsets import word_bits, word_index
from meterline.operators.reshape import cells

# Maps each exact distinct count in `fact_summary` to the integer column it counts.
DISTINCT_COUNTS = {
    "unique_trips": "trip_id",
    "unique_pickup_times": "pickup_time_key",
    "unique_pickup_locations": "pickup_location_key",
    "unique_payment_types": "payment_type_key",
}


def _round_mean(mean: Column) -> Column:
    """Round to two decimals. Rounding to nine first stops summation order from breaking ties."""
    return F.round(F.round(mean, 9), 2)


def _means(**columns: str) -> list[Column]:
    return [_round_mean(avg(column)).alias(name) for name, column in columns.items()]


def daily_summary(fact: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute trip count, mean distance, amount and duration, and `extra_aggs` per pickup date."""
    means = _means(
        avg_distance="trip_distance",
        avg_amount="total_amount",
        avg_duration_minutes="trip_duration_minutes",
    )
    return fact.groupBy(trip_date()).agg(
        count("*").alias("trip_count"), *means, *extra_aggs
    )


def latest_daily_summary(fact: DataFrame, days: int = 30) -> DataFrame:
    """Return the daily summary for the latest `days` dates with trips, newest first."""
    return daily_summary(fact).orderBy(desc("trip_date")).limit(days)


def summarize_by(fact: DataFrame, key: str, **means: str) -> DataFrame:
    """Compute trip count and the named means grouped by `key`, most frequent first."""
    summary = fact.groupBy(key).agg(count("*").alias("trip_count"), *_means(**means))
    return summary.orderBy(desc("trip_count"), key)


def summarize_by_payment_type(fact: DataFrame) -> DataFrame:
    """Compute trip count and mean amount per payment type, most frequent first."""
    return summarize_by(fact, "payment_type_key", avg_amount="total_amount")


def summarize_by_vendor(fact: DataFrame) -> DataFrame:
    """Compute trip count and mean distance per vendor, most frequent first."""
    return summarize_by(fact, "vendor_key", avg_distance="trip_distance")


def fact_summary(fact: DataFrame) -> DataFrame:
    """Return a single row with the row count, four exact distinct counts, time range and means.

    The counted columns are unpivoted and packed into bitsets, so one scan and a small shuffle suffice.
    """
    word_stats = (
        fact.select("*", cells(DISTINCT_COUNTS.values()))
        .groupBy("position", word_index("value"))
        .agg(
            bit_count(word_bits("value")).alias("values"),
            count("*").alias("trips"),
            F.min("pickup_datetime").alias("earliest"),
            F.max("pickup_datetime").alias("latest"),
            F.sum("trip_distance").alias("miles"),
            F.sum("total_amount").alias("amount"),
        )
    )

    def sum_measure(measure: str, position: int = 0) -> Column:
        return sum_or_zero(when(col("position") == position, col(measure)))

    return word_stats.agg(
        sum_measure("trips").alias("total_trips"),
        *[
            sum_measure("values", position).alias(name)
            for position, name in enumerate(DISTINCT_COUNTS)
        ],
        F.min("earliest").alias("earliest_trip"),
        F.max("latest").alias("latest_trip"),
        _round_mean(try_divide(sum_measure("miles"), sum_measure("trips"))).alias(
            "avg_trip_distance"
        ),
        _round_mean(try_divide(sum_measure("amount"), sum_measure("trips"))).alias(
            "avg_trip_amount"
        ),
    )
