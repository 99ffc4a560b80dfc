"""The time dimension: one row per distinct pickup or dropoff timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    desc,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from meterline.functions.calendar import HOUR, MINUTE, calendar_attributes, epoch_period
from meterline.functions.numbers import sum_or_zero
from meterline.functions.trips import DROPOFF, PICKUP
from meterline.operators.bitsets import word_bits
from meterline.operators.date_ranges import DateRanges
from meterline.operators.joins import broadcast_if_small, lookup_dimension
from meterline.operators.staging import checkpointed
from meterline.sources.warehouse import Warehouse

DIM_TIME = "dim_time"
DIM_MINUTE = "dim_minute"
INCREMENTAL_DIM_TIME = "dim_time_incremental"

_MICROS_PER_SECOND = 1_000_000
_MINUTE_ATTRIBUTES = (
    "date",
    "hour",
    "dayofweek",
    "is_weekend",
    "time_period",
    "is_holiday",
)


def _extract_timestamps(trips: DataFrame) -> DataFrame:
    """Explode pickup and dropoff timestamps into one column in a single scan."""
    return trips.select(explode(array(PICKUP, DROPOFF)).alias("datetime")).dropna()


def _build_second_bitmaps(timestamps: DataFrame) -> DataFrame:
    """Encode timestamps as one bitmap of seconds per `minute_start` and sub-second `fraction`.

    Nearly all timestamps are whole seconds, so each minute is typically shuffled as one row. Its
    timestamps also stay adjacent in the output, so the dimension compresses much better.
    """
    micros = pmod(unix_micros("datetime"), MINUTE * _MICROS_PER_SECOND)
    parts = timestamps.select(
        timestamp_micros(unix_micros("datetime") - micros).alias("minute_start"),
        (micros % _MICROS_PER_SECOND).alias("fraction"),
        (micros / _MICROS_PER_SECOND).cast("int").alias("second"),
    )
    return parts.groupBy("minute_start", "fraction").agg(
        word_bits("second").alias("seconds")
    )


def _build_dimension_rows(
    second_bitmaps: DataFrame, fiscal_first_month: int = 1
) -> DataFrame:
    """Explode bitmaps into rows. Attributes depend only on the minute, so compute them first."""
    attributes = calendar_attributes("minute_start", fiscal_first_month)
    epoch_micros = (
        unix_micros("minute_start")
        + col("second") * _MICROS_PER_SECOND
        + col("fraction")
    )
    return (
        second_bitmaps.withColumns(attributes)
        .withColumn("second", explode(sequence(lit(0), lit(MINUTE - 1))))
        .filter(getbit("seconds", "second") == 1)
        .select(timestamp_micros(epoch_micros).alias("datetime"), *attributes)
    )


def time_dimension(trips: DataFrame, fiscal_first_month: int = 1) -> DataFrame:
    """Return each distinct pickup or dropoff timestamp with its 17 calendar attributes.

    `time_key` has minute grain, so it is not unique. To avoid fan-out when joining on the fact
    table's time keys, use `build_minute_dimension` instead.
    """
    return _build_dimension_rows(
        _build_second_bitmaps(_extract_timestamps(trips)), fiscal_first_month
    )


def build_hourly_key_bitmaps(dim_time: DataFrame) -> DataFrame:
    """Build a minute bitmap of time keys and partial check metrics per epoch hour (`number`).

    The dimension grows with trip volume, but this lookup grows only with the time span, so even
    decades of data can be broadcast.
    """
    minute_stats = _compute_checks_by_key(dim_time).withColumn(
        "minute", F.minute("min_datetime")
    )
    hourly_bitmaps = minute_stats.groupBy(
        epoch_period("min_datetime", HOUR).alias("number")
    ).agg(
        F.min(col("time_key") - col("minute")).alias("first_key"),
        word_bits("minute").alias("minutes"),
        *_build_check_aggregates(),
    )
    return broadcast_if_small(hourly_bitmaps)


def with_time_keys(
    rows: DataFrame, hours: DataFrame, /, **timestamp_columns: str
) -> DataFrame:
    """Add a key per `name=timestamp_column` from `build_hourly_key_bitmaps`; null if unmatched."""
    for name, timestamp_column in timestamp_columns.items():
        with_hour = rows.withColumn("_hour", epoch_period(timestamp_column, HOUR))
        joined = lookup_dimension(
            with_hour,
            "_hour",
            hours,
            "number",
            _first_key="first_key",
            _minutes="minutes",
        )
        minute = pmod(epoch_period(timestamp_column, MINUTE), 60)
        key = when(getbit("_minutes", minute) == 1, col("_first_key") + minute)
        rows = joined.select(*rows.columns, key.alias(name))
    return rows


def build_minute_dimension(trips: DataFrame) -> DataFrame:
    """Build one row per `time_key`, with the number of distinct timestamps in that minute."""
    by_minute = _build_second_bitmaps(_extract_timestamps(trips)).groupBy(
        "minute_start"
    )
    minute_counts = by_minute.agg(F.sum(bit_count("seconds")).alias("instants"))
    return minute_counts.withColumns(calendar_attributes("minute_start")).select(
        "time_key", "minute_start", *_MINUTE_ATTRIBUTES, "instants"
    )


def build_latest_time_rows(trips: DataFrame, count: int = 10) -> DataFrame:
    """Build the latest `count` rows of the time dimension, newest first.

    They must fall in the latest `count` hours with data, so only those hours are deduplicated.
    """
    timestamps = _extract_timestamps(trips).withColumn(
        "_hour", epoch_period("datetime", HOUR)
    )
    latest_hours = (
        timestamps.select("_hour").distinct().orderBy(desc("_hour")).limit(count)
    )
    candidates = timestamps.filter(
        col("_hour") >= latest_hours.agg(F.min("_hour")).scalar()
    )
    latest = (
        candidates.select("datetime").distinct().orderBy(desc("datetime")).limit(count)
    )
    return latest.withColumns(calendar_attributes("datetime"))


def get_latest_time_rows(dim_time: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest `count` rows of an existing time dimension, newest first."""
    return dim_time.orderBy(desc("datetime")).limit(count)


def compute_time_checks(dim_time: DataFrame) -> DataFrame:
    """Summarize row count, null timestamps, duplicate time keys and time range in one row."""
    return _compute_checks_by_key(dim_time).agg(*_build_check_aggregates())


def _compute_checks_by_key(dim_time: DataFrame) -> DataFrame:
    return dim_time.groupBy("time_key").agg(
        F.count("*").alias("row_count"),
        count_if(isnull("datetime")).alias("null_datetimes"),
        (F.count("*") > 1).cast("long").alias("duplicate_time_keys"),
        F.min("datetime").alias("min_datetime"),
        F.max("datetime").alias("max_datetime"),
    )


def _build_check_aggregates() -> list[Column]:
    count_columns = ("row_count", "null_datetimes", "duplicate_time_keys")
    return [
        *(sum_or_zero(name).alias(name) for name in count_columns),
        F.min("min_datetime").alias("min_datetime"),
        F.max("max_datetime").alias("max_datetime"),
    ]


def publish_time_dimension(silver: Warehouse, trips: DataFrame) -> DataFrame:
    """Overwrite `dim_time` and report data quality checks on the written table."""
    dim_time = silver.replace(DIM_TIME, time_dimension(trips))
    silver.report(DIM_TIME, compute_time_checks(dim_time))
    return dim_time


def publish_time_keys(silver: Warehouse, trips: DataFrame) -> DataFrame:
    """Overwrite `dim_time`, then report checks and return hourly key bitmaps from a single scan."""
    hourly_bitmaps = build_hourly_key_bitmaps(
        silver.replace(DIM_TIME, time_dimension(trips))
    )
    silver.report(DIM_TIME, hourly_bitmaps.agg(*_build_check_aggregates()))
    return hourly_bitmaps


def find_missing_times(dim_time: DataFrame, trips: DataFrame) -> DataFrame:
    """Build rows for trip timestamps missing from `dim_time`, scanning only the relevant dates."""
    incoming = checkpointed(_build_second_bitmaps(_extract_timestamps(trips)))
    pruned_dim = dim_time.filter(
        DateRanges.of(incoming, "minute_start").hold("datetime")
    )
    existing = _build_second_bitmaps(pruned_dim).withColumnRenamed("seconds", "stored")
    joined = incoming.join(existing, ["minute_start", "fraction"], "left")
    return _build_dimension_rows(
        joined.withColumn("seconds", expr("seconds & ~coalesce(stored, 0)"))
    )


def append_missing_times(
    silver: Warehouse, new_trips: DataFrame, load_no: int | None = None
) -> DataFrame:
    """Append missing timestamps to the incremental dimension, leaving existing rows unchanged.

    Rerunning a committed `load_no` is a no-op. Without a `load_no`, an empty load is skipped.
    """
    if not silver.exists(INCREMENTAL_DIM_TIME):
        silver.append(INCREMENTAL_DIM_TIME, time_dimension(new_trips), load_no)
    elif load_no not in silver.loads(INCREMENTAL_DIM_TIME):
        missing = find_missing_times(silver.table(INCREMENTAL_DIM_TIME), new_trips)
        if load_no or not missing.isEmpty():
            silver.append(INCREMENTAL_DIM_TIME, missing, load_no)
    return silver.table(INCREMENTAL_DIM_TIME)
