"""Running aggregates of the live feed. Each batch is aggregated and merged into the matching rows.

Trips are first projected to the dashboard's schema, so the same aggregate expressions apply to both
new trips and stored rows.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_trunc, expr, lit, window

from meterline.functions.trips import valid_trips
from meterline.operators.date_ranges import DateRanges
from meterline.operators.joins import join_null_safe
from meterline.operators.staging import checkpointed
from meterline.silver.locations import with_pickup_borough
from meterline.sources.keyed_table import KeyedTable, month_period_expr
from meterline.streaming.sinks import StreamSink

# Measured from the window start: the one-hour window plus two hours of allowed lateness.
HOURLY_WINDOW_OPEN_DURATION = timedelta(hours=3)

_WINDOW_COLUMNS = ["window_start", "window_end"]
_LAST_TRIP_EXPR = "max(struct(last_received_at, last_message_id, last_amount))"

# Aggregate expression that merges each metric. A dashboard's remaining columns form its key.
_MERGE_AGGREGATES = {
    "trip_count": "sum(trip_count)",
    "revenue": "sum(revenue)",
    "avg_distance": "sum(avg_distance * trip_count) / sum(trip_count)",
    "last_message_id": f"{_LAST_TRIP_EXPR}.last_message_id",
    "last_received_at": f"{_LAST_TRIP_EXPR}.last_received_at",
    "last_amount": f"{_LAST_TRIP_EXPR}.last_amount",
}


def select_live_pickups(messages: DataFrame) -> DataFrame:
    """Filter to valid messages and select the columns needed for aggregation."""
    trip_columns = (
        "pickup_zone_id",
        "pickup_datetime",
        "trip_distance",
        "total_amount",
    )
    return valid_trips(messages).select("message_id", "received_at", *trip_columns)


def zone_hours(pickups: DataFrame) -> DataFrame:
    """Key each on-time trip by zone and hourly tumbling window.

    Lateness is based on the message's `received_at`, so it does not depend on processing time.
    """
    received_at = col("received_at")
    pickup_at = col("pickup_datetime")
    cutoff = date_trunc("hour", pickup_at) + HOURLY_WINDOW_OPEN_DURATION
    on_time = pickups.filter((received_at >= pickup_at) & (received_at < cutoff))
    return _assign_windows(on_time, "1 hour", "1 hour").select(
        _zone(), *_WINDOW_COLUMNS, *_count_and_revenue_columns()
    )


def borough_windows(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Key each trip by borough and its four one-hour windows, which slide every 15 minutes."""
    windows = _assign_windows(
        with_pickup_borough(pickups, zones), "60 minutes", "15 minutes"
    )
    distance = col("trip_distance").alias("avg_distance")
    return windows.select(
        "borough", *_WINDOW_COLUMNS, *_count_and_revenue_columns(), distance
    )


def zone_board(pickups: DataFrame) -> DataFrame:
    """Key each trip by zone, with columns to track the last trip received by the gateway."""
    return pickups.dropna(subset="pickup_zone_id").select(
        _zone(),
        *_count_and_revenue_columns(),
        col("message_id").alias("last_message_id"),
        col("received_at").alias("last_received_at"),
        col("total_amount").alias("last_amount"),
    )


def maintain_dashboard(
    sink: StreamSink,
    name: str,
    pickups: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally aggregate the transformed pickups into a dashboard table, and return it."""
    empty_df = transform(sink.no_rows(pickups))
    keys = [column for column in empty_df.columns if column not in _MERGE_AGGREGATES]
    metrics = [
        expr(_MERGE_AGGREGATES[column]).alias(column)
        for column in empty_df.columns[len(keys) :]
    ]
    is_windowed = "window_start" in keys
    period = month_period_expr("window_start") if is_windowed else "0"
    table = KeyedTable(sink.warehouse, name, keys, period=period)

    def upsert_batch(batch: DataFrame, version: int) -> None:
        updates = checkpointed(transform(batch).groupBy(keys).agg(*metrics))
        if table.version():
            stored = table.read()
            if is_windowed:
                stored = stored.filter(
                    DateRanges.of(updates, "window_start").hold("window_start")
                )
            matched = join_null_safe(stored, updates.select(keys), keys, "left_semi")
            updates = updates.unionByName(matched).groupBy(keys).agg(*metrics)
        table.upsert(updates, version)

    sink.for_new_messages(name, pickups, upsert_batch, table.version)
    table.create(empty_df)
    return table.read()


def _zone() -> Column:
    return col("pickup_zone_id").alias("zone_id")


def _count_and_revenue_columns() -> list[Column]:
    return [
        lit(1).cast("long").alias("trip_count"),
        col("total_amount").alias("revenue"),
    ]


def _assign_windows(pickups: DataFrame, duration: str, slide: str) -> DataFrame:
    windowed = pickups.withColumn("window", window("pickup_datetime", duration, slide))
    return windowed.selectExpr(
        "*", "window.start AS window_start", "window.end AS window_end"
    )
