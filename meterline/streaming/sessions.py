"""Sessionize pickup activity per zone.

Spark's session window either drops trips behind the watermark or rewrites every session in every
batch, and it shuffles all trips of a busy zone to a single task. Instead, each batch is
pre-aggregated into time slots the length of the session gap. A session boundary cannot fall between
trips in the same slot, so each zone has at most 96 rows per day to sort. These rows are then merged
with the stored sessions near the batch's dates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from meterline.functions.calendar import epoch_period
from meterline.operators.date_ranges import DateRanges
from meterline.operators.reshape import union_all
from meterline.operators.staging import checkpointed
from meterline.sources.keyed_table import DELETED_COLUMN, KeyedTable, month_period_expr
from meterline.streaming.sinks import StreamSink

ZONE_SESSIONS = "zone_sessions"
SESSION_KEY = ["zone_id", "first_pickup"]
SESSION_GAP = timedelta(minutes=15)


def aggregate_activity_slots(pickups_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate trips by zone and time slot into rows with the session schema."""
    slot = epoch_period("pickup_datetime", int(gap.total_seconds())).alias("slot")
    return (
        pickups_df.dropna(subset="pickup_zone_id")
        .groupBy(col("pickup_zone_id").alias("zone_id"), slot)
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            count("*").alias("trip_count"),
            F.sum("total_amount").alias("revenue"),
        )
        .drop("slot")
    )


def compute_session_changes(
    stored_df: DataFrame, slots_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return upserts for new or extended sessions, and deletes for stored ones merged into them."""
    earliest_df = slots_df.groupBy("zone_id").agg(
        F.min("first_pickup").alias("earliest")
    )
    is_merge_candidate = col("last_pickup") + gap >= col("earliest")
    candidates_df = stored_df.join(earliest_df, "zone_id").filter(is_merge_candidate)
    intervals_df = union_all(
        [
            candidates_df.drop("earliest").withColumn("is_new", lit(False)),
            slots_df.withColumn("is_new", lit(True)),
        ]
    )
    first_pickup = col("first_pickup")
    zone_window = Window.partitionBy("zone_id").orderBy(first_pickup)
    previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = (first_pickup <= previous_end + gap).eqNullSafe(True)
    sessionized_df = intervals_df.withColumn(
        "opens", when(~continues_session, first_pickup)
    ).withColumn("session", F.max("opens").over(zone_window))
    upserts_df = (
        sessionized_df.groupBy("zone_id", col("session").alias("first_pickup"))
        .agg(
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("revenue").alias("revenue"),
            F.max("is_new").alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
    deletes_df = sessionized_df.filter(
        ~col("is_new") & (first_pickup != col("session"))
    ).select(*SESSION_KEY)
    return union_all(
        [
            upserts_df.withColumn(DELETED_COLUMN, lit(False)),
            deletes_df.withColumn(DELETED_COLUMN, lit(True)),
        ]
    )


def track_sessions(
    sink: StreamSink, pickups_df: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Incrementally update `zone_sessions`.

    Inactivity longer than `gap` ends a session. A late-arriving trip may merge two sessions.
    """
    table = KeyedTable(
        sink.warehouse,
        ZONE_SESSIONS,
        SESSION_KEY,
        period=month_period_expr("first_pickup"),
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        slots_df = checkpointed(aggregate_activity_slots(batch_df, gap))
        stored_df = slots_df.limit(0)
        if table.version():
            date_ranges = DateRanges.of(batch_df, "pickup_datetime")
            stored_df = table.read().filter(
                date_ranges.meet("first_pickup", "last_pickup", gap)
            )
        table.upsert(compute_session_changes(stored_df, slots_df, gap), version)

    sink.for_new_messages(ZONE_SESSIONS, pickups_df, upsert_batch, table.version)
    table.create(aggregate_activity_slots(sink.no_rows(pickups_df), gap))
    return table.read()
