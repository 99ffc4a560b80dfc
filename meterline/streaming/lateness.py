"""Route late-arriving messages to a separate table.

A message's high watermark (`frontier`) is the latest dropoff among the messages received strictly
before it. Spark's own watermark advances only between batches, so its results would depend on batch
boundaries. Here the high watermark is exact for every message: a running maximum within the batch,
seeded with the previous batch's final state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, unix_micros

from meterline.functions.calendar import MINUTE, epoch_period
from meterline.functions.trips import DROPOFF
from meterline.operators.running import with_preceding_max
from meterline.operators.staging import checkpointed, checkpoint_with_metrics
from meterline.sources.literals import create_literal_df
from meterline.sources.warehouse import LOAD_COLUMN, Warehouse
from meterline.streaming.sinks import StreamSink

LATE_MESSAGES = "late_messages"
FEED_POSITION_TABLE = "late_messages_position"
ALLOWED_LATENESS = timedelta(hours=1)

_POSITION_SCHEMA = "received_at timestamp, newest timestamp, frontier timestamp"


def compute_high_watermarks(messages: DataFrame, position: DataFrame) -> DataFrame:
    """Compute the latest dropoff received at (`newest`) and before (`frontier`) each `received_at`.

    `position` is the last such row from earlier batches, or empty. It tracks the two timestamps
    separately because messages with the same `received_at` may be split across two batches.
    """
    just_before = col("received_at") - timedelta(microseconds=1)
    max_dropoffs = (
        messages.select("received_at", col(DROPOFF).alias("newest"))
        .union(position.select("received_at", "newest"))
        .union(position.select(just_before, "frontier"))
        .groupBy("received_at")
        .agg(F.max("newest").alias("newest"))
    )
    minute_bucket = epoch_period("received_at", MINUTE)
    return with_preceding_max(
        max_dropoffs, "frontier", "newest", "received_at", minute_bucket
    )


def late_messages(
    messages: DataFrame, watermarks: DataFrame, allowed_lag: timedelta
) -> DataFrame:
    """Return messages more than `allowed_lag` behind their high watermark, with lag in seconds."""
    lag_micros = unix_micros("frontier") - unix_micros(DROPOFF)
    # The watermark precedes `received_at`, so the many on-time messages can skip the join.
    delayed = messages.filter(col(DROPOFF) < col("received_at") - allowed_lag)
    return (
        delayed.join(watermarks, "received_at")
        .filter(col(DROPOFF) < col("frontier") - allowed_lag)
        .select(
            *messages.columns,
            "frontier",
            floor(lag_micros / 1e6).alias("seconds_behind")
        )
    )


def _position(warehouse: Warehouse, batch_no: int) -> DataFrame:
    if not batch_no:
        return create_literal_df(warehouse.spark, [], _POSITION_SCHEMA)
    return warehouse.load(FEED_POSITION_TABLE, batch_no)


def divert_late_messages(
    sink: StreamSink, messages: DataFrame, allowed_lag: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Append late messages to `late_messages`. Batches must arrive in `received_at` order.

    Messages whose dropoff is null or after their `received_at` are ignored, so that clock skew
    cannot make all others late. Redelivered messages are ignored however late they arrive. A new
    message that predates an earlier batch fails the job, as it could invalidate committed results.
    """
    warehouse = sink.warehouse

    def get_last_batch_no() -> int:
        return max(warehouse.loads(FEED_POSITION_TABLE), default=0)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        batch, metrics = checkpoint_with_metrics(
            batch, earliest=F.min(unix_micros("received_at"))
        )
        position = _position(warehouse, batch_no - 1)
        if not position.filter(
            unix_micros("received_at") > metrics["earliest"]
        ).isEmpty():
            raise ValueError(
                "a new message was received before others that are already judged"
            )
        watermarks = checkpointed(compute_high_watermarks(batch, position))
        warehouse.append(
            LATE_MESSAGES, late_messages(batch, watermarks, allowed_lag), batch_no
        )
        warehouse.append(
            FEED_POSITION_TABLE,
            watermarks.orderBy(desc("received_at")).limit(1),
            batch_no,
        )

    valid_messages = messages.filter(col(DROPOFF) <= col("received_at"))
    sink.for_new_messages(
        LATE_MESSAGES, valid_messages, process_batch, get_last_batch_no
    )
    if not get_last_batch_no():
        return late_messages(
            sink.no_rows(messages), _position(warehouse, 0), allowed_lag
        )
    return warehouse.table(LATE_MESSAGES).drop(LOAD_COLUMN)
