"""Write streams to warehouse tables with exactly-once semantics.

All state is stored in tables, so streams need neither a watermark nor a state store, and late
messages are never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterline.session import WRITE_SETTINGS, settings
from meterline.sources.literals import create_literal_df
from meterline.sources.warehouse import LOAD_COLUMN, Warehouse
from meterline.streaming.redeliveries import deduplicate_messages

# The joins used to write a batch rely on AQE to split skewed keys.
BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamSink:
    """The target warehouse and trigger for a streaming query.

    Without `interval`, a call processes all available data and returns. With an interval such as
    '1 minute', it runs until stopped. The checkpoint is stored in the warehouse alongside the
    table, so calling again with the same warehouse resumes the stream.
    """

    warehouse: Warehouse
    interval: str | None = None

    def append(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append all rows to a table. Spark's file sink exposes only committed batches."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.warehouse.folder(name, 1)
        )
        query = self._start(name, writer)
        self.warehouse.register(name, stream_df.schema)
        query.awaitTermination()
        self.warehouse.spark.catalog.refreshTable(self.warehouse.full_name(name))
        return self.warehouse.table(name)

    def append_messages(self, name: str, messages_df: DataFrame) -> DataFrame:
        """Append deduplicated messages to a table, with one load per batch."""
        warehouse = self.warehouse
        self.for_new_messages(
            name,
            messages_df,
            lambda batch_df, batch_no: warehouse.append(name, batch_df, batch_no),
            lambda: max(warehouse.loads(name), default=0),
        )
        if not warehouse.exists(name):
            warehouse.append(name, self.no_rows(messages_df), load_no=0)
        return warehouse.table(name).drop(LOAD_COLUMN)

    def for_new_messages(
        self,
        name: str,
        messages_df: DataFrame,
        write_batch: BatchWriter,
        get_last_batch_no: Callable[[], int],
    ) -> None:
        """Run `for_each_batch` with deduplication. Requires `message_id` and `received_at`."""
        seen_ids_dir = f"{self.warehouse.root}/_seen/{name}"

        def write_deduplicated(batch_df: DataFrame, batch_no: int) -> None:
            write_batch(
                deduplicate_messages(batch_df, seen_ids_dir, batch_no), batch_no
            )

        self.for_each_batch(name, messages_df, write_deduplicated, get_last_batch_no)

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        get_last_batch_no: Callable[[], int] = lambda: 0,
    ) -> None:
        """Call `write_batch` with each batch and its 1-based number, skipping committed batches."""

        def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id + 1 > get_last_batch_no():
                with settings(batch_df.sparkSession, BATCH_SETTINGS):
                    write_batch(batch_df, batch_id + 1)

        self._start(
            name, stream_df.writeStream.foreachBatch(write_if_uncommitted)
        ).awaitTermination()

    def no_rows(self, stream_df: DataFrame) -> DataFrame:
        """Return an empty batch with the stream's schema, to create a table before data arrives."""
        return create_literal_df(
            self.warehouse.spark, [], stream_df.schema.toNullable().toDDL()
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.warehouse.root}/_checkpoints/{name}"
        # A streaming query copies the session configuration at startup.
        with settings(self.warehouse.spark, WRITE_SETTINGS):
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
