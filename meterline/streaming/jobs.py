"""Streaming jobs that read from a data directory.

Each job reads its input as a file stream and returns the table it maintains. When rerun with the
same `warehouse`, it resumes and processes only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterline.bronze.revision_reports import summarize_revised_keys
from meterline.bronze.revisions import REVISED_TRIPS, RevisedTrips
from meterline.functions.trips import DROPOFF
from meterline.models.anomalies import fit_anomaly_model
from meterline.quality.reconciliation import summarize_source_files
from meterline.schemas import TRIP_COLUMNS
from meterline.silver.locations import extend_location_dimension
from meterline.sources.inputs import read_trips, read_zones, stream_input
from meterline.sources.warehouse import Warehouse
from meterline.streaming import dashboards, feed, lateness, sessions
from meterline.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from meterline.streaming.sinks import StreamSink


def _create_stream_and_sink(
    spark: SparkSession,
    data_dir: str,
    source: str,
    warehouse: Warehouse | None,
    options: StreamOptions,
) -> tuple[DataFrame, StreamSink]:
    stream_df = stream_input(spark, data_dir, source, options.files_per_batch)
    return stream_df, StreamSink(
        warehouse or Warehouse.scratch(spark), options.interval
    )


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append trip files to bronze as they land, and summarize the stored rows per source file."""
    trips, sink = _create_stream_and_sink(
        spark, data_dir, "green_trips", warehouse, options
    )
    return summarize_source_files(
        sink.append("streamed_trips", trips.select(*TRIP_COLUMNS, "sourceFile"))
    )


def stream_revisions_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Merge revisions into the stored bronze trips as they arrive, and report each revised key."""
    revisions, sink = _create_stream_and_sink(
        spark, data_dir, "trip_revisions", warehouse, options
    )
    revised_trips = RevisedTrips(sink.warehouse).start(read_trips(spark, data_dir))
    sink.for_each_batch(
        REVISED_TRIPS, revisions, lambda batch, _: revised_trips.merge(batch)
    )
    return summarize_revised_keys(revised_trips)


def stream_fact_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append one fact row for each valid message in the live feed."""
    messages, sink = _create_stream_and_sink(
        spark, data_dir, "trip_feed", warehouse, options
    )
    zones = read_zones(spark, data_dir)
    dim_location = extend_location_dimension(
        sink.warehouse, zones, feed.LIVE_DIM_LOCATION
    )
    fact_rows = feed.build_live_fact_rows(messages, dim_location)
    return sink.append_messages(feed.LIVE_FACT, fact_rows).drop("received_at")


def stream_fare_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append an alert when a live trip costs more than twice its fare band's historical median."""
    messages, sink = _create_stream_and_sink(
        spark, data_dir, "trip_feed", warehouse, options
    )
    alerts = feed.fare_alerts(
        messages, feed.compute_median_amounts(read_trips(spark, data_dir))
    )
    return sink.append_messages("fare_alerts", alerts).drop("received_at")


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append live trips that are outliers against past trips, with their most anomalous feature."""
    messages, sink = _create_stream_and_sink(
        spark, data_dir, "trip_feed", warehouse, options
    )
    model = fit_anomaly_model(read_trips(spark, data_dir))
    return sink.append_messages("anomaly_alerts", feed.anomaly_alerts(messages, model))


def stream_zone_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count live trips per zone and hourly window; a window closes two hours after its end."""
    messages, sink = _create_stream_and_sink(
        spark, data_dir, "trip_feed", warehouse, options
    )
    pickups = dashboards.select_live_pickups(messages)
    return dashboards.maintain_dashboard(
        sink, "zone_hours", pickups, dashboards.zone_hours
    )


def stream_borough_sliding(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Aggregate trips and revenue per borough over one-hour windows sliding every 15 minutes."""
    messages, sink = _create_stream_and_sink(
        spark, data_dir, "trip_feed", warehouse, options
    )
    pickups = dashboards.select_live_pickups(messages)
    transform = partial(dashboards.borough_windows, zones=read_zones(spark, data_dir))
    return dashboards.maintain_dashboard(sink, "borough_windows", pickups, transform)


def stream_zone_board(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a dashboard of each zone's running totals and most recently received trip."""
    messages, sink = _create_stream_and_sink(
        spark, data_dir, "trip_feed", warehouse, options
    )
    pickups = dashboards.select_live_pickups(messages)
    return dashboards.maintain_dashboard(
        sink, "zone_board", pickups, dashboards.zone_board
    )


def stream_zone_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Sessionize pickups per zone; a gap of more than 15 minutes starts a new session."""
    messages, sink = _create_stream_and_sink(
        spark, data_dir, "trip_feed", warehouse, options
    )
    return sessions.track_sessions(sink, dashboards.select_live_pickups(messages))


def stream_late_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Route messages more than an hour behind the feed's high watermark to a late-data table."""
    messages, sink = _create_stream_and_sink(
        spark, data_dir, "trip_feed", warehouse, options
    )
    late_df = lateness.divert_late_messages(sink, messages)
    dropoff = col(DROPOFF).alias("dropoff_datetime")
    return late_df.select(
        "message_id", "received_at", dropoff, "frontier", "seconds_behind"
    )
