"""Streaming jobs must produce the same tables regardless of batching, ordering and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from meterline.models.anomalies import (
    SCORING_COLUMNS,
    fit_anomaly_model,
    with_anomaly_scores,
)
from meterline.sources.inputs import read_input, read_trips
from meterline.sources.warehouse import Warehouse
from meterline.streaming import jobs
from meterline.streaming.options import StreamOptions
from tests.builders import (
    NOON,
    add_input_file,
    message,
    make_edge_case_tables,
    corrupt_file,
    write_inputs,
)
from tests.comparison import assert_matches_definition, collect_sorted_rows

pytestmark = pytest.mark.slow

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


@pytest.fixture(scope="module")
def spark(spark):
    """Use two shuffle partitions for speed, as each micro-batch runs several small shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def warehouse(spark, tmp_path, warehouse):
    return Warehouse(spark, str(tmp_path / "tables"), f"{warehouse.database}_live")


def delete_last_commit(tmp_path) -> None:
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    commits = tmp_path.glob("tables/_checkpoints/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_crash(job, warehouse, tmp_path, source: str, rows: list[dict]):
    """Stream four files, one per batch: crash after the second, then add the rest and restart."""
    chunk_size = len(rows) // 4 + 1
    chunks = [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
    data_dir = write_inputs(
        tmp_path / "data", **make_edge_case_tables() | {source: chunks[0]}
    )
    add_input_file(data_dir, source, chunks[1])
    job(warehouse.spark, data_dir, warehouse, ONE_FILE_PER_BATCH)
    delete_last_commit(tmp_path)
    for chunk in chunks[2:]:
        add_input_file(data_dir, source, chunk)
    return job(warehouse.spark, data_dir, warehouse, ONE_FILE_PER_BATCH), data_dir


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (jobs.stream_bronze_ingest, "green_trips"),
        (jobs.stream_fact_trips, "trip_feed"),
        (jobs.stream_fare_alerts, "trip_feed"),
        (jobs.stream_zone_hourly, "trip_feed"),
        (jobs.stream_borough_sliding, "trip_feed"),
        (jobs.stream_zone_board, "trip_feed"),
        (jobs.stream_zone_sessions, "trip_feed"),
    ],
)
def test_output_is_unaffected_by_out_of_order_batches_and_crash(
    warehouse, tmp_path, job, source
):
    result_df, data_dir = run_with_crash(
        job, warehouse, tmp_path, source, make_edge_case_tables()[source]
    )
    assert_matches_definition(result_df, data_dir, job.__name__)


def test_late_trips_are_independent_of_batch_boundaries(warehouse, tmp_path):
    job = jobs.stream_late_trips
    rows = sorted(
        make_edge_case_tables()["trip_feed"], key=lambda row: row["received_at"]
    )
    result_df, data_dir = run_with_crash(
        job, warehouse, tmp_path, "trip_feed", rows + rows[:50]
    )
    assert_matches_definition(result_df, data_dir, job.__name__)


def test_streaming_anomalies_match_batch_scoring(spark, warehouse, tmp_path):
    job = jobs.stream_anomaly_alerts
    rows = make_edge_case_tables()["trip_feed"]
    result_df, data_dir = run_with_crash(job, warehouse, tmp_path, "trip_feed", rows)
    model = fit_anomaly_model(read_trips(spark, data_dir))
    messages_df = read_input(spark, data_dir, "trip_feed").distinct()
    scoring_input_df = messages_df.select("message_id", "received_at", *SCORING_COLUMNS)
    scored_df = with_anomaly_scores(scoring_input_df, model)
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(scored_df.filter("is_anomaly").drop("is_anomaly"))
        != []
    )


def test_job_with_trigger_interval_runs_until_stopped(spark, warehouse, tmp_path):
    rows = make_edge_case_tables()["trip_feed"]
    data_dir = str(tmp_path)
    add_input_file(data_dir, "trip_feed", rows[:200])
    with ThreadPoolExecutor() as pool:
        options = StreamOptions(interval="1 second")
        future = pool.submit(
            jobs.stream_zone_board, spark, data_dir, warehouse, options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_input_file(data_dir, "trip_feed", rows[200:])
            query.processAllAvailable()
            board_df = spark.table(warehouse.full_name("zone_board"))
            assert_matches_definition(board_df, data_dir, "stream_zone_board")
        finally:
            query.stop()
    assert_matches_definition(future.result(), data_dir, "stream_zone_board")


def test_messages_with_same_received_at_do_not_mark_each_other_late(spark, tmp_path):
    evening = NOON.replace(hour=20)
    add_input_file(
        tmp_path, "trip_feed", [message(1, evening, pickup=NOON.replace(hour=19))]
    )
    add_input_file(
        tmp_path,
        "trip_feed",
        [message(2, evening), message(3, evening + timedelta(hours=1))],
    )
    late_df = jobs.stream_late_trips(spark, str(tmp_path), options=ONE_FILE_PER_BATCH)
    assert collect_sorted_rows(late_df.select("message_id", "seconds_behind")) == [
        (3, 7 * 3600)
    ]


def test_late_trips_job_raises_on_out_of_order_batches(spark, tmp_path):
    add_input_file(tmp_path, "trip_feed", [message(1, NOON.replace(hour=20))])
    add_input_file(tmp_path, "trip_feed", [message(2, NOON.replace(hour=13))])
    with pytest.raises(Exception, match="already judged"):
        jobs.stream_late_trips(spark, str(tmp_path), options=ONE_FILE_PER_BATCH)


def test_late_trip_merges_two_sessions(spark, warehouse, tmp_path):
    def ingest_and_get_session_sizes(*minute_offsets: float):
        pickups = {
            int(offset * 100): NOON + timedelta(minutes=offset)
            for offset in minute_offsets
        }
        add_input_file(
            tmp_path,
            "trip_feed",
            [
                message(message_id, NOON, pickup=pickup)
                for message_id, pickup in pickups.items()
            ],
        )
        sessions_df = jobs.stream_zone_sessions(spark, str(tmp_path), warehouse)
        return [trip_count for *_, trip_count, _ in collect_sorted_rows(sessions_df)]

    assert ingest_and_get_session_sizes(0, 30, 45.01) == [1, 1, 1]
    assert ingest_and_get_session_sizes(15) == [3, 1]
    assert ingest_and_get_session_sizes(-15, 40) == [6]


def make_message_on_day(message_id: int, day_offset: int) -> dict:
    pickup = NOON + timedelta(day_offset)
    return message(message_id, pickup + timedelta(minutes=11), pickup=pickup)


def test_counts_messages_of_any_age_exactly_once_without_state_store(
    spark, warehouse, tmp_path
):
    future_dated = message(9, NOON, pickup=datetime(2041, 1, 1))
    duplicate = make_message_on_day(1, 45)
    for rows in (
        [duplicate, future_dated],
        [make_message_on_day(2, 200)],
        [make_message_on_day(3, 0)],
        [make_message_on_day(4, 0), duplicate],
    ):
        add_input_file(tmp_path, "trip_feed", rows)
    hourly_df = jobs.stream_zone_hourly(
        spark, str(tmp_path), warehouse, ONE_FILE_PER_BATCH
    )
    expected_counts = [(NOON, 2), (NOON + timedelta(45), 1), (NOON + timedelta(200), 1)]
    assert (
        collect_sorted_rows(hourly_df.select("window_start", "trip_count"))
        == expected_counts
    )
    assert not list(tmp_path.glob("tables/_checkpoints/*/state"))


def test_deduplication_prunes_seen_id_partitions_to_batch_dates(
    spark, warehouse, tmp_path
):
    add_input_file(
        tmp_path, "trip_feed", [make_message_on_day(1, 0), make_message_on_day(2, 1)]
    )
    jobs.stream_zone_board(spark, str(tmp_path), warehouse)
    (other_partition_file,) = tmp_path.glob(
        f"tables/_seen/*/received_date={NOON.date()}/*/*.parquet"
    )
    corrupt_file(other_partition_file)
    add_input_file(
        tmp_path, "trip_feed", [make_message_on_day(2, 1), make_message_on_day(3, 1)]
    )
    assert (
        jobs.stream_zone_board(spark, str(tmp_path), warehouse).first().trip_count == 3
    )


def test_late_trips_job_raises_on_out_of_order_message_of_any_age(spark, tmp_path):
    for message_id, day_offset in enumerate([45, 46, 47, 0]):
        add_input_file(
            tmp_path, "trip_feed", [make_message_on_day(message_id, day_offset)]
        )
    with pytest.raises(Exception, match="already judged"):
        jobs.stream_late_trips(spark, str(tmp_path), options=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    "job", [jobs.stream_fact_trips, jobs.stream_zone_board, jobs.stream_zone_sessions]
)
def test_stream_can_start_with_empty_source_directory(spark, warehouse, tmp_path, job):
    tables = make_edge_case_tables()
    add_input_file(tmp_path, "taxi_zones", tables["taxi_zones"])
    (tmp_path / "trip_feed.parquet").mkdir()
    assert job(spark, str(tmp_path), warehouse).isEmpty()
    add_input_file(tmp_path, "trip_feed", tables["trip_feed"])
    assert_matches_definition(
        job(spark, str(tmp_path), warehouse), str(tmp_path), job.__name__
    )
