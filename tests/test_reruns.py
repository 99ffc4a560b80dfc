"""Test job reruns, restarts and newly added zones against an existing warehouse."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr

from meterline.defaults import HISTORY_END
from meterline.definitions import has_definition
from meterline.gold.restatement import DAILY_TOTALS
from meterline.registry import get_all_jobs
from meterline.silver import fact, layouts, locations, times
from meterline.sources.inputs import read_trips
from meterline.sources.warehouse import Warehouse
from meterline.streaming.feed import LIVE_DIM_LOCATION
from tests.builders import (
    NOON,
    add_input_file,
    make_input_df,
    message,
    trip,
    write_inputs,
    zone,
)
from tests.comparison import as_arrow, assert_matches_definition, collect_sorted_rows
from tests.faults import stop_at_rename

pytestmark = pytest.mark.slow

JOBS = get_all_jobs()
WAREHOUSE_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse" in inspect.signature(job).parameters and has_definition(name)
]


@pytest.fixture(scope="module")
def repeated(request, spark, odd_dir):
    """Run the selected jobs concurrently, each twice on its own warehouse; yield futures by job."""

    def run_twice(job):
        warehouse = Warehouse.scratch(spark.newSession())
        return [
            as_arrow(JOBS[job](warehouse.spark, odd_dir, warehouse)) for _ in range(2)
        ]

    items = [item for item in request.session.items if "repeated" in item.fixturenames]
    selected_jobs = [item.callspec.params["job"] for item in items]
    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_twice, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("job", "dimension"),
    [
        ("fact_trips_build", locations.DIM_LOCATION),
        ("fact_incremental_append", locations.INCREMENTAL_DIM_LOCATION),
        ("stream_fact_trips", LIVE_DIM_LOCATION),
    ],
)
def test_location_keys_resolve_correctly_after_adding_lower_zone_id(
    spark, warehouse, tmp_path, job, dimension
):
    data_dir = write_inputs(tmp_path)
    for zone_id in (2, 1):
        row = dict(
            puLocationId=str(zone_id),
            passengerCount=zone_id,
            sourceFile=f"from {zone_id}",
        )
        add_input_file(data_dir, "taxi_zones", [zone(zone_id)])
        add_input_file(data_dir, "green_trips", [trip(**row)])
        add_input_file(data_dir, "trip_feed", [message(zone_id, NOON, **row)])
        fact_df = JOBS[job](spark, data_dir, warehouse)
    joined_df = fact_df.join(
        warehouse.table(dimension), expr("pickup_location_key = location_key")
    )
    assert collect_sorted_rows(joined_df.select("passenger_count", "location_id")) == [
        (1, 1),
        (2, 2),
    ]


def test_nightly_run_preserves_merged_keys_and_is_not_resumed_as_silver_run(
    spark, warehouse, odd_dir
):
    merged_rows = collect_sorted_rows(
        JOBS["dim_location_merge"](spark, odd_dir, warehouse).drop("status")
    )
    assert collect_sorted_rows(warehouse.table(locations.DIM_LOCATION)) == merged_rows
    report_df = JOBS["raw_to_daily_report"](spark, odd_dir, warehouse)
    assert_matches_definition(report_df, odd_dir, "raw_to_daily_report")
    assert collect_sorted_rows(warehouse.table(locations.DIM_LOCATION)) == merged_rows
    rebuilt_df = JOBS["silver_build"](spark, odd_dir, warehouse)
    assert_matches_definition(rebuilt_df, odd_dir, "silver_build")


def test_dim_time_merge_can_restart_after_initial_load(spark, warehouse, odd_dir):
    times.append_missing_times(
        warehouse, read_trips(spark, odd_dir).filter(col("landedAt") < HISTORY_END)
    )
    merged_df = JOBS["dim_time_merge"](spark, odd_dir, warehouse)
    assert_matches_definition(merged_df, odd_dir, "dim_time_merge")


def test_restatement_without_changes_creates_no_new_version(spark, warehouse, odd_dir):
    for _ in range(2):
        JOBS["daily_totals_restate"](spark, odd_dir, warehouse)
    assert warehouse.loads(f"{DAILY_TOTALS}_changes") == [1]


def test_date_reload_interrupted_between_renames_preserves_rows_and_ids(
    spark, warehouse
):
    trips_df = make_input_df(
        spark, "green_trips", [trip(datetime(2016, 6, day, 12)) for day in (1, 2, 3)]
    )
    dim_location = locations.location_dimension(
        make_input_df(spark, "taxi_zones", [zone(1)])
    )
    original_rows = collect_sorted_rows(
        layouts.publish_partitioned_by_date(
            warehouse, fact.build_trip_fact(trips_df, dim_location)
        )
    )
    with stop_at_rename(into="/v1/pickup_date="):
        layouts.reload_date(warehouse, trips_df, dim_location, date(2016, 6, 2))
    with pytest.raises(RuntimeError, match="being updated"):
        warehouse.table(layouts.FACT_BY_DATE)
    layouts.reload_date(warehouse, trips_df, dim_location, date(2016, 6, 2))
    assert collect_sorted_rows(warehouse.table(layouts.FACT_BY_DATE)) == original_rows
