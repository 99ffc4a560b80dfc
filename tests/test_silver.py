"""Test the tables and files that silver jobs write, beyond the rows they return."""

import itertools
from datetime import date, datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from meterline.silver import codes, fact, jobs, layouts, locations, times, validation
from meterline.silver.star import publish_star
from meterline.sources.inputs import read_trips
from tests.builders import NOON, make_input_df, trip, zone
from tests.comparison import (
    assert_matches_definition,
    collect_sorted_rows,
    list_table_files,
)


@pytest.fixture
def zones(spark):
    return make_input_df(spark, "taxi_zones", [zone(1), zone(2)])


def make_trips_on_days(spark, *days):
    return make_input_df(
        spark, "green_trips", [trip(datetime(2016, 6, day, 12)) for day in days]
    )


def test_publish_star_reports_counts_and_registers_tables(spark, warehouse, zones):
    trips_df = make_input_df(
        spark, "green_trips", [trip(), trip(), trip(seconds=30), trip(seconds=None)]
    )
    publish_star(warehouse, trips_df, zones)
    assert warehouse.reports["fact_trips"] == {"bronze_rows": 4, "fact_rows": 3}
    assert warehouse.reports["dim_time"]["row_count"] == 3
    assert warehouse.reports["dim_time"]["duplicate_time_keys"] == 1
    stored_df = spark.sql(
        f"SELECT trip_id, dropoff_time_key FROM {warehouse.database}.fact_trips"
    )
    assert collect_sorted_rows(stored_df) == [
        (1, 201606011200),
        (2, 201606011210),
        (3, 201606011210),
    ]


def test_task_retries_preserve_rows_and_ids(spark, warehouse, sample_dir):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    dim_location = jobs.dim_location_build(spark, sample_dir, warehouse)
    trips_df = read_trips(spark, sample_dir)
    fact_df = fact.build_trip_fact(
        trips_df.mapInArrow(fail_first_attempt, trips_df.schema), dim_location
    )
    stored_df = warehouse.replace(
        "fact", fact_df.mapInArrow(fail_first_attempt, fact_df.schema)
    )
    assert_matches_definition(stored_df, sample_dir, "fact_trips_build")


def test_time_key_is_null_for_minute_missing_from_dim_time(spark, zones):
    dim_time = times.time_dimension(
        make_input_df(spark, "green_trips", [trip(seconds=60)])
    )
    trips_df = make_input_df(spark, "green_trips", [trip(seconds=120)])
    fact_df = fact.build_trip_fact(
        trips_df, locations.location_dimension(zones), dim_time
    )
    assert collect_sorted_rows(fact_df.select(*fact.TIME_KEYS)) == [
        (201606011200, None)
    ]


@pytest.mark.parametrize("bad_id", [None, 1])
def test_rejects_null_or_duplicate_zone_ids(spark, warehouse, bad_id):
    zones_df = make_input_df(spark, "taxi_zones", [zone(1), zone(bad_id)])
    with pytest.raises(ValueError, match="null or repeated"):
        locations.publish_location_dimension(warehouse, zones_df)
    assert not warehouse.exists(locations.DIM_LOCATION)


def test_code_dimensions_have_expected_columns_and_created_date_defaults_to_today(
    spark, warehouse
):
    codes.publish_code_dimensions(warehouse)
    assert warehouse.table("dim_trip_type").columns == [
        "trip_type_id",
        "trip_type_name",
        "trip_type_description",
        "created_date",
        "is_active",
    ]
    airport_rates_df = warehouse.table("dim_rate_code").filter("is_airport_rate")
    assert collect_sorted_rows(
        airport_rates_df.select("rate_code_id", "flat_fare_amount")
    ) == [(2, 52.0), (3, 0.0)]
    assert abs(airport_rates_df.first().created_date - date.today()) <= timedelta(
        days=1
    )


def test_dim_location_merge_is_idempotent(spark, warehouse, odd_dir):
    first_run_rows = collect_sorted_rows(
        jobs.dim_location_merge(spark, odd_dir, warehouse).drop("status")
    )
    assert (
        collect_sorted_rows(
            jobs.dim_location_merge(spark, odd_dir, warehouse).drop("status")
        )
        == first_run_rows
    )
    assert warehouse.table(locations.UNUSABLE_ZONE_LINES).count() == 4


def test_dim_time_merge_matches_full_build_and_is_idempotent(spark, warehouse, odd_dir):
    original_files = list_table_files(jobs.dim_time_merge(spark, odd_dir, warehouse))
    merged_df = times.append_missing_times(warehouse, read_trips(spark, odd_dir))
    assert_matches_definition(merged_df.drop("load_no"), odd_dir, "dim_time_build")
    assert original_files <= list_table_files(merged_df)


def test_trip_ids_stay_sequential_after_empty_load(spark, warehouse, zones):
    dim_location = locations.location_dimension(zones)
    late_trip = trip(NOON - timedelta(days=9), sourceFile="late.parquet")
    for rows in ([trip(), trip()], [trip(), trip()], [trip(), trip(), late_trip]):
        fact_df = fact.append_new_trips(
            warehouse, make_input_df(spark, "green_trips", rows), dim_location
        )
    actual = collect_sorted_rows(fact_df.select("trip_id", "pickup_datetime"))
    assert actual == [(1, NOON), (2, NOON), (3, NOON - timedelta(days=9))]


@pytest.mark.parametrize(("trips_now", "ids"), [(2, [2, 3]), (3, [5, 6, 7]), (0, [])])
def test_date_reload_preserves_other_partitions_and_keeps_ids_unique(
    spark, warehouse, zones, trips_now, ids
):
    dim_location = locations.location_dimension(zones)
    day = date(2016, 6, 2)
    fact_df = fact.build_trip_fact(make_trips_on_days(spark, 1, 2, 2, 3), dim_location)
    original_files = list_table_files(
        layouts.publish_partitioned_by_date(warehouse, fact_df)
    )
    layouts.reload_date(
        warehouse, make_trips_on_days(spark, 1, 3, *[2] * trips_now), dim_location, day
    )

    stored_df = warehouse.table(layouts.FACT_BY_DATE)
    assert {
        file for file in original_files if str(day) not in file[0]
    } <= list_table_files(stored_df)
    assert (
        sorted(
            row.trip_id
            for row in layouts.read_date_range(warehouse, day, day).collect()
        )
        == ids
    )
    assert stored_df.count() == 2 + trips_now


def test_date_range_read_prunes_partitions(spark, warehouse, zones):
    fact_df = fact.build_trip_fact(
        make_trips_on_days(spark, 1, 2, 3), locations.location_dimension(zones)
    )
    for path, _ in list_table_files(
        layouts.publish_partitioned_by_date(warehouse, fact_df)
    ):
        if "2016-06-03" in path:
            with open(path, "w") as file:
                file.write("deliberately corrupted for the test")
    result_df = layouts.read_date_range(warehouse, date(2016, 6, 1), date(2016, 6, 2))
    assert collect_sorted_rows(result_df.select("trip_id")) == [(1,), (2,)]


def test_z_ordering_preserves_fact_rows(spark, warehouse, data_dir):
    report_df = jobs.fact_clustered_layout(spark, data_dir, warehouse)
    assert_matches_definition(report_df.drop("file_count"), data_dir, "route_z_values")
    stored_df = warehouse.table(layouts.FACT_BY_LOCATION)
    assert_matches_definition(stored_df.drop("z_value"), data_dir, "fact_trips_build")
    file_stats_df = warehouse.table(f"{layouts.FACT_BY_LOCATION}_files")
    assert sum(file.row_count for file in file_stats_df.collect()) == stored_df.count()


def test_z_ordered_files_have_non_overlapping_ranges_and_split_skewed_routes(
    spark, warehouse, data_dir
):
    dim_location = jobs.dim_location_build(spark, data_dir, warehouse)
    trips_df = read_trips(spark, data_dir)
    stored_df = layouts.publish_clustered_by_location(
        warehouse, trips_df, dim_location, trips_df.count() // 8
    )
    file_stats_df = layouts.summarize_file_ranges(stored_df)
    ranges = collect_sorted_rows(
        file_stats_df.select("min_z_value", "max_z_value", "row_count")
    )
    assert all(
        previous[1] <= current[0] for previous, current in itertools.pairwise(ranges)
    )
    assert max(row_count for *_, row_count in ranges) < stored_df.count() / 4


def test_quality_report_detects_injected_errors(spark, warehouse, zones):
    codes.publish_code_dimensions(warehouse)
    stored_df = publish_star(warehouse, make_trips_on_days(spark, 1, 2, 3), zones)
    assert (
        validation.quality_report(warehouse, date(2016, 6, 10))
        .filter("NOT passed")
        .isEmpty()
    )

    dim_time = warehouse.table(times.DIM_TIME)
    warehouse.replace(
        times.DIM_TIME, dim_time.filter("day > 1").union(dim_time.filter("day = 3"))
    )
    invalid_keys = {"vendor_key": lit(9), "pickup_location_key": lit(None)}
    invalid_df = stored_df.filter("trip_id = 2").withColumns(invalid_keys)
    warehouse.replace(fact.FACT_TRIPS, stored_df.union(invalid_df))
    report_df = validation.quality_report(warehouse, date(2016, 5, 1))
    assert collect_sorted_rows(report_df.filter("NOT passed").drop("passed")) == [
        ("dim_time", "duplicate_keys", 2),
        ("fact_trips", "age_days", None),
        ("fact_trips", "duplicate_keys", 1),
        ("fact_trips", "future_rows", 4),
        ("fact_trips", "null:pickup_location_key", 1),
        ("fact_trips", "orphan:dropoff_time_key", 1),
        ("fact_trips", "orphan:pickup_time_key", 1),
        ("fact_trips", "orphan:vendor_key", 1),
    ]
