"""Tests that incremental jobs process only changed data and match a full rebuild."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, xxhash64

from meterline.bronze import compaction, current, incremental
from meterline.bronze.revisions import RevisedTrips, apply_revisions
from meterline.gold import published, restatement, rollups
from meterline.plans.incremental_run import QUALITY_HISTORY, Arrivals, run_incremental
from meterline.plans.runs import DailyRun
from meterline.registry import get_all_jobs
from meterline.schemas import TRIP_COLUMNS
from meterline.silver import fact, locations, rekeying, times
from meterline.silver.star import publish_star
from meterline.sources.inputs import read_trips
from meterline.sources.warehouse import Warehouse
from tests.builders import (
    NOON,
    add_input_file,
    make_input_df,
    make_revision,
    corrupt_file,
    trip,
    make_upload_lines,
    write_inputs,
    zone,
)
from tests.comparison import (
    assert_matches_definition,
    collect_sorted_rows,
    list_table_files,
)
from tests.faults import stop_at_rename

pytestmark = pytest.mark.slow

JOBS = get_all_jobs()
JULY = NOON + timedelta(days=30)


def test_incremental_load_skips_previously_loaded_files(spark, warehouse, tmp_path):
    july_trip = trip(sourceFile="july", landedAt=JULY)
    add_input_file(tmp_path, "green_trips", [trip()])
    add_input_file(tmp_path, "green_trips", [trip(sourceFile="early"), july_trip])
    incremental.load_new_trips(warehouse, read_trips(spark, str(tmp_path)), cutoff=JULY)
    corrupt_file(tmp_path / "green_trips.parquet/0000.parquet")
    add_input_file(tmp_path, "green_trips", [trip(sourceFile="straggler")])
    loaded_df = incremental.load_new_trips(warehouse, read_trips(spark, str(tmp_path)))
    expected = [("early", 1), ("july", 2), ("june.parquet", 1), ("straggler", 2)]
    assert collect_sorted_rows(loaded_df.select("source_file", "load_no")) == expected


def test_restatement_skips_files_for_unaffected_dates(spark, warehouse, tmp_path):
    for pickup in (NOON, JULY):
        add_input_file(
            tmp_path, "green_trips", [trip(pickup), trip(pickup, vendorID=1)]
        )
    totals = restatement.store_daily_totals(warehouse, read_trips(spark, str(tmp_path)))
    corrupt_file(tmp_path / "green_trips.parquet/0000.parquet")
    deletion_df = make_input_df(
        spark, "trip_revisions", [make_revision(1, 1, deleted=True, pickup=JULY)]
    )
    restatement.restate_daily_totals(
        totals, read_trips(spark, str(tmp_path)), deletion_df
    )
    assert collect_sorted_rows(totals.read()) == [
        (NOON.date(), 2, 26.6),
        (JULY.date(), 1, 13.3),
    ]


def test_unchanged_month_partitions_are_not_joined_or_rewritten(spark, warehouse):
    trips_df = make_input_df(spark, "green_trips", [trip(), trip(JULY), trip(None)])
    revised = RevisedTrips(warehouse).start(trips_df)
    revisions = [
        make_revision(1, 1, pickup=JULY, totalAmount=5.0),
        make_revision(2, 1, 4, True, pickup=None),
    ]
    revised.merge(make_input_df(spark, "trip_revisions", revisions))
    plan = revised.read()._jdf.queryExecution().optimizedPlan().toString()
    unjoined_plan, joined_plan = plan.split("Join LeftAnti")
    assert "201606" in unjoined_plan and "201606" not in joined_plan

    revised.table.fold()
    compacted_dir = Path(
        warehouse.folder("revised_trips_base", 1).removeprefix("file:")
    )
    assert {path.name for path in compacted_dir.glob("*=*")} == {
        "key_period=0",
        "key_period=201607",
    }
    amounts_df = revised.read().select("lpepPickupDatetime", "totalAmount")
    assert collect_sorted_rows(amounts_df) == [(NOON, 13.3), (JULY, 5.0)]
    assert revised.read(0).count() == 3


def test_incremental_runs_match_full_rebuild_after_interruption(
    spark, warehouse, tmp_path
):
    def run_day(day: int):
        daily_run = DailyRun(warehouse, date(2017, 4, day), retries=0)
        return run_incremental(
            daily_run, warehouse, Arrivals.in_folder(spark, data_dir)
        )

    def make_landed_trip(day: int, **overrides) -> dict:
        return trip(
            **overrides, sourceFile=f"day {day}", landedAt=datetime(2017, 4, day)
        )

    initial_trips = [trip(), trip()]
    second_batch = [
        make_landed_trip(5, pickup=JULY, vendorID=vendor) for vendor in (1, 1, 3)
    ]
    second_batch += [make_landed_trip(5, pickup=JULY, puLocationId="0")]
    landed_after_delete = [make_landed_trip(7, pickup=JULY, vendorID=4)]
    revisions = [
        make_revision(1, 9, day=5, deleted=True, pickup=JULY, vendorID=4),
        make_revision(2, 9, day=6, pickup=JULY, vendorID=1, totalAmount=20.0),
        make_revision(3, 8, day=7, pickup=JULY, vendorID=1, totalAmount=99.0),
    ]
    data_dir = write_inputs(
        tmp_path,
        green_trips=initial_trips,
        trip_revisions=revisions,
        trip_uploads=make_upload_lines(["made up, and no JSON"]),
        taxi_zones=[zone(1), zone(2)],
    )
    first_report = collect_sorted_rows(run_day(4))
    initial_files = list_table_files(warehouse.table(fact.FACT_TRIPS))
    corrupt_file(tmp_path / "green_trips.parquet/0000.parquet")
    add_input_file(data_dir, "green_trips", second_batch + landed_after_delete)
    run_day(5)
    add_input_file(data_dir, "taxi_zones", [zone(0)])
    with stop_at_rename(into="/fact_trips/v1/"):
        run_day(6)
    report_df = run_day(7).select("trip_date", "trip_count", "located_trips")
    assert collect_sorted_rows(report_df) == [(NOON.date(), 2, 2), (JULY.date(), 3, 3)]
    assert collect_sorted_rows(run_day(4)) == first_report

    stored_df = warehouse.table(fact.FACT_TRIPS)
    assert initial_files < list_table_files(stored_df)
    assert collect_sorted_rows(
        stored_df.select("trip_id", "vendor_key", "pickup_location_key")
    ) == [
        *[(1, 2, 1), (2, 2, 1)],
        *[(5, 2, 3), (6, 3, 1), (7, 1, 1)],
    ]
    all_trips_df = make_input_df(
        spark, "green_trips", initial_trips + second_batch + landed_after_delete
    )
    bronze_df = apply_revisions(
        all_trips_df, make_input_df(spark, "trip_revisions", revisions)
    )
    assert collect_sorted_rows(
        warehouse.table(current.CURRENT_TRIPS).select(*TRIP_COLUMNS)
    ) == collect_sorted_rows(bronze_df)
    rebuilt_df = fact.build_trip_fact(
        bronze_df, warehouse.table(locations.DIM_LOCATION)
    )
    assert collect_sorted_rows(stored_df.drop("trip_id")) == collect_sorted_rows(
        rebuilt_df.drop("trip_id")
    )
    assert collect_sorted_rows(warehouse.table(times.DIM_TIME)) == collect_sorted_rows(
        times.time_dimension(bronze_df)
    )
    failed_checks_df = warehouse.table(QUALITY_HISTORY).filter("NOT passed")
    unknown_zone_failure = ("null:pickup_location_key", 20170405)
    freshness_failures = [("age_days", 20170400 + day) for day in (4, 5, 6, 7)]
    assert collect_sorted_rows(failed_checks_df.select("check_name", "load_no")) == [
        *freshness_failures,
        unknown_zone_failure,
    ]


def test_interrupted_backfill_distributes_ids_across_previously_identical_rows(
    spark, warehouse
):
    routes = [("7", "2"), ("N/A", "2"), ("5", "2"), ("7", "2"), ("1", "5")]
    trips_df = make_input_df(
        spark, "green_trips", [trip(puLocationId=a, doLocationId=b) for a, b in routes]
    )
    original_dtypes = publish_star(
        warehouse, trips_df, make_input_df(spark, "taxi_zones", [zone(1), zone(2)])
    ).dtypes
    locations.extend_location_dimension(
        warehouse, make_input_df(spark, "taxi_zones", [zone(5), zone(7)])
    )
    with stop_at_rename(into="/fact_trips/v1/"):
        rekeying.backfill_location_keys(warehouse, trips_df)
    rekeying.backfill_location_keys(warehouse, trips_df)

    stored_df = warehouse.table(fact.FACT_TRIPS)
    expected_keys = [(1, None, 2), (2, 3, 2), (3, 4, 2), (4, 4, 2), (5, 1, 3)]
    assert (
        collect_sorted_rows(stored_df.select("trip_id", *fact.LOCATION_KEYS))
        == expected_keys
    )
    assert stored_df.dtypes == original_dtypes
    warehouse.replace(
        locations.DIM_LOCATION, warehouse.table(locations.DIM_LOCATION).limit(3)
    )
    with pytest.raises(ValueError, match="exactly one dimension row"):
        rekeying.backfill_location_keys(warehouse, trips_df)


def test_compaction_preserves_rows_and_reports_each_partition(
    spark, warehouse, odd_dir
):
    report_df = JOBS["bronze_compaction"](spark, odd_dir, warehouse)
    assert_matches_definition(
        report_df.select(report_df.columns[:5]), odd_dir, "monthly_folder_totals"
    )
    assert report_df.filter("files_before < source_files OR files_after != 1").isEmpty()
    trips_df = read_trips(spark, odd_dir)
    stored_df = warehouse.table(compaction.MONTHLY_TRIPS)
    assert collect_sorted_rows(
        stored_df.select(trips_df.columns)
    ) == collect_sorted_rows(trips_df)


def test_compaction_rewrites_only_mergeable_small_files_and_recovers_from_interruption(
    spark, warehouse
):
    def make_partition_df(num_rows: int, num_files: int, day: int):
        return spark.range(num_rows, numPartitions=num_files).select(
            xxhash64("id"), lit(day)
        )

    input_df = (
        make_partition_df(9000, 1, 1)
        .union(make_partition_df(20_000, 20, 1))
        .union(make_partition_df(10, 1, 2))
        .toDF("noise", "day")
    )
    initial_files = list_table_files(warehouse.replace("things", input_df, ["day"]))
    with stop_at_rename(into="/v1/day="):
        compaction.compact_table(warehouse, "things", target_bytes=64_000)
    compacted_df = compaction.compact_table(warehouse, "things", target_bytes=64_000)

    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(input_df)
    assert len(initial_files & list_table_files(compacted_df)) == 2
    sizes = [
        Path(path).stat().st_size
        for path, _ in list_table_files(compacted_df)
        if "day=1" in path
    ]
    assert max(sizes) <= 128_000 and sum(size < 16_000 for size in sizes) <= 1
    assert list_table_files(
        compaction.compact_table(warehouse, "things", 64_000)
    ) == list_table_files(compacted_df)


def test_reports_and_gold_depend_only_on_published_tables(
    spark, warehouse, odd_dir, monkeypatch
):
    with pytest.raises(LookupError, match="fact_trips"):
        published.build_standard_reports(warehouse)
    stored_df = JOBS["fact_trips_build"](spark, odd_dir, warehouse)
    for job in (
        "published_reports",
        "vendor_summary",
        "latest_days_summary",
        "dim_time_latest",
    ):
        assert_matches_definition(
            JOBS[job](spark, "/no/such/folder", warehouse), odd_dir, job
        )

    warehouse.replace(fact.FACT_TRIPS, stored_df.filter("vendor_key = 2"))
    vendors_df = published.build_standard_reports(warehouse).filter("report = 'vendor'")
    assert collect_sorted_rows(vendors_df.select("position", "code")) == [(1, 2)]

    gold_warehouse = Warehouse.scratch(spark)
    original_kpi_cube = rollups.kpi_cube
    monkeypatch.setattr(
        rollups, "kpi_cube", lambda trips_df: original_kpi_cube(trips_df.limit(5))
    )
    with pytest.raises(ValueError, match="does not add up"):
        published.build_gold(warehouse, gold_warehouse)
    assert gold_warehouse.stored_names() == []
