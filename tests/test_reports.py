"""Test report edge cases and metrics that depend on the stored files."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from meterline.gold import jobs as gold
from meterline.gold import restatement
from meterline.gold.demand import daily_peak_load
from meterline.quality import jobs as quality
from meterline.semantic import jobs as semantic
from meterline.semantic.model import MODEL_VIEW
from meterline.silver.jobs import fact_trips_build
from meterline.sources.inputs import read_trips, read_valid_trips
from tests.builders import make_input_df, make_revision, trip, make_valid_trips_df
from tests.comparison import (
    assert_matches_definition,
    get_expected_rows,
    collect_sorted_rows,
    list_table_files,
)


def test_ordered_reports_are_sorted_descending(spark, odd_dir):
    dates = [
        row.trip_date for row in gold.latest_days_summary(spark, odd_dir).collect()
    ]
    counts = [row.trip_count for row in gold.vendor_summary(spark, odd_dir).collect()]
    assert dates == sorted(dates, reverse=True)
    assert counts == sorted(counts, reverse=True)


def test_quality_summary_detects_duplicate_ids_in_published_fact(
    spark, warehouse, odd_dir
):
    fact_df = fact_trips_build(spark, odd_dir, warehouse)
    warehouse.replace("fact_trips", fact_df.union(fact_df.filter("trip_id <= 3")))
    summary = gold.fact_quality_summary(spark, odd_dir, warehouse).first()
    assert summary.total_trips == summary.unique_trips + 3
    metrics = dict(warehouse.table("fact_metrics").collect())
    assert len(metrics) == 9 and metrics["total_trips"] == str(summary.total_trips)


def test_quality_summary_counts_distinct_ids_in_unpublished_fact(
    spark, odd_dir, monkeypatch
):
    def with_constant_id(df, column_name, *_):
        return df.withColumn(column_name, lit(1).cast("long"))

    monkeypatch.setattr("meterline.silver.fact.with_row_numbers", with_constant_id)
    assert gold.fact_quality_summary(spark, odd_dir).first().unique_trips == 1


def test_restatement_writes_only_affected_dates_and_deletes_empty_dates(
    spark, warehouse
):
    pickups = [datetime(2016, 6, day, 12) for day in (1, 2, 3)]
    trips_df = make_input_df(spark, "green_trips", [trip(pickup) for pickup in pickups])
    revisions = [make_revision(1, 1, deleted=True, pickup=pickups[0])]
    revisions += [make_revision(2, 1, pickup=pickups[1], totalAmount=20.0)]
    totals_table = restatement.store_daily_totals(warehouse, trips_df)
    restatement.restate_daily_totals(
        totals_table, trips_df, make_input_df(spark, "trip_revisions", revisions)
    )
    assert collect_sorted_rows(totals_table.read()) == [
        (date(2016, 6, 2), 1, 20.0),
        (date(2016, 6, 3), 1, 13.3),
    ]
    assert totals_table.changes().count() == 2


def test_peak_load_uses_half_open_intervals_and_splits_trips_at_midnight(spark):
    pickup = datetime(2016, 6, 1, 23, 40)
    rows = [
        trip(pickup),
        trip(pickup.replace(minute=50)),
        trip(pickup.replace(day=3), 1500),
    ]
    assert collect_sorted_rows(daily_peak_load(make_valid_trips_df(spark, rows))) == [
        (date(2016, 6, 1), 1, pickup, 1200),
        (date(2016, 6, 3), 1, pickup.replace(day=3), 1200),
        (date(2016, 6, 4), 1, datetime(2016, 6, 4), 300),
    ]


def test_quarantined_and_valid_rows_reconcile_with_input(spark, warehouse, odd_dir):
    trips_df = read_trips(spark, odd_dir)
    quality.rejected_trips_quarantine(spark, odd_dir, warehouse)
    valid_df = read_valid_trips(spark, odd_dir).select(*trips_df.columns)
    assert collect_sorted_rows(
        warehouse.table("rejected_trips").drop("reasons").union(valid_df)
    ) == collect_sorted_rows(trips_df)


@pytest.mark.parametrize(
    ("principal", "zones"),
    [
        ("Analyst_001", [(2,)]),
        ("analyst_001 ", [(3,)]),
        ("nobody", []),
        ("unlisted", []),
    ],
)
def test_row_level_security_filters_zones_by_exact_principal_name(
    spark, odd_dir, principal, zones
):
    visible_df = semantic.secured_trips(spark, odd_dir, principal)
    assert collect_sorted_rows(visible_df.select("zone_id").distinct()) == zones


def test_semantic_model_reads_bronze_files_directly(spark, odd_dir):
    semantic.semantic_default_summary(spark, odd_dir)
    assert list_table_files(spark.table(MODEL_VIEW)) == list_table_files(
        read_trips(spark, odd_dir)
    )


def test_partition_statistics_count_each_file_once(spark, warehouse, data_dir):
    stats_df = semantic.stored_partition_statistics(spark, data_dir, warehouse)
    contents_df = stats_df.drop("file_count", "stored_bytes")
    assert_matches_definition(contents_df, data_dir, "folder_contents")
    sizes = [row.file_size for row in warehouse.table("raw_files").collect()]
    assert min(sizes) > 0
    assert stats_df.groupBy().sum("file_count", "stored_bytes").first() == (
        len(sizes),
        sum(sizes),
    )


def test_table_statistics_match_catalog_and_files(spark, warehouse, odd_dir):
    tables = semantic.model_table_statistics(spark, odd_dir, warehouse).collect()
    catalog = get_expected_rows(odd_dir, "silver_catalog")
    assert {table.table_name for table in tables} == {
        row["table_name"] for row in catalog
    }
    assert sum(table.byte_share for table in tables) == pytest.approx(1)
    for table in tables:
        columns = [row for row in catalog if row["table_name"] == table.table_name]
        files = list_table_files(warehouse.table(table.table_name))
        assert (table.column_count, table.row_count) == (
            len(columns),
            columns[0]["row_count"],
        )
        assert table.file_count == len(files)
        assert table.stored_bytes == sum(Path(path).stat().st_size for path, _ in files)
