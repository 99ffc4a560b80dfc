"""Edge-case tests for reports, using small inputs and hand-calculated expected values."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from meterline.registry import get_all_jobs
from tests.builders import NOON, trip, write_inputs, zone
from tests.comparison import as_arrow, collect_sorted_rows

JOBS = get_all_jobs()
SECOND = timedelta(seconds=1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job: str, trips: list[dict], **tables: list[dict]):
        return JOBS[job](
            spark, write_inputs(tmp_path / job, green_trips=trips, **tables)
        )

    return run_report


def test_calendar_rollup_splits_days_at_midnight_and_treats_nulls_as_zero(report):
    midnight = datetime(2016, 4, 1)
    trips = [
        trip(midnight - SECOND, passengerCount=None),
        trip(midnight, tipAmount=None),
    ]
    rollup_df = report("gold_calendar_rollup", [*trips, trip(totalAmount=1000.0)])
    assert collect_sorted_rows(rollup_df.drop("distance", "revenue")) == [
        ("all", None, None, None, None, 2, 1, 2.0),
        ("day", 2016, 1, 3, 31, 1, 0, 2.0),
        ("day", 2016, 2, 4, 1, 1, 1, 0.0),
        ("month", 2016, 1, 3, None, 1, 0, 2.0),
        ("month", 2016, 2, 4, None, 1, 1, 0.0),
        ("quarter", 2016, 1, None, None, 1, 0, 2.0),
        ("quarter", 2016, 2, None, None, 1, 1, 0.0),
        ("year", 2016, None, None, None, 2, 1, 2.0),
    ]


def test_geography_rollup_separates_same_name_zones_and_groups_unknown_boroughs(report):
    trips = [trip(puLocationId=location_id) for location_id in ("1", " 2", "3", "1.0")]
    rollup_df = report(
        "gold_geography_rollup", trips, taxi_zones=[zone(1), zone(2), zone(3, None)]
    )
    pickups_df = rollup_df.filter("role = 'pickup'")
    assert collect_sorted_rows(
        pickups_df.select("level", "borough", "location_id", "trip_count")
    ) == [
        *[
            ("all", None, None, 4),
            ("borough", "North", None, 2),
            ("borough", None, None, 2),
        ],
        *[("zone", "North", 1, 1), ("zone", "North", 2, 1)],
        *[("zone", None, 3, 1), ("zone", None, None, 1)],
    ]


def test_kpi_cube_uses_ratio_of_sums_and_distinguishes_null_keys_from_subtotals(report):
    paid_trip = trip(totalAmount=12.0)
    zero_fare_trip = trip(
        seconds=1200, vendorID=None, tripDistance=8.0, fareAmount=0.0, totalAmount=3.0
    )
    cube_df = report("gold_kpi_cube", [paid_trip, zero_fare_trip]).filter(
        "rolled_up IN (7, 15)"
    )
    metrics_df = cube_df.select(
        "rolled_up", "vendor_key", "revenue_per_mile", "mph", "tip_percentage"
    )
    assert collect_sorted_rows(metrics_df) == [
        (7, 2, 6, 12, 20),
        (7, None, 0.375, 24, None),
        (15, None, 1.5, 20, 20),
    ]


def test_monthly_growth_compares_calendar_months_despite_gaps(report):
    revenue = {(2016, 1): 10.0, (2016, 12): 20.0, (2017, 1): 30.0}
    trips = [
        trip(datetime(*month, 5), totalAmount=amount)
        for month, amount in revenue.items()
    ]
    growth_df = report("gold_monthly_growth", trips)
    assert collect_sorted_rows(
        growth_df.select("month_start", "ytd_revenue", "month_ratio", "year_ratio")
    ) == [
        (date(2016, 1, 1), 10, None, None),
        (date(2016, 12, 1), 30, None, None),
        (date(2017, 1, 1), 30, 1.5, 3),
    ]


def test_route_matrix_interpolates_median_duration_and_counts_reverse_trips(report):
    trips = [trip(seconds=seconds) for seconds in (100, 200, 301, 900)]
    trips += [trip(doLocationId="1"), trip(puLocationId="2", doLocationId="1")]
    routes_df = report("route_matrix", [*trips, trip(doLocationId="N/A")])
    assert collect_sorted_rows(routes_df.drop("avg_distance", "avg_amount")) == [
        (1, 1, 1, 0.2, 1, 600),
        (1, 2, 4, 0.8, 1, 250.5),
        (2, 1, 1, 1.0, 4, 600),
    ]


def test_key_inclusion_trims_spaces_but_keeps_leading_zeros(report):
    trips = [
        trip(puLocationId=location_id) for location_id in (" 71", "71", "072", "", None)
    ]
    inclusions_df = report("key_inclusion_discovery", trips, taxi_zones=[zone(71)])
    assert collect_sorted_rows(
        inclusions_df.filter("from_column LIKE 'taxi%' OR to_column LIKE 'taxi%'")
    ) == [
        ("green_trips.puLocationId", "taxi_zones.LocationID", 2, 1, 1, 0.5, False),
        ("taxi_zones.LocationID", "green_trips.puLocationId", 1, 2, 1, 1.0, True),
    ]


def test_functional_dependency_treats_null_as_a_value(report):
    codes = [(1, 1), (1, 1), (1, None), (None, None), (2, None)]
    dependencies_df = report(
        "column_dependency_discovery", [trip(vendorID=a, tripType=b) for a, b in codes]
    )
    pair_df = dependencies_df.filter(
        "determinant = 'vendorID' AND dependent = 'tripType'"
    )
    assert collect_sorted_rows(pair_df) == [("vendorID", "tripType", 4, 0.8, 0.6)]


def test_zscore_flags_one_fast_trip_among_eleven_but_not_ten(report):
    # When the other n - 1 values are equal, the remaining value has |z| = (n - 1) / sqrt(n).
    trips = [trip(puLocationId="1")] * 10 + [trip(puLocationId="2")] * 9
    trips += [trip(seconds=60, puLocationId=location_id) for location_id in "123"]
    outliers_df = report("speed_outliers_zscore", trips).select(
        "zone_id", "mph", "z_score"
    )
    assert collect_sorted_rows(outliers_df) == [(1, 120, approx(10 / 11**0.5))]


def test_fare_on_iqr_boundary_is_not_an_outlier(report):
    fares = [6.5, 7.0, 10.0, 11.0, 11.0, 11.0, 12.0, 15.0, 15.5, None]
    outliers_df = report("fare_outliers_iqr", [trip(fareAmount=fare) for fare in fares])
    actual = collect_sorted_rows(outliers_df.select("fare_amount", "q1", "q3", "side"))
    assert actual == [(6.5, 10, 12, "low"), (15.5, 10, 12, "high")]


def test_drift_compares_each_partition_with_previous_existing_partition(report):
    trips = [trip(puMonth=1, vendorID=vendor) for vendor in (1, 1, 1, 2)]
    trips += [trip(puMonth=5, vendorID=vendor) for vendor in (1, None)]
    drift_df = report("monthly_code_drift", trips).filter("drift > 0")
    assert collect_sorted_rows(drift_df) == [(2016, 5, "vendorID", 0.5, 1, 1)]


def test_refund_matches_one_charge_with_same_key_and_amount(report):
    trips = [
        trip(vendorID=None, totalAmount=amount)
        for amount in (8.0, -8.0, -8.0, -8.5, 0.0)
    ]
    refunds_df = report("refund_matching", [*trips, trip(totalAmount=8.5)])
    assert collect_sorted_rows(refunds_df.select(refunds_df.columns[5:])) == [
        (8, 2, 1, 1, 8),
        (8.5, 1, 0, 0, 8.5),
    ]


def test_freshness_ignores_future_timestamps_and_allows_exactly_one_week(report):
    week_ago = datetime(2017, 3, 28, 2)
    landed_at = week_ago + timedelta(hours=192)
    pickups = [
        (1, week_ago),
        (1, datetime(2041, 1, 1)),
        (2, week_ago - SECOND),
        (3, None),
    ]
    trips = [
        trip(pickup, vendorID=vendor, landedAt=landed_at) for vendor, pickup in pickups
    ]
    freshness_df = report("data_freshness", trips).drop(
        "row_count", "last_landed", "latest_pickup"
    )
    assert collect_sorted_rows(freshness_df) == [
        (1, 1, 0, 168, False),
        (2, 0, 1, approx(168 + 1 / 3600), True),
        (3, 0, 0, None, True),
    ]


def test_reporting_gaps_truncate_to_seconds_and_break_ties_by_start_time(report):
    pickups = [NOON + seconds * SECOND for seconds in (0, 0.9, 10, 20.5, 50)]
    gaps_df = report(
        "vendor_reporting_gaps", [*map(trip, pickups), trip(datetime(2009, 1, 1))]
    )
    actual = collect_sorted_rows(gaps_df.select("gap_rank", "gap_start", "gap_seconds"))
    assert actual == [
        (1, NOON + 20 * SECOND, 30),
        (2, NOON, 10),
        (3, NOON + 10 * SECOND, 10),
    ]


def test_half_and_double_baseline_volume_are_not_anomalies(report):
    first_pickup = datetime(2017, 2, 21, 12)
    volumes = [2, 2, 2, 1, 4, 5, 0]
    trips = [
        trip(first_pickup + timedelta(7 * week))
        for week, count in enumerate(volumes)
        for _ in range(count)
    ]
    assert [
        row[1:] for row in collect_sorted_rows(report("daily_volume_anomalies", trips))
    ] == [
        *[(2, 0, "new")] * 3,
        *[(1, 2, "normal"), (4, 2, "normal"), (5, 2, "high"), (0, 2, "low")],
    ]


def test_previews_and_payment_summary_are_sorted(report):
    def collect_column(job: str, column: str) -> list:
        return as_arrow(report(job, trips))[column].to_pylist()

    trips = [trip(None, paymentType=3), trip(NOON + SECOND, 1), trip(seconds=None)]
    trips += [trip(seconds=seconds, paymentType=2) for seconds in (4, 3)]
    dropoffs = [NOON + 3 * SECOND, NOON + 4 * SECOND, None, NOON + 2 * SECOND, None]
    assert collect_column("bronze_preview", "lpepDropoffDatetime") == dropoffs
    assert collect_column("dim_time_latest", "datetime") == [
        NOON + n * SECOND for n in (4, 3, 2, 1, 0)
    ]
    assert collect_column("payment_type_summary", "payment_type_key") == [2, 1]
