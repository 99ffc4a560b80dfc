"""Tests comparing sketch-based approximate reports with exact results."""

import math
from collections import Counter, defaultdict

import pytest

from meterline.gold import jobs as gold
from meterline.quality.jobs import approx_column_cardinality
from tests.comparison import get_expected_rows


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def route_of(row) -> tuple[int, int]:
    return row["pickup_zone_id"], row["dropoff_zone_id"]


def test_column_cardinalities_are_within_five_percent(spark, data_dir):
    rows = approx_column_cardinality(spark, data_dir).collect()
    assert {name: (non_null, distinct) for name, non_null, distinct in rows} == {
        row["column_name"]: (
            row["row_count"] - row["null_count"],
            approx_count(row["distinct_count"]),
        )
        for row in get_expected_rows(data_dir, "model_column_statistics")
    }


def test_route_fare_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    fares_by_route = defaultdict(list)
    for trip in get_expected_rows(data_dir, "routed_trips"):
        if trip["fareAmount"] is not None:
            fares_by_route[route_of(trip)].append(trip["fareAmount"])

    rows = gold.approx_route_fare_quantiles(spark, data_dir).collect()
    assert sorted(map(route_of, rows)) == sorted(fares_by_route)
    for row in rows:
        sorted_fares = sorted(fares_by_route[route_of(row)])
        count = row.trip_count
        assert count == len(sorted_fares) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert sorted_fares[min_rank - 1] <= estimate <= sorted_fares[max_rank - 1]


def test_heavy_hitters_include_frequent_routes_and_exclude_rare_routes(spark, data_dir):
    trip_counts = Counter(map(route_of, get_expected_rows(data_dir, "routed_trips")))
    error_bound = trip_counts.total() / 1000
    rows = gold.approx_heavy_routes(spark, data_dir).collect()
    assert {
        route for route in trip_counts if trip_counts[route] > 2 * error_bound
    } <= set(map(route_of, rows))
    for row in rows:
        assert row.total_trips == trip_counts.total()
        assert trip_counts[route_of(row)] >= error_bound
        assert row.trip_estimate == pytest.approx(
            trip_counts[route_of(row)], abs=error_bound
        )


def test_rolling_distinct_route_counts_are_within_five_percent(spark, data_dir):
    routes_by_day = defaultdict(list)
    for trip in get_expected_rows(data_dir, "routed_trips"):
        routes_by_day[trip["trip_date"]].append(route_of(trip))
    windows = {
        end: [
            route
            for day in routes_by_day
            if 0 <= (end - day).days < 28
            for route in routes_by_day[day]
        ]
        for end in routes_by_day
    }
    rows = gold.approx_distinct_routes(spark, data_dir).collect()
    assert {day: (trip_count, distinct) for day, trip_count, distinct in rows} == {
        day: (len(routes), approx_count(len(set(routes))))
        for day, routes in windows.items()
    }
