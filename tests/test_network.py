"""Test zone flow jobs against exact reference solutions."""

from collections import Counter
from datetime import datetime

import pytest

from meterline.network import flows, jobs
from tests.brute_force import compute_stationary_distribution
from tests.builders import make_input_df, trip, make_valid_trips_df, zone
from tests.comparison import get_expected_rows, collect_sorted_rows


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    zone_ids = {
        row["location_id"] for row in get_expected_rows(data_dir, "dim_location_build")
    }
    valid_trips = get_expected_rows(data_dir, "valid_trips")
    routes = [(row["pickup_zone_id"], row["dropoff_zone_id"]) for row in valid_trips]
    known_routes = [route for route in routes if zone_ids.issuperset(route)]
    departures = Counter(origin for origin, _ in known_routes)
    expected_ranks = compute_stationary_distribution(zone_ids, Counter(known_routes))
    assert collect_sorted_rows(jobs.zone_flow_rank(spark, data_dir)) == [
        (zone_id, departures[zone_id], pytest.approx(expected_ranks[zone_id], rel=1e-4))
        for zone_id in sorted(zone_ids)
    ]


def test_rebalancing_prefers_lowest_total_cost_over_nearest_zone(spark):
    def make_trip(hour, origin, destination, seconds=600):
        pickup = datetime(2016, 6, 1, hour)
        return trip(pickup, seconds, puLocationId=origin, doLocationId=destination)

    drive_seconds = {("1", "3"): 100, ("1", "4"): 200, ("2", "3"): 150, ("2", "4"): 900}
    rows = [
        make_trip(12, *route, seconds) for route, seconds in drive_seconds.items()
    ] * 3
    rows += [
        make_trip(23, None, "1"),
        make_trip(23, "N/A", "2"),
        make_trip(0, "3", None),
        make_trip(0, "4", "99"),
    ]
    zones_df = make_input_df(
        spark, "taxi_zones", [zone(zone_id) for zone_id in range(1, 6)]
    )
    plan_df = flows.build_rebalancing_plan(make_valid_trips_df(spark, rows), zones_df)
    moves_df = plan_df.select(
        "hour_of_day", "from_zone_id", "to_zone_id", "cabs", "drive_seconds"
    )
    assert collect_sorted_rows(moves_df) == [(23, 1, 4, 1, 200), (23, 2, 3, 1, 150)]


def test_rebalancing_respects_supply_and_demand_and_leaves_no_feasible_move(
    spark, data_dir
):
    net_flows = get_expected_rows(data_dir, "zone_net_flow")
    departures = {
        (row["zone_id"], row["hour_of_day"]): row["departures"] for row in net_flows
    }
    arrivals = {
        (row["zone_id"], row["hour_of_day"]): row["arrivals"] for row in net_flows
    }
    surplus = {
        (zone_id, hour): count - departures[zone_id, (hour + 1) % 24]
        for (zone_id, hour), count in arrivals.items()
    }
    drive_seconds = {
        (path["from_zone_id"], path["to_zone_id"]): path["total_seconds"]
        for path in get_expected_rows(data_dir, "route_fastest_paths")
    }

    for move in jobs.fleet_rebalancing_plan(spark, data_dir).collect():
        source = (move.from_zone_id, move.hour_of_day)
        target = (move.to_zone_id, move.hour_of_day)
        surplus[source] -= move.cabs
        surplus[target] += move.cabs
        assert move.cabs > 0 and surplus[source] >= 0 >= surplus[target]
        assert move.drive_seconds == drive_seconds[move.from_zone_id, move.to_zone_id]
    assert not any(
        surplus[src, hour] > 0 > surplus[dst, hour]
        for src, dst in drive_seconds
        for hour in range(24)
    )
