"""Graph analysis of known zones: fastest paths, PageRank and rebalancing of empty cabs.

Trips are first aggregated to one row per zone pair, so the graph does not grow with trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, first, lead, zeroifnull

from meterline.functions.trips import ROUTE_COLUMNS, trip_date
from meterline.gold.demand import hourly_net_flow
from meterline.operators.graphs import page_rank, shortest_paths
from meterline.operators.quantiles import exact_quantiles
from meterline.operators.staging import checkpointed
from meterline.operators.transport import solve_min_cost_transport
from meterline.silver.locations import filter_known_zones, zone_ids

MIN_TRIPS_PER_LEG = 3


def build_zone_edges(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build directed edges between zones with enough trips; `cost` is the lower median in seconds."""
    interzone_trips = filter_known_zones(valid_trips, zones, *ROUTE_COLUMNS).filter(
        "pickup_zone_id != dropoff_zone_id"
    )
    medians = exact_quantiles(
        interzone_trips,
        ROUTE_COLUMNS,
        "duration_seconds",
        {"cost": 0.5},
        interpolate=False,
    )
    frequent_routes = medians.filter(col("value_count") >= MIN_TRIPS_PER_LEG)
    return frequent_routes.select(*ROUTE_COLUMNS, "cost").toDF(
        "source", "target", "cost"
    )


def find_fastest_paths(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the fastest path for each connected zone pair, with the direct travel time if any."""
    edges = checkpointed(build_zone_edges(valid_trips, zones))
    direct_costs = edges.withColumnRenamed("cost", "direct")
    return (
        shortest_paths(edges)
        .join(direct_costs, ["source", "target"], "left")
        .toDF(
            "from_zone_id", "to_zone_id", "total_seconds", "leg_count", "direct_seconds"
        )
    )


def compute_zone_page_rank(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's departure count and PageRank score, weighting edges by trip count."""
    route_counts = (
        filter_known_zones(valid_trips, zones, *ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .count()
    )
    edges = checkpointed(route_counts.toDF("source", "target", "weight"))
    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("trips")
    )
    return (
        page_rank(zone_ids(zones, "node"), edges)
        .join(departures, "node", "left")
        .select(
            col("node").alias("zone_id"),
            zeroifnull("trips").alias("departures"),
            "score",
        )
    )


def build_rebalancing_plan(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Plan empty-cab moves for each hour of the day to meet the next hour's demand.

    A zone's balance is its dropoffs in one hour minus its pickups in the next, across all dates.
    The plan moves as many cabs as possible from zones with a `surplus` to zones with a `shortfall`,
    using the fastest paths and minimising total driving time. `cabs_per_day` is a move's `cabs`
    divided by the number of dates with trips.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("hour_of_day")
    next_departures = coalesce(
        lead("departures").over(zone_window), first("departures").over(zone_window)
    )
    balance = col("balance")
    balances = checkpointed(
        hourly_net_flow(valid_trips, zones).select(
            "hour_of_day",
            "zone_id",
            (col("arrivals") - next_departures).alias("balance"),
        )
    )
    supply = balances.filter(balance > 0).toDF("hour_of_day", "source", "supply")
    demand = balances.filter(balance < 0).withColumn("balance", -balance)
    candidate_routes = (
        shortest_paths(build_zone_edges(valid_trips, zones))
        .join(supply, "source")
        .join(demand.toDF("hour_of_day", "target", "demand"), ["hour_of_day", "target"])
    )
    num_days = valid_trips.agg(count_distinct(trip_date())).scalar()
    return solve_min_cost_transport(candidate_routes, ["hour_of_day"]).select(
        "hour_of_day",
        col("source").alias("from_zone_id"),
        col("target").alias("to_zone_id"),
        col("units").alias("cabs"),
        (col("units") / num_days).alias("cabs_per_day"),
        col("cost").alias("drive_seconds"),
        col("supply").alias("surplus"),
        col("demand").alias("shortfall"),
    )
