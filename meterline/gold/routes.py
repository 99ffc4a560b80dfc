"""Route reports. A route is an ordered (pickup, dropoff) pair of zone IDs, known or unknown."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_add,
    desc,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile,
    sequence,
    split,
    when,
)

from meterline.functions.calendar import time_period
from meterline.functions.trips import ROUTE_COLUMNS, filter_trips_with_route, trip_date
from meterline.operators.ranking import top_n_per_group
from meterline.operators.sketches import distinct_sketch, heavy_hitters, sketch_item
from meterline.silver.locations import filter_known_zones, with_pickup_borough


def route_metrics(valid: DataFrame) -> DataFrame:
    """Compute trips, return trips, origin share, median duration, mean distance and amount by route."""
    duration_histogram = (
        filter_trips_with_route(valid)
        .groupBy(*ROUTE_COLUMNS, "duration_seconds")
        .agg(
            count("*").alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum("total_amount").alias("amount"),
        )
    )
    # The median reads one row per distinct duration, and trip validation keeps that below 28,800.
    routes = duration_histogram.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("trips").alias("trip_count"),
        percentile("duration_seconds", 0.5, col("trips")).alias("median_seconds"),
        (F.sum("miles") / F.sum("trips")).alias("avg_distance"),
        (F.sum("amount") / F.sum("trips")).alias("avg_amount"),
    )
    origin, destination = map(col, ROUTE_COLUMNS)
    trips = col("trip_count")
    two_way_trips = F.sum(trips).over(
        Window.partitionBy(least(*ROUTE_COLUMNS), greatest(*ROUTE_COLUMNS))
    )
    return routes.select(
        *ROUTE_COLUMNS,
        trips,
        (trips / F.sum(trips).over(Window.partitionBy(origin))).alias("origin_share"),
        when(origin == destination, trips)
        .otherwise(two_way_trips - trips)
        .alias("return_trips"),
        "median_seconds",
        "avg_distance",
        "avg_amount",
    )


def busiest_routes(valid: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` busiest routes between known zones per pickup borough and time period."""
    routes = (
        filter_known_zones(valid, zones, *ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS, time_period("pickup_datetime").alias("time_period"))
        .agg(count("*").alias("trip_count"), F.sum("total_amount").alias("revenue"))
    )
    group_keys = ["borough", "time_period"]
    order_by = [desc("trip_count"), *ROUTE_COLUMNS]
    busiest = top_n_per_group(
        with_pickup_borough(routes, zones), group_keys, order_by, top_n, "route_rank"
    )
    return busiest.select(
        *group_keys, "route_rank", *ROUTE_COLUMNS, "trip_count", "revenue"
    )


def heavy_hitter_routes(valid: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate trip counts for all routes above `min_share` of trips and none below half of it."""
    estimates = heavy_hitters(
        filter_trips_with_route(valid), concat_ws(">", *ROUTE_COLUMNS), min_share
    )
    zone_ids = split("item", ">")
    return estimates.select(
        *[
            zone_ids[index].cast("long").alias(name)
            for index, name in enumerate(ROUTE_COLUMNS)
        ],
        col("estimate").alias("trip_estimate"),
        col("total").alias("total_trips"),
    )


def trailing_distinct_routes(valid: DataFrame, days: int = 28) -> DataFrame:
    """Count trips and approximate distinct routes over a trailing window of `days` days.

    Only dates with trips are returned. One HLL sketch is built per day and merged into each window
    that includes that day, which avoids replicating the trip rows.
    """
    route_sketch = distinct_sketch(sketch_item(*ROUTE_COLUMNS)).alias("routes")
    daily = (
        filter_trips_with_route(valid)
        .groupBy(trip_date())
        .agg(count("*").alias("trips"), route_sketch)
    )
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("trip_date", "age").alias("trip_date"))
        .agg(
            F.sum("trips").alias(f"trips_{days}d"),
            hll_sketch_estimate(hll_union_agg("routes")).alias(f"routes_{days}d"),
            F.min("age").alias("age"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )
