"""Cluster zones by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    dense_rank,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
)

from meterline.functions.calendar import hour_slot
from meterline.operators.staging import checkpointed
from meterline.silver.locations import filter_known_zones

MIN_PICKUPS = 20
PROFILE_SLOTS = 48
KMEANS_RUNS = 2
_MAX_KMEANS_RUNS = 50


def build_demand_profiles(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute hourly pickup shares (weekday, then weekend) per known zone with enough pickups."""
    slot = hour_slot("pickup_datetime")
    counts = (
        filter_known_zones(valid_trips, zones, "pickup_zone_id")
        .groupBy(col("pickup_zone_id").alias("zone_id"), slot.alias("slot"))
        .count()
        .groupBy("zone_id")
        .agg(
            F.sum("count").alias("trip_count"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
        )
        .filter(col("trip_count") >= MIN_PICKUPS)
    )
    shares = transform(
        sequence(lit(0), lit(PROFILE_SLOTS - 1)),
        lambda slot_index: coalesce(col("by_slot")[slot_index], lit(0))
        / col("trip_count"),
    )
    return counts.select("zone_id", "trip_count", shares.alias("profile"))


def _fit_best_kmeans(profiles: DataFrame, num_segments: int) -> KMeansModel:
    """Run k-means to convergence with several seeds and return the lowest-cost model.

    Runs with an empty cluster are discarded. If every run has one, the last model is returned.
    """
    models = []
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(k=num_segments, seed=seed, tol=0.0, maxIter=10_000).fit(profiles)
        if all(model.summary.clusterSizes):
            models.append(model)
        if len(models) == KMEANS_RUNS:
            break
    return min(models or [model], key=lambda candidate: candidate.summary.trainingCost)


def cluster_demand_profiles(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each zone's segment (numbered by lowest zone id) and its distance to the centroid."""
    profiles = checkpointed(
        profiles.withColumn("features", array_to_vector("profile")).orderBy("zone_id")
    )
    num_segments = min(num_segments, profiles.select("profile").distinct().count())
    if num_segments > 1:
        assigned = _fit_best_kmeans(profiles, num_segments).transform(profiles)
    else:
        assigned = profiles.withColumn("prediction", lit(0))

    shares = assigned.select(
        "zone_id",
        "trip_count",
        "prediction",
        posexplode("profile").alias("slot", "share"),
    )
    cluster_slot_window = Window.partitionBy("prediction", "slot")
    distances = (
        shares.withColumn("gap", col("share") - avg("share").over(cluster_slot_window))
        .withColumn("lowest_zone", F.min("zone_id").over(cluster_slot_window))
        .groupBy("zone_id", "trip_count", "lowest_zone")
        .agg(sqrt(F.sum(col("gap") ** 2)).alias("distance"))
    )
    # An unpartitioned window is safe here: there is at most one row per known zone.
    segment = dense_rank().over(Window.orderBy("lowest_zone"))
    return distances.select(
        "zone_id", "trip_count", segment.alias("segment"), "distance"
    )
