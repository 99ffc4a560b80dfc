"""Network analysis jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterline.network import flows, places
from meterline.sources.inputs import read_trips, read_valid_trips, read_zones


def route_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest paths between all connected zones from observed trip durations."""
    return flows.find_fastest_paths(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the observed trip flows."""
    return flows.compute_zone_page_rank(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan hourly empty-cab moves that meet upcoming demand with minimum driving time."""
    return flows.build_rebalancing_plan(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high pickup density, regardless of zone boundaries."""
    return places.find_hotspots(read_valid_trips(spark, data_dir))


def zone_backfill_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing pickup zones from nearby trips that have both coordinates and a zone."""
    return places.backfill_zones(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
