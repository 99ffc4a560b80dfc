"""Publish the fact table together with the time and location dimensions it references."""

from pyspark.sql import DataFrame

from meterline.functions.trips import DEFAULT_LIMITS, TripLimits
from meterline.session import run_concurrently
from meterline.silver.fact import FACT_TRIPS, build_numbered_rows, publish_numbered_rows
from meterline.silver.locations import publish_location_dimension
from meterline.silver.times import publish_time_keys
from meterline.sources.warehouse import Warehouse


def publish_star(
    silver: Warehouse,
    trips: DataFrame,
    zones: DataFrame,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Overwrite `dim_time`, `dim_location` and then `fact_trips`, and return the fact table.

    The row counts needed to assign trip IDs are computed while `dim_time` is being written.
    """

    def assign_trip_ids() -> DataFrame:
        return build_numbered_rows(
            trips, publish_location_dimension(silver, zones), limits
        )

    hourly_bitmaps, numbered_trips = run_concurrently(
        silver.spark, lambda: publish_time_keys(silver, trips), assign_trip_ids
    )
    return publish_numbered_rows(silver, trips, numbered_trips, hourly_bitmaps)


def publish_star_if_missing(
    silver: Warehouse, trips: DataFrame, zones: DataFrame
) -> None:
    """Publish the star schema for jobs that read it, unless `fact_trips` already exists."""
    if not silver.exists(FACT_TRIPS):
        publish_star(silver, trips, zones)
