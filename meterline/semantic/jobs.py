"""BI semantic model jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterline.schemas import TRIP_COLUMNS
from meterline.semantic import model, security, statistics
from meterline.silver.star import publish_star_if_missing
from meterline.sources.exports import export_raw_trips
from meterline.sources.inputs import (
    read_input,
    read_trips,
    read_valid_trips,
    read_zones,
)
from meterline.sources.raw_files import read_trip_folders
from meterline.sources.warehouse import Warehouse


def semantic_default_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default aggregates to bronze, by pickup location and store-and-forward flag."""
    trips = model.register_trips_view(read_trips(spark, data_dir))
    return model.default_summary(trips, by=["puLocationId", "storeAndFwdFlag"])


def model_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null count, cardinality, range and size per trip column, to analyze memory usage."""
    return statistics.column_statistics(
        read_trips(spark, data_dir).select(*TRIP_COLUMNS)
    )


def model_relationship_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, unused keys and key skew for the six trip-to-dimension relationships."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return statistics.relationship_statistics(trips, zones)


def model_hierarchy_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member count and skew for each level of the calendar and geography hierarchies."""
    valid_trips = read_valid_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return statistics.hierarchy_statistics(valid_trips, zones)


def model_table_statistics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report column, row, file and byte counts per table, publishing the star schema if missing."""
    silver = warehouse or Warehouse.scratch(spark)
    publish_star_if_missing(
        silver, read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return statistics.table_statistics(
        {name: silver.table(name) for name in silver.stored_names()}
    )


def stored_partition_statistics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export trips by month, write file statistics to `raw_files` and summarize each partition."""
    bronze = warehouse or Warehouse.scratch(spark)
    partitioned_trips = read_trip_folders(spark, export_raw_trips(spark, data_dir))
    file_stats = bronze.replace(
        "raw_files", statistics.file_statistics(partitioned_trips)
    )
    return statistics.folder_statistics(file_stats)


def secured_trips(
    spark: SparkSession, data_dir: str, principal: str = "analyst_001"
) -> DataFrame:
    """Return the valid trips that the principal is allowed to see."""
    grants = read_input(spark, data_dir, "zone_grants")
    visible = security.filter_visible_trips(
        read_valid_trips(spark, data_dir), grants, principal
    )
    columns = (
        "vendor_key",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "total_amount",
    )
    return visible.select(col("pickup_zone_id").alias("zone_id"), *columns)


def secured_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the grants by reporting the zones, trips and revenue visible to each principal."""
    grants = read_input(spark, data_dir, "zone_grants")
    return security.audit_visibility(read_valid_trips(spark, data_dir), grants)
