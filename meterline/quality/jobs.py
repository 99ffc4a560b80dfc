"""Data quality jobs over a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterline.defaults import RUN_DATE, RUN_TIME
from meterline.functions.calendar import HOUR
from meterline.functions.trips import ROUTE_COLUMNS, filter_trips_with_route
from meterline.operators.sketches import estimate_distinct_counts
from meterline.quality import (
    discovery,
    integrity,
    monitoring,
    outliers,
    profiling,
    reconciliation,
)
from meterline.schemas import (
    CATEGORICAL_COLUMNS,
    FOLDER_COLUMNS,
    TRIP_COLUMNS,
    TRIP_KEY,
)
from meterline.sources.inputs import (
    read_input,
    read_trips,
    read_valid_trips,
    read_zones,
)
from meterline.sources.warehouse import Warehouse


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each trip column per monthly partition."""
    return profiling.completeness(
        read_trips(spark, data_dir), FOLDER_COLUMNS, TRIP_COLUMNS
    )


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical column's ten most frequent values, to show skew and misspellings."""
    return profiling.top_values(read_trips(spark, data_dir), CATEGORICAL_COLUMNS)


def monthly_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's drift between consecutive monthly partitions."""
    trips = read_trips(spark, data_dir)
    return profiling.distribution_drift(trips, FOLDER_COLUMNS, CATEGORICAL_COLUMNS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each trip column without shuffling its values."""
    return estimate_distinct_counts(read_trips(spark, data_dir), TRIP_COLUMNS)


def column_dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score dependencies between categorical columns to suggest hierarchies and rules."""
    return discovery.find_column_dependencies(
        read_trips(spark, data_dir), CATEGORICAL_COLUMNS
    )


def key_inclusion_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys across trips, zones and grants by value overlap."""
    table_names = ("green_trips", "taxi_zones", "zone_grants")
    return discovery.find_inclusion_dependencies(
        {name: read_input(spark, data_dir, name) for name in table_names}
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes and location IDs that have no dimension row, with counts and landing times."""
    relationships = integrity.trip_relationships(read_zones(spark, data_dir))
    return integrity.find_orphan_keys(read_trips(spark, data_dir), relationships)


def rejected_trips_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the full rows rejected from the fact table, and list each with all its reasons."""
    silver = warehouse or Warehouse.scratch(spark)
    rejected = reconciliation.rejected_trips(read_trips(spark, data_dir))
    quarantined = silver.replace(reconciliation.REJECTED_TRIPS, rejected)
    return quarantined.select(
        "sourceFile", *TRIP_KEY, "tripDistance", "totalAmount", "reasons"
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded into the fact table and rejected by each rule, per source file."""
    return reconciliation.reconcile_source_files(read_trips(spark, data_dir))


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each date in the daily report back to its source files."""
    return reconciliation.daily_lineage(read_valid_trips(spark, data_dir))


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose total differs from the sum of their charges by more than a cent."""
    return reconciliation.find_total_mismatches(read_trips(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they cancel. The fact table drops refunds but keeps charges."""
    return reconciliation.match_refunds(read_trips(spark, data_dir))


def speed_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose speed is over three standard deviations from their pickup zone's mean."""
    speeds = read_valid_trips(spark, data_dir).select(
        col("pickup_zone_id").alias("zone_id"),
        "pickup_datetime",
        "dropoff_datetime",
        (col("trip_distance") * HOUR / col("duration_seconds")).alias("mph"),
    )
    return outliers.zscore_outliers(speeds, ["zone_id"], "mph")


def fare_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is outside the IQR fences for their route."""
    trips = filter_trips_with_route(read_valid_trips(spark, data_dir))
    fares = trips.select(*ROUTE_COLUMNS, "pickup_datetime", "fare_amount")
    return outliers.iqr_outliers(fares, ROUTE_COLUMNS, "fare_amount")


def data_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Measure data freshness per vendor, ignoring future-dated pickups caused by clock skew."""
    return monitoring.vendor_freshness(read_trips(spark, data_dir), as_of)


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's ten longest gaps between pickups, to spot outages and missing files."""
    return monitoring.find_longest_pickup_gaps(read_trips(spark, data_dir))


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily trip counts up to `run_date`, flagging those far from the weekday's baseline."""
    return monitoring.detect_volume_anomalies(
        read_valid_trips(spark, data_dir), run_date
    )
