"""Bronze jobs that read a data directory and write to `warehouse` (a scratch one by default)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterline.bronze import compaction, copies, incremental, loads, uploads
from meterline.bronze.revision_reports import build_version_history
from meterline.bronze.revisions import RevisedTrips
from meterline.defaults import HISTORY_END
from meterline.functions.trips import DROPOFF, PICKUP
from meterline.operators.counting import count_non_nulls
from meterline.schemas import TRIP_COLUMNS
from meterline.sources.exports import export_raw_trips, export_zone_file
from meterline.sources.inputs import read_input, read_trips
from meterline.sources.warehouse import Warehouse


def bronze_trips_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the trips from their year/month partitions into the bronze table, unchanged."""
    bronze = warehouse or Warehouse.scratch(spark)
    return loads.load_trips(bronze, export_raw_trips(spark, data_dir))


def bronze_zones_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the four-column zone lookup CSV into a bronze table."""
    bronze = warehouse or Warehouse.scratch(spark)
    return loads.load_zones(bronze, export_zone_file(spark, data_dir))


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest pickup/dropoff time pairs as a preview of a load."""
    return loads.preview(read_trips(spark, data_dir), [PICKUP, DROPOFF])


def bronze_incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    history_end: datetime = HISTORY_END,
) -> DataFrame:
    """Run a backfill, an incremental load, and a catch-up load for data that landed meanwhile."""
    bronze = warehouse or Warehouse.scratch(spark)
    for cutoff in (history_end, None, None):
        incremental.load_new_trips(bronze, read_trips(spark, data_dir), cutoff)
    return bronze.table(incremental.LANDED_TRIPS)


def uploads_conform(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Conform JSON uploads to the bronze schema, and quarantine lines that are not JSON objects."""
    bronze = warehouse or Warehouse.scratch(spark)
    return uploads.load_uploads(bronze, read_input(spark, data_dir, "trip_uploads"))


def uploads_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the uploads, and when each first appeared."""
    return uploads.profile_json_fields(read_input(spark, data_dir, "trip_uploads"))


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append uploads to the bronze trips with schema evolution, and count non-nulls per column."""
    bronze = warehouse or Warehouse.scratch(spark)
    uploads.init_evolving_table(bronze, read_trips(spark, data_dir))
    evolved_table = uploads.append_uploads(
        bronze, read_input(spark, data_dir, "trip_uploads"), load_no=2
    )
    is_added = ~col("column_name").isin(*TRIP_COLUMNS)
    return count_non_nulls(evolved_table).select(
        "column_name", is_added.alias("is_added"), "row_count", "non_null_count"
    )


def trips_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all revisions into the stored bronze trips, and return the merged table."""
    revised_trips = RevisedTrips(warehouse or Warehouse.scratch(spark)).start(
        read_trips(spark, data_dir)
    )
    revised_trips.merge(read_input(spark, data_dir, "trip_revisions"))
    return revised_trips.read()


def bronze_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create a version of the bronze trips per revision batch, and report the changes in each."""
    revised_trips = RevisedTrips(warehouse or Warehouse.scratch(spark)).start(
        read_trips(spark, data_dir)
    )
    revised_trips.merge_by_batch_date(read_input(spark, data_dir, "trip_revisions"))
    return build_version_history(revised_trips)


def trips_deduplicate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the deduplicated trips, flagging keys that still have multiple rows."""
    bronze = warehouse or Warehouse.scratch(spark)
    return bronze.replace(
        copies.DISTINCT_TRIPS, copies.deduplicate_trips(read_trips(spark, data_dir))
    )


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target_bytes: int = compaction.TARGET_BYTES,
) -> DataFrame:
    """Write trips to monthly partitions by source file, compact them, and compare file statistics."""
    bronze = warehouse or Warehouse.scratch(spark)
    uncompacted = compaction.write_by_source_file(bronze, read_trips(spark, data_dir))
    sizes_before = compaction.get_partition_sizes(uncompacted, "before")
    compacted = compaction.compact_table(bronze, compaction.MONTHLY_TRIPS, target_bytes)
    return compaction.build_compaction_report(sizes_before, compacted)
