"""The location dimension: the zone lookup with a surrogate key.

A city has a few hundred zones regardless of trip volume, so an unpartitioned window assigns keys.

A full refresh reassigns the keys and replaces both the dimension and the fact table. Loads that
retain existing fact rows extend the dimension instead, so surrogate keys stay stable.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    zeroifnull,
)

from meterline.operators.joins import lookup_dimension
from meterline.operators.ranking import latest_per_key
from meterline.operators.staging import checkpointed
from meterline.schemas import ZONE
from meterline.sources.warehouse import Warehouse

DIM_LOCATION = "dim_location"
INCREMENTAL_DIM_LOCATION = "dim_location_incremental"
UNUSABLE_ZONE_LINES = "unusable_zone_lines"

LABEL_COLUMNS = ("borough", "zone", "service_zone")


def _rename_zone_columns(zones: DataFrame) -> DataFrame:
    return zones.select(*ZONE.names).toDF("location_id", *LABEL_COLUMNS)


def zone_ids(zones: DataFrame, name: str = "zone_id") -> DataFrame:
    """Select the lookup's zone IDs, aliased as `name`."""
    return zones.select(col("LocationID").alias(name))


def filter_known_zones(df: DataFrame, zones: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every given column matches a zone ID in the lookup."""
    for column in columns:
        df = df.join(zone_ids(zones, column), column, "left_semi")
    return df


def with_pickup_borough(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the `borough` of `pickup_zone_id`, or null if the zone is not in the lookup."""
    return lookup_dimension(
        df, "pickup_zone_id", zones, "LocationID", borough="Borough"
    )


def location_dimension(zones: DataFrame) -> DataFrame:
    """Build one row per zone, assigning `location_key` from 1 in zone ID order."""
    surrogate_key = row_number().over(Window.orderBy("location_id")).cast("long")
    return _rename_zone_columns(zones).select(surrogate_key.alias("location_key"), "*")


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """A raw lookup without null or repeated ids.

    The last line of an id wins. The bronze lookup has no line numbers, but is one file in their
    order.
    """
    if "line_no" not in zones.columns:
        zones = zones.withColumn("line_no", monotonically_increasing_id())
    return latest_per_key(
        zones.dropna(subset="LocationID"), ["LocationID"], ["line_no"]
    )


def _validate_location_ids(zones: DataFrame) -> DataFrame:
    row_count, id_count = zones.agg(count("*"), count_distinct("LocationID")).first()
    if row_count != id_count:
        raise ValueError(
            f"{row_count - id_count} of {row_count} zones have a null or repeated LocationID"
        )
    return zones


def publish_location_dimension(silver: Warehouse, zones: DataFrame) -> DataFrame:
    """Replace `dim_location`. A null or repeated id is refused, as it would multiply fact rows."""
    return silver.replace(
        DIM_LOCATION, location_dimension(_validate_location_ids(zones))
    )


def extend_location_dimension(
    silver: Warehouse, zones: DataFrame, name: str = DIM_LOCATION
) -> DataFrame:
    """Upsert zones into the dimension, preserving existing keys. Create the table if missing."""
    if not silver.exists(name):
        return silver.replace(name, location_dimension(_validate_location_ids(zones)))
    merged = merge_locations(silver.table(name), _validate_location_ids(zones))
    return silver.replace(name, merged.drop("status"))


def to_zone_lookup(dim_location: DataFrame) -> DataFrame:
    """Convert the dimension to the zone lookup schema."""
    return dim_location.select("location_id", *LABEL_COLUMNS).toDF(*ZONE.names)


def merge_locations(dim_location: DataFrame, zones: DataFrame) -> DataFrame:
    """Merge a new zone lookup snapshot into the dimension, adding each row's change `status`.

    Fact rows reference the surrogate keys, so these never change: retired zones are retained, and
    new zones get keys after the current maximum.
    """
    target = dim_location.select(
        "location_key", "location_id", struct(*LABEL_COLUMNS).alias("old")
    )
    source = _rename_zone_columns(zones).select(
        "location_id", struct(*LABEL_COLUMNS).alias("new")
    )
    max_key = zeroifnull(F.max("location_key").over(Window.partitionBy()))
    next_key = max_key + count_if(isnull("old")).over(Window.orderBy("location_id"))
    status = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "retired")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return target.join(source, "location_id", "full").select(
        coalesce("location_key", next_key).alias("location_key"),
        "location_id",
        *[coalesce("new", "old")[label].alias(label) for label in LABEL_COLUMNS],
        status.alias("status"),
    )


def upsert_zone_lookup(silver: Warehouse, zone_records: DataFrame) -> DataFrame:
    """Upsert parsed zone records into `dim_location` and return it with each row's `status`.

    Records with a null ID are quarantined.
    """
    silver.replace(UNUSABLE_ZONE_LINES, zone_records.filter(isnull("LocationID")))
    zones = deduplicate_zones(zone_records)
    merged = checkpointed(merge_locations(silver.table(DIM_LOCATION), zones))
    silver.replace(DIM_LOCATION, merged.drop("status"))
    return merged
