"""Trip fact table: one row per valid trip, with dimension keys, measures and a sequential ID."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_seconds

from meterline.bronze.incremental import load_new_deliveries
from meterline.functions.calendar import (
    MINUTE,
    epoch_period,
    is_holiday,
    time_key,
    time_period,
)
from meterline.functions.trips import (
    DEFAULT_LIMITS,
    MEASURES,
    ROLES,
    TripLimits,
    valid_trips,
    with_measures,
)
from meterline.operators.joins import lookup_dimension
from meterline.operators.numbering import with_row_numbers
from meterline.silver.codes import (
    PAYMENT_TYPES,
    RATE_CODES,
    TRIP_TYPES,
    VENDORS,
    build_code_dimension,
)
from meterline.silver.locations import DIM_LOCATION
from meterline.silver.times import DIM_TIME, build_hourly_key_bitmaps, with_time_keys
from meterline.sources.warehouse import Warehouse

FACT_TRIPS = "fact_trips"
INCREMENTAL_FACT = "fact_trips_incremental"

# Fact table columns after `trip_id`, in published order.
FACT_COLUMNS = (
    "pickup_time_key",
    "dropoff_time_key",
    "pickup_location_key",
    "dropoff_location_key",
    "vendor_key",
    "payment_type_key",
    "rate_code_key",
    "trip_type_key",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "speed_mph",
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "total_amount",
    "cost_per_mile",
    "tip_percentage",
    "pickup_datetime",
    "dropoff_datetime",
)
TRIP_ORDER = ("pickup_datetime", "dropoff_datetime", "pickup_location_key")

# Maps each time key to its source timestamp column.
TIME_KEYS = {f"{role}_time_key": f"{role}_datetime" for role in ROLES}

LOCATION_KEYS = tuple(f"{role}_location_key" for role in ROLES)

# Time keys and measures are derived from these columns, so they never affect the sort order.
CORE_COLUMNS = [name for name in FACT_COLUMNS if name not in TIME_KEYS | MEASURES]

# Label columns that reports use from each code dimension.
_CODE_LABELS = {
    VENDORS: ("vendor_name",),
    PAYMENT_TYPES: ("payment_type_name", "payment_category"),
    RATE_CODES: ("rate_code_name", "is_airport_rate"),
    TRIP_TYPES: ("trip_type_name",),
}


def build_core_rows(
    trips: DataFrame,
    dim_location: DataFrame,
    limits: TripLimits = DEFAULT_LIMITS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add location keys to valid batch or streaming trips and select `keep` plus the core columns.

    Trips in unknown zones are retained with a null location key.
    """
    df = valid_trips(trips, limits)
    # Grouping tells the optimizer the IDs are unique, so it can drop the join if the key is unused.
    location_lookup = dim_location.groupBy("location_id").agg(
        F.min("location_key").alias("key")
    )
    for role in ROLES:
        aliases = {f"{role}_location_key": "key"}
        df = lookup_dimension(
            df, f"{role}_zone_id", location_lookup, "location_id", **aliases
        )
    return df.select(*keep, *CORE_COLUMNS)


def with_derived_columns(
    core_df: DataFrame, hourly_bitmaps: DataFrame | None = None
) -> DataFrame:
    """Add measures and time keys, looking keys up in `build_hourly_key_bitmaps` output if given."""
    if hourly_bitmaps is None:
        keyed_df = core_df.withColumns(
            {key: time_key(column) for key, column in TIME_KEYS.items()}
        )
    else:
        keyed_df = with_time_keys(core_df, hourly_bitmaps, **TIME_KEYS)
    return with_measures(keyed_df)


def build_numbered_rows(
    trips: DataFrame,
    dim_location: DataFrame,
    limits: TripLimits = DEFAULT_LIMITS,
    after: int = 0,
) -> DataFrame:
    """Build the core rows with a sequential `trip_id` in pickup order, starting at `after + 1`.

    Derived columns are added later to keep them out of the row-numbering shuffle.
    """
    core_df = build_core_rows(trips, dim_location, limits)
    pickup_minute = epoch_period("pickup_datetime", MINUTE)
    return with_row_numbers(core_df, "trip_id", TRIP_ORDER, pickup_minute, after)


def build_trip_fact(
    trips: DataFrame,
    dim_location: DataFrame,
    dim_time: DataFrame | None = None,
    limits: TripLimits = DEFAULT_LIMITS,
    after: int = 0,
) -> DataFrame:
    """Build the full fact table, with IDs starting at `after + 1`, without publishing it."""
    numbered_df = build_numbered_rows(trips, dim_location, limits, after)
    hourly_bitmaps = None if dim_time is None else build_hourly_key_bitmaps(dim_time)
    return with_derived_columns(numbered_df, hourly_bitmaps).select(
        "trip_id", *FACT_COLUMNS
    )


def publish_fact(
    silver: Warehouse, trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Overwrite `fact_trips` using published dimensions, and report bronze and fact row counts."""
    numbered_df = build_numbered_rows(trips, silver.table(DIM_LOCATION), limits)
    return publish_numbered_rows(
        silver, trips, numbered_df, build_hourly_key_bitmaps(silver.table(DIM_TIME))
    )


def publish_numbered_rows(
    silver: Warehouse,
    trips: DataFrame,
    numbered_df: DataFrame,
    hourly_bitmaps: DataFrame,
) -> DataFrame:
    """Add derived columns and write the fact. Only this stage of `publish_fact` needs time keys."""
    fact = with_derived_columns(numbered_df, hourly_bitmaps).select(
        "trip_id", *FACT_COLUMNS
    )
    published = silver.replace(FACT_TRIPS, fact)
    bronze_rows = trips.agg(count("*")).scalar().alias("bronze_rows")
    silver.report(
        FACT_TRIPS,
        published.agg(count("*").alias("fact_rows")).select(bronze_rows, "*"),
    )
    return published


def append_new_trips(
    silver: Warehouse,
    trips: DataFrame,
    dim_location: DataFrame,
    cutoff: datetime | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Append newly landed trips to the incremental fact table, continuing its ID sequence."""

    def build_increment(new_trips: DataFrame) -> DataFrame:
        return build_trip_fact(new_trips, dim_location, after=_last_trip_id(silver))

    load_new_deliveries(
        silver, INCREMENTAL_FACT, trips, build_increment, cutoff, load_no
    )
    return silver.table(INCREMENTAL_FACT)


def _last_trip_id(silver: Warehouse) -> int:
    """Return the max trip ID, or 0. IDs increase across loads, so the last non-empty one has it."""
    for load_no in reversed(silver.loads(INCREMENTAL_FACT)):
        if (
            last_id := silver.load(INCREMENTAL_FACT, load_no)
            .agg(F.max("trip_id"))
            .first()[0]
        ):
            return last_id
    return 0


def as_valid_trips(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Add the zone IDs and `duration_seconds` that valid-trip reports expect to a stored fact."""
    for role in ROLES:
        aliases = {f"{role}_zone_id": "location_id"}
        fact = lookup_dimension(
            fact, f"{role}_location_key", dim_location, "location_key", **aliases
        )
    duration_seconds = unix_seconds("dropoff_datetime") - unix_seconds(
        "pickup_datetime"
    )
    return fact.withColumn("duration_seconds", duration_seconds)


def with_dimension_labels(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return fact rows with dimension labels. Null or unmatched keys produce null labels.

    Time labels are computed with the expressions that populate `dim_time`. This is equivalent to
    joining it, but avoids shuffling two tables that both grow with trip volume.
    """
    label_columns = []
    for codes, column_names in _CODE_LABELS.items():
        dimension = build_code_dimension(fact.sparkSession, codes)
        aliases = {name: name for name in column_names}
        fact = lookup_dimension(
            fact, codes.fact_column, dimension, codes.id_column, **aliases
        )
        label_columns += aliases
    for role in ROLES:
        aliases = {f"{role}_borough": "borough", f"{role}_zone": "zone"}
        fact = lookup_dimension(
            fact, f"{role}_location_key", dim_location, "location_key", **aliases
        )
        label_columns += aliases
    return fact.select(
        "trip_id",
        "pickup_datetime",
        "total_amount",
        *label_columns,
        time_period("pickup_datetime").alias("time_period"),
        is_holiday("pickup_datetime").alias("is_holiday"),
    )
