"""Backfill location keys in existing fact rows for late-arriving zones.

A null key does not identify its zone, so the zone is recovered from the source trips. These are
joined to the fact table on all core columns, and only files with matching rows are rewritten.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, when

from meterline.functions.trips import ROLES
from meterline.operators.joins import (
    join_null_safe,
    lookup_dimension,
    prefilter_by_key_hash,
)
from meterline.operators.numbering import with_copy_numbers
from meterline.operators.staging import checkpoint_to_parquet
from meterline.silver.fact import (
    CORE_COLUMNS,
    FACT_TRIPS,
    LOCATION_KEYS,
    build_core_rows,
)
from meterline.silver.locations import DIM_LOCATION, zone_ids
from meterline.sources.table_files import replace_rows
from meterline.sources.warehouse import Warehouse

_NEW_KEY_COLUMNS = {key: f"new_{key}" for key in LOCATION_KEYS}


def backfill_location_keys(silver: Warehouse, trips: DataFrame) -> None:
    """Fill null keys from `dim_location` in the fact table built from `trips`.

    No other values change. Rows that differ only by trip ID are assigned the sorted new keys in
    ID order. Only keys the fact table does not yet reference count as new, so this is idempotent.
    """
    silver.finish_swap(FACT_TRIPS)
    fact = silver.table(FACT_TRIPS)
    dim_location = silver.table(DIM_LOCATION)
    key_updates = checkpoint_to_parquet(
        _compute_new_keys(
            build_core_rows(trips, dim_location), _get_referenced_location_keys(silver)
        )
    )
    if key_updates.isEmpty():
        return
    candidates = checkpoint_to_parquet(
        prefilter_by_key_hash(fact, key_updates, CORE_COLUMNS)
    )
    numbered = with_copy_numbers(candidates, "copy", CORE_COLUMNS, "trip_id")
    rekeyed = checkpoint_to_parquet(
        join_null_safe(numbered, key_updates, CORE_COLUMNS)
        .filter("copy > last_copy - count AND copy <= last_copy")
        .withColumns({key: col(new_key) for key, new_key in _NEW_KEY_COLUMNS.items()})
        .select(*fact.columns)
    )
    replace_rows(
        silver,
        FACT_TRIPS,
        rekeyed.select("trip_id"),
        rekeyed,
        where=_has_null_location_key(),
    )
    _get_referenced_location_keys(silver)


def build_rollout_report(silver: Warehouse, previous_zones: DataFrame) -> DataFrame:
    """Return fact rows with their boroughs, flagging those with a zone not in `previous_zones`."""
    previous_ids = zone_ids(previous_zones, "location_id").withColumn(
        "was_listed", lit(True)
    )
    dim_location = silver.table(DIM_LOCATION).join(previous_ids, "location_id", "left")
    dim_location = dim_location.withColumn("is_new", isnull("was_listed"))
    fact = silver.table(FACT_TRIPS)
    for role in ROLES:
        aliases = {f"{role}_borough": "borough", f"{role}_is_new": "is_new"}
        fact = lookup_dimension(
            fact, f"{role}_location_key", dim_location, "location_key", **aliases
        )
    return fact.select(
        *(
            "trip_id",
            "pickup_datetime",
            "dropoff_datetime",
            "total_amount",
            *LOCATION_KEYS,
        ),
        *("pickup_borough", "dropoff_borough"),
        expr("(pickup_is_new OR dropoff_is_new) IS TRUE").alias("is_rekeyed"),
    )


def _has_null_location_key() -> Column:
    return expr(" OR ".join(f"{key} IS NULL" for key in LOCATION_KEYS))


def _get_referenced_location_keys(silver: Warehouse) -> list[int]:
    """The fact's filled location keys, each of which must have exactly one dimension row."""
    fact_keys = silver.table(FACT_TRIPS).select(
        explode(array(*LOCATION_KEYS)).alias("location_key")
    )
    dim_counts = silver.table(DIM_LOCATION).groupBy("location_key").count()
    rows_per_key = dict(
        fact_keys.dropna().distinct().join(dim_counts, "location_key", "left").collect()
    )
    if invalid_keys := sorted(
        key for key, row_count in rows_per_key.items() if row_count != 1
    ):
        raise ValueError(
            f"the location keys {invalid_keys} do not have exactly one dimension row"
        )
    return list(rows_per_key)


def _compute_new_keys(core_rows: DataFrame, referenced_keys: list[int]) -> DataFrame:
    """Map existing rows to new keys, each applying to `count` duplicates ending at `last_copy`."""
    existing_keys = {
        key: when(col(key).isin(referenced_keys), col(key)) for key in LOCATION_KEYS
    }
    compared = core_rows.withColumns(
        {new_key: col(key) for key, new_key in _NEW_KEY_COLUMNS.items()} | existing_keys
    )
    has_new_key = expr(
        " OR ".join(
            f"NOT {key} <=> {new_key}" for key, new_key in _NEW_KEY_COLUMNS.items()
        )
    )
    candidates = prefilter_by_key_hash(
        compared.filter(_has_null_location_key()),
        compared.filter(has_new_key),
        CORE_COLUMNS,
    )
    window = Window.partitionBy(*CORE_COLUMNS).orderBy(*_NEW_KEY_COLUMNS.values())
    key_counts = candidates.groupBy(*CORE_COLUMNS, *_NEW_KEY_COLUMNS.values()).count()
    return key_counts.withColumn("last_copy", F.sum("count").over(window)).filter(
        has_new_key
    )
