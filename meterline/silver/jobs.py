"""Silver-layer jobs. Each reads `data_dir` and writes to `warehouse` (default: a scratch one)."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterline.bronze.loads import load_zones, parse_zone_lines
from meterline.defaults import HISTORY_END, RELOAD_DATE, RUN_DATE
from meterline.functions.calendar import utc_literal
from meterline.silver import (
    catalog,
    codes,
    fact,
    layouts,
    locations,
    rekeying,
    star,
    times,
    validation,
)
from meterline.sources.exports import export_zone_file
from meterline.sources.inputs import read_input, read_trips, read_zones
from meterline.sources.raw_files import read_lookup_file
from meterline.sources.warehouse import LOAD_COLUMN, Warehouse


def _dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.location_dimension(read_zones(spark, data_dir))


def dim_time_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish `dim_time`: every pickup and dropoff timestamp with its calendar attributes."""
    silver = warehouse or Warehouse.scratch(spark)
    return times.publish_time_dimension(silver, read_trips(spark, data_dir))


def dim_time_minute_grain(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish `dim_minute`, which has exactly one row for each time key in the fact table."""
    silver = warehouse or Warehouse.scratch(spark)
    return silver.replace(
        times.DIM_MINUTE, times.build_minute_dimension(read_trips(spark, data_dir))
    )


def dim_time_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report row count, nulls, duplicate keys and range of `dim_time`, computing it if missing."""
    if warehouse and warehouse.exists(times.DIM_TIME):
        return times.compute_time_checks(warehouse.table(times.DIM_TIME))
    return times.compute_time_checks(times.time_dimension(read_trips(spark, data_dir)))


def dim_time_latest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the ten latest `dim_time` rows, computing them if the table is missing."""
    if warehouse and warehouse.exists(times.DIM_TIME):
        return times.get_latest_time_rows(warehouse.table(times.DIM_TIME))
    return times.build_latest_time_rows(read_trips(spark, data_dir))


def dim_time_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    history_end: datetime = HISTORY_END,
) -> DataFrame:
    """Build the time dimension from historical trips, then append new timestamps incrementally."""
    silver = warehouse or Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    is_historical = col("landedAt") < utc_literal(history_end)
    times.append_missing_times(silver, trips.filter(is_historical), load_no=1)
    merged = times.append_missing_times(silver, trips.filter(~is_historical))
    return merged.select("datetime", "time_key", LOAD_COLUMN)


def dim_location_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish `dim_location`: the zones with a surrogate key, borough and service zone."""
    silver = warehouse or Warehouse.scratch(spark)
    return locations.publish_location_dimension(silver, read_zones(spark, data_dir))


def dim_location_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the updated zone file into `dim_location`, preserving existing surrogate keys."""
    silver = warehouse or Warehouse.scratch(spark)
    if not silver.exists(locations.DIM_LOCATION):
        dim_location_build(spark, data_dir, silver)
    zone_records = parse_zone_lines(read_input(spark, data_dir, "zone_file_lines"))
    return locations.upsert_zone_lookup(silver, zone_records)


def zone_edition_rollout(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Propagate the updated zone file to the fact table, building the star schema if missing."""
    tables = warehouse or Warehouse.scratch(spark)
    zone_csv = export_zone_file(spark, data_dir)
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    star.publish_star_if_missing(tables, trips, zones)
    load_zones(tables, zone_csv)
    locations.upsert_zone_lookup(
        tables, parse_zone_lines(read_lookup_file(spark, zone_csv))
    )
    rekeying.backfill_location_keys(tables, trips)
    return rekeying.build_rollout_report(tables, zones)


def reference_dims_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the four code dimensions and return the number of trip rows per code."""
    silver = warehouse or Warehouse.scratch(spark)
    codes.publish_code_dimensions(silver, run_date)
    return codes.count_code_usage(silver, read_trips(spark, data_dir))


def fact_trips_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the time and location dimensions, then `fact_trips` with foreign keys to both."""
    silver = warehouse or Warehouse.scratch(spark)
    return star.publish_star(
        silver, read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def fact_trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows enriched with labels from all six dimensions."""
    dim_location = _dim_location(spark, data_dir)
    trip_fact = fact.build_trip_fact(read_trips(spark, data_dir), dim_location)
    return fact.with_dimension_labels(trip_fact, dim_location)


def fact_incremental_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    history_end: datetime = HISTORY_END,
) -> DataFrame:
    """Load historical trips into the fact table, then append later ones, keeping existing IDs."""
    silver = warehouse or Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    dim_location = locations.extend_location_dimension(
        silver, zones, locations.INCREMENTAL_DIM_LOCATION
    )
    fact.append_new_trips(silver, trips, dim_location, history_end)
    return fact.append_new_trips(silver, trips, dim_location)


def fact_partitioned_by_date(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    reload_date: date = RELOAD_DATE,
) -> DataFrame:
    """Partition the fact table by pickup date, reload one date, and summarize each partition."""
    silver = warehouse or Warehouse.scratch(spark)
    dim_location = _dim_location(spark, data_dir)
    layouts.publish_partitioned_by_date(
        silver, fact.build_trip_fact(read_trips(spark, data_dir), dim_location)
    )
    layouts.reload_date(silver, read_trips(spark, data_dir), dim_location, reload_date)
    return layouts.summarize_date_partitions(silver.table(layouts.FACT_BY_DATE))


def fact_clustered_layout(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the fact table Z-ordered by location, plus file statistics; summarize each route."""
    silver = warehouse or Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    dim_location = _dim_location(spark, data_dir)
    clustered = layouts.publish_clustered_by_location(silver, trips, dim_location)
    silver.replace(
        f"{layouts.FACT_BY_LOCATION}_files", layouts.summarize_file_ranges(clustered)
    )
    return layouts.summarize_route_files(clustered)


def silver_quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish 24 data quality checks as `quality_report`, building the star schema if missing."""
    silver = warehouse or Warehouse.scratch(spark)
    star.publish_star_if_missing(
        silver, read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    if not all(silver.exists(code_list.table) for code_list in codes.CODE_LISTS):
        codes.publish_code_dimensions(silver, run_date)
    return validation.publish_quality_report(silver, run_date)


def silver_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Describe every column of every published table, building the star schema if missing."""
    silver = warehouse or Warehouse.scratch(spark)
    star.publish_star_if_missing(
        silver, read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return catalog.describe_tables(silver)
