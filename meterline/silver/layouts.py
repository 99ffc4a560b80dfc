"""Fact table layouts for data skipping: date partitioning and Z-order clustering."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    to_date,
    to_timestamp,
    xxhash64,
)

from meterline.functions.numbers import sum_or_zero
from meterline.functions.trips import PICKUP, is_valid
from meterline.operators.joins import broadcast_if_small, join_null_safe
from meterline.operators.running import with_preceding_sum
from meterline.operators.staging import checkpoint_with_metrics
from meterline.session import get_rows_per_task
from meterline.silver.fact import LOCATION_KEYS, build_core_rows, build_trip_fact
from meterline.sources.warehouse import Warehouse

FACT_BY_DATE = "fact_trips_by_date"
FACT_BY_LOCATION = "fact_trips_by_location"

Z_ORDER_BITS = 16


def publish_partitioned_by_date(silver: Warehouse, fact: DataFrame) -> DataFrame:
    """Write the fact table partitioned by pickup date.

    ID assignment already split the rows into equally sized, contiguous time ranges. Without another
    shuffle, a low-volume date therefore gets one file and a high-volume date gets many.
    """
    fact_with_date = fact.withColumn("pickup_date", to_date("pickup_datetime"))
    return silver.replace(FACT_BY_DATE, fact_with_date, partition_by=["pickup_date"])


def read_date_range(silver: Warehouse, start_date: date, end_date: date) -> DataFrame:
    """Read the trips in an inclusive date range, pruning all other partitions."""
    return silver.table(FACT_BY_DATE).filter(
        col("pickup_date").between(start_date, end_date)
    )


def reload_date(
    silver: Warehouse, trips: DataFrame, dim_location: DataFrame, day: date
) -> None:
    """Rebuild one date partition from bronze, leaving other partitions unchanged.

    Trip IDs start at the partition's previous minimum ID. If its row count has grown, they start
    after the table's maximum ID instead, to stay unique. An interrupted reload is completed first.
    """
    silver.finish_swap(FACT_BY_DATE)
    start = to_timestamp(lit(day.isoformat()))
    date_filter = (col(PICKUP) >= start) & (col(PICKUP) < start + timedelta(days=1))
    valid_trips = trips.filter(date_filter & is_valid())
    existing_count, min_id = (
        read_date_range(silver, day, day).agg(count("*"), F.min("trip_id")).first()
    )
    if existing_count and valid_trips.count() <= existing_count:
        id_offset = min_id - 1
    else:
        id_offset = silver.table(FACT_BY_DATE).agg(F.max("trip_id")).first()[0] or 0
    reloaded = build_trip_fact(valid_trips, dim_location, after=id_offset)
    silver.replace_partition(FACT_BY_DATE, reloaded, "pickup_date", str(day))


def summarize_date_partitions(fact_by_date: DataFrame) -> DataFrame:
    """Return the trip count, total amount and trip ID range for each date partition."""
    return fact_by_date.groupBy("pickup_date").agg(
        count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_amount"),
        F.min("trip_id").alias("min_trip_id"),
        F.max("trip_id").alias("max_trip_id"),
    )


def z_value(*columns: str) -> Column:
    """Interleave the columns' low bits, first column least significant, treating null as 0."""
    shifted_bits = (
        f"shiftleft(bigint(getbit(zeroifnull({name}), {bit})), {bit * len(columns) + index})"
        for index, name in enumerate(columns)
        for bit in range(Z_ORDER_BITS)
    )
    return expr(" | ".join(shifted_bits))


def publish_clustered_by_location(
    silver: Warehouse,
    trips: DataFrame,
    dim_location: DataFrame,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Build and write the fact table Z-ordered by location keys, with one Z-value range per file.

    Cumulative trip counts give each route a range of row positions, and each trip is hashed by ID
    into that range. This balances file sizes, spreads skewed routes across several files, and
    avoids recomputing the fact table and its IDs to sample range boundaries.
    """
    routes = build_core_rows(trips, dim_location).groupBy(*LOCATION_KEYS).count()
    route_counts, metrics = checkpoint_with_metrics(
        routes.withColumn("z_value", z_value(*LOCATION_KEYS)),
        total=sum_or_zero("count"),
    )
    rows_per_file = rows_per_file or get_rows_per_task(silver.spark, metrics["total"])
    num_files = max(math.ceil(metrics["total"] / rows_per_file), 1)
    z_bucket = shiftright("z_value", Z_ORDER_BITS)
    route_offsets = with_preceding_sum(
        route_counts, "before", "count", "z_value", z_bucket
    )

    fact = build_trip_fact(trips, dim_location)
    position = col("before") + pmod(xxhash64("trip_id"), col("count"))
    clustered = (
        join_null_safe(fact, broadcast_if_small(route_offsets), LOCATION_KEYS)
        .repartitionById(num_files, floor(position / rows_per_file).cast("int"))
        .select(*fact.columns, "z_value")
        .sortWithinPartitions("z_value", "trip_id")
    )
    return silver.replace(FACT_BY_LOCATION, clustered)


def summarize_file_ranges(fact_by_location: DataFrame) -> DataFrame:
    """Return each file's row count and min/max statistics for the location keys and `z_value`."""
    min_max_exprs = [
        agg_func(column).alias(f"{agg_func.__name__}_{column}")
        for column in (*LOCATION_KEYS, "z_value")
        for agg_func in (F.min, F.max)
    ]
    by_file = fact_by_location.groupBy(col("_metadata.file_name").alias("file_name"))
    return by_file.agg(count("*").alias("row_count"), *min_max_exprs)


def summarize_route_files(fact_by_location: DataFrame) -> DataFrame:
    """Return the trip count, total amount and file count for each pair of location keys."""
    return fact_by_location.groupBy(*LOCATION_KEYS, "z_value").agg(
        count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_amount"),
        count_distinct("_metadata.file_name").alias("file_count"),
    )
