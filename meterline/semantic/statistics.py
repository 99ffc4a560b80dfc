"""Memory usage statistics for model tables, columns, hierarchies, relationships and partitions."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    month,
    octet_length,
    try_divide,
    when,
    year,
    zeroifnull,
)

from meterline.functions.numbers import sum_or_zero
from meterline.functions.trips import PICKUP, zone_id
from meterline.gold.rollups import calendar_rollup, geography_rollup
from meterline.operators.counting import count_key_usage
from meterline.operators.reshape import cells, name_at, union_all
from meterline.quality.integrity import LOCATION_COLUMNS, trip_relationships
from meterline.schemas import FOLDER_COLUMNS
from meterline.sources.literals import create_literal_df

# Spark type -> (family of min/max columns it populates, size in bytes or None if variable).
_TYPE_FAMILIES = {
    "int": ("number", 4),
    "double": ("number", 8),
    "timestamp": ("time", 8),
    "string": ("text", None),
}
_FAMILY_TYPES = {"number": "double", "time": "timestamp", "text": "string"}


def _family_statistics(df: DataFrame, family: str, columns: list[str]) -> DataFrame:
    unpivoted = df.select(
        cells(col(name).cast(_FAMILY_TYPES[family]) for name in columns)
    )
    text_bytes = octet_length("value") if family == "text" else lit(0)
    return (
        unpivoted.dropna()
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("filled"),
            count("*").alias("distinct_count"),
            F.min("value").alias(f"min_{family}"),
            F.max("value").alias(f"max_{family}"),
            F.sum(text_bytes * col("count")).alias("text_bytes"),
        )
        .withColumn("column_name", name_at(columns))
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute null count, exact cardinality, range, uncompressed size and size share per column.

    Columns of the same type family are unpivoted and aggregated together. Each column is read once,
    and only its distinct values are shuffled.
    """
    column_specs = [(name, *_TYPE_FAMILIES[dtype]) for name, dtype in df.dtypes]
    family_columns = defaultdict(list)
    for name, family, _ in column_specs:
        family_columns[family].append(name)
    schema = "column_name string, family string, size int"
    column_metadata = create_literal_df(df.sparkSession, column_specs, schema)
    stats = union_all(
        _family_statistics(df, family, names)
        for family, names in family_columns.items()
    )

    def build_bound_column(bound: str, family: str) -> Column:
        name = f"{bound}_{family}"
        value = col(name) if family in family_columns else lit(None)
        return value.cast(_FAMILY_TYPES[family]).alias(name)

    row_count = df.agg(count("*")).scalar()
    column_bytes = coalesce(col("size") * col("filled"), col("text_bytes"), lit(0))
    table_bytes = F.sum(column_bytes).over(Window.partitionBy())
    return column_metadata.join(stats, "column_name", "left").select(
        "column_name",
        row_count.alias("row_count"),
        (row_count - zeroifnull("filled")).alias("null_count"),
        zeroifnull("distinct_count").alias("distinct_count"),
        *[
            build_bound_column(bound, family)
            for family in _FAMILY_TYPES
            for bound in ("min", "max")
        ],
        column_bytes.alias("plain_bytes"),
        try_divide(column_bytes, table_bytes).alias("byte_share"),
    )


def relationship_statistics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count used, missing and unused keys and the maximum rows per key for each foreign key."""
    relationships = trip_relationships(zones)
    usage = count_key_usage(
        trips.withColumns({name: zone_id(name) for name in LOCATION_COLUMNS}),
        relationships,
    )
    in_dimension = col("is_listed")
    is_used = isnotnull("key") & (col("rows") > 0)

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("rows"))

    # Add placeholder rows so a relationship is reported even when both sides are empty.
    placeholders = [(name,) for columns in relationships for name in columns]
    return (
        union_all(
            [
                usage,
                create_literal_df(
                    trips.sparkSession, placeholders, "column_name string"
                ),
            ]
        )
        .groupBy("column_name")
        .agg(
            count_if(in_dimension).alias("dimension_keys"),
            count_if(is_used).alias("used_keys"),
            count_if(is_used & ~in_dimension).alias("missing_keys"),
            sum_or_zero(row_count_if(is_used & ~in_dimension)).alias("missing_rows"),
            count_if(in_dimension & ~is_used).alias("unused_keys"),
            sum_or_zero(row_count_if(isnull("key"))).alias("null_rows"),
            zeroifnull(F.max(row_count_if(is_used))).alias("max_rows_per_key"),
        )
    )


def hierarchy_statistics(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count members with trips per hierarchy level, with their minimum and maximum trip counts."""
    calendar = calendar_rollup(valid_trips).withColumn("hierarchy", lit("calendar"))
    geography = geography_rollup(valid_trips, zones).withColumnRenamed(
        "role", "hierarchy"
    )
    members = union_all([calendar, geography]).filter(col("level") != "all")
    return members.groupBy("hierarchy", "level").agg(
        count("*").alias("members"),
        F.min("trip_count").alias("min_trips"),
        F.max("trip_count").alias("max_trips"),
        (F.max("trip_count") / F.sum("trip_count")).alias("heaviest_share"),
    )


def table_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each stored table's column and row counts, and its non-empty file count and size."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        file_stats = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
        return file_stats.agg(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            sum_or_zero("count").alias("row_count"),
            count("*").alias("file_count"),
            sum_or_zero("file_size").alias("stored_bytes"),
        )

    total_bytes = F.sum("stored_bytes").over(Window.partitionBy())
    return union_all(
        summarize_table(name, df) for name, df in tables.items()
    ).withColumns(
        {
            "bytes_per_row": try_divide("stored_bytes", "row_count"),
            "byte_share": try_divide("stored_bytes", total_bytes),
        }
    )


def file_statistics(partitioned_trips: DataFrame) -> DataFrame:
    """Report each file's size, row count, pickup range and count of rows in the wrong partition."""
    is_misfiled = (year(PICKUP) != col("puYear")) | (month(PICKUP) != col("puMonth"))
    file_columns = [
        col(f"_metadata.{name}").alias(name) for name in ("file_name", "file_size")
    ]
    return partitioned_trips.groupBy(*FOLDER_COLUMNS, *file_columns).agg(
        count("*").alias("row_count"),
        F.min(PICKUP).alias("min_pickup"),
        F.max(PICKUP).alias("max_pickup"),
        count_if(is_misfiled).alias("misfiled_rows"),
    )


def folder_statistics(file_stats: DataFrame) -> DataFrame:
    """Aggregate file statistics per partition; `skew` is its row count divided by the mean."""
    row_count = F.sum("row_count")
    return file_stats.groupBy(*FOLDER_COLUMNS).agg(
        row_count.alias("row_count"),
        (row_count / avg(row_count).over(Window.partitionBy())).alias("skew"),
        F.min("min_pickup").alias("min_pickup"),
        F.max("max_pickup").alias("max_pickup"),
        F.sum("misfiled_rows").alias("misfiled_rows"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("stored_bytes"),
    )
