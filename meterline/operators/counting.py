"""Single-pass profiling of multiple columns: non-null counts and foreign key usage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, posexplode

from meterline.functions.text import quoted_column
from meterline.operators.reshape import cells, name_at, union_all

# Maps each group of foreign key columns to a single-column DataFrame of valid integer keys.
Relationships = Mapping[tuple[str, ...], DataFrame]


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, type, row count and non-null count in one pass."""
    names, types = zip(*df.dtypes, strict=True)
    non_null_counts = array(*[count(quoted_column(name)) for name in names])
    counts = df.agg(
        count("*").alias("row_count"), non_null_counts.alias("filled")
    ).select("row_count", posexplode("filled").alias("position", "non_null_count"))
    return counts.select(
        name_at(names).alias("column_name"),
        (col("position") + 1).alias("position"),
        name_at(types).alias("data_type"),
        "row_count",
        "non_null_count",
    )


def foreign_key_columns(relationships: Relationships) -> list[str]:
    """Return the foreign key column names in `position` order."""
    return [column for columns in relationships for column in columns]


def referenced_keys(relationships: Relationships) -> DataFrame:
    """Return every valid `key` for each foreign key column, identified by its `position`."""
    fk_columns = foreign_key_columns(relationships)
    return union_all(
        keys.toDF("key").select(
            explode(lit([fk_columns.index(column) for column in columns])).alias(
                "position"
            ),
            col("key").cast("long"),
        )
        for columns, keys in relationships.items()
    )


def count_key_usage(df: DataFrame, relationships: Relationships) -> DataFrame:
    """Count `rows` per `column_name` and `key`; `is_listed` marks dimension keys, even if unused.

    Both sides are unioned and aggregated once, so dimensions need not be small or have unique keys,
    and partial aggregation reduces a hot key to one row per task.
    """
    fk_columns = foreign_key_columns(relationships)
    used_keys = df.select(cells((col(name).cast("long") for name in fk_columns), "key"))
    dimension_keys = referenced_keys(relationships).withColumn("is_listed", lit(True))
    return (
        union_all([used_keys.withColumn("is_listed", lit(False)), dimension_keys])
        .groupBy("position", "key")
        .agg(
            count_if(~col("is_listed")).alias("rows"),
            F.max("is_listed").alias("is_listed"),
        )
        .select(name_at(fk_columns).alias("column_name"), "key", "rows", "is_listed")
    )
