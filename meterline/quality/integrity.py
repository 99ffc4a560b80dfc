"""Referential integrity checks against dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from meterline.functions.numbers import integer_from_text
from meterline.operators.counting import (
    Relationships,
    referenced_keys,
    foreign_key_columns,
)
from meterline.operators.reshape import cells, name_at
from meterline.silver.codes import CODE_LISTS, build_code_dimension

LOCATION_COLUMNS = ("puLocationId", "doLocationId")


def trip_relationships(zones: DataFrame) -> Relationships:
    """Map the six foreign key columns of a bronze trip to their dimension keys."""
    relationships = {
        (codes.trip_column,): build_code_dimension(zones.sparkSession, codes).select(
            codes.id_column
        )
        for codes in CODE_LISTS
    }
    return relationships | {LOCATION_COLUMNS: zones.select("LocationID")}


def find_orphan_keys(trips: DataFrame, relationships: Relationships) -> DataFrame:
    """Return raw non-null keys that have no dimension row, with row counts and landing times."""
    fk_cols = foreign_key_columns(relationships)
    unpivoted = trips.select(
        "landedAt", cells(col(name).cast("string") for name in fk_cols)
    )
    key_stats = (
        unpivoted.dropna(subset="value")
        .groupBy("position", "value")
        .agg(
            count("*").alias("row_count"),
            F.min("landedAt").alias("first_landed"),
            F.max("landedAt").alias("last_landed"),
        )
        .withColumn("key", integer_from_text(col("value")))
    )
    # Avoid an anti join: Spark would push it below the aggregation and parse the key of every row.
    dim_keys = referenced_keys(relationships).withColumn("is_listed", lit(True))
    orphans = key_stats.join(dim_keys, ["position", "key"], "left").filter(
        isnull("is_listed")
    )
    return orphans.select(
        name_at(fk_cols).alias("column_name"),
        col("value").alias("orphan_value"),
        "row_count",
        "first_landed",
        "last_landed",
    )
