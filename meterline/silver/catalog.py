"""A catalog of the tables published in a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterline.operators.counting import count_non_nulls
from meterline.operators.reshape import union_all
from meterline.sources.warehouse import Warehouse


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the position, data type, row count and null count for each column of each table."""
    table_names = warehouse.table_names()
    if not table_names:
        raise LookupError(f"{warehouse.database} has no tables")
    counts = union_all(
        count_non_nulls(warehouse.spark.table(warehouse.full_name(name))).select(
            lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )
    null_count = col("row_count") - col("non_null_count")
    return counts.withColumn("null_count", null_count).drop("non_null_count")
