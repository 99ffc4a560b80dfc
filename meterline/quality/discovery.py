"""Discover functional dependencies within a table and candidate foreign keys across tables."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    sort_array,
    trim,
)

from meterline.operators.reshape import cells, name_at, explode_records, union_all
from meterline.session import get_shuffle_partitions

KEY_TYPES = ("int", "bigint", "string")


def find_column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Score the approximate functional dependency for each ordered pair of columns.

    `strength` is the fraction of rows with the most frequent dependent value for their determinant
    value. `baseline` is the fraction with the dependent's overall mode. Rows are pre-aggregated to
    distinct combinations, and each pair of columns is counted once for both directions.
    """
    values = array(*[col(name).cast("string") for name in columns])
    combination_counts = (
        df.groupBy(*columns).count().select(values.alias("values"), "count")
    )
    column_pairs = explode_records(
        {"left": lit(left), "right": lit(right)}
        for left, right in combinations(range(len(columns)), 2)
    )
    joint_counts = (
        combination_counts.repartition(
            get_shuffle_partitions(df.sparkSession), "values"
        )
        .select("*", column_pairs)
        .groupBy(
            "left",
            "right",
            get("values", "left").alias("left_value"),
            get("values", "right").alias("right_value"),
        )
        .agg(F.sum("count").alias("count"))
    )
    directed_pairs = explode_records(
        {"determinant": col(lhs), "dependent": col(rhs), "value": col(f"{lhs}_value")}
        for lhs, rhs in (("left", "right"), ("right", "left"))
    )
    pair_stats = (
        joint_counts.select(directed_pairs, "count")
        .groupBy("determinant", "dependent", "value")
        .agg(F.max("count").alias("agreeing"), F.sum("count").alias("count"))
        .groupBy("determinant", "dependent")
        .agg(
            F.sum("agreeing").alias("agreeing_rows"),
            F.max("count").alias("mode_rows"),
            F.sum("count").alias("all_rows"),
        )
    )
    # `mode_rows` is the determinant's mode count. The dependent's comes from the reversed pair.
    pair_cols = ("determinant", "dependent")
    mode_rows_sum = F.sum("mode_rows").over(
        Window.partitionBy(least(*pair_cols), greatest(*pair_cols))
    )
    return pair_stats.select(
        *[name_at(columns, pair_col).alias(pair_col) for pair_col in pair_cols],
        "agreeing_rows",
        (col("agreeing_rows") / col("all_rows")).alias("strength"),
        ((mode_rows_sum - col("mode_rows")) / col("all_rows")).alias("baseline"),
    )


def find_inclusion_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact overlap of each ordered pair of integer or string columns sharing a value.

    To avoid pairwise joins, each distinct value is mapped to the set of columns containing it, and
    identical sets are counted. Overlaps are derived from those few sets, whose size is bounded by
    the number of columns.
    """
    qualified_names, value_dfs = [], []
    for table_name, table in tables.items():
        candidate_cols = [name for name, dtype in table.dtypes if dtype in KEY_TYPES]
        unpivoted = table.select(
            cells(trim(col(name).cast("string")) for name in candidate_cols)
        )
        value_dfs.append(
            unpivoted.withColumn("position", col("position") + len(qualified_names))
        )
        qualified_names += [f"{table_name}.{name}" for name in candidate_cols]

    columns_by_value = (
        union_all(value_dfs)
        .filter(col("value") != "")
        .distinct()
        .groupBy("value")
        .agg(sort_array(collect_list("position")).alias("holders"))
    )
    overlaps = (
        columns_by_value.groupBy("holders")
        .count()
        .withColumn("source", explode("holders"))
        .withColumn("target", explode("holders"))
        .groupBy("source", "target")
        .agg(F.sum("count").alias("shared_values"))
    )
    # A column's largest overlap is with itself, which equals its distinct count.
    with_cardinality = overlaps.withColumns(
        {
            "from_values": F.max("shared_values").over(Window.partitionBy("source")),
            "to_values": F.max("shared_values").over(Window.partitionBy("target")),
        }
    )
    return with_cardinality.filter("source != target").select(
        name_at(qualified_names, "source").alias("from_column"),
        name_at(qualified_names, "target").alias("to_column"),
        "from_values",
        "to_values",
        "shared_values",
        (col("shared_values") / col("from_values")).alias("match_share"),
        (col("shared_values") == col("from_values")).alias("is_included"),
    )
