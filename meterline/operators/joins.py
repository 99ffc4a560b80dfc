"""Helpers for joining a large DataFrame to a table whose size is only known at runtime.

Stored lookups such as the zone table do not need these: Spark knows their file sizes and broadcasts
them only below its threshold. It cannot know the size of an aggregate in advance, and would shuffle
the large side before finding out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from meterline.operators.staging import checkpoint_with_metrics

BROADCAST_SETTING = "spark.meterline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def row_bytes(df: DataFrame) -> Column:
    """Estimate in-memory row size: 8 bytes per column, 8 for null flags, plus string/binary data."""
    if nested_cols := [name for name, dtype in df.dtypes if "<" in dtype]:
        raise TypeError(f"cannot measure the nested columns {nested_cols}")
    variable_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(8 * (len(df.columns) + 1))
    return sum(
        (zeroifnull(octet_length(name)) for name in variable_length_cols), fixed_bytes
    )


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether broadcasts are enabled and `size_bytes` is within the broadcast limit."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return size_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_within_limit(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame's known size is within the limit.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame, measure its size, and add a broadcast hint if it is small enough."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, total=F.sum(row_bytes(df)))
    return broadcast_if_within_limit(checkpointed_df, metrics["total"] or 0)


def join_null_safe(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys with the same names."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        other_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def prefilter_by_key_hash(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key, including null, occurs in `other_df`, with rare false positives.

    Only a 64-bit hash of each key is compared, so far more keys fit within the broadcast limit.
    Use this to reduce the input to an exact comparison.
    """
    key_hashes = other_df.select(xxhash64(*keys).alias("_key_hash")).distinct()
    join_condition = xxhash64(*keys) == col("_key_hash")
    return rows.join(broadcast_if_small(key_hashes), join_condition, "left_semi")


def lookup_dimension(
    rows: DataFrame, foreign_key: str, dimension: DataFrame, key: str, /, **aliases: str
) -> DataFrame:
    """Left join dimension columns under the given aliases; unmatched rows get nulls.

    Columns are renamed before the join to support role-playing dimensions.
    `key` must be unique in the dimension.
    """
    attributes = [col(source_col).alias(alias) for alias, source_col in aliases.items()]
    lookup = dimension.select(col(key).alias("_role_key"), *attributes)
    return rows.join(lookup, col(foreign_key) == col("_role_key"), "left").drop(
        "_role_key"
    )
