"""Bitsets for exact distinct-value operations on dense integers such as ids, 64 values per row.

A standard distinct count shuffles every id. Consecutive ids are stored in the same file, so packing
them into 64-bit words reduces the data by a factor of 64 before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, count, expr, shiftright, zeroifnull

from meterline.operators.joins import broadcast_if_small


def word_index(value_col: str) -> Column:
    """Return the index of the 64-bit word containing the value's bit, for use as a grouping key."""
    return shiftright(value_col, 6)


def word_bits(value_col: str) -> Column:
    """Aggregate a group into a 64-bit mask with one bit set for each value, modulo 64."""
    return expr(f"bit_or(shiftleft(1L, int({value_col} & 63)))")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated value in `column`, including null, with its `count`."""
    if dict(df.dtypes)[column] in ("int", "bigint"):
        excess_count = count("*") - zeroifnull(bit_count(word_bits(column)))
        words = df.groupBy(word_index(column).alias("_word")).agg(
            excess_count.alias("_surplus")
        )
        candidate_words = broadcast_if_small(
            words.filter("_surplus > 0").select("_word")
        )
        df = df.join(
            candidate_words, word_index(column).eqNullSafe(col("_word")), "left_semi"
        )
    return df.groupBy(column).count().filter("count > 1")
