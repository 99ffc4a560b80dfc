"""Reshape DataFrames: union, unpivot and conform to a schema."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, posexplode, struct
from pyspark.sql.types import BooleanType, NumericType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a `select` expression that explodes each input row into one row per record."""
    structs = [
        struct(*[value.alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def cells(values: Iterable[Column | str], output_col: str = "value") -> Column:
    """Return a `select` expression that emits one row per value, with its index in `position`.

    Grouping by the index is cheaper than grouping by a column name; `name_at` restores the name.
    """
    return posexplode(array(*values)).alias("position", output_col)


def name_at(names: Iterable[str], position: Column | str = "position") -> Column:
    """Look up the name at the given zero-based index."""
    return get(lit(list(names)), position)


def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot a one-row summary into (metric, value) rows, casting the values to strings."""
    string_df = metrics_df.select(
        *[col(name).cast("string") for name in metrics_df.columns]
    )
    return string_df.unpivot([], metrics_df.columns, "metric", "value")


def conform_to_schema(
    df: DataFrame, schema: StructType, strict: bool = True
) -> DataFrame:
    """Select, order and cast columns to match the schema. Casts may truncate fractional values.

    Booleans are never cast to numeric types. Such a mismatch, a missing column or a failed cast
    raises an error in strict mode and produces null otherwise.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in schema:
        is_boolean = isinstance(source_types.get(field.name), BooleanType)
        if field.name in source_types and not (
            is_boolean and isinstance(field.dataType, NumericType)
        ):
            source = col(field.name)
        elif strict:
            raise TypeError(f"no column can be read as {field.simpleString()}")
        else:
            source = lit(None)
        converted = (
            source.cast(field.dataType) if strict else source.try_cast(field.dataType)
        )
        columns.append(converted.alias(field.name))
    return df.select(*columns)
