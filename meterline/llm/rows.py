"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    sha2,
    struct,
    transform,
    unhex,
)


def pack_rows(docs: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Pack each row into a `row` struct and add temporary columns that cannot collide with its fields."""
    aliased = [value.alias(name) for name, value in temp_columns.items()]
    return docs.select(struct("*").alias("row"), *aliased)


def unpack_rows(rows: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Unpack the struct from `pack_rows` and append result columns, replacing any of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    columns = {name: col("row")[name] for name in names} | result_columns
    return rows.select(*[value.alias(name) for name, value in columns.items()])


def text_digest(text: Column | str = "text") -> Column:
    """Return a text's SHA-256 digest for use as a compact key. Null is treated as empty."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def document_key() -> Column:
    """Return a key that distinguishes documents with duplicate or null ids. Null ids sort last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", text_digest().alias("digest")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` per element in higher-order functions."""
    return transform(array(value), func)[0]
