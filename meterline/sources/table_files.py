"""File-level table operations whose cost scales with the change rather than the table's history.

Spark uses filters on file metadata to prune its file listing, so other files are never opened. The
file lists handled here are never larger than that listing.
"""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from meterline.operators.joins import broadcast_if_small
from meterline.sources.warehouse import Warehouse

_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def file_id(df: DataFrame) -> Column:
    """Return each row's source file ID, which changes on rewrite. Null unless `df` is a scan."""
    return (expr(_FILE_ID_EXPR) if _is_scan(df) else lit(None).cast("long")).alias(
        "file_id"
    )


def collect_file_ids(df: DataFrame) -> set[int]:
    """Collect the distinct non-null `file_id` values."""
    return {value for (value,) in df.select("file_id").dropna().distinct().collect()}


def filter_by_file_ids(df: DataFrame, file_ids: Iterable[int]) -> DataFrame:
    """Filter a file scan to the rows from the given files."""
    return df.filter(_is_in_files(file_ids))


def exclude_file_ids(df: DataFrame, file_ids: Iterable[int]) -> DataFrame:
    """Filter out the rows from the given files."""
    return df.filter(~_is_in_files(file_ids)) if _is_scan(df) else df


def get_relative_file_path(file_path: str, partition_depth: int = 0) -> str:
    """Convert a `_metadata.file_path` to the relative path that `Warehouse.swap_files` expects."""
    return "/".join(unquote(file_path).split("/")[-1 - partition_depth :])


def replace_rows(
    warehouse: Warehouse,
    name: str,
    deletes: DataFrame,
    inserts: DataFrame,
    where: Column,
    label: str | None = None,
) -> None:
    """Delete and insert rows in an unpartitioned table, rewriting only files with deleted rows.

    `deletes` has one column, the table's key. `where` must match all rows to delete, and lets the
    scan skip files using their statistics. Passing a `label` makes the call idempotent.
    """
    if label and warehouse.is_swapped(name, label):
        return
    table = warehouse.table(name)
    deletes = broadcast_if_small(deletes)
    candidates = table.filter(where).select(
        *deletes.columns, file_id(table), "_metadata.file_path"
    )
    matched = candidates.join(deletes, deletes.columns, "left_semi").select(
        "file_id", "file_path"
    )
    paths_by_id = dict(matched.distinct().collect())
    retained = filter_by_file_ids(table, paths_by_id).join(
        deletes, deletes.columns, "left_anti"
    )
    replaced_files = [get_relative_file_path(path) for path in paths_by_id.values()]
    warehouse.swap_files(
        name, retained.unionByName(inserts), replaced_files, label=label
    )


def _is_scan(df: DataFrame) -> bool:
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def _is_in_files(file_ids: Iterable[int]) -> Column:
    in_list = ", ".join(f"{value}L" for value in file_ids)
    return expr(f"{_FILE_ID_EXPR} IN ({in_list})") if in_list else lit(False)
