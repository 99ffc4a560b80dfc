"""Named Parquet tables that never expose partial writes to readers.

Data is written to a hidden staging directory, committed by renaming that directory, and only then
registered in the catalog:

    <root>/<table>/v3/           version 3 of a table that is fully overwritten
    <root>/<table>/load_no=2/    load 2 of an append-only table
    <root>/<table>/load2/        the same, when the load number is not exposed as a column
    <root>/<table>/_swap-v3/     staged files that are being moved into a version

The directory layout is the source of truth, so a new session can discover every table without a
metastore. Superseded versions stay on disk for active readers. Assumes a single writer per table
and a file system with atomic directory renames.
"""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField, StructType

from meterline.session import WRITE_SETTINGS, settings, use_utc
from meterline.sources import folders
from meterline.sources.catalog import CatalogEntry, create_database

LOAD_COLUMN = "load_no"

_UNNUMBERED_LOAD = "load"
_EMPTY_ROWS = "_empty"
_SWAP_PLAN = "_plan.txt"
_NAME = re.compile(r"[a-z][a-z0-9_]*")

logger = logging.getLogger(__name__)


def _validate_name(name: str) -> str:
    if not _NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a lower-case table or database name")
    return name


class _TableListing(NamedTuple):
    """A table's directory listing and its committed version or load numbers (never both)."""

    versions: list[int]
    loads: list[int]
    names: frozenset[str]

    @property
    def exists(self) -> bool:
        return bool(self.versions or self.loads)

    @property
    def swap(self) -> str:
        """The name of the swap staging directory for the current version."""
        return f"_swap-v{max(self.versions, default=0)}"


class Warehouse:
    """A catalog database and the root directory that stores its tables."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        use_utc(spark)
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.database = _validate_name(database)
        self.reports: dict[str, dict] = {}
        self._registered: dict[str, _TableListing] = {}
        create_database(spark, database, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared directory, kept until the application ends."""
        return cls(
            spark, folders.create_scratch_dir(spark), f"scratch_{uuid.uuid4().hex[:12]}"
        )

    def full_name(self, name: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{_validate_name(name)}"

    def folder(self, name: str, version: int | None = None) -> str:
        """Return the path of the table, or of one of its versions."""
        table_path = f"{self.root}/{_validate_name(name)}"
        return table_path if version is None else f"{table_path}/v{version}"

    def load_folder(self, name: str, load_no: int, shows_load_no: bool = True) -> str:
        """Return the path of the given load."""
        prefix = f"{LOAD_COLUMN}=" if shows_load_no else _UNNUMBERED_LOAD
        return f"{self.folder(name)}/{prefix}{load_no}"

    def current_folder(self, name: str) -> str:
        """Return the path of the table's current data."""
        return self.folder(name, max(self.versions(name), default=None))

    def versions(self, name: str) -> list[int]:
        """Return the table's committed version numbers, oldest first."""
        return self._contents(name).versions

    def loads(self, name: str) -> list[int]:
        """Return the table's committed load numbers, oldest first."""
        return self._contents(name).loads

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one committed write."""
        return self._contents(name).exists

    def current_name(self, name: str) -> str:
        """Return the qualified table name, first refreshing its catalog entry if it is stale."""
        listing = self._contents(name)
        if not listing.exists:
            raise LookupError(f"{self.full_name(name)} has not been published")
        if listing.swap in listing.names:
            raise RuntimeError(
                f"{self.full_name(name)} is being updated; repeat a stopped update"
            )
        if self._registered.get(name) != listing:
            self.register(name)
        return self.full_name(name)

    def table(self, name: str) -> DataFrame:
        """Read the table's current data through the catalog."""
        return self.spark.table(self.current_name(name))

    def stored_names(self) -> list[str]:
        """List the tables with a committed write, including any not yet in the catalog."""
        names = folders.list_child_names(self.spark, self.root)
        return sorted(
            name for name in names if _NAME.fullmatch(name) and self.exists(name)
        )

    def table_names(self) -> list[str]:
        """Register all stored tables, then list the catalog's tables and permanent views."""
        for name in self.stored_names():
            self.current_name(name)
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.database}").filter(
            "NOT isTemporary"
        )
        return sorted(row.tableName for row in tables_df.collect())

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema with a new version, and return the stored table."""
        versions, loads, _ = self._contents(name)
        if loads:
            raise ValueError(
                f"{self.full_name(name)} grows by appends and cannot be replaced"
            )
        if version is None:
            version = max(versions, default=0) + 1
        staging_path = self._write_hidden(name, rows, partition_by)
        folders.rename(self.spark, staging_path, self.folder(name, version))
        self.register(name, rows.schema)
        return self.table(name)

    def replace_partition(
        self, name: str, rows: DataFrame, column: str, value: str
    ) -> None:
        """Overwrite one partition of the current version, leaving the others unchanged."""
        self.finish_swap(name)
        partition = f"{column}={value}"
        old_files = folders.list_data_files(
            self.spark, f"{self.current_folder(name)}/{partition}"
        )
        old_paths = [f"{partition}/{file}" for file in old_files]
        self.swap_files(
            name, rows.withColumn(column, lit(value)), old_paths, partition_by=[column]
        )

    def swap_files(
        self,
        name: str,
        rows: DataFrame,
        old_paths: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        label: str | None = None,
        check: Callable[[str], None] | None = None,
    ) -> None:
        """Add rows to the current version and archive `old_paths`, leaving other files in place.

        `old_paths` are relative to the version directory. `check` receives the staging path and
        can abort the swap by raising. After that there is no rollback: if the job is interrupted,
        reads fail until `finish_swap` is called. `label` is recorded for `is_swapped`.
        """
        staging_path = self._write_hidden(
            name, rows.select(*self.table(name).columns), partition_by
        )
        if check:
            check(staging_path)
        label = label or uuid.uuid4().hex
        folders.write_lines(
            self.spark, f"{staging_path}/{_SWAP_PLAN}", [label, *old_paths]
        )
        folders.rename(
            self.spark, staging_path, f"{self.folder(name)}/{self._contents(name).swap}"
        )
        self.finish_swap(name)

    def finish_swap(self, name: str) -> None:
        """Complete the pending file swap, if any. Only the table's writer may call this."""
        listing = self._contents(name)
        if listing.swap not in listing.names:
            return
        swap_path = f"{self.folder(name)}/{listing.swap}"
        current_path = self.current_folder(name)
        label, *old_paths = folders.read_lines(self.spark, f"{swap_path}/{_SWAP_PLAN}")
        for file in old_paths:
            if folders.is_file(self.spark, f"{current_path}/{file}"):
                folders.rename(
                    self.spark, f"{current_path}/{file}", f"{swap_path}/_retired/{file}"
                )
        for file in folders.list_data_files(self.spark, swap_path):
            folders.rename(self.spark, f"{swap_path}/{file}", f"{current_path}/{file}")
        folders.rename(self.spark, swap_path, f"{swap_path}-{label}")
        self.register(name, self._entry(name).schema())

    def is_swapped(self, name: str, label: str) -> bool:
        """Complete any pending swap, then check if the current version includes swap `label`."""
        self.finish_swap(name)
        listing = self._contents(name)
        return f"{listing.swap}-{label}" in listing.names

    def append(
        self,
        name: str,
        rows: DataFrame,
        load_no: int | None = None,
        shows_load_no: bool = True,
    ) -> None:
        """Append rows as a numbered load (by default the next), skipping it if it already exists.

        New columns are added to the schema. Earlier loads are not rewritten and read them as null.
        If `shows_load_no` is false, no load number column is added, so no column name is reserved.
        """
        versions, loads, _ = self._contents(name)
        if versions:
            raise ValueError(
                f"{self.full_name(name)} is replaced whole and takes no appends"
            )
        if load_no in loads:
            return
        if load_no is None:
            load_no = max(loads, default=0) + 1
        if load_no < max(loads, default=0):
            raise ValueError(
                f"{self.full_name(name)} already has loads after number {load_no}"
            )
        if loads:
            rows = self._with_stored_columns(name, rows, shows_load_no)
        staging_path = self._write_hidden(name, rows)
        folders.rename(
            self.spark, staging_path, self.load_folder(name, load_no, shows_load_no)
        )
        self.register(name, rows.schema)

    def load(self, name: str, load_no: int) -> DataFrame:
        """Read a single load, dropping the load number column."""
        return self.table(name).filter(F.col(LOAD_COLUMN) == load_no).drop(LOAD_COLUMN)

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Log a single row of table metrics and store it in `reports` for the caller."""
        (row,) = metrics_df.collect()
        self.reports[name] = row.asDict()
        logger.info("%s: %s", self.full_name(name), self.reports[name])

    def register(self, name: str, schema: StructType | None = None) -> None:
        """Register the table's committed data in the catalog without modifying its files."""
        versions, loads, names = listing = self._contents(name)
        path = self.folder(name, max(versions, default=None))
        shows_load_no = bool(loads) and f"{LOAD_COLUMN}={loads[-1]}" in names
        if schema is None:
            latest_path = (
                self.load_folder(name, loads[-1], shows_load_no) if loads else path
            )
            if _EMPTY_ROWS in folders.list_child_names(self.spark, latest_path):
                latest_path = f"{latest_path}/{_EMPTY_ROWS}/rows"
            schema = self.spark.read.parquet(latest_path).schema
        if shows_load_no:
            schema = StructType([*schema, StructField(LOAD_COLUMN, IntegerType())])

        entry = self._entry(name)
        registered = self._registered.get(name)
        if (
            shows_load_no
            and registered
            and loads != registered.loads
            and entry.has_columns(schema)
        ):
            entry.add_partitions(LOAD_COLUMN, set(loads) - set(registered.loads))
        else:
            partition_cols = folders.discover_partition_columns(self.spark, path)
            entry.point_at(
                path, schema, partition_cols, nested=bool(loads) and not shows_load_no
            )
        self._registered[name] = listing

    def _entry(self, name: str) -> CatalogEntry:
        return CatalogEntry(self.spark, self.full_name(name))

    def _contents(self, name: str) -> _TableListing:
        names = folders.list_child_names(self.spark, self.folder(name))
        listing = "\n".join(names)
        versions = re.findall(r"^v(\d+)$", listing, re.MULTILINE)
        loads = re.findall(
            rf"^(?:{LOAD_COLUMN}=|{_UNNUMBERED_LOAD})(\d+)$", listing, re.MULTILINE
        )
        return _TableListing(
            sorted(map(int, versions)), sorted(map(int, loads)), frozenset(names)
        )

    def _with_stored_columns(
        self, name: str, rows: DataFrame, shows_load_no: bool
    ) -> DataFrame:
        """Add missing table columns as nulls, so the latest load always has the full schema."""
        stored_df = (
            self.table(name).drop(LOAD_COLUMN) if shows_load_no else self.table(name)
        )
        aligned_df = stored_df.limit(0).unionByName(rows, allowMissingColumns=True)
        if retyped_cols := sorted(
            col for col, _ in set(stored_df.dtypes) - set(aligned_df.dtypes)
        ):
            raise TypeError(
                f"a load may not change the type of {retyped_cols} in {name}"
            )
        return aligned_df

    def _write_hidden(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        staging_path = f"{self.folder(name)}/_writing-{uuid.uuid4().hex}"
        with settings(rows.sparkSession, WRITE_SETTINGS):
            rows.write.parquet(staging_path, partitionBy=list(partition_by) or None)
            if partition_by and not folders.discover_partition_columns(
                self.spark, staging_path
            ):
                # An empty partitioned write creates no data files; add one to preserve the schema.
                rows.limit(0).write.parquet(f"{staging_path}/{_EMPTY_ROWS}/rows")
        return staging_path
