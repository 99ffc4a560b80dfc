"""A merge-on-read table that supports upserts and deletes by key without a full rewrite."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit

from meterline.sources import folders
from meterline.sources.warehouse import LOAD_COLUMN, Warehouse

DELETED_COLUMN = "is_deleted"

_PERIOD_COLUMN = "key_period"


def month_period_expr(timestamp_column: str) -> str:
    """Return a `period` SQL expression for a timestamp key: yyyyMM as an integer, or 0 if null."""
    return f"coalesce(year({timestamp_column}) * 100 + month({timestamp_column}), 0)"


class KeyedTable:
    """A view `<name>` that merges snapshots in `<name>_base` with batches in `<name>_changes`.

    An upsert writes only the changed rows, and all earlier versions remain readable. Key comparison
    is null-safe. The initial snapshot may contain duplicate keys; a change replaces all rows for
    its key.

    Snapshots are partitioned by `period`, a SQL expression that derives a low-cardinality integer
    from the key. Reads join only the partitions with pending changes. After `fold_every` batches,
    only those partitions are compacted into the next snapshot.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        fold_every: int = 50,
        period: str = "0",
    ):
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)
        self.fold_every = fold_every
        self.period = period
        self._base = f"{name}_base"
        self._changes = f"{name}_changes"
        self._batch_periods: dict[int, set[int]] = {}
        self._snapshot_columns: dict[int, list[str]] = {}

    @classmethod
    def restore_views(cls, warehouse: Warehouse) -> None:
        """Recreate the view of every stored keyed table, for sessions without a metastore."""
        tables = [
            name
            for name in warehouse.stored_names()
            if name.endswith(("_base", "_changes"))
        ]
        for name in {table.rpartition("_")[0] for table in tables}:
            metadata = {"keys": []}
            if loads := warehouse.loads(f"{name}_changes"):
                load_dir = warehouse.load_folder(f"{name}_changes", loads[0])
                metadata = (
                    warehouse.spark.read.parquet(load_dir)
                    .schema[DELETED_COLUMN]
                    .metadata
                )
            cls(warehouse, name, **metadata)._publish_view()

    def exists(self) -> bool:
        """Return whether the table has a snapshot or any change batches."""
        return self.warehouse.exists(self._base) or self.version() > 0

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless the table already exists."""
        if not self.exists():
            self._write_snapshot(df.withColumn(DELETED_COLUMN, lit(False)), 0)
        self._publish_view()

    def version(self) -> int:
        """Return the latest version number."""
        return max(self.warehouse.loads(self._changes), default=0)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Write one full row per changed key as the given version, numbered from 1.

        Rows with `is_deleted` set to true delete their key. New columns are null in unchanged rows.
        Writing an existing version is a no-op, so an interrupted caller can safely retry.
        """
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        annotated = changes.withMetadata(
            DELETED_COLUMN, {"keys": self.keys, "period": self.period}
        )
        self.warehouse.append(self._changes, annotated, version)
        if version - self._folded(version) >= self.fold_every:
            self.fold()
        else:
            self._publish_view()

    def fold(self) -> None:
        """Compact the changed partitions into a new snapshot so that reads avoid a join."""
        version = self.version()
        if self._pending_periods(version):
            # Write tombstones too, so that a fully deleted partition still gets a directory.
            _, queries = self._parts(version)
            self._write_snapshot(
                self.warehouse.spark.sql(" UNION ALL ".join(queries)), version
            )
        self._publish_view()

    def changes(self) -> DataFrame:
        """Return the full change log, with each change's version in `load_no`."""
        return self.warehouse.table(self._changes)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of the given version, defaulting to the latest."""
        latest_version = self.version()
        if version is not None and not 0 <= version <= latest_version:
            raise LookupError(f"{self.name} has no version {version}")
        return self.warehouse.spark.sql(
            self._query(latest_version if version is None else version)
        )

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        snapshot_df = df.withColumn(_PERIOD_COLUMN, expr(self.period))
        self.warehouse.replace(self._base, snapshot_df, [_PERIOD_COLUMN], version)
        self._snapshot_columns[version] = df.columns

    def _publish_view(self) -> None:
        view = self.warehouse.full_name(self.name)
        self.warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {self._query(self.version())}"
        )

    def _folded(self, version: int) -> int:
        return max(
            [0, *(v for v in self.warehouse.versions(self._base) if v <= version)]
        )

    def _pending_periods(self, version: int) -> set[int]:
        """Return the periods changed since the last snapshot. Results are cached per batch."""
        base_version = self._folded(version)
        pending = [
            v
            for v in self.warehouse.loads(self._changes)
            if base_version < v <= version
        ]
        if uncached := [v for v in pending if v not in self._batch_periods]:
            batches = (
                self.changes()
                .filter(col(LOAD_COLUMN).isin(uncached))
                .groupBy(LOAD_COLUMN)
            )
            periods_by_batch = dict(
                batches.agg(collect_set(expr(self.period))).collect()
            )
            self._batch_periods |= {
                v: set(periods_by_batch.get(v, ())) for v in uncached
            }
        return set().union(*map(self._batch_periods.get, pending))

    def _snapshots(self, version: int) -> Iterator[tuple[str, list[str], set[int]]]:
        """Yield the SQL identifier, columns and periods of each snapshot a version reads from."""
        spark, seen = self.warehouse.spark, set()
        for base_version in reversed(self.warehouse.versions(self._base)):
            folder = self.warehouse.folder(self._base, base_version)
            names = (
                folders.list_child_names(spark, folder)
                if base_version <= version
                else []
            )
            if (
                periods := {int(name.split("=")[1]) for name in names if "=" in name}
                - seen
            ):
                if base_version not in self._snapshot_columns:
                    self._snapshot_columns[base_version] = spark.read.parquet(
                        folder
                    ).columns[:-1]
                yield f"parquet.`{folder}`", self._snapshot_columns[
                    base_version
                ], periods
                seen |= periods

    def _query(self, version: int) -> str:
        """Build the query for a version as SQL text, which a persistent view requires."""
        union_sql = " UNION ALL ".join(sum(self._parts(version), []))
        return f"SELECT * EXCEPT ({DELETED_COLUMN}) FROM ({union_sql}) WHERE NOT {DELETED_COLUMN}"

    def _parts(self, version: int) -> tuple[list[str], list[str]]:
        """Build the queries for unchanged partitions and for partitions with pending changes."""
        source = self.warehouse.current_name(
            self._changes if self.version() else self._base
        )
        columns = (
            self.warehouse.spark.table(source).drop(LOAD_COLUMN, _PERIOD_COLUMN).columns
        )
        changed_periods = self._pending_periods(version)
        batch_filter = (
            f"{LOAD_COLUMN} BETWEEN {self._folded(version) + 1} AND {version}"
        )
        pending = f"(SELECT * FROM {source} WHERE {batch_filter if changed_periods else 'false'})"
        is_single_batch = not changed_periods or version == self._folded(version) + 1
        latest = pending if is_single_batch else self._latest_per_key(pending)
        join_expr = " AND ".join(f"kept.{key} <=> changed.{key}" for key in self.keys)

        unchanged = []
        changed = [f"SELECT {', '.join(columns)} FROM {latest}"]
        for snapshot, stored_columns, periods in self._snapshots(version):
            projection = ", ".join(
                c if c in stored_columns else f"NULL AS {c}" for c in columns
            )
            scan = f"SELECT {projection} FROM {snapshot} WHERE NOT {DELETED_COLUMN} AND {_PERIOD_COLUMN} IN"
            if periods - changed_periods:
                unchanged.append(f"{scan} {_format_in_list(periods - changed_periods)}")
            if periods & changed_periods:
                base = f"({scan} {_format_in_list(periods & changed_periods)}) kept"
                changed.append(
                    f"SELECT * FROM {base} ANTI JOIN {pending} changed ON {join_expr}"
                )
        return unchanged, changed

    def _latest_per_key(self, changes_sql: str) -> str:
        latest_expr = f"max_by(struct(*), {LOAD_COLUMN}) AS latest"
        keys = ", ".join(self.keys)
        return f"(SELECT latest.* FROM (SELECT {latest_expr} FROM {changes_sql} GROUP BY {keys}))"


def _format_in_list(values: Iterable[int]) -> str:
    return f"({', '.join(map(str, sorted(values)))})"
