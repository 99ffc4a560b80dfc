"""Merge revisions (corrections, missed trips and deletions) into the bronze trips by trip key.

A key's latest revision is the one issued last, with ties broken by the highest ID. It replaces all
rows with that key, or removes them if it is a deletion.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from meterline.functions.trips import PICKUP
from meterline.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prefilter_by_key_hash,
)
from meterline.operators.ranking import latest_per_key
from meterline.operators.reshape import union_all
from meterline.operators.staging import checkpointed, checkpoint_with_metrics
from meterline.schemas import TRIP_COLUMNS, TRIP_KEY, TRIP_REVISION
from meterline.sources.keyed_table import DELETED_COLUMN, KeyedTable, month_period_expr
from meterline.sources.literals import create_literal_df
from meterline.sources.warehouse import LOAD_COLUMN, Warehouse

REVISED_TRIPS = "revised_trips"
PRECEDENCE_COLUMNS = ("issued_at", "revision_id")
COMPACTION_INTERVAL = 10

# Columns that a revised row has in addition to the 23 trip columns.
REVISION_COLUMNS = ("congestionSurcharge", "revision_id", "issued_at")

_BATCH_COLUMNS = "batch_date date, version_no int"


def get_latest_revisions(revisions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest revision for each combination of trip key and the columns in `per`."""
    projected = revisions.select(*TRIP_COLUMNS, *REVISION_COLUMNS, DELETED_COLUMN, *per)
    return latest_per_key(projected, [*TRIP_KEY, *per], PRECEDENCE_COLUMNS)


def apply_revisions(trips: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the 23 trip columns with the revisions applied, without writing anything."""
    revised_keys = broadcast_if_small(revisions.select(*TRIP_KEY).distinct())
    unchanged = join_null_safe(trips, revised_keys, TRIP_KEY, "left_anti")
    upserts = get_latest_revisions(revisions).filter(~col(DELETED_COLUMN))
    return unchanged.select(*TRIP_COLUMNS).union(upserts.select(*TRIP_COLUMNS))


class RevisedTrips:
    """Versioned table of bronze trips and their revisions. Each merge creates a numbered version.

    Only revisions that are the latest for their key are stored. Deletions are kept as tombstones,
    so a late-arriving older revision cannot restore a deleted trip. Months with no new revisions
    are neither joined nor rewritten.
    """

    def __init__(self, bronze: Warehouse, name: str = REVISED_TRIPS):
        self.bronze = bronze
        self.table = KeyedTable(
            bronze,
            name,
            TRIP_KEY,
            COMPACTION_INTERVAL,
            period=month_period_expr(PICKUP),
        )
        self._batches = f"{name}_batches"

    def start(self, trips: DataFrame) -> "RevisedTrips":
        """Write the original trips as version 0, unless it already exists."""
        self.table.create(trips.select(*TRIP_COLUMNS))
        return self

    def read(self, version: int | None = None) -> DataFrame:
        """Read the trips as of `version` (latest by default). Revised rows have a `revision_id`."""
        snapshot = self.table.read(version)
        missing_columns = [
            name for name in REVISION_COLUMNS if name not in snapshot.columns
        ]
        null_columns = {
            name: lit(None).cast(TRIP_REVISION[name].dataType)
            for name in missing_columns
        }
        return snapshot.withColumns(null_columns).drop("issued_at")

    def changes(self) -> DataFrame:
        """Return every applied revision, with the `version_no` in which it was applied."""
        if self.table.version():
            return self.table.changes().withColumnRenamed(LOAD_COLUMN, "version_no")
        schema = f"{TRIP_REVISION.toDDL()}, version_no int"
        return create_literal_df(self.bronze.spark, [], schema).drop("batch_date")

    def batches(self) -> DataFrame:
        """Return the `batch_date` of each `version_no` created by `merge_by_batch_date`."""
        return self._numbered_batches().filter(
            col("version_no") <= self.table.version()
        )

    def merge(self, revisions: DataFrame) -> None:
        """Merge revisions in any order. No version is created if none supersedes the stored data."""
        version = self.table.version() + 1
        candidates = get_latest_revisions(revisions).withColumn(
            "version_no", lit(version)
        )
        updates, metrics = checkpoint_with_metrics(
            self._improvements(candidates), rows=count("*")
        )
        if metrics["rows"]:
            self.table.upsert(updates.drop("version_no"), version)

    def merge_by_batch_date(self, revisions: DataFrame) -> None:
        """Create one version for each unmerged `batch_date`, oldest first.

        The updates for all these versions are computed in a single pass over the revisions.
        """
        pending_versions = self._number_new_batches(revisions)
        batch_versions = create_literal_df(
            self.bronze.spark, pending_versions.items(), _BATCH_COLUMNS
        )
        candidates = get_latest_revisions(
            revisions.join(batch_versions, "batch_date"), per=["version_no"]
        )
        updates = checkpointed(self._improvements(candidates))
        for version in sorted(pending_versions.values()):
            batch = updates.filter(col("version_no") == version)
            self.table.upsert(batch.drop("version_no"), version)

    def _improvements(self, candidates: DataFrame) -> DataFrame:
        """Keep the candidates (one per key and `version_no`) that supersede all earlier versions."""
        if self.table.version():
            existing = self.changes().select(
                *TRIP_KEY, *PRECEDENCE_COLUMNS, "version_no"
            )
            candidates = union_all(
                [candidates, prefilter_by_key_hash(existing, candidates, TRIP_KEY)]
            )
        precedence = struct(*PRECEDENCE_COLUMNS)
        version_window = Window.partitionBy(*TRIP_KEY).orderBy("version_no")
        max_prior_precedence = F.max(precedence).over(
            version_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            candidates.withColumn(
                "is_beaten", (precedence <= max_prior_precedence).eqNullSafe(True)
            )
            .filter(~col("is_beaten") & (col("version_no") > self.table.version()))
            .drop("is_beaten")
        )

    def _number_new_batches(self, revisions: DataFrame) -> dict[date, int]:
        """Assign a version to each unmerged date, persisting the mapping so a restart reuses it."""
        current_version = self.table.version()
        version_by_date = dict(self._numbered_batches().collect())
        for (batch_date,) in sorted(
            revisions.select("batch_date").distinct().collect()
        ):
            version_by_date.setdefault(
                batch_date, max([current_version, *version_by_date.values()]) + 1
            )
        batch_versions = create_literal_df(
            self.bronze.spark, version_by_date.items(), _BATCH_COLUMNS
        )
        self.bronze.replace(self._batches, batch_versions.coalesce(1))
        return {
            batch_date: version
            for batch_date, version in version_by_date.items()
            if version > current_version
        }

    def _numbered_batches(self) -> DataFrame:
        if self.bronze.exists(self._batches):
            return self.bronze.table(self._batches)
        return create_literal_df(self.bronze.spark, [], _BATCH_COLUMNS)
