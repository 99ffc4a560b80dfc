"""Incremental daily pipeline: load only new data through bronze and silver, then build the report.

A run's load ID is its date as yyyyMMdd. Every table records the load IDs it has processed, so jobs
are idempotent when rerun after an interruption. Fact files with no revised trips are not rewritten.
Only validation and the report scan the whole fact table, and they read just a few columns.
"""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterline.bronze import current
from meterline.bronze.incremental import get_ledger_table_name
from meterline.functions.trips import PICKUP, zone_id
from meterline.gold.summaries import daily_summary
from meterline.operators.date_ranges import DateRanges
from meterline.plans.runs import DailyRun, Job
from meterline.silver.codes import publish_code_dimensions
from meterline.silver.fact import (
    FACT_COLUMNS,
    FACT_TRIPS,
    build_core_rows,
    with_derived_columns,
)
from meterline.silver.locations import DIM_LOCATION, extend_location_dimension
from meterline.silver.times import DIM_TIME, find_missing_times, publish_time_dimension
from meterline.silver.validation import publish_quality_report
from meterline.sources.inputs import read_input
from meterline.sources.literals import create_literal_df
from meterline.sources.table_files import replace_rows
from meterline.sources.warehouse import Warehouse

DAILY_REPORTS = "daily_reports"
QUALITY_HISTORY = "quality_history"
FINISHED_RUNS = "incremental_runs"

LANDING, CHANGES, BRONZE, TIMES, FACT, REPORTS, RECORD = range(7)

_LANDED_TABLES = (current.LANDED_UPLOADS, current.LANDED_REVISIONS)


class Arrivals(NamedTuple):
    """Run inputs. Trips, uploads and revisions may contain the full history or only new records."""

    trips: DataFrame
    uploads: DataFrame
    revisions: DataFrame
    zones: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Arrivals":
        """Read the four input tables from a data directory."""
        table_names = ("green_trips", "trip_uploads", "trip_revisions", "taxi_zones")
        return cls(*(read_input(spark, data_dir, name) for name in table_names))


class _Watermarks(NamedTuple):
    """High-water marks recorded by a completed run."""

    last_trip_id: int = 0
    last_location_key: int = 0
    fact_version: int = 0


def run_incremental(
    run: DailyRun, bronze: Warehouse, inputs: Arrivals, cutoff: time | None = time(2)
) -> DataFrame:
    """Ingest new data that arrived before `cutoff` on the run date, and return the run's report.

    With no cutoff, all new data is ingested. Any interrupted run is resumed first. Rerunning a
    completed run just returns its stored report.
    """
    silver = run.warehouse
    load_id = int(f"{run.run_date:%Y%m%d}")
    started_ids = {
        load
        for table in _LANDED_TABLES
        for load in bronze.loads(get_ledger_table_name(table))
    }
    if load_id not in started_ids and load_id < max(started_ids, default=0):
        raise ValueError(f"a run for a later date than {run.run_date} has begun")
    for pending_id in sorted(
        {*started_ids, load_id} - set(silver.loads(FINISHED_RUNS))
    ):
        run_date = date.fromisoformat(str(pending_id))
        cutoff_ts = datetime.combine(run_date, cutoff, UTC) if cutoff else None
        _IncrementalLoad(
            replace(run, run_date=run_date),
            bronze,
            pending_id,
            _load_watermarks(silver),
        ).carry(inputs, cutoff_ts)
    return silver.load(DAILY_REPORTS, load_id)


def _load_watermarks(silver: Warehouse) -> _Watermarks:
    finished_ids = silver.loads(FINISHED_RUNS)
    return (
        _Watermarks(*silver.load(FINISHED_RUNS, finished_ids[-1]).first())
        if finished_ids
        else _Watermarks()
    )


@dataclass(frozen=True)
class _IncrementalLoad:
    run: DailyRun
    bronze: Warehouse
    number: int
    before: _Watermarks

    @property
    def silver(self) -> Warehouse:
        return self.run.warehouse

    def carry(self, inputs: Arrivals, cutoff: datetime | None) -> None:
        bronze = self.bronze
        silver = self.silver
        load_args = (cutoff, self.number)
        trips, uploads, revisions, zones = inputs
        record_changes = partial(
            current.record_changes, bronze, trips, *load_args, self.before.last_trip_id
        )
        jobs = [
            Job(
                "uploads",
                LANDING,
                partial(current.land_uploads, bronze, uploads, *load_args),
            ),
            Job(
                "revisions",
                LANDING,
                partial(current.land_revisions, bronze, revisions, *load_args),
            ),
            Job(
                "locations", LANDING, partial(extend_location_dimension, silver, zones)
            ),
            Job(
                "codes",
                CHANGES,
                partial(publish_code_dimensions, silver, self.run.run_date),
            ),
            Job("changes", CHANGES, record_changes),
            Job("bronze", BRONZE, partial(current.apply_changes, bronze, self.number)),
            Job("times", TIMES, self._extend_times),
            Job("fact", FACT, self._update_fact),
            Job("validation", REPORTS, self._validate),
            Job("report", REPORTS, self._report),
            Job("record", RECORD, self._record),
        ]
        self.run.run("incremental", jobs)

    def _continues_the_fact(self) -> bool:
        """Return whether the fact table can be updated incrementally.

        False on the first run, or if a full rebuild has since replaced the table and its IDs.
        """
        return self.silver.versions(FACT_TRIPS)[-1:] == [self.before.fact_version]

    def _extend_times(self) -> None:
        silver, label = self.silver, str(self.number)
        if not self._continues_the_fact():
            publish_time_dimension(silver, self.bronze.table(current.CURRENT_TRIPS))
        elif not silver.is_swapped(DIM_TIME, label):
            _, added = current.get_changed_rows(self.bronze, self.number)
            silver.swap_files(
                DIM_TIME, find_missing_times(silver.table(DIM_TIME), added), label=label
            )

    def _update_fact(self) -> None:
        dim_location = self.silver.table(DIM_LOCATION)
        trips = self.bronze.table(current.CURRENT_TRIPS)

        def build_fact_rows(df: DataFrame) -> DataFrame:
            core_rows = build_core_rows(df, dim_location, keep=["trip_id"])
            return with_derived_columns(core_rows).select("trip_id", *FACT_COLUMNS)

        if not self._continues_the_fact():
            self.silver.replace(FACT_TRIPS, build_fact_rows(trips))
            return
        removed, added = current.get_changed_rows(self.bronze, self.number)
        new_zones = dim_location.filter(
            col("location_key") > self.before.last_location_key
        )
        if zone_ids := [zone.location_id for zone in new_zones.collect()]:
            # Backfill location keys by rewriting existing trips in these zones with the same IDs.
            in_new_zone = zone_id("puLocationId").isin(zone_ids) | zone_id(
                "doLocationId"
            ).isin(zone_ids)
            to_backfill = trips.filter(
                in_new_zone & (col("trip_id") <= self.before.last_trip_id)
            )
            removed = removed.unionByName(to_backfill)
            added = added.unionByName(to_backfill)
        date_filter = DateRanges.of(removed, PICKUP).hold("pickup_datetime")
        removed_ids = removed.select("trip_id")
        label = str(self.number)
        replace_rows(
            self.silver,
            FACT_TRIPS,
            removed_ids,
            build_fact_rows(added),
            date_filter,
            label,
        )

    def _validate(self) -> None:
        checks = publish_quality_report(self.silver, self.run.run_date)
        self.silver.append(QUALITY_HISTORY, checks, self.number)

    def _report(self) -> None:
        summary = daily_summary(
            self.silver.table(FACT_TRIPS),
            F.sum("total_amount").alias("total_amount"),
            count("pickup_location_key").alias("located_trips"),
        )
        report = summary.select(
            lit(self.run.run_date).alias("run_date"),
            *("trip_date", "trip_count", "total_amount"),
            *("avg_distance", "avg_amount", "avg_duration_minutes", "located_trips"),
        )
        self.silver.append(DAILY_REPORTS, report, self.number)

    def _record(self) -> None:
        _, added = current.get_changed_rows(self.bronze, self.number)
        watermarks = _Watermarks(
            added.agg(F.max("trip_id")).first()[0] or self.before.last_trip_id,
            self.silver.table(DIM_LOCATION).agg(F.max("location_key")).first()[0] or 0,
            self.silver.versions(FACT_TRIPS)[-1],
        )
        schema = ", ".join(f"{name} long" for name in watermarks._fields)
        watermarks_df = create_literal_df(self.silver.spark, [watermarks], schema)
        self.silver.append(FINISHED_RUNS, watermarks_df, self.number)
