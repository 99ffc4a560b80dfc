"""Incremental restatement of stored daily totals for the dates affected by revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    zeroifnull,
)

from meterline.bronze.revisions import apply_revisions
from meterline.functions.trips import PICKUP, trip_date, valid_trips
from meterline.operators.date_ranges import DateRanges
from meterline.operators.staging import checkpointed, checkpoint_with_metrics
from meterline.sources.keyed_table import DELETED_COLUMN, KeyedTable
from meterline.sources.table_files import file_id, collect_file_ids, exclude_file_ids
from meterline.sources.warehouse import Warehouse

DAILY_TOTALS = "daily_totals"
DAILY_TOTALS_FILES = "daily_totals_files"

# Relative tolerance for floating-point differences caused by summation order.
_SUM_TOLERANCE = 1e-12


def _aggregate_daily_totals(trips: DataFrame, *extra_keys: str) -> DataFrame:
    by_date = valid_trips(trips).groupBy(trip_date(), *extra_keys)
    return by_date.agg(count("*").alias("trips"), F.sum("total_amount").alias("amount"))


def store_daily_totals(gold: Warehouse, trips: DataFrame) -> KeyedTable:
    """Return the table of daily valid trip counts and amounts, creating it from `trips` if missing.

    The same pass records the dates in each input file, so `restate_daily_totals` can prune files.
    """
    totals = KeyedTable(gold, DAILY_TOTALS, ["trip_date"])
    if not totals.exists():
        gold.replace(
            DAILY_TOTALS_FILES,
            _aggregate_daily_totals(trips.select("*", file_id(trips)), "file_id"),
        )
    by_date = gold.table(DAILY_TOTALS_FILES).groupBy("trip_date")
    totals.create(
        by_date.agg(F.sum("trips").alias("trips"), F.sum("amount").alias("amount"))
    )
    return totals


def restate_daily_totals(
    totals: KeyedTable, trips: DataFrame, revisions: DataFrame
) -> None:
    """Recompute and upsert totals for revised dates. No version is written if nothing is new.

    The pickup time is part of the trip key, so a revision cannot affect any other date. Files known
    to contain none of the revised dates are skipped. Dates with no remaining trips are deleted.
    """
    dates = revisions.select(to_date(PICKUP).alias("trip_date"))
    revised_dates = checkpointed(dates.dropna().distinct())
    file_index = totals.warehouse.table(DAILY_TOTALS_FILES)
    pruned_ids = collect_file_ids(file_index) - collect_file_ids(
        file_index.join(revised_dates, "trip_date")
    )
    affected = exclude_file_ids(trips, pruned_ids).filter(
        DateRanges.of(revisions, PICKUP).hold(PICKUP)
    )
    recomputed = revised_dates.join(
        _aggregate_daily_totals(apply_revisions(affected, revisions)),
        "trip_date",
        "left",
    )

    stored = _get_restated_dates(totals).join(totals.read(), "trip_date", "left")
    is_unchanged = expr(
        "new.trip_date = old.trip_date AND new.trips <=> old.trips"
        f" AND (abs(new.amount / old.amount - 1) > {_SUM_TOLERANCE}) IS NOT TRUE"
    )
    updates = recomputed.alias("new").join(
        stored.alias("old"), is_unchanged, "left_anti"
    )
    changes, metrics = checkpoint_with_metrics(updates, dates=count("*"))
    if metrics["dates"]:
        totals.upsert(
            changes.withColumn(DELETED_COLUMN, isnull("trips")), totals.version() + 1
        )


def build_restatement_report(totals: KeyedTable) -> DataFrame:
    """Return the original and current totals for each date, flagging restated dates."""
    before = totals.read(0).toDF("trip_date", "trips_before", "amount_before")
    after = totals.read().toDF("trip_date", "trips_after", "amount_after")
    measure_columns = ("trips_before", "trips_after", "amount_before", "amount_after")
    return (
        before.join(after, "trip_date", "full")
        .join(
            _get_restated_dates(totals).withColumn("restated", lit(True)),
            "trip_date",
            "left",
        )
        .select(
            "trip_date",
            *[zeroifnull(name).alias(name) for name in measure_columns],
            isnotnull("restated").alias("is_touched"),
        )
    )


def _get_restated_dates(totals: KeyedTable) -> DataFrame:
    changes = totals.changes() if totals.version() else totals.read().limit(0)
    return changes.select("trip_date").distinct()
