"""Reports on how revisions changed the stored trips, by version and by trip key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, when, zeroifnull

from meterline.bronze.revisions import PRECEDENCE_COLUMNS, RevisedTrips
from meterline.functions.numbers import sum_or_zero
from meterline.operators.joins import join_null_safe, prefilter_by_key_hash
from meterline.operators.ranking import latest_per_key
from meterline.operators.reshape import union_all
from meterline.schemas import TRIP_KEY
from meterline.sources.keyed_table import DELETED_COLUMN


def _total_aggregates() -> list[Column]:
    return [count("*").alias("rows"), sum_or_zero("totalAmount").alias("amount")]


def _steps(original: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each change's `rows` and `amount` deltas, and whether its key exists before and after."""
    initial_totals = (
        prefilter_by_key_hash(original, changes, TRIP_KEY)
        .groupBy(*TRIP_KEY)
        .agg(*_total_aggregates())
    )
    row_count = when(col(DELETED_COLUMN), 0).otherwise(1)
    key_states = initial_totals.withColumn("version_no", lit(0)).union(
        changes.select(
            *TRIP_KEY, row_count, row_count * zeroifnull("totalAmount"), "version_no"
        )
    )
    # A key has at most one state per version.
    version_window = Window.partitionBy(*TRIP_KEY).orderBy("version_no")
    previous_row_count = lag("rows", default=0).over(version_window)
    return key_states.select(
        "version_no",
        (previous_row_count > 0).alias("was_present"),
        (col("rows") > 0).alias("is_present"),
        (col("rows") - previous_row_count).alias("rows"),
        (col("amount") - lag("amount", default=0.0).over(version_window)).alias(
            "amount"
        ),
    ).filter("version_no > 0")


def build_version_history(revised_trips: RevisedTrips) -> DataFrame:
    """Report each version's batch date, totals, and counts of inserted, updated and deleted keys.

    Row count and total amount are computed as the version 0 totals plus cumulative deltas, so no
    version has to be reconstructed.
    """
    original = revised_trips.read(0)
    initial_totals = original.agg(lit(0).alias("version_no"), *_total_aggregates())
    was_present = col("was_present")
    is_present = col("is_present")
    # This unpartitioned window has only one row per version.
    cumulative_window = Window.orderBy("version_no")
    return (
        union_all(
            [
                initial_totals,
                _steps(original, revised_trips.changes()),
                revised_trips.batches(),
            ]
        )
        .groupBy("version_no")
        .agg(
            F.max("batch_date").alias("batch_date"),
            F.sum(F.sum("rows")).over(cumulative_window).alias("row_count"),
            F.sum(F.sum("amount")).over(cumulative_window).alias("total_amount"),
            count_if(is_present & ~was_present).alias("inserted_keys"),
            count_if(is_present & was_present).alias("updated_keys"),
            count_if(was_present & ~is_present).alias("deleted_keys"),
        )
    )


def summarize_revised_keys(revised_trips: RevisedTrips) -> DataFrame:
    """Report each revised key's latest revision, original and current row counts, and stored total."""
    changes = revised_trips.changes().select(
        *TRIP_KEY, *PRECEDENCE_COLUMNS, DELETED_COLUMN
    )
    original = revised_trips.read(0).select(*TRIP_KEY, lit(True).alias("is_original"))
    current = revised_trips.read().select(
        *TRIP_KEY, lit(False).alias("is_original"), "totalAmount"
    )
    key_stats = (
        prefilter_by_key_hash(union_all([original, current]), changes, TRIP_KEY)
        .groupBy(*TRIP_KEY)
        .agg(
            count_if("is_original").alias("rows_before"),
            count_if(~col("is_original")).alias("rows_after"),
            F.max("totalAmount").alias("totalAmount"),
        )
    )
    latest_revisions = latest_per_key(changes, TRIP_KEY, PRECEDENCE_COLUMNS).drop(
        "issued_at"
    )
    joined = join_null_safe(latest_revisions, key_stats, TRIP_KEY, "left")
    return joined.fillna(0, ["rows_before", "rows_after"])
