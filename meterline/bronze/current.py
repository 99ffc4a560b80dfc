"""Current state of the trips: all ingested files and uploads, with all revisions applied.

Each load records the rows it adds and removes in `trip_changes`. Every added row gets a stable
surrogate key, `trip_id`, so the same changes can be applied to bronze and to the fact table. Reads
of stored trips and revisions are pruned to the pickup dates that the load affects.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from meterline.bronze.incremental import DeliveryColumns, load_new_deliveries
from meterline.bronze.revisions import PRECEDENCE_COLUMNS
from meterline.bronze.uploads import split_uploads
from meterline.functions.calendar import MINUTE, epoch_period
from meterline.functions.trips import PICKUP
from meterline.operators.date_ranges import DateRanges
from meterline.operators.joins import broadcast_if_small, join_null_safe
from meterline.operators.numbering import with_row_numbers
from meterline.operators.ranking import top_n_per_group
from meterline.operators.reshape import union_all
from meterline.operators.staging import checkpointed
from meterline.schemas import TRIP_COLUMNS, TRIP_KEY
from meterline.sources.keyed_table import DELETED_COLUMN
from meterline.sources.table_files import replace_rows
from meterline.sources.warehouse import LOAD_COLUMN, Warehouse

CURRENT_TRIPS = "current_trips"
TRIP_CHANGES = "trip_changes"
LANDED_UPLOADS = "landed_uploads"
QUARANTINED_UPLOADS = "quarantined_uploads"
LANDED_REVISIONS = "landed_revisions"

_MIN_MINUTE_SENTINEL = -(2**40)


def land_uploads(
    bronze: Warehouse, uploads: DataFrame, cutoff: datetime | None, load_no: int
) -> None:
    """Append new upload lines as typed rows, and quarantine malformed lines."""

    def parse_and_quarantine(lines: DataFrame) -> DataFrame:
        typed, malformed = split_uploads(lines)
        bronze.append(QUARANTINED_UPLOADS, malformed, load_no)
        return typed

    delivery_columns = DeliveryColumns("line_id", "uploaded_at")
    load_new_deliveries(
        bronze,
        LANDED_UPLOADS,
        uploads,
        parse_and_quarantine,
        cutoff,
        load_no,
        delivery_columns,
    )


def land_revisions(
    bronze: Warehouse, revisions: DataFrame, cutoff: datetime | None, load_no: int
) -> None:
    """Append the new revisions unchanged."""
    delivery_columns = DeliveryColumns("revision_id", "batch_date")
    load_new_deliveries(
        bronze,
        LANDED_REVISIONS,
        revisions,
        lambda df: df,
        cutoff,
        load_no,
        delivery_columns,
    )


def record_changes(
    bronze: Warehouse,
    trips: DataFrame,
    cutoff: datetime | None,
    load_no: int,
    last_trip_id: int,
) -> None:
    """Record the rows added and removed by new trip files and the load's uploads and revisions."""

    def compute_changes(new_trips: DataFrame) -> DataFrame:
        uploads = bronze.load(LANDED_UPLOADS, load_no)
        incoming = union_all(df.select(*TRIP_COLUMNS) for df in (new_trips, uploads))
        latest_revisions = checkpointed(_get_new_latest_revisions(bronze, load_no))
        revised_keys = broadcast_if_small(
            _read_revisions_for_dates(bronze, incoming).select(*TRIP_KEY)
        )
        added = union_all(
            [
                join_null_safe(incoming, revised_keys, TRIP_KEY, "left_anti"),
                latest_revisions.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN),
            ]
        )
        pickup_minute = coalesce(
            epoch_period(PICKUP, MINUTE), lit(_MIN_MINUTE_SENTINEL)
        )
        with_trip_ids = with_row_numbers(
            added, "trip_id", [PICKUP], pickup_minute, last_trip_id
        )
        changes = [with_trip_ids.withColumn("is_removed", lit(False))]
        if bronze.exists(CURRENT_TRIPS):
            candidates = bronze.table(CURRENT_TRIPS).filter(
                DateRanges.of(latest_revisions, PICKUP).hold(PICKUP)
            )
            newly_revised_keys = broadcast_if_small(latest_revisions.select(*TRIP_KEY))
            removed = join_null_safe(
                candidates, newly_revised_keys, TRIP_KEY, "left_semi"
            )
            changes.append(removed.withColumn("is_removed", lit(True)))
        return union_all(changes)

    load_new_deliveries(bronze, TRIP_CHANGES, trips, compute_changes, cutoff, load_no)


def get_changed_rows(bronze: Warehouse, load_no: int) -> tuple[DataFrame, DataFrame]:
    """Return the `(removed, added)` rows of a load."""
    changes = bronze.load(TRIP_CHANGES, load_no)
    removed = changes.filter("is_removed")
    added = changes.filter("NOT is_removed")
    return removed.drop("is_removed"), added.drop("is_removed")


def apply_changes(bronze: Warehouse, load_no: int) -> None:
    """Apply a load's changes to `current_trips`, rewriting only the files with removed rows."""
    removed, added = get_changed_rows(bronze, load_no)
    if load_no == bronze.loads(TRIP_CHANGES)[0]:
        bronze.replace(CURRENT_TRIPS, added)
    else:
        date_filter = DateRanges.of(removed, PICKUP).hold(PICKUP)
        replace_rows(
            bronze,
            CURRENT_TRIPS,
            removed.select("trip_id"),
            added,
            date_filter,
            str(load_no),
        )


def _read_revisions_for_dates(bronze: Warehouse, df: DataFrame) -> DataFrame:
    return bronze.table(LANDED_REVISIONS).filter(DateRanges.of(df, PICKUP).hold(PICKUP))


def _get_new_latest_revisions(bronze: Warehouse, load_no: int) -> DataFrame:
    """Return the load's revisions that are the latest for their key, excluding redeliveries."""
    candidates = _read_revisions_for_dates(
        bronze, bronze.load(LANDED_REVISIONS, load_no)
    )
    latest = top_n_per_group(
        candidates, TRIP_KEY, [*map(desc, PRECEDENCE_COLUMNS), LOAD_COLUMN], 1, "rank"
    )
    new_revisions = latest.filter(col(LOAD_COLUMN) == load_no)
    return new_revisions.select(
        *TRIP_COLUMNS, "congestionSurcharge", "revision_id", DELETED_COLUMN
    )
