"""Incremental loads that ingest each delivery exactly once.

A ledger table records the deliveries (for example, a file name and its landing time) in each load.
The ledger entry is written before the data, so a load interrupted between the two writes is
completed by the next one. Unlike a high-water mark, the ledger also catches late-arriving files
after newer ones have been loaded. Finally, fully loaded input files are recorded so that later
loads skip them.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    every,
    lit,
    timestamp_micros,
    unix_micros,
)

from meterline.functions.calendar import utc_literal
from meterline.operators.joins import broadcast_if_small, fits_broadcast, row_bytes
from meterline.operators.staging import checkpoint_with_metrics
from meterline.schemas import TRIP_COLUMNS
from meterline.sources.table_files import file_id, collect_file_ids, exclude_file_ids
from meterline.sources.warehouse import Warehouse


class DeliveryColumns(NamedTuple):
    """Names of the two non-null columns that identify a row's delivery and its arrival time."""

    name: str
    arrival: str


LANDED_TRIPS = "landed_trips"
DELIVERY_COLUMNS = DeliveryColumns("sourceFile", "landedAt")


def get_ledger_table_name(table_name: str) -> str:
    """Return the name of the ledger table that records the deliveries in each load of a table."""
    return f"{table_name}_deliveries"


def load_new_deliveries(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    cutoff: datetime | None = None,
    load_no: int | None = None,
    delivery_columns: DeliveryColumns = DELIVERY_COLUMNS,
) -> None:
    """Transform and append the rows that arrived before `cutoff` and have not been loaded yet.

    Rerunning a completed `load_no` is a no-op. If `load_no` is omitted, the next available number
    is used, and a load with no new data is not recorded unless it is the first.
    """
    ledger_table = get_ledger_table_name(table_name)
    loaded_files_table = f"{table_name}_loaded_files"
    if warehouse.exists(loaded_files_table):
        df = exclude_file_ids(df, collect_file_ids(warehouse.table(loaded_files_table)))
    is_registered = load_no in warehouse.loads(ledger_table)
    completed_files = (
        None
        if is_registered
        else _register_new_deliveries(
            warehouse, ledger_table, df, delivery_columns, cutoff, load_no
        )
    )

    for pending_load_no in sorted(
        set(warehouse.loads(ledger_table)) - set(warehouse.loads(table_name))
    ):
        batch = _filter_by_deliveries(
            df, warehouse.load(ledger_table, pending_load_no), delivery_columns
        )
        warehouse.append(
            table_name, transform(batch.select(*df.columns)), pending_load_no
        )
    if completed_files is not None:
        warehouse.append(loaded_files_table, completed_files)


def _register_new_deliveries(
    warehouse: Warehouse,
    ledger_table: str,
    df: DataFrame,
    delivery_columns: DeliveryColumns,
    cutoff: datetime | None,
    load_no: int | None,
) -> DataFrame | None:
    """Add new deliveries to the ledger. If any are due, return the IDs of fully covered files."""
    is_due = (
        lit(True)
        if cutoff is None
        else col(delivery_columns.arrival) < utc_literal(cutoff)
    )
    deliveries, metrics = checkpoint_with_metrics(
        df.select(*delivery_columns, file_id(df)).distinct(),
        due=count_if(is_due),
        **_arrival_bound_aggregates(delivery_columns),
    )
    new_deliveries = deliveries.filter(is_due).select(*delivery_columns).distinct()
    is_first_load = True
    if warehouse.exists(ledger_table):
        registered = warehouse.table(ledger_table).filter(
            _arrived_within(delivery_columns, metrics)
        )
        new_deliveries = new_deliveries.join(
            registered, list(delivery_columns), "left_anti"
        )
        is_first_load = False
    if is_first_load or load_no or (metrics["due"] and not new_deliveries.isEmpty()):
        warehouse.append(ledger_table, new_deliveries, load_no)
    if not metrics["due"]:
        return None
    file_status = deliveries.groupBy("file_id").agg(every(is_due).alias("is_used_up"))
    return file_status.filter("is_used_up").select("file_id")


def _arrival_bound_aggregates(delivery_columns: DeliveryColumns) -> dict[str, Column]:
    arrival_micros = unix_micros(col(delivery_columns.arrival).cast("timestamp"))
    return {"earliest": F.min(arrival_micros), "latest": F.max(arrival_micros)}


def _arrived_within(delivery_columns: DeliveryColumns, bounds: dict) -> Column:
    """Build an arrival filter with literal bounds, so predicate pushdown skips other loads' files."""
    bound_literals = (
        timestamp_micros(lit(bounds[key]).cast("long"))
        for key in ("earliest", "latest")
    )
    return col(delivery_columns.arrival).between(*bound_literals)


def _filter_by_deliveries(
    df: DataFrame, deliveries: DataFrame, delivery_columns: DeliveryColumns
) -> DataFrame:
    """Return the rows of the given deliveries, without shuffling them where possible."""
    aggregates = _arrival_bound_aggregates(delivery_columns) | {
        "bytes": F.sum(row_bytes(deliveries))
    }
    metrics = deliveries.agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    ).first()
    rows_in_range = df.filter(_arrived_within(delivery_columns, metrics))
    join_keys = list(delivery_columns)
    if fits_broadcast(df.sparkSession, metrics["bytes"] or 0):
        return rows_in_range.join(broadcast(deliveries), join_keys, "left_semi")
    # A load of millions of files covers most of its time range, so anti-join the smaller complement.
    excluded_deliveries = (
        rows_in_range.select(*join_keys)
        .distinct()
        .join(deliveries, join_keys, "left_anti")
    )
    return rows_in_range.join(
        broadcast_if_small(excluded_deliveries), join_keys, "left_anti"
    )


def with_lineage(trips: DataFrame) -> DataFrame:
    """Select the 23 trip columns plus each row's source file and landing time."""
    return trips.select(*TRIP_COLUMNS, *DELIVERY_COLUMNS).toDF(
        *TRIP_COLUMNS, "source_file", "landed_at"
    )


def load_new_trips(
    bronze: Warehouse,
    trips: DataFrame,
    cutoff: datetime | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Append newly landed trips to bronze, and return the whole table."""
    load_new_deliveries(bronze, LANDED_TRIPS, trips, with_lineage, cutoff, load_no)
    return bronze.table(LANDED_TRIPS)
