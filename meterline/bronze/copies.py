"""Deduplication of redelivered trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from meterline.operators.joins import broadcast_if_small, join_null_safe
from meterline.operators.staging import checkpoint_to_parquet
from meterline.schemas import TRIP_COLUMNS, TRIP_KEY

DISTINCT_TRIPS = "distinct_trips"


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its occurrence count and earliest source file.

    `key_variants` counts the distinct trips that share the row's trip key. Refunds and amended
    trips differ from the original in their amounts, so they are kept and this column flags them.

    Full rows are aggregated only once. Only the few keys with multiple variants are joined back.
    """
    first_delivery = F.min(struct("landedAt", "sourceFile"))
    distinct_trips = checkpoint_to_parquet(
        trips.groupBy(*TRIP_COLUMNS).agg(
            count("*").alias("copies"),
            first_delivery.landedAt.alias("first_landed"),
            first_delivery.sourceFile.alias("first_file"),
        )
    )
    variant_counts = distinct_trips.groupBy(*TRIP_KEY).agg(
        count("*").alias("key_variants")
    )
    duplicate_keys = broadcast_if_small(variant_counts.filter("key_variants > 1"))
    return join_null_safe(distinct_trips, duplicate_keys, TRIP_KEY, "left").fillna(
        1, ["key_variants"]
    )
