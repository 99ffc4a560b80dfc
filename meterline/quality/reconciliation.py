"""Reconciliation of row counts and amounts across source files, bronze and the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    least,
    when,
    zeroifnull,
)

from meterline.functions.numbers import cents, decimal_from_text, sum_or_zero
from meterline.functions.trips import (
    DEFAULT_LIMITS,
    PICKUP,
    TripLimits,
    rule_violation_flags,
    is_valid,
    trip_date,
)
from meterline.operators.joins import prefilter_by_key_hash
from meterline.schemas import TRIP_KEY

REJECTED_TRIPS = "rejected_trips"

# Maps each validation rule to the report column counting the rows that fail that rule first.
REJECTION_COLUMNS = {
    "time": "no_time",
    "duration": "bad_duration",
    "distance": "bad_distance",
    "amount": "bad_amount",
}

# A trip's total is the sum of these amounts plus the surcharge, which arrives as a string.
CHARGES = ("fareAmount", "extra", "mtaTax", "tipAmount", "tollsAmount", "ehailFee")


def _rejection_reasons(limits: TripLimits) -> list[Column]:
    return [
        when(is_violated, rule)
        for rule, is_violated in rule_violation_flags(limits).items()
    ]


def rejected_trips(trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return the full rows excluded from the fact table, with all violated rules in `reasons`."""
    rejected = trips.filter(~is_valid(limits).eqNullSafe(True))
    return rejected.withColumn("reasons", concat_ws(",", *_rejection_reasons(limits)))


def summarize_source_files(trips: DataFrame) -> DataFrame:
    """Return the row count, pickup time range and total amount per source file."""
    return trips.groupBy("sourceFile").agg(
        count("*").alias("row_count"),
        F.min(PICKUP).alias("min_pickup"),
        F.max(PICKUP).alias("max_pickup"),
        sum_or_zero("totalAmount").alias("total_amount"),
    )


def reconcile_source_files(
    trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare bronze and fact row counts and amounts per source file, with rejections by rule."""
    first_violation = col("rule")
    is_accepted = first_violation.isNull()
    rejection_counts = [
        count_if(first_violation == rule).alias(name)
        for rule, name in REJECTION_COLUMNS.items()
    ]
    return (
        trips.withColumn("rule", coalesce(*_rejection_reasons(limits)))
        .groupBy("sourceFile")
        .agg(
            count("*").alias("bronze_rows"),
            *rejection_counts,
            count_if(is_accepted).alias("fact_rows"),
            sum_or_zero("totalAmount").alias("bronze_amount"),
            sum_or_zero(when(is_accepted, col("totalAmount"))).alias("fact_amount"),
        )
    )


def daily_lineage(valid_trips: DataFrame) -> DataFrame:
    """Summarize trips per pickup date and source file, with each file's share of that day."""
    totals = valid_trips.groupBy(
        trip_date(), col("sourceFile").alias("source_file")
    ).agg(
        count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_amount"),
        F.max("landedAt").alias("last_landed"),
    )
    share = col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("trip_date")
    )
    return totals.select(*totals.columns[:-1], share.alias("day_share"), "last_landed")


def find_total_mismatches(trips: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Return trips whose total and summed charges, in whole cents, differ beyond the tolerance."""
    charges = [*map(col, CHARGES), decimal_from_text(col("improvementSurcharge"))]
    amounts = {
        "total_cents": cents(col("totalAmount")),
        "expected_cents": sum(zeroifnull(cents(charge)) for charge in charges),
    }
    difference = col("total_cents") - col("expected_cents")
    return (
        trips.withColumns(amounts)
        .filter(F.abs(difference) > tolerance_cents)
        .select(
            "sourceFile",
            *TRIP_KEY,
            *[col(name).try_cast("long") for name in amounts],
            difference.try_cast("long").alias("difference_cents"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds to charges by trip key and absolute amount, and report the unmatched amount.

    Refunds and charges are counted rather than joined, so duplicates cannot cause a fan-out.
    """
    total = col("totalAmount")
    match_keys = [*TRIP_KEY, "amount"]
    transactions = trips.select(*TRIP_KEY, F.abs(total).alias("amount"), total)
    counts = (
        prefilter_by_key_hash(transactions, transactions.filter(total < 0), match_keys)
        .groupBy(*match_keys)
        .agg(
            count_if(total < 0).alias("refund_rows"),
            count_if(total > 0).alias("charge_rows"),
        )
        .filter("refund_rows > 0")
        .withColumn("matched_rows", least("refund_rows", "charge_rows"))
    )
    unmatched_count = col("refund_rows") - col("matched_rows")
    return counts.withColumn("unmatched_amount", col("amount") * unmatched_count)
