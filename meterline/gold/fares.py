"""Fare distributions and the airport flat-fare audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    nullifzero,
    percentile_approx,
    trunc,
    when,
)

from meterline.functions.trips import ROUTE_COLUMNS, filter_trips_with_route
from meterline.operators.quantiles import exact_quantiles
from meterline.silver.codes import AIRPORT_RATE_CODES

FARE_DISTRIBUTION_QUANTILES = {
    "min_fare": 0.0,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
    "max_fare": 1.0,
}
PRICE_GUIDE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def fare_distribution(fact: DataFrame, group_col: str = "rate_code_key") -> DataFrame:
    """Compute the exact quantiles, minimum and maximum of non-null fares per group."""
    quantiles = exact_quantiles(
        fact, [group_col], "fare_amount", FARE_DISTRIBUTION_QUANTILES
    )
    return quantiles.withColumnRenamed("value_count", "trip_count")


def route_price_guide(valid_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 fares per route, with rank error at most trip count / accuracy."""
    estimates = percentile_approx(
        "fare_amount", list(PRICE_GUIDE_QUANTILES.values()), accuracy
    )
    by_route = (
        filter_trips_with_route(valid_df)
        .dropna(subset="fare_amount")
        .groupBy(*ROUTE_COLUMNS)
    )
    return by_route.agg(
        count("*").alias("trip_count"),
        *[
            estimates[index].alias(name)
            for index, name in enumerate(PRICE_GUIDE_QUANTILES)
        ],
    )


def flat_fare_audit(fact: DataFrame, dim_rate_code: DataFrame) -> DataFrame:
    """Compare charged fares with the flat fare per airport rate code, vendor and month.

    The dimension stores 0 for rate codes with no flat fare; their comparison metrics are null.
    """
    flat_fares = dim_rate_code.select(
        col("rate_code_id").alias("rate_code_key"),
        nullifzero("flat_fare_amount").alias("flat"),
    )
    airport_trips = fact.filter(col("rate_code_key").isin(*AIRPORT_RATE_CODES))
    fare_diff = col("fare_amount") - col("flat")
    month = trunc("pickup_datetime", "month").alias("month_start")
    return (
        airport_trips.dropna(subset="fare_amount")
        .join(flat_fares, "rate_code_key")
        .groupBy("rate_code_key", "vendor_key", month)
        .agg(
            count("*").alias("trip_count"),
            avg("fare_amount").alias("avg_fare"),
            F.sum((fare_diff > 0).cast("int")).alias("above_flat"),
            F.sum((fare_diff < 0).cast("int")).alias("below_flat"),
            F.sum(when(fare_diff < 0, 0.0).otherwise(fare_diff)).alias("overcharge"),
        )
    )
