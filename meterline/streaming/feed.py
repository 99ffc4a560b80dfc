"""Stateless transformations of the live trip feed: fact rows and alerts.

Each keeps `message_id` and `received_at`, which the sink uses to deduplicate redelivered messages.
Filtering before deduplication means that only the IDs of output rows are recorded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from meterline.functions.trips import valid_trips
from meterline.models.anomalies import SCORING_COLUMNS, with_anomaly_scores
from meterline.operators.joins import broadcast_if_small
from meterline.operators.quantiles import exact_quantiles
from meterline.silver.fact import FACT_COLUMNS, build_core_rows, with_derived_columns

LIVE_FACT = "live_fact_trips"
LIVE_DIM_LOCATION = "live_dim_location"

FARE_BAND_COLUMNS = ["rate_code_key", "whole_miles"]
MIN_TRIPS_PER_BAND = 5
ALERT_FACTOR = 2
ALERT_TOLERANCE = 0.001


def build_live_fact_rows(messages: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Build one fact row per valid message, using `message_id` instead of the trip ID."""
    core = build_core_rows(messages, dim_location, keep=["message_id", "received_at"])
    return with_derived_columns(core).select("message_id", *FACT_COLUMNS, "received_at")


def _with_fare_band(trips: DataFrame) -> DataFrame:
    valid_df = valid_trips(trips).dropna(subset="rate_code_key")
    return valid_df.withColumn("whole_miles", floor("trip_distance").cast("int"))


def compute_median_amounts(past_trips: DataFrame) -> DataFrame:
    """Compute the exact median total per fare band (rate code, whole miles) with enough trips."""
    medians = exact_quantiles(
        _with_fare_band(past_trips),
        FARE_BAND_COLUMNS,
        "total_amount",
        {"usual_amount": 0.5},
    )
    return medians.filter(col("value_count") >= MIN_TRIPS_PER_BAND).drop("value_count")


def fare_alerts(messages: DataFrame, medians: DataFrame) -> DataFrame:
    """Return an alert for each valid message whose total exceeds twice its fare band's median."""
    joined = _with_fare_band(messages).join(
        broadcast_if_small(medians), FARE_BAND_COLUMNS
    )
    excess = col("total_amount") - col("usual_amount") * ALERT_FACTOR
    alerts = joined.filter(excess > ALERT_TOLERANCE)
    return alerts.select(
        "message_id", *FARE_BAND_COLUMNS, "total_amount", "usual_amount", "received_at"
    )


def anomaly_alerts(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Return the messages, valid or not, that the anomaly model flags, with their scores."""
    features = messages.select("message_id", "received_at", *SCORING_COLUMNS)
    return with_anomaly_scores(features, model).filter("is_anomaly").drop("is_anomaly")
