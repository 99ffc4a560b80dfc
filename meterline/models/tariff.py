"""Estimate the metered tariff from observed fares by linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    quarter,
    sqrt,
    var_pop,
    when,
    year,
)

METERED_RATE = 1
MIN_TRIPS = 30

# Miles and minutes are treated as collinear when 1 - correlation^2 falls below this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_quarterly_tariffs(valid_trips: DataFrame) -> DataFrame:
    """Fit each quarter's base fare and rates per mile and minute by least squares, with the RMSE.

    With two predictors the fit has a closed form in means and covariances, so one aggregation
    covers all quarters. The coefficients and RMSE are null where the solution is not unique.
    """
    metered = valid_trips.filter(
        (col("rate_code_key") == METERED_RATE) & (col("fare_amount") > 0)
    )
    fare = col("fare_amount")
    miles = col("trip_distance")
    minutes = col("duration_seconds") / 60
    miles_var = var_pop(miles)
    minutes_var = var_pop(minutes)
    predictor_cov = covar_pop(miles, minutes)
    miles_fare_cov = covar_pop(miles, fare)
    minutes_fare_cov = covar_pop(minutes, fare)

    determinant = miles_var * minutes_var - predictor_cov * predictor_cov
    is_full_rank = (
        (F.min(miles) < F.max(miles))
        & (F.min(minutes) < F.max(minutes))
        & (determinant > miles_var * minutes_var * _COLLINEARITY_TOLERANCE)
    )
    per_mile = when(
        is_full_rank,
        (miles_fare_cov * minutes_var - minutes_fare_cov * predictor_cov) / determinant,
    )
    per_minute = when(
        is_full_rank,
        (minutes_fare_cov * miles_var - miles_fare_cov * predictor_cov) / determinant,
    )
    base_fare = avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)
    residual_var = (
        var_pop(fare) - per_mile * miles_fare_cov - per_minute * minutes_fare_cov
    )
    return (
        metered.groupBy(
            year("pickup_datetime").alias("year"),
            quarter("pickup_datetime").alias("quarter"),
        )
        .agg(
            count("*").alias("trip_count"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(when(residual_var < 0, 0.0).otherwise(residual_var)).alias("rmse"),
        )
        .filter(col("trip_count") >= MIN_TRIPS)
    )
