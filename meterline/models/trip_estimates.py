"""Estimate a trip's fare or duration from features available at pickup.

The log target is modelled as a sum of effects. Each effect is a linear function of log distance,
with separate coefficients for each value of its key (rate code, hour, zone, and so on). Effects are
fitted in stages, each on the residuals of the previous ones, so training takes only a few
aggregations over all trips. The model is stored as a small coefficient table, and scoring is a
lookup join that also works on streaming DataFrames.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from meterline.functions.calendar import hour_slot, utc_literal
from meterline.functions.trips import ROUTE_COLUMNS
from meterline.operators.joins import broadcast_if_small
from meterline.operators.quantiles import exact_quantiles
from meterline.operators.reshape import cells, name_at, union_all
from meterline.operators.staging import checkpoint_to_parquet
from meterline.sources.warehouse import Warehouse

FEATURES = ("pickup_datetime", "trip_distance", "rate_code_key", *ROUTE_COLUMNS)

# Effects fitted in each stage. Effects in the same stage share a pass and are nearly independent.
STAGES = (
    ("overall",),
    ("rate", "hour"),
    ("distance", "pickup_zone"),
    ("rate", "dropoff_zone"),
)

# Pseudo-counts: shrink each effect towards zero as if it had this many extra zero-residual trips.
PRIOR_TRIPS = {
    "overall": 0.0,
    "rate": 2.0,
    "hour": 10.0,
    "distance": 5.0,
    "pickup_zone": 50.0,
    "dropoff_zone": 50.0,
}

# After the first stage, clip residuals to this magnitude to limit the impact of outlier readings.
RESIDUAL_LIMIT = 0.5

# Tariffs and traffic drift, so sample weights decay exponentially with age, down to a minimum.
HALF_LIFE_DAYS = 90
MIN_WEIGHT = 0.05

_SHORTEST_MILES = 0.1


def _log_miles() -> Column:
    return log(greatest("trip_distance", lit(_SHORTEST_MILES)))


def _effect_keys() -> dict[str, Column]:
    keys = {
        "overall": lit(0),
        "rate": col("rate_code_key"),
        "hour": hour_slot("pickup_datetime"),
        "distance": floor(_log_miles() * 2),
        "pickup_zone": col("pickup_zone_id"),
        "dropoff_zone": col("dropoff_zone_id"),
    }
    return {name: key.cast("long") for name, key in keys.items()}


def _add_effects(
    trips: DataFrame, coefficients: DataFrame, effects: Iterable[str]
) -> DataFrame:
    """Add each effect's linear term to `_log_estimate`. Null or unseen keys contribute zero."""
    keys = _effect_keys()
    for effect in effects:
        effect_coefficients = coefficients.filter(col("effect") == effect)
        lookup = effect_coefficients.select("key", "offset", "slope").toDF(
            "_key", "_offset", "_slope"
        )
        contribution = zeroifnull(col("_offset") + col("_slope") * _log_miles())
        trips = (
            trips.join(lookup, keys[effect] == col("_key"), "left")
            .withColumn("_log_estimate", col("_log_estimate") + contribution)
            .drop(*lookup.columns)
        )
    return trips


def _fit_stage(trips: DataFrame, stage: int) -> DataFrame:
    """Fit a weighted ridge regression to the residuals for each effect and key in the stage."""
    residual = col("_log_target") - col("_log_estimate")
    if stage:
        residual = greatest(lit(-RESIDUAL_LIMIT), least(residual, lit(RESIDUAL_LIMIT)))
    effects, keys = STAGES[stage], _effect_keys()
    x = col("x")
    y = col("y")
    weight = col("_weight")
    samples = trips.select(
        _log_miles().alias("x"),
        residual.alias("y"),
        weight,
        cells(map(keys.get, effects), "key"),
    )
    prior = get(lit([PRIOR_TRIPS[effect] for effect in effects]), "position")
    total_weight = F.sum(weight)
    mean_x = F.sum(weight * x) / total_weight
    sum_y = F.sum(weight * y)
    sum_sq_dev_x = F.sum(weight * x * x) - total_weight * mean_x * mean_x
    slope = (F.sum(weight * x * y) - mean_x * sum_y) / (
        sum_sq_dev_x + greatest(prior, lit(1.0))
    )
    return (
        samples.dropna(subset="key")
        .groupBy("position", "key")
        .agg(
            (sum_y / (total_weight + prior) - slope * mean_x).alias("offset"),
            slope.alias("slope"),
        )
        .select(name_at(effects).alias("effect"), "key", "offset", "slope")
    )


@dataclass(frozen=True)
class TripEstimator:
    """A fitted model with one row of coefficients (offset and slope) per effect and key."""

    lines: DataFrame

    @classmethod
    def fit(
        cls, valid_trips: DataFrame, target: str, as_of: datetime
    ) -> "TripEstimator":
        """Fit a positive target column on all given trips, weighted by recency at `as_of`."""
        age_days = greatest(datediff(utc_literal(as_of), "pickup_datetime"), lit(0))
        trips = valid_trips.withColumns(
            {
                "_log_target": log(target),
                "_log_estimate": lit(0.0),
                "_weight": greatest(
                    F.pow(0.5, age_days / HALF_LIFE_DAYS), lit(MIN_WEIGHT)
                ),
            }
        )
        stage_coefficients = []
        for stage, effects in enumerate(STAGES):
            stage_coefficients.append(broadcast_if_small(_fit_stage(trips, stage)))
            trips = _add_effects(trips, stage_coefficients[-1], effects)
        by_key = union_all(stage_coefficients).groupBy("effect", "key")
        return cls(
            by_key.agg(F.sum("offset").alias("offset"), F.sum("slope").alias("slope"))
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "TripEstimator":
        """Load the model saved under `name`."""
        return cls(warehouse.table(name))

    def save(self, warehouse: Warehouse, name: str) -> "TripEstimator":
        """Save the model as a table and return an estimator backed by that table."""
        return TripEstimator(warehouse.replace(name, self.lines))

    def estimate(self, valid_trips: DataFrame, output_col: str) -> DataFrame:
        """Add the estimate as `output_col`. Estimates are always finite and positive."""
        trips = _add_effects(
            valid_trips.withColumn("_log_estimate", lit(0.0)),
            self.lines,
            _effect_keys(),
        )
        return trips.select(
            *valid_trips.columns, exp("_log_estimate").alias(output_col)
        )


def backtest(
    warehouse: Warehouse,
    name: str,
    valid_trips: DataFrame,
    split_time: datetime,
    *,
    target: str,
    estimate: str,
    keep: Sequence[str],
) -> DataFrame:
    """Train on trips before `split_time`, save the model as `name`, and score the remaining trips.

    Predictions are written to `<name>_backtest` with the columns `keep`, `target` and `estimate`.
    The report compares the mean absolute error with a baseline that predicts the training median.
    """
    is_training = col("pickup_datetime") < utc_literal(split_time)
    # Each stage scans the training set, so checkpoint the required columns to filter and parse once.
    train_df = checkpoint_to_parquet(
        valid_trips.filter(is_training).select(*FEATURES, target)
    )
    model = TripEstimator.fit(train_df, target, split_time).save(warehouse, name)
    predictions = model.estimate(valid_trips.filter(~is_training), estimate)
    backtest_df = warehouse.replace(
        f"{name}_backtest", predictions.select(*keep, target, estimate)
    )

    median = (
        exact_quantiles(train_df, [], target, {"median": 0.5}).select("median").scalar()
    )
    metrics = backtest_df.withColumn("_median", median).agg(
        count("*").alias("tested_trips"),
        avg(F.abs(col(target) - col(estimate))).alias("model_mae"),
        avg(F.abs(col(target) - col("_median"))).alias("baseline_mae"),
    )
    warehouse.report(name, metrics)
    return backtest_df
