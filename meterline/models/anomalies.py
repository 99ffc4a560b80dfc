"""Contextual anomaly scoring of trips by time, distance, speed, fare and tip.

Each feature is binned into bands, and the model is a histogram of trips per band for each context:
a fare is compared with trips of the same rate code and similar distance. A context with too few
trips falls back to a coarser one, and the codes that define contexts are scored as features too.

A feature's score has two parts. The first is the log ratio of the most common band's count to that
of the trip's band, capped at a value that small tables can also reach. The second grows with the
number of bands by which a numeric feature lies outside the central 90% of its context. Both are
independent of table size and robust to the outliers being detected. Nulls get their own band.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    map_from_entries,
    signum,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from meterline.functions.calendar import HOUR, is_weekend
from meterline.functions.trips import PICKUP, duration_seconds
from meterline.operators.joins import broadcast_if_within_limit, lookup_dimension
from meterline.operators.reshape import explode_records
from meterline.operators.staging import checkpoint_with_metrics
from meterline.schemas import TRIP_KEY

# The trip key, plus the columns that the score depends on.
SCORING_COLUMNS = (
    *TRIP_KEY,
    "rateCodeID",
    "paymentType",
    "tripDistance",
    "fareAmount",
    "tipAmount",
)

# One feature's rarity alone cannot reach this, but a value about 7x the normal upper bound does.
ANOMALY_THRESHOLD = 12.0

_BANDS_PER_LOG_UNIT = 3
_MIN_CONTEXT_TRIPS = 30
_MIN_BAND_SHARE = 1 / 300
_TAIL_SHARE = 0.05
_PENALTY_PER_BAND = 1.5
_MISSING = -(2**31)
_CELL_BYTES = 64


class _Feature(NamedTuple):
    """A band expression and its context columns, listed in the order that fallback drops them."""

    band: Column
    circumstances: list[Column]
    is_measure: bool = True


def _band(value: Column) -> Column:
    """Bin a value into logarithmic bands about 40% wide, with a separate band for exactly zero."""
    return signum(value) * ceil(log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)


def _encode_int(value: Column) -> Column:
    return coalesce(value.try_cast("int"), lit(_MISSING))


def _build_features() -> dict[str, _Feature]:
    miles = col("tripDistance")
    fare = col("fareAmount")
    rate = col("rateCodeID")
    payment = col("paymentType")
    mph = try_divide(miles * HOUR, duration_seconds())
    scaled_tip_ratio = try_divide(col("tipAmount") * 10, fare)
    return {
        "time": _Feature(
            hour(PICKUP), [is_weekend(PICKUP).eqNullSafe(True)], is_measure=False
        ),
        "distance": _Feature(_band(miles), [rate]),
        "speed": _Feature(_band(mph), [floor(hour(PICKUP) / 6)]),
        "fare": _Feature(_band(fare), [rate, _band(miles)]),
        "tip": _Feature(_band(scaled_tip_ratio), [payment]),
        "rate": _Feature(rate, [], is_measure=False),
        "payment": _Feature(payment, [], is_measure=False),
    }


def _context_hashes(name: str, feature: _Feature) -> list[Column]:
    """Return a hash of each of the feature's contexts, from the finest to the global one."""
    codes = [_encode_int(value) for value in feature.circumstances]
    return [xxhash64(lit(f"{name} {n}"), *codes[n:]) for n in range(len(codes) + 1)]


def fit_anomaly_model(trips: DataFrame) -> DataFrame:
    """Fit each `context`'s baseline (`norm`) in one pass: its normal range and per-band rarity."""
    banded = trips.select(
        explode_records(
            {
                "context": context,
                "is_coarsest": lit(not level),
                "band": _encode_int(feature.band),
            }
            for name, feature in _build_features().items()
            for level, context in enumerate(reversed(_context_hashes(name, feature)))
        )
    )
    band = col("band")
    count = col("count")
    context_window = Window.partitionBy("context")
    non_null_count = F.sum(when(band != _MISSING, count))
    counts = banded.groupBy("context", "is_coarsest", band).count()
    cells = counts.withColumns(
        {
            "rarity": -log(
                greatest(
                    count / F.max(count).over(context_window), lit(_MIN_BAND_SHARE)
                )
            ),
            "reached": non_null_count.over(context_window.orderBy(band))
            / non_null_count.over(context_window),
            "is_usable": col("is_coarsest")
            | (F.sum(count).over(context_window) >= _MIN_CONTEXT_TRIPS),
        }
    )
    baseline = struct(
        F.min(when(col("reached") > _TAIL_SHARE, band)).alias("low"),
        F.min(when(col("reached") >= 1 - _TAIL_SHARE, band)).alias("high"),
        map_from_entries(collect_list(struct(band, "rarity"))).alias("rarity"),
    )
    return cells.filter("is_usable").groupBy("context").agg(baseline.alias("norm"))


def with_anomaly_scores(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add `anomaly_score` (summed feature scores), `main_reason` (top feature) and `is_anomaly`."""
    model, metrics = checkpoint_with_metrics(model, cells=F.sum(size("norm.rarity")))
    model = broadcast_if_within_limit(model, (metrics["cells"] or 0) * _CELL_BYTES)
    scored, feature_scores = trips, {}
    for name, feature in _build_features().items():
        columns, baseline_cols = scored.columns, []
        for context in _context_hashes(name, feature):
            baseline_cols.append(f"_norm{len(baseline_cols)}")
            keyed = scored.withColumn("_context", context)
            scored = lookup_dimension(
                keyed, "_context", model, "context", **{baseline_cols[-1]: "norm"}
            )
        scored = scored.select(
            *columns,
            _feature_score(feature, coalesce(*baseline_cols)).alias(f"_{name}"),
        )
        feature_scores[name] = col(f"_{name}")
    score = sum(feature_scores.values())
    max_score = greatest(*feature_scores.values())
    reason = coalesce(
        *[when(value == max_score, name) for name, value in feature_scores.items()]
    )
    return scored.select(
        *trips.columns,
        score.alias("anomaly_score"),
        when(score > 0, reason).alias("main_reason"),
        (score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def _feature_score(feature: _Feature, baseline: Column) -> Column:
    rarity = coalesce(
        baseline.rarity[_encode_int(feature.band)], -log(lit(_MIN_BAND_SHARE))
    )
    if not feature.is_measure:
        return rarity
    # A band adjacent to the normal range is scored on rarity alone, with no distance penalty.
    excess_bands = greatest(
        baseline.low - feature.band - 1, feature.band - baseline.high - 1, lit(0)
    )
    return rarity + excess_bands * _PENALTY_PER_BAND
