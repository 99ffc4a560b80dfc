"""Tests for model accuracy on held-out trips, robustness and data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc, when

from meterline.defaults import FORECAST_START, HISTORY_END
from meterline.models import anomalies, forecast, jobs, segments, tariff
from meterline.models.trip_estimates import TripEstimator
from meterline.sources.inputs import read_trips, read_valid_trips, read_zones
from tests.builders import NOON, make_input_df, trip, make_valid_trips_df, zone
from tests.comparison import get_expected_rows, collect_sorted_rows

# Each case: job, saved model name, target column, maximum ratio of model MAE to baseline MAE.
ESTIMATORS = [
    pytest.param(jobs.fare_quote_model, "fare_model", "fareAmount", 0.35, id="fare"),
    pytest.param(
        jobs.trip_duration_model, "duration_model", "seconds", 0.55, id="duration"
    ),
]


@pytest.mark.parametrize(("job", "name", "target", "allowed"), ESTIMATORS)
def test_model_beats_median_baseline_on_held_out_trips(
    spark, warehouse, sample_dir, job, name, target, allowed
):
    train_labels, test_labels = [], []
    for row in get_expected_rows(sample_dir, "valid_trips"):
        if (row[target] or 0) > 0:
            (
                train_labels if row["trip_date"] < HISTORY_END.date() else test_labels
            ).append(row[target])
    baseline_mae = np.abs(np.array(test_labels) - np.median(train_labels)).mean()

    predictions = job(spark, sample_dir, warehouse).collect()
    actual, predicted = np.array([row[-2:] for row in predictions]).T
    model_mae = np.abs(actual - predicted).mean()
    assert sorted(actual) == sorted(test_labels)
    assert model_mae <= allowed * baseline_mae
    expected_metrics = {
        "tested_trips": len(test_labels),
        "model_mae": model_mae,
        "baseline_mae": baseline_mae,
    }
    assert warehouse.reports[name] == pytest.approx(expected_metrics)


@pytest.mark.parametrize(("job", "name", "target", "allowed"), ESTIMATORS)
def test_saved_model_uses_only_features_known_at_pickup(
    spark, warehouse, odd_dir, job, name, target, allowed
):
    assert all(
        0 < row[-1] < math.inf for row in job(spark, odd_dir, warehouse).collect()
    )

    def predict(*rows):
        predictions_df = TripEstimator.load(warehouse, name).estimate(
            make_valid_trips_df(spark, rows), "value"
        )
        return [row.value for row in predictions_df.collect()]

    different_outcome_trip = trip(
        seconds=9000, fareAmount=500.0, totalAmount=600.0, paymentType=2
    )
    assert len(set(predict(trip(), different_outcome_trip))) == 1
    unseen_trip = trip(
        datetime(2041, 1, 1), puLocationId=None, doLocationId="777", rateCodeID=42
    )
    assert 0 < predict(unseen_trip | {"tripDistance": 1e-300})[0] < math.inf


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, warehouse, tables_root, scale):
    data_dir = str(tables_root / scale)
    pickups = get_expected_rows(data_dir, "valid_trips", "pickup_zone_id", "trip_date")
    demand = Counter(tuple(row.values()) for row in pickups)
    rows = jobs.demand_forecast(spark, data_dir, warehouse).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 28 * read_zones(spark, data_dir).count()
    )
    for zone_id, day, actual, naive, _ in rows:
        baseline_day = FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)
        assert (actual, naive) == (demand[zone_id, day], demand[zone_id, baseline_day])

    actual, naive, predicted = np.array([row[2:] for row in rows]).T
    rmses = [np.sqrt(np.mean((values - actual) ** 2)) for values in (predicted, naive)]
    assert predicted.min() >= 0 and rmses[0] < rmses[1]
    assert list(warehouse.reports["demand_forecast"].values()) == pytest.approx(rmses)


@pytest.mark.parametrize("day", [datetime(2016, 11, 15), datetime(2017, 2, 20)])
def test_forecast_is_robust_to_spike_of_duplicates(spark, sample_dir, day):
    valid_df = read_valid_trips(spark, sample_dir)
    zones_df = read_zones(spark, sample_dir)
    duplicate = trip(day, puLocationId=str(zones_df.first().LocationID))
    with_duplicates_df = valid_df.union(
        make_valid_trips_df(spark, [duplicate] * (valid_df.count() // 2))
    )
    errors_df = forecast.forecast_errors(
        forecast.forecast_demand(with_duplicates_df, zones_df, FORECAST_START)
    )
    model_error, naive_error = errors_df.first()
    assert model_error < naive_error


def test_forecast_does_not_use_held_out_data(spark, odd_dir):
    def predict(trips_df):
        rows = collect_sorted_rows(
            forecast.forecast_demand(
                trips_df, read_zones(spark, odd_dir), FORECAST_START
            )
        )
        return [row[-1] for row in rows]

    valid_df = read_valid_trips(spark, odd_dir)
    history_df = valid_df.filter(col("pickup_datetime") < FORECAST_START)
    assert predict(valid_df) == pytest.approx(predict(history_df))


def test_tariff_fit_recovers_exact_coefficients_and_is_null_when_collinear(spark):
    def make_metered_trip(month, miles, minutes):
        fare = 2.5 + 2 * miles + 0.4 * minutes
        return trip(
            datetime(2016, month, 1), minutes * 60, tripDistance=miles, fareAmount=fare
        )

    rows = [make_metered_trip(1, 1.0 + n % 7, 5 + n) for n in range(30)]
    rows += [make_metered_trip(4, n / 10, 3 * n) for n in range(1, 31)]
    rows += [make_metered_trip(7, 1.0 + n % 7, 5 + n) for n in range(29)]
    assert collect_sorted_rows(
        tariff.fit_quarterly_tariffs(make_valid_trips_df(spark, rows))
    ) == [
        pytest.approx((2016, 1, 30, 2.5, 2, 0.4, 0), abs=1e-6),
        (2016, 2, 30, None, None, None, None),
    ]


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    known_zone_ids = {
        row["location_id"] for row in get_expected_rows(data_dir, "dim_location_build")
    }
    pickups = defaultdict(lambda: np.zeros(48))
    for row in get_expected_rows(data_dir, "valid_trips"):
        is_weekend = row["trip_date"].weekday() >= 5
        pickups[row["pickup_zone_id"]][row["hour_of_day"] + 24 * is_weekend] += 1
    eligible_zone_ids = [
        zone_id for zone_id in sorted(known_zone_ids) if pickups[zone_id].sum() >= 20
    ]

    rows = collect_sorted_rows(jobs.zone_demand_segments(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (zone_id, pickups[zone_id].sum()) for zone_id in eligible_zone_ids
    ]
    labels, distances = np.array([row[2:] for row in rows]).T
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]

    profiles = np.array(
        [pickups[zone_id] / pickups[zone_id].sum() for zone_id in eligible_zone_ids]
    )
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[range(len(eligible_zone_ids)), labels.astype(int) - 1]
    )
    assert distances == pytest.approx(distance_matrix.min(axis=1), abs=1e-6)
    assert (distances**2).sum() <= 0.9 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("hours", [[8, 8, 8], [8, 22, 8, 22, 8]])
def test_zones_with_equal_profiles_share_a_segment(spark, hours):
    rows = [
        trip(NOON.replace(hour=hour), puLocationId=str(n))
        for n, hour in enumerate(hours)
    ]
    zones_df = make_input_df(spark, "taxi_zones", [zone(n) for n in range(len(hours))])
    segments_df = segments.cluster_demand_profiles(
        segments.build_demand_profiles(make_valid_trips_df(spark, rows * 20), zones_df)
    )
    assert collect_sorted_rows(segments_df) == [
        (n, 20, 1 if hour == 8 else 2, 0) for n, hour in enumerate(hours)
    ]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(8)

    def make_normal_trip(miles):
        seconds = miles * rng.uniform(250, 350)
        fare = 3 + 3 * miles
        return trip(
            NOON, seconds, tripDistance=miles, fareAmount=fare, tipAmount=fare / 5
        )

    injected_trips = {
        "fare": make_normal_trip(2.0) | {"fareAmount": 400.0, "tipAmount": 80.0},
        "speed": make_normal_trip(2.0)
        | {"lpepDropoffDatetime": NOON + timedelta(seconds=9)},
        "tip": make_normal_trip(2.0) | {"tipAmount": 90.0},
        "distance": make_normal_trip(70.0),
        "time": trip(NOON.replace(hour=3), 600, fareAmount=9.0, tipAmount=1.8),
    }
    rows = [make_normal_trip(rng.uniform(1, 4)) for _ in range(3000)]
    rows += [row | {"sourceFile": reason} for reason, row in injected_trips.items()]
    trips_df = make_input_df(spark, "green_trips", rows)
    scored_df = anomalies.with_anomaly_scores(
        trips_df, anomalies.fit_anomaly_model(trips_df)
    )
    top_df = scored_df.orderBy(desc("anomaly_score")).limit(len(injected_trips))
    assert collect_sorted_rows(top_df.select("sourceFile", "main_reason")) == sorted(
        zip(injected_trips, injected_trips)
    )


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    scored_rows = jobs.trip_anomaly_scores(spark, data_dir).collect()
    assert len(scored_rows) == read_trips(spark, data_dir).count()
    assert all(0 <= row.anomaly_score < math.inf for row in scored_rows)
    assert 0 < sum(row.is_anomaly for row in scored_rows) < len(scored_rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_only_extreme_outliers_are_flagged_at_every_scale(spark, tables_root, scale):
    injected_trips = [
        trip(sourceFile="absurd", fareAmount=900.0),
        trip(sourceFile="absurd", fareAmount=9000.0, rateCodeID=42),
        trip(sourceFile="absurd", tipAmount=500.0, paymentType=77),
        trip(sourceFile="absurd", seconds=4),
        trip(sourceFile="ordinary"),
        trip(sourceFile="ordinary", paymentType=2, tipAmount=0.0),
        trip(sourceFile="ordinary", rateCodeID=42),
    ]
    trips_df = read_trips(spark, str(tables_root / scale)).union(
        make_input_df(spark, "green_trips", injected_trips)
    )
    scored_df = anomalies.with_anomaly_scores(
        trips_df, anomalies.fit_anomaly_model(trips_df)
    )
    label_col = when(col("sourceFile").isin("absurd", "ordinary"), col("sourceFile"))
    anomaly_rates = dict(
        scored_df.groupBy(label_col).agg(avg(col("is_anomaly").cast("int"))).collect()
    )
    assert (anomaly_rates["absurd"], anomaly_rates["ordinary"]) == (1, 0)
    assert 0.005 < anomaly_rates[None] < 0.06
