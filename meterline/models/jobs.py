"""Model jobs over a data directory. Models and reports go to `warehouse` (scratch by default)."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterline.defaults import FORECAST_START, HISTORY_END
from meterline.functions.trips import PICKUP
from meterline.models import anomalies, forecast, segments, tariff
from meterline.models.trip_estimates import backtest
from meterline.schemas import TRIP_KEY
from meterline.sources.inputs import read_trips, read_valid_trips, read_zones
from meterline.sources.warehouse import Warehouse


def tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each quarter's metered base fare and rates per mile and minute, to track price changes."""
    return tariff.fit_quarterly_tariffs(read_valid_trips(spark, data_dir))


def fare_quote_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    history_end: datetime = HISTORY_END,
) -> DataFrame:
    """Train an upfront fare model, save it as `fare_model`, and backtest it on later trips."""
    return backtest(
        warehouse or Warehouse.scratch(spark),
        "fare_model",
        read_valid_trips(spark, data_dir).filter(col("fareAmount") > 0),
        history_end,
        target="fareAmount",
        estimate="quoted_fare",
        keep=[*TRIP_KEY, "rateCodeID", "tripDistance"],
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    history_end: datetime = HISTORY_END,
) -> DataFrame:
    """Train and save `duration_model` to predict duration at pickup; backtest it on later trips."""
    return backtest(
        warehouse or Warehouse.scratch(spark),
        "duration_model",
        read_valid_trips(spark, data_dir).withColumnRenamed(
            "duration_seconds", "actual_seconds"
        ),
        history_end,
        target="actual_seconds",
        estimate="predicted_seconds",
        keep=["vendorID", PICKUP, "puLocationId", "doLocationId", "tripDistance"],
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Publish a four-week forecast of daily trips per zone, and report its error."""
    gold = warehouse or Warehouse.scratch(spark)
    valid_trips = read_valid_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    published = gold.replace(
        "demand_forecast", forecast.forecast_demand(valid_trips, zones, start)
    )
    gold.report("demand_forecast", forecast.forecast_errors(published))
    return published


def zone_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into four segments by hourly demand, such as commuter and nightlife zones."""
    valid_trips = read_valid_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return segments.cluster_demand_profiles(
        segments.build_demand_profiles(valid_trips, zones)
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip, valid or not, with its anomaly score and top contributing feature."""
    trips = read_trips(spark, data_dir).select(*anomalies.SCORING_COLUMNS)
    return anomalies.with_anomaly_scores(trips, anomalies.fit_anomaly_model(trips))
