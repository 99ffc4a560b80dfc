"""Gold jobs that read a data directory and publish any tables to `warehouse` (scratch by default).

The fact table has one row per valid trip. The five summary jobs use the warehouse's published fact
table if it exists. Otherwise, reports that do not need trip ids read valid trips directly from the
input to skip id assignment.
"""

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.trips import with_measures
from meterline.gold import (
    demand,
    fares,
    patterns,
    restatement,
    rollups,
    routes,
    summaries,
)
from meterline.operators.reshape import unpivot_metrics
from meterline.operators.staging import checkpointed
from meterline.silver.codes import RATE_CODES, build_code_dimension
from meterline.silver.fact import FACT_TRIPS, build_trip_fact
from meterline.silver.locations import location_dimension
from meterline.sources.inputs import (
    read_input,
    read_trips,
    read_valid_trips,
    read_zones,
)
from meterline.sources.warehouse import Warehouse


def _read_fact_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    if warehouse and warehouse.exists(FACT_TRIPS):
        return warehouse.table(FACT_TRIPS)
    return with_measures(read_valid_trips(spark, data_dir))


def daily_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute trip count and average distance, amount and duration per pickup date."""
    return summaries.daily_summary(_read_fact_rows(spark, data_dir, warehouse))


def latest_days_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute daily trip count and average distance, amount and duration for the latest 30 days."""
    return summaries.latest_daily_summary(_read_fact_rows(spark, data_dir, warehouse))


def payment_type_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute trip count and average amount per payment type."""
    return summaries.summarize_by_payment_type(
        _read_fact_rows(spark, data_dir, warehouse)
    )


def vendor_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute trip count and average distance per vendor."""
    return summaries.summarize_by_vendor(_read_fact_rows(spark, data_dir, warehouse))


def fact_quality_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return nine fact table metrics in one row and publish them as (metric, value) rows."""
    gold = warehouse or Warehouse.scratch(spark)
    if gold.exists(FACT_TRIPS):
        fact = gold.table(FACT_TRIPS)
    else:
        dim_location = location_dimension(read_zones(spark, data_dir))
        fact = build_trip_fact(read_trips(spark, data_dir), dim_location)
    summary = checkpointed(summaries.fact_summary(fact))
    gold.replace("fact_metrics", unpivot_metrics(summary))
    return summary


def gold_calendar_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a rollup of trip count and revenue by year, quarter, month and day."""
    gold = warehouse or Warehouse.scratch(spark)
    valid_df = read_valid_trips(spark, data_dir)
    return gold.replace(rollups.CALENDAR_ROLLUP, rollups.calendar_rollup(valid_df))


def gold_geography_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a rollup of trip count and revenue by borough and zone, for pickups and dropoffs."""
    gold = warehouse or Warehouse.scratch(spark)
    valid_df = read_valid_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return gold.replace(
        rollups.GEOGRAPHY_ROLLUP, rollups.geography_rollup(valid_df, zones)
    )


def gold_kpi_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a KPI cube over vendor, payment type, time-of-day period and weekend flag."""
    gold = warehouse or Warehouse.scratch(spark)
    return gold.replace(
        rollups.KPI_CUBE, rollups.kpi_cube(read_valid_trips(spark, data_dir))
    )


def gold_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per borough with prior-month, prior-year and year-to-date values."""
    return rollups.monthly_growth(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def daily_totals_restate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily totals, restate the dates affected by revisions, and compare before and after."""
    trips = read_trips(spark, data_dir)
    totals = restatement.store_daily_totals(
        warehouse or Warehouse.scratch(spark), trips
    )
    restatement.restate_daily_totals(
        totals, trips, read_input(spark, data_dir, "trip_revisions")
    )
    return restatement.build_restatement_report(totals)


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of volume and typical duration, distance and price."""
    return routes.route_metrics(read_valid_trips(spark, data_dir))


def top_routes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes per pickup borough and time-of-day period."""
    return routes.busiest_routes(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes (over 0.2% of all trips) using a fixed-size sketch."""
    return routes.heavy_hitter_routes(read_valid_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct route count over a trailing 28-day window for each date."""
    return routes.trailing_distinct_routes(read_valid_trips(spark, data_dir))


def fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare quantiles per rate code for pricing analysis."""
    return fares.fare_distribution(read_valid_trips(spark, data_dir))


def approx_route_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fares per route for price guides."""
    return fares.route_price_guide(read_valid_trips(spark, data_dir))


def airport_fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport fares with the rate code dimension's flat fare, per vendor and month."""
    dim_rate_code = build_code_dimension(spark, RATE_CODES)
    return fares.flat_fare_audit(read_valid_trips(spark, data_dir), dim_rate_code)


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net taxi flow (arrivals minus departures) by zone and hour of day."""
    return demand.hourly_net_flow(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecasting features: hourly demand per zone with lags and a moving average."""
    return demand.demand_features(read_valid_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day as a measure of required fleet size."""
    return demand.daily_peak_load(read_valid_trips(spark, data_dir))


def frequent_trip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip attribute combinations with at least 1% support and compute their lift."""
    return patterns.find_frequent_patterns(
        read_valid_trips(spark, data_dir), patterns.trip_attributes()
    )
