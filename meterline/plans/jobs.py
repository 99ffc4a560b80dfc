"""End-to-end pipelines over a data directory. Each writes to `warehouse` (scratch by default)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterline.defaults import INCREMENTAL_RUN_DATES, RUN_DATE
from meterline.gold.published import build_gold, build_standard_reports
from meterline.operators.reshape import union_all
from meterline.plans.incremental_run import Arrivals, run_incremental
from meterline.plans.nightly import run_nightly
from meterline.plans.runs import DailyRun
from meterline.plans.silver_run import build_silver
from meterline.silver.fact import FACT_TRIPS
from meterline.sources.exports import export_raw_trips, export_zone_file
from meterline.sources.inputs import read_trips, read_zones
from meterline.sources.warehouse import Warehouse


def silver_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the six dimensions, fact table and quality report, and return their row counts."""
    run = DailyRun(warehouse or Warehouse.scratch(spark), run_date)
    return build_silver(run, read_trips(spark, data_dir), read_zones(spark, data_dir))


def raw_to_daily_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load raw trips and the zone CSV through bronze and silver, and return the daily report."""
    target = warehouse or Warehouse.scratch(spark)
    raw_dir = export_raw_trips(spark, data_dir)
    zone_csv = export_zone_file(spark, data_dir)
    return run_nightly(
        DailyRun(target, run_date), target, raw_dir, zone_csv, validate=False
    )


def incremental_daily_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run three daily loads of only new files, uploads and revisions, and union their reports."""
    target = warehouse or Warehouse.scratch(spark)
    inputs = Arrivals.in_folder(spark, data_dir)
    *earlier_runs, last_run = (
        DailyRun(target, run_date) for run_date in INCREMENTAL_RUN_DATES
    )
    reports = [run_incremental(run, target, inputs) for run in earlier_runs]
    return union_all([*reports, run_incremental(last_run, target, inputs, cutoff=None)])


def _ensure_silver_published(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    silver = warehouse or Warehouse.scratch(spark)
    if not silver.exists(FACT_TRIPS):
        silver_build(spark, data_dir, silver)
    return silver


def published_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the four standard reports on the published star schema, building it first if missing."""
    return build_standard_reports(_ensure_silver_published(spark, data_dir, warehouse))


def gold_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish and reconcile the four gold tables, building the star schema first if missing."""
    target = _ensure_silver_published(spark, data_dir, warehouse)
    return build_gold(target, target)
