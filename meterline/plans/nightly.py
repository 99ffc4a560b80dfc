"""Nightly pipeline from raw files to the daily report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from meterline.bronze.loads import TRIPS, ZONES, load_trips, load_zones
from meterline.gold.summaries import daily_summary
from meterline.operators.joins import lookup_dimension
from meterline.plans.runs import DailyRun, Job
from meterline.plans.silver_run import star_schema_jobs, validation_job
from meterline.silver.fact import FACT_TRIPS
from meterline.silver.locations import (
    DIM_LOCATION,
    extend_location_dimension,
    filter_known_zones,
    deduplicate_zones,
)
from meterline.sources.warehouse import Warehouse

LANDING_PHASE = 0


def run_nightly(
    run: DailyRun, bronze: Warehouse, raw_dir: str, zone_csv: str, validate: bool = True
) -> DataFrame:
    """Load both bronze tables, build and validate the star schema, and report on the fact table.

    The zone file is merged into `dim_location`, preserving existing surrogate keys. The report is
    the daily summary plus the number of trips whose pickup zone is in that file.
    """
    silver = run.warehouse

    def merge_locations() -> None:
        extend_location_dimension(silver, deduplicate_zones(bronze.table(ZONES)))

    jobs = [
        Job("bronze_trips", LANDING_PHASE, lambda: load_trips(bronze, raw_dir)),
        Job("bronze_zones", LANDING_PHASE, lambda: load_zones(bronze, zone_csv)),
        *star_schema_jobs(run, lambda: bronze.table(TRIPS), merge_locations),
    ]
    if validate:
        jobs.append(validation_job(run))
    run.run("nightly", jobs)
    known_zones = filter_known_zones(
        silver.table(DIM_LOCATION), bronze.table(ZONES), "location_id"
    )
    fact = lookup_dimension(
        silver.table(FACT_TRIPS),
        "pickup_location_key",
        known_zones,
        "location_key",
        zone="location_id",
    )
    return daily_summary(fact, count("zone").alias("located_trips"))
