"""Daily bronze-to-silver pipeline: dimensions in parallel, then the fact table, then validation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from meterline.operators.reshape import union_all
from meterline.plans.runs import DailyRun, Job
from meterline.silver.codes import CODE_LISTS, publish_code_dimensions
from meterline.silver.fact import FACT_TRIPS, publish_fact
from meterline.silver.locations import DIM_LOCATION, publish_location_dimension
from meterline.silver.times import DIM_TIME, publish_time_dimension
from meterline.silver.validation import QUALITY_REPORT, publish_quality_report

DIMENSIONS, FACT, VALIDATION = 1, 2, 3

# The phase in which each table is published.
TABLE_PHASES = {
    DIM_TIME: DIMENSIONS,
    DIM_LOCATION: DIMENSIONS,
    **{codes.table: DIMENSIONS for codes in CODE_LISTS},
    FACT_TRIPS: FACT,
    QUALITY_REPORT: VALIDATION,
}


def star_schema_jobs(
    run: DailyRun,
    get_trips: Callable[[], DataFrame],
    publish_locations: Callable[[], object],
) -> list[Job]:
    """Return the jobs that build the star schema in the run's warehouse.

    `get_trips` is not called until a job starts, so an earlier phase can publish the trips.
    """
    silver = run.warehouse
    return [
        Job(
            "time_dimension",
            DIMENSIONS,
            lambda: publish_time_dimension(silver, get_trips()),
        ),
        Job("location_dimension", DIMENSIONS, publish_locations),
        Job(
            "code_dimensions",
            DIMENSIONS,
            lambda: publish_code_dimensions(silver, run.run_date),
        ),
        Job("fact", FACT, lambda: publish_fact(silver, get_trips())),
    ]


def validation_job(run: DailyRun) -> Job:
    """Return the job that validates the published star schema."""
    silver = run.warehouse
    return Job(
        "validation", VALIDATION, lambda: publish_quality_report(silver, run.run_date)
    )


def build_silver(run: DailyRun, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build and validate the star schema, and return each table's phase and stored row count."""
    jobs = star_schema_jobs(
        run, lambda: trips, lambda: publish_location_dimension(run.warehouse, zones)
    )
    run.run("silver", [*jobs, validation_job(run)])
    return union_all(
        run.warehouse.table(table).agg(
            lit(table).alias("table_name"),
            lit(phase).alias("phase"),
            lit(run.run_date).alias("run_date"),
            count("*").alias("row_count"),
        )
        for table, phase in TABLE_PHASES.items()
    )
