"""Reports and gold tables built solely from a published star schema, whichever run produced it."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, row_number

from meterline.gold import rollups, summaries
from meterline.operators.reshape import union_all
from meterline.operators.staging import checkpointed
from meterline.session import run_concurrently
from meterline.silver.fact import FACT_TRIPS, as_valid_trips
from meterline.silver.locations import DIM_LOCATION, to_zone_lookup
from meterline.silver.times import DIM_TIME, get_latest_time_rows
from meterline.sources.warehouse import Warehouse

# SQL expression identifying the grain in each gold table. Each grain counts every fact row once.
GRAINS = {
    rollups.CALENDAR_ROLLUP: "level",
    rollups.GEOGRAPHY_ROLLUP: "concat(role, ':', level)",
    rollups.KPI_CUBE: "string(rolled_up)",
    rollups.MONTHLY_GROWTH: "'month'",
}

_REVENUE_TOLERANCE = 1e-9


def build_standard_reports(silver: Warehouse) -> DataFrame:
    """Union the latest-days, payment type, vendor and latest-time reports, each with row numbers.

    Reads only `fact_trips` and `dim_time`. If either is missing, the error names that table.
    """
    fact = silver.table(FACT_TRIPS)
    dim_time = silver.table(DIM_TIME)

    def format_report(
        report_name: str, df: DataFrame, *order_by: Column | str
    ) -> DataFrame:
        # The unpartitioned window is safe because it only processes the report's output rows.
        position = row_number().over(Window.orderBy(*order_by))
        renamed_df = df.withColumnsRenamed(
            {"payment_type_key": "code", "vendor_key": "code"}
        )
        return renamed_df.withColumns(
            {"report": lit(report_name), "position": position}
        )

    reports = [
        format_report("daily", summaries.latest_daily_summary(fact), desc("trip_date")),
        format_report(
            "payment",
            summaries.summarize_by_payment_type(fact),
            desc("trip_count"),
            "code",
        ),
        format_report(
            "vendor", summaries.summarize_by_vendor(fact), desc("trip_count"), "code"
        ),
        format_report(
            "times",
            get_latest_time_rows(dim_time.select("datetime", "time_key")),
            desc("datetime"),
        ),
    ]
    return union_all(reports).select(
        *(
            "report",
            "position",
            "trip_date",
            "code",
            "datetime",
            "time_key",
            "trip_count",
        ),
        *("avg_distance", "avg_amount", "avg_duration_minutes"),
    )


def build_gold(silver: Warehouse, gold: Warehouse) -> DataFrame:
    """Overwrite the four gold tables and return the stored totals per table and grain.

    Nothing is published unless every grain of all four tables reconciles with the fact table's
    trip count and revenue.
    """
    fact = silver.table(FACT_TRIPS)
    dim_location = silver.table(DIM_LOCATION)
    trips = as_valid_trips(fact, dim_location)
    zones = to_zone_lookup(dim_location)
    queries = {
        rollups.CALENDAR_ROLLUP: rollups.calendar_rollup(fact),
        rollups.GEOGRAPHY_ROLLUP: rollups.geography_rollup(trips, zones),
        rollups.KPI_CUBE: rollups.kpi_cube(trips),
        rollups.MONTHLY_GROWTH: rollups.monthly_growth(trips, zones),
    }
    materialized = run_concurrently(
        gold.spark, *[partial(checkpointed, df) for df in queries.values()]
    )
    tables = dict(zip(queries, materialized, strict=True))
    _reconcile_with_fact(_aggregate_by_grain(tables), fact)
    run_concurrently(
        gold.spark, *[partial(gold.replace, *entry) for entry in tables.items()]
    )
    return _aggregate_by_grain({name: gold.table(name) for name in tables})


def _aggregate_by_grain(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.groupBy(
            lit(name).alias("table_name"), expr(GRAINS[name]).alias("grain")
        ).agg(
            count("*").alias("row_count"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("revenue").alias("revenue"),
            F.max("trip_count").alias("max_trips"),
        )
        for name, df in tables.items()
    )


def _reconcile_with_fact(grain_totals: DataFrame, fact: DataFrame) -> None:
    trip_count, revenue = fact.agg(count("*"), F.sum("total_amount")).first()
    for row in grain_totals.collect():
        revenue_matches = math.isclose(row.revenue, revenue, rel_tol=_REVENUE_TOLERANCE)
        if row.trip_count != trip_count or not revenue_matches:
            raise ValueError(
                f"{row} does not add up to {trip_count} trips and {revenue} dollars"
            )
