"""Star schema quality checks: row counts, duplicate keys, null keys, orphans and freshness."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit, when

from meterline.functions.numbers import sum_or_zero
from meterline.functions.trips import ROLES
from meterline.operators.bitsets import find_duplicate_values
from meterline.operators.counting import count_key_usage
from meterline.operators.reshape import explode_records, union_all
from meterline.silver.codes import CODE_LISTS
from meterline.silver.fact import FACT_TRIPS, TIME_KEYS
from meterline.silver.locations import DIM_LOCATION
from meterline.silver.times import DIM_TIME
from meterline.sources.warehouse import Warehouse

QUALITY_REPORT = "quality_report"
MAX_AGE_DAYS = 7

PRIMARY_KEYS = {
    DIM_TIME: "datetime",
    DIM_LOCATION: "location_key",
    FACT_TRIPS: "trip_id",
}

# Maps (dimension table, key column) to the fact columns that reference it.
FOREIGN_KEYS = {
    (DIM_TIME, "time_key"): tuple(TIME_KEYS),
    (DIM_LOCATION, "location_key"): tuple(f"{role}_location_key" for role in ROLES),
    **{(codes.table, codes.id_column): (codes.fact_column,) for codes in CODE_LISTS},
}


def _compute_checks(
    table_name: str, df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Return one row per aggregate metric, even if `df` is empty."""
    agg_exprs = {
        name: metric.cast("long").alias(name) for name, metric in metrics.items()
    }
    checks = explode_records(
        {"check_name": lit(name), "value": col(name)} for name in agg_exprs
    )
    return df.agg(*agg_exprs.values()).select(
        lit(table_name).alias("table_name"), checks
    )


def _check_size_and_uniqueness(silver: Warehouse, name: str) -> DataFrame:
    table = silver.table(name)
    count_check = _compute_checks(name, table, {"row_count": count("*")})
    duplicates = find_duplicate_values(table, PRIMARY_KEYS[name])
    return count_check.union(
        _compute_checks(name, duplicates, {"duplicate_keys": count("*")})
    )


def _check_referential_integrity(silver: Warehouse) -> DataFrame:
    dimensions = {
        columns: silver.table(table).select(key)
        for (table, key), columns in FOREIGN_KEYS.items()
    }
    violations = {"null": "key IS NULL", "orphan": "key IS NOT NULL AND NOT is_listed"}
    metrics = {
        f"{violation}:{name}": sum_or_zero(
            expr(f"if(column_name = '{name}' AND {predicate}, rows, 0)")
        )
        for columns in dimensions
        for name in columns
        for violation, predicate in violations.items()
    }
    return _compute_checks(
        FACT_TRIPS, count_key_usage(silver.table(FACT_TRIPS), dimensions), metrics
    )


def _check_freshness(fact: DataFrame, run_date: date) -> DataFrame:
    age = datediff(lit(run_date), "pickup_datetime")
    metrics = {"future_rows": count_if(age < 0), "age_days": F.min(when(age >= 0, age))}
    return _compute_checks(FACT_TRIPS, fact, metrics)


def quality_report(silver: Warehouse, run_date: date) -> DataFrame:
    """Return one row per table and check, with its value and whether it passed.

    Tables must be non-empty, and the latest trip that is not future-dated must be at most a week
    old. All other checks count violations and pass when the count is zero.
    """
    checks = union_all(
        [
            *(_check_size_and_uniqueness(silver, name) for name in PRIMARY_KEYS),
            _check_referential_integrity(silver),
            _check_freshness(silver.table(FACT_TRIPS), run_date),
        ]
    )
    check_name = col("check_name")
    value = col("value")
    passed = (
        when(check_name == "row_count", value > 0)
        .when(check_name == "age_days", value <= MAX_AGE_DAYS)
        .otherwise(value == 0)
    )
    return checks.withColumn("passed", passed.eqNullSafe(True))


def publish_quality_report(silver: Warehouse, run_date: date) -> DataFrame:
    """Overwrite `quality_report`. Failed checks are recorded as rows and do not raise."""
    return silver.replace(QUALITY_REPORT, quality_report(silver, run_date))
