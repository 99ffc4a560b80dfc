"""Trip validation rules, bronze-to-silver column mappings and derived measures."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, to_date

from meterline.functions.numbers import integer_from_text, round_half_up

PICKUP = "lpepPickupDatetime"
DROPOFF = "lpepDropoffDatetime"
ROLES = ("pickup", "dropoff")
ROUTE_COLUMNS = ("pickup_zone_id", "dropoff_zone_id")

# Silver names for the bronze columns whose values pass through unchanged.
BRONZE_TO_SILVER_NAMES = {
    "vendorID": "vendor_key",
    PICKUP: "pickup_datetime",
    DROPOFF: "dropoff_datetime",
    "passengerCount": "passenger_count",
    "tripDistance": "trip_distance",
    "rateCodeID": "rate_code_key",
    "storeAndFwdFlag": "store_and_fwd_flag",
    "paymentType": "payment_type_key",
    "fareAmount": "fare_amount",
    "mtaTax": "mta_tax",
    "improvementSurcharge": "improvement_surcharge",
    "tipAmount": "tip_amount",
    "tollsAmount": "tolls_amount",
    "ehailFee": "ehail_fee",
    "totalAmount": "total_amount",
    "tripType": "trip_type_key",
}


def _seconds_between(start: str, end: str) -> str:
    return f"(unix_seconds({end}) - unix_seconds({start}))"


# Unrounded derived measures. Valid trips have positive distance and duration but may have no fare.
MEASURES = {
    "trip_duration_minutes": f"{_seconds_between('pickup_datetime', 'dropoff_datetime')} / 60",
    "speed_mph": "trip_distance / (trip_duration_minutes / 60)",
    "cost_per_mile": "total_amount / trip_distance",
    "tip_percentage": "if(fare_amount > 0, tip_amount / fare_amount, 0) * 100",
}

_DURATION_SECONDS_SQL = _seconds_between(PICKUP, DROPOFF)


@dataclass(frozen=True)
class TripLimits:
    """Exclusive upper bounds for a valid trip. Each value must also be greater than zero."""

    minutes: int = 480
    miles: float = 100.0
    dollars: float = 1000.0


DEFAULT_LIMITS = TripLimits()


def zone_id(location_col: str) -> Column:
    """Parse a location column as a zone id, or null if malformed. Does not check the lookup."""
    return integer_from_text(col(location_col))


def duration_seconds() -> Column:
    """Return dropoff time minus pickup time, each truncated to whole seconds."""
    return expr(_DURATION_SECONDS_SQL)


def _validation_rules(limits: TripLimits) -> dict[str, str]:
    return {
        "time": f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL",
        "duration": f"{_DURATION_SECONDS_SQL} > 0 AND {_DURATION_SECONDS_SQL} < {limits.minutes * 60}",
        "distance": f"tripDistance > 0 AND tripDistance < {limits.miles}",
        "amount": f"totalAmount > 0 AND totalAmount < {limits.dollars}",
    }


def is_valid(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Return the fact table's row filter. Predicates on stored columns push down to Parquet."""
    return expr(" AND ".join(_validation_rules(limits).values()))


def rule_violation_flags(limits: TripLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return a non-null violation flag for each validation rule, in evaluation order.

    A missing timestamp violates 'time' but not 'duration', since the duration is undefined.
    """
    violations = {
        rule: expr(f"({predicate}) IS NOT TRUE")
        for rule, predicate in _validation_rules(limits).items()
    }
    return violations | {"duration": violations["duration"] & ~violations["time"]}


def valid_trips(trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Filter a batch or stream to valid trips and add silver aliases, zone ids and duration.

    The input columns are retained; Spark prunes any that a job does not use.
    """
    return trips.filter(is_valid(limits)).select("*", *_silver_columns())


@cache
def _silver_columns() -> tuple[Column, ...]:
    return (
        *(
            expr(f"{bronze} AS {silver}")
            for bronze, silver in BRONZE_TO_SILVER_NAMES.items()
        ),
        zone_id("puLocationId").alias("pickup_zone_id"),
        zone_id("doLocationId").alias("dropoff_zone_id"),
        duration_seconds().alias("duration_seconds"),
    )


def with_measures(valid_df: DataFrame) -> DataFrame:
    """Add the fact table's four derived measures to valid trips, rounded to two decimals.

    Speed uses the rounded duration so that consumers can recompute it from the stored row.
    """
    duration_col, *ratio_cols = _measure_columns()
    return valid_df.select("*", duration_col).select("*", *ratio_cols)


@cache
def _measure_columns() -> tuple[Column, ...]:
    return tuple(
        round_half_up(expr(formula)).alias(name) for name, formula in MEASURES.items()
    )


def filter_trips_with_route(valid_df: DataFrame) -> DataFrame:
    """Keep valid trips with non-null pickup and dropoff zone ids."""
    return valid_df.dropna(subset=list(ROUTE_COLUMNS))


def trip_date() -> Column:
    """Return the pickup date of a valid trip or fact row."""
    return to_date("pickup_datetime").alias("trip_date")
