"""Row-level security that restricts each principal to trips from its granted pickup zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterline.functions.numbers import sum_or_zero
from meterline.operators.staging import checkpointed


def filter_visible_trips(
    valid_trips: DataFrame, grants: DataFrame, principal: str
) -> DataFrame:
    """Return trips visible to `principal` (exact match). Duplicate grants do not duplicate rows."""
    principal_grants = grants.filter(col("principal") == principal)
    granted_zones = principal_grants.select(col("location_id").alias("pickup_zone_id"))
    return valid_trips.join(granted_zones, "pickup_zone_id", "left_semi")


def audit_visibility(valid_trips: DataFrame, grants: DataFrame) -> DataFrame:
    """Report the granted zone count, visible trips and visible revenue per principal.

    Trips are pre-aggregated by zone so the join with grants does not fan out individual trips.
    """
    zone_totals = checkpointed(
        valid_trips.groupBy(col("pickup_zone_id").alias("location_id")).agg(
            count("*").alias("trips"), F.sum("total_amount").alias("revenue")
        )
    )
    total_trips = zone_totals.agg(F.sum("trips")).scalar()
    return (
        grants.select("principal", "location_id")
        .dropna(subset="principal")
        .distinct()
        .join(zone_totals, "location_id", "left")
        .groupBy("principal")
        .agg(
            count("location_id").alias("granted_zones"),
            sum_or_zero("trips").alias("visible_trips"),
            sum_or_zero("revenue").alias("visible_revenue"),
        )
        .withColumn("visible_share", col("visible_trips") / total_trips)
    )
