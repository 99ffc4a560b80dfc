"""Test query plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, lit

from meterline.operators.joins import BROADCAST_SETTING, broadcast_if_small
from meterline.operators.ranking import latest_per_key
from meterline.registry import get_all_jobs
from meterline.session import settings
from meterline.silver.fact import build_trip_fact
from meterline.silver.jobs import dim_location_build
from meterline.sources.inputs import read_trips

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(capsys, spark):
    def get_physical_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["vendor_summary"](spark, sample_dir))
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 5
    assert (
        "LessThan(tripDistance,100.0)" in plan
        and "GreaterThan(totalAmount,0.0)" in plan
    )


def test_fact_build_shuffles_once_and_avoids_single_partition(
    spark, sample_dir, plan_of
):
    trips_df = read_trips(spark, sample_dir)
    plan = plan_of(
        build_trip_fact(trips_df.union(trips_df), dim_location_build(spark, sample_dir))
    )
    shuffles = re.findall(r"\bExchange (.*)", plan)
    assert len([shuffle for shuffle in shuffles if "location_id" not in shuffle]) == 1
    assert "SinglePartition" not in plan and "SortMergeJoin" not in plan


def test_latest_per_key_reduces_hot_keys_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 2)
    _, before_shuffle = plan_of(latest_per_key(df, ["key"], ["id"])).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(("limit", "is_broadcast"), [("20000", True), ("10000", False)])
def test_broadcast_depends_on_measured_size(spark, plan_of, limit, is_broadcast):
    lookup_df = spark.range(100).withColumn("label", lit("x" * 100))
    with settings(
        spark, {BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        plan = plan_of(spark.range(1000).join(broadcast_if_small(lookup_df), "id"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast
