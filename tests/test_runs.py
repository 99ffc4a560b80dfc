"""Test phase ordering, retries, run logging and restarts."""

from datetime import date

import pytest

from meterline.plans import silver_run
from meterline.plans.runs import RUN_LOG, DailyRun, Job
from meterline.sources.inputs import read_trips, read_zones
from tests.comparison import assert_matches_definition, collect_sorted_rows

RUN_DATE = date(2017, 4, 4)


def run_jobs(warehouse, run_date=RUN_DATE, **failure_counts: int) -> list[str]:
    """Run three phases, failing each named job the given number of times; return the attempts."""
    attempts = []

    def make_job(name: str, phase: int) -> Job:
        def publish():
            attempts.append(name)
            if attempts.count(name) <= failure_counts.get(name, 0):
                raise ConnectionError("storage is away")

        return Job(name, phase, publish)

    try:
        run = DailyRun(warehouse, run_date, retry_seconds=0)
        run.run(
            "three phases",
            [make_job("checks", 3), make_job("times", 1), make_job("fact", 2)],
        )
    except ConnectionError:
        attempts.append("stopped")
    return attempts


def test_failed_job_is_retried_once_and_every_attempt_is_logged(warehouse):
    assert run_jobs(warehouse, fact=1) == ["times", "fact", "fact", "checks"]
    log_df = warehouse.table(RUN_LOG).filter("seconds >= 0")
    assert collect_sorted_rows(
        log_df.select("phase", "attempt", "succeeded", "error")
    ) == [
        (1, 1, True, None),
        (2, 1, False, "ConnectionError: storage is away"),
        (2, 2, True, None),
        (3, 1, True, None),
    ]


def test_failed_run_resumes_and_completed_run_reruns_all_jobs(warehouse):
    assert run_jobs(warehouse, fact=2) == ["times", "fact", "fact", "stopped"]
    assert run_jobs(warehouse) == ["fact", "checks"]
    assert run_jobs(warehouse) == ["times", "fact", "checks"]


def test_different_run_date_does_not_resume_failed_run(warehouse):
    run_jobs(warehouse, fact=2)
    assert run_jobs(warehouse, date(2017, 4, 5)) == ["times", "fact", "checks"]


def test_resumed_silver_run_does_not_rebuild_dimensions(
    spark, warehouse, odd_dir, monkeypatch
):
    def build():
        run = DailyRun(warehouse, RUN_DATE, retry_seconds=0)
        return silver_run.build_silver(
            run, read_trips(spark, odd_dir), read_zones(spark, odd_dir)
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(silver_run, "publish_fact", raise_interrupted)
        build()
    assert not warehouse.exists("quality_report")

    assert_matches_definition(build(), odd_dir, "silver_build")
    assert all(warehouse.versions(table) == [1] for table in silver_run.TABLE_PHASES)
    assert_matches_definition(
        warehouse.table("fact_trips"), odd_dir, "fact_trips_build"
    )
