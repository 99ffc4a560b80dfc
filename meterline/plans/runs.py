"""Run jobs in phases, with retries, logging and recovery from interruptions.

Jobs share data only through published tables, and each attempt is recorded in the `run_log` table.
If the last run is incomplete, rerunning the same plan for the same date resumes it. A completed
run, or a run for a different plan or date, is never resumed.
"""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterline.operators.reshape import union_all
from meterline.session import run_concurrently
from meterline.sources.literals import create_literal_df
from meterline.sources.warehouse import Warehouse

RUN_LOG = "run_log"
_RUN_LOG_SCHEMA = (
    "run_no int, plan string, run_date date, phase int, job string, attempt int,"
    " started_at timestamp, seconds double, succeeded boolean, error string, ends_run boolean"
)

logger = logging.getLogger(__name__)


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class Job:
    """One step of a run. Jobs in the same phase are independent of each other."""

    name: str
    phase: int
    publish: Callable[[], object]


@dataclass
class DailyRun:
    """A pipeline run for one date (today by default), logged in `warehouse`."""

    warehouse: Warehouse
    run_date: date = field(default_factory=today)
    retries: int = 1
    retry_seconds: float = 30
    _log_lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def run(self, plan: str, jobs: Sequence[Job]) -> None:
        """Run the plan's pending jobs in phase order, concurrently within each phase.

        A job that exhausts its retries raises its error, and no later phase starts.
        """
        run_no, pending_jobs = self._due(plan, jobs)
        unfinished = {job.name for job in pending_jobs}
        for phase in sorted({job.phase for job in pending_jobs}):
            run_job = partial(
                self._run_job, (run_no, plan, self.run_date, phase), unfinished
            )
            steps = [
                partial(run_job, job) for job in pending_jobs if job.phase == phase
            ]
            run_concurrently(self.warehouse.spark, *steps)

    def _due(self, plan: str, jobs: Sequence[Job]) -> tuple[int, Sequence[Job]]:
        """Return the run number and its pending jobs."""
        if not self.warehouse.exists(RUN_LOG):
            return 1, jobs
        empty_log = create_literal_df(self.warehouse.spark, [], _RUN_LOG_SCHEMA)
        log = union_all([empty_log, self.warehouse.table(RUN_LOG)])
        last_run_log = log.filter(
            col("run_no") == log.agg(F.max("run_no")).scalar()
        ).collect()
        finished = {attempt.job for attempt in last_run_log if attempt.succeeded}
        remaining = [job for job in jobs if job.name not in finished]
        is_same_run = (last_run_log[0].plan, last_run_log[0].run_date) == (
            plan,
            self.run_date,
        )
        if (
            not is_same_run
            or not remaining
            or any(attempt.ends_run for attempt in last_run_log)
        ):
            return last_run_log[0].run_no + 1, jobs
        resume_phase = min(job.phase for job in remaining)
        return last_run_log[0].run_no, [
            job for job in jobs if job in remaining or job.phase > resume_phase
        ]

    def _run_job(self, log_context: tuple, unfinished: set[str], job: Job) -> None:
        for attempt in range(1, self.retries + 2):
            log_attempt = partial(
                self._record, (*log_context, job.name, attempt), datetime.now(UTC)
            )
            try:
                job.publish()
            except Exception as error:
                logger.exception("%s failed in attempt %d", job.name, attempt)
                with self._log_lock:
                    log_attempt(error=f"{type(error).__name__}: {error}")
                if attempt > self.retries:
                    raise
                time.sleep(self.retry_seconds)
            else:
                logger.info("%s succeeded in attempt %d", job.name, attempt)
                with self._log_lock:
                    unfinished.remove(job.name)
                    log_attempt(ends_run=not unfinished)
                return

    def _record(
        self,
        entry: tuple,
        started_at: datetime,
        error: str | None = None,
        ends_run: bool = False,
    ) -> None:
        elapsed_seconds = (datetime.now(UTC) - started_at).total_seconds()
        row = (*entry, started_at, elapsed_seconds, error is None, error, ends_run)
        self.warehouse.append(
            RUN_LOG, create_literal_df(self.warehouse.spark, [row], _RUN_LOG_SCHEMA)
        )
