"""Job-level tests, checking that jobs without a SQL definition handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterline.definitions import has_definition
from meterline.registry import get_all_jobs
from tests.comparison import as_arrow

pytestmark = pytest.mark.slow

JOBS = get_all_jobs()
JOBS_WITH_DEFINITION = [name for name in JOBS if has_definition(name)]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if not has_definition(name)]

# These jobs return one row per column or table, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"approx_column_cardinality": 23, "model_table_statistics": 3}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently because small jobs mostly wait."""

    def run_job(job, data_dir):
        return as_arrow(JOBS[job](spark.newSession(), data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_DEFINITION)
def test_job_without_definition_handles_empty_tables(results, job, tables):
    assert results[job, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
