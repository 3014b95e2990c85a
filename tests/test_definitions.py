"""Check that every job with a SQL definition matches its DuckDB reference query in four scenarios."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from quarterhouse import definitions
from quarterhouse.cli import get_all_jobs
from tests.inputs import InputFolder
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    configure,
    run_reference_query,
    supplied,
)

JOBS = {name: job for name, job in get_all_jobs().items() if definitions.exists(name)}
SUPPLIED = "supplied"
ODD = "odd"
ODD_AS_IF_HUGE = "odd_as_if_huge"
EMPTY = "empty"

# Job results must not depend on these session settings.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.variant.allowDuplicateKeys": "false",
}


@pytest.fixture(scope="module")
def folders(odd_dir, tmp_path_factory):
    empty_dir = InputFolder(tmp_path_factory.mktemp("empty")).path
    return {
        SUPPLIED: supplied("sf0.001"),
        ODD: odd_dir,
        ODD_AS_IF_HUGE: odd_dir,
        EMPTY: empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, new_session, folders):
    """Yield a future per selected test case. Jobs run concurrently because each uses one core on such small inputs."""

    def run_job(name: str, conditions: str) -> pa.Table:
        spark = new_session()
        if conditions == ODD_AS_IF_HUGE:
            configure(spark, **LARGE_SCALE_SETTINGS)
            for key, value in NON_DEFAULT_SESSION_CONF.items():
                spark.conf.set(key, value)
        return JOBS[name](spark, folders[conditions]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
    yield {
        (case["name"], case["conditions"]): pool.submit(run_job, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("conditions", [SUPPLIED, ODD, ODD_AS_IF_HUGE, EMPTY])
def test_job_matches_reference_query(results, folders, name, conditions):
    assert_same_rows(
        results[name, conditions].result(),
        run_reference_query(name, folders[conditions]),
    )
