"""Compare each job with its reference SQL query on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from quaymart import catalog, plain_sql
from tests.comparing import assert_matches_sql, assert_rows_equal

JOBS = {name: job for name, job in catalog.jobs().items() if plain_sql.exists(job)}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark):
    """Submit all selected jobs for one archive. Jobs this small mostly sit idle, so they run concurrently."""
    archive_dir = request.getfixturevalue(request.param)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    job_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield archive_dir, {
        name: pool.submit(lambda job=JOBS[name]: job(spark, archive_dir).toArrow())
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_reference_sql(outcomes, name, sample_dir):
    archive_dir, futures = outcomes
    assert_matches_sql(JOBS[name], futures[name].result(), archive_dir)
    assert (
        len(futures[name].result()) or archive_dir != sample_dir
    ), "agreeing on no rows proves nothing"


@pytest.mark.parametrize(
    "wrong",
    [[(1, 0.5)], [(1, 0.5)] * 3, [(1, 0.5), (1, 0.5001)], [(1, 0.5), (1, None)]],
)
def test_assert_rows_equal_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_rows_equal(pa.table({"id": [1, 1], "value": [0.5, 0.5]}), wrong)
