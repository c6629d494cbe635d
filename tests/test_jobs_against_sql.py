"""Test every job with an exact result against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from covercast.plans import features, features_sql, preparation, preparation_sql
from tests.support import assert_matches_sql, force_shuffle_partitions


def discover_jobs_with_sql():
    for module_name in (
        "ingestion",
        "preparation",
        "profiles",
        "features",
        "metrics",
        "streams",
    ):
        job_module = import_module(f"covercast.plans.{module_name}")
        sql_module = import_module(f"covercast.plans.{module_name}_sql")
        for name, job in vars(job_module).items():
            if getattr(job, "__module__", None) == job_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield name, (job, getattr(sql_module, name.upper()))


JOBS = dict(discover_jobs_with_sql())


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Compare each job with its reference SQL on one dataset and return the futures keyed by job name.

    The jobs are small, so they run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)

    def compare(job, statement):
        assert_matches_sql(job(spark, data_dir), data_dir, statement)

    with (
        force_shuffle_partitions(spark) if request.param == "odd_dir" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, *job_and_sql)
            for name, job_and_sql in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(
            features.index_strings, features_sql.INDEX_STRINGS, id="index_strings"
        ),
        pytest.param(
            features.index_vector, features_sql.INDEX_VECTOR, id="index_vector"
        ),
        pytest.param(
            features.scale_min_max, features_sql.SCALE_MIN_MAX, id="scale_min_max"
        ),
        pytest.param(
            features.encode_new_filings,
            features_sql.ENCODE_NEW_FILINGS,
            id="encode_new_filings",
        ),
        pytest.param(
            preparation.merge_filings, preparation_sql.MERGE_FILINGS, id="merge_filings"
        ),
    ],
)
def test_job_matches_sql_with_filings_but_no_training_data(
    spark, feed_only_dir, job, statement
):
    assert_matches_sql(job(spark, feed_only_dir), feed_only_dir, statement)
