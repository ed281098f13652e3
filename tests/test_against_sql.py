"""Test every job and report that has an exact result against its reference SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import trackledger
from tests.support import LARGE_SCALE_CONF, assert_matches_sql

# These queries assign surrogate keys in an unspecified order; key constraints are tested separately.
QUERIES_WITH_UNSPECIFIED_KEYS = {
    "merge_staging_into_dimension",
    "create_tables_and_first_load",
    "backfill_track_history",
}


def discover_queries_with_sql():
    """Yield each query function with the matching upper-case constant from its sibling ``_sql`` module."""
    for module_info in pkgutil.walk_packages(trackledger.__path__, "trackledger."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "common_sql"
        ):
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                query = getattr(query_module, name.lower(), None)
                if (
                    name.isupper()
                    and not name.startswith("_")
                    and getattr(query, "__module__", "") == query_module.__name__
                ):
                    yield pytest.param(query, sql, id=query.__name__)


def check(spark, query, sql, data_dir):
    ignored_columns = (
        ["track_sk"] if query.__name__ in QUERIES_WITH_UNSPECIFIED_KEYS else []
    )
    assert_matches_sql(query(spark, data_dir), sql, data_dir, ignored_columns)


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the checks for all selected tests concurrently, since a query on tables this small uses only one core."""
    large_scale_session = spark.newSession()
    for name, value in {
        **LARGE_SCALE_CONF,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }.items():
        large_scale_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (spark, awkward_dir),
        "awkward_as_if_large": (large_scale_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    # Starting the first stream is not thread-safe in PySpark, so run streaming queries sequentially.
    pools = {"plans": ThreadPoolExecutor(4), "streaming": ThreadPoolExecutor(1)}
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            dataset, query, sql = (
                item.callspec.params[name] for name in ("data", "query", "sql")
            )
            session, data_dir = inputs[dataset]
            pool = pools[query.__module__.split(".")[1]]
            futures[dataset, query] = pool.submit(check, session, query, sql, data_dir)
    yield futures
    for pool in pools.values():
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, sql", list(discover_queries_with_sql()))
@pytest.mark.parametrize("data", ["sample", "awkward", "awkward_as_if_large", "empty"])
def test_result_matches_reference_sql(checks, data, query, sql):
    checks[data, query].result()
