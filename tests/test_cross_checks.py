"""Check every query that has an exact result against its reference SQL.

Each query runs on the sample dataset with default settings, and on the edge-case dataset with
settings that produce the query plans of a large cluster.
"""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from patronage.plans.catalog import QUERIES
from patronage.plans.cross_checks import build_cross_check_sql, has_cross_check
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql, settings

SETTINGS = {"sample": {}, "awkward": CLUSTER_LIKE_SETTINGS}

EXACT_QUERIES = [name for name in QUERIES if has_cross_check(name)]

# Lock per query, since concurrent runs could write to the same database table.
QUERY_LOCKS = {name: Lock() for name in EXACT_QUERIES}


def compare(spark, data_dir, spark_conf, name):
    with QUERY_LOCKS[name], settings(spark.newSession(), spark_conf) as session:
        session.sparkContext.setJobDescription(name)
        assert_matches_sql(
            QUERIES[name](session, data_dir), build_cross_check_sql(name), data_dir
        )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, as one small query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)

    def submit_comparison(shop, name):
        data_dir = request.getfixturevalue(f"{shop}_dir")
        return pool.submit(compare, spark, data_dir, SETTINGS[shop], name)

    yield {(case["shop"], case["name"]): submit_comparison(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("shop", SETTINGS)
def test_query_matches_reference_sql(comparisons, shop, name):
    comparisons[shop, name].result()
