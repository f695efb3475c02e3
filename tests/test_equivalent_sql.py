"""Check that every query with equivalent SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import MULTI_PARTITION_CONF, assert_matches_sql
from weektally.equivalent_sql import equivalent_sql
from weektally.queries import QUERIES

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Spark session configuration for each dataset fixture.
DATASET_CONFS = {
    "medium_dir": {},
    "awkward_dir": MULTI_PARTITION_CONF
    | {"spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=DATASET_CONFS)
def comparisons(spark, request):
    """Yield futures for the selected comparisons, keyed by query name.

    A single query leaves most cores idle, so four run concurrently.
    """
    session = spark.newSession()
    data_dir = request.getfixturevalue(request.param)
    for setting in DATASET_CONFS[request.param].items():
        session.conf.set(*setting)
    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(assert_matches_sql, session, QUERIES[name], data_dir)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
