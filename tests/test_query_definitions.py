"""Compare each deterministic query with its reference SQL on four contrasting datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_shop import make_edge_case_tables, make_tables_with_missing_values
from tests.support import assert_same_table, run_reference_sql, write_shop
from tillbook.queries import all_queries
from tillbook.queries.definitions import list_sql_queries

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sample", "awkward", "without_values", "empty"])
def results(request, spark, large_spark, sample_dir, tmp_path_factory):
    """Yield the data directory and query futures. The queries are small, so run them concurrently."""
    tmp_dir = tmp_path_factory.mktemp(request.param)
    session, data_dir = {
        "sample": lambda: (spark, f"{sample_dir}/sf0.001"),
        "awkward": lambda: (
            large_spark,
            write_shop(tmp_dir, 3, **make_edge_case_tables()),
        ),
        "without_values": lambda: (
            spark,
            write_shop(tmp_dir, **make_tables_with_missing_values()),
        ),
        "empty": lambda: (spark, write_shop(tmp_dir)),
    }[request.param]()
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(6)
    yield data_dir, {
        name: pool.submit(
            lambda query: query(session, data_dir).toArrow(), QUERIES[name]
        )
        for name in sorted(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list_sql_queries())
def test_query_matches_reference_sql(results, query):
    data_dir, futures = results
    assert_same_table(futures[query].result(), run_reference_sql(query, data_dir))
