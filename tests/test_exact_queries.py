"""Compare each query that has a SQL equivalent against its reference SQL."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from newsgauge.cli import discover_commands
from newsgauge.plans.articles import sql as articles_sql
from newsgauge.plans.articles.labels import articles_labelled
from newsgauge.plans.events import sql as events_sql
from newsgauge.plans.linking import sql as linking_sql
from newsgauge.plans.serving import sql as serving_sql
from newsgauge.streaming import sql as streaming_sql
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    name.lower(): statement
    for module in (events_sql, articles_sql, serving_sql, linking_sql, streaming_sql)
    for name, statement in inspect.getmembers(
        module, lambda member: isinstance(member, str)
    )
}
QUERIES = {
    name: query for name, query in discover_commands().items() if name in STATEMENTS
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected test case. Queries run concurrently because one small query uses few cores."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    selected_items = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(
                run_query, name, request.getfixturevalue(tables)
            )
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(results, request, name, tables):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(tables))
    assert len(expected) > 0 or tables == "empty"
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_labelled_articles_match_their_sql_and_have_distinct_ids(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = articles_labelled(spark, data_dir).toArrow()
    assert len(actual["article_id"].drop_null().unique()) == len(actual)
    expected = run_sql(articles_sql.LABELLED_ARTICLES_WITHOUT_IDS, data_dir)
    assert_same_table(actual.drop_columns("article_id"), expected)
