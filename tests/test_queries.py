"""Every query against the plain SQL that states its result."""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from roadstead.queries.runner import discover_queries, run_query
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """The selected comparisons, started side by side: each alone would use a single core."""

    def compare(name: str, folder: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), folder, REFERENCE_SQL[name])

    selected = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in request.session.items
        if test.originalname == test_query_matches_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=7)
    yield {
        (name, dataset): pool.submit(compare, name, request.getfixturevalue(dataset))
        for name, dataset in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "dataset", ["small_dataset", "awkward_dataset", "empty_dataset"]
)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_its_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()


def test_unknown_query_is_refused_with_the_choices(spark, empty_dataset):
    with pytest.raises(ValueError, match="port_calls"):
        run_query(spark, "port_cals", empty_dataset)
