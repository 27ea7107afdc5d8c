"""Compare every query that can be expressed in SQL with its reference SQL statement."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from unittest import mock

import pyarrow as pa
import pytest

from roadrate.cli import commands
from roadrate.operators import skew
from roadrate.statements import build_statement, list_statement_names
from tests.support import assert_same_rows, data_dir, run_sql, session_options

QUERIES = {
    name: query for name, query in commands().items() if name in list_statement_names()
}


@pytest.fixture(scope="module", params=["sample data", "odd rows"])
def both_results(
    request, spark, odd_dir
) -> Iterator[Callable[[str], tuple[pa.Table, pa.Table]]]:
    """Yield a function returning a query's Spark and reference SQL results. Selected queries start in a thread pool.

    The edge-case dataset uses the code paths for large data and a session time zone far from UTC.
    """
    input_dir = odd_dir if request.param == "odd rows" else data_dir("sf0.01")
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "both_results" in item.fixturenames
    }
    with ExitStack() as stack:
        if request.param == "odd rows":
            stack.enter_context(mock.patch.object(skew, "BROADCAST_ROWS", 0))
            options = {
                skew.HOT_KEY_ROWS_OPTION: "4",
                "spark.sql.session.timeZone": "Asia/Kathmandu",
            }
            stack.enter_context(session_options(spark, options))
        pool = ThreadPoolExecutor(4)
        stack.callback(pool.shutdown, cancel_futures=True)
        futures = {
            name: pool.submit(lambda query: query(spark, input_dir).toArrow(), query)
            for name, query in QUERIES.items()
            if name in selected
        }
        yield lambda name: (
            futures[name].result(),
            run_sql(input_dir, build_statement(name)),
        )


@pytest.mark.parametrize(
    "other",
    [
        {"id": ["a", "b"], "x": [1.0, 2.000001]},
        {"id": ["a", "b"], "x": [1.0, None]},
        {"id": ["b", "a"], "x": [1.0, 2.0]},
        {"id": ["a", "b"], "x": [1, 2]},
        {"id": ["a"], "x": [1.0]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"id": ["a", "b"], "x": [1.0, 2.0]}), pa.table(other))
