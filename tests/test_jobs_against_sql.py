"""Verify that each job with a reference SQL query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from measurelake.jobs import all_jobs
from measurelake.plain_sql import list_sql_names
from tests.comparing import assert_matches_sql, assert_same_rows

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in list_sql_names()]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def compare_with_sql(data_dir: str, name: str) -> None:
        assert_matches_sql(JOBS[name](spark.newSession(), data_dir), name, data_dir)

    selected = [
        (test.callspec.params["folder"], test.callspec.params["name"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (data_fixture, name): pool.submit(
            compare_with_sql, request.getfixturevalue(data_fixture), name
        )
        for data_fixture, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "wrong", [[1.0], [1.0, 1.0, 2.0], [1.0, 2.0001], [1.0, None], [1, 2]]
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": wrong}), pa.table({"x": [2.0, 1.0]}))
