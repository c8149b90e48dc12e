"""Test each named query against its reference SQL definition on edge-case and empty datasets."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_matches_definition
from tillbook.catalog import get_named_queries
from tillbook.definitions import get_definition_names

QUERIES = get_named_queries()

# Alternative implementations that produce the same retention mart.
RETENTION_VARIANTS = ("rebuild_f_customer_retention", "stream_customer_retention")
DEFINITIONS = {
    **{name: name for name in QUERIES if name in get_definition_names()},
    **dict.fromkeys(RETENTION_VARIANTS, "f_customer_retention"),
}
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in DEFINITIONS]

CASES = [
    *((name, "awkward_dataset") for name in DEFINITIONS),
    *((name, "empty_dataset") for name in DEFINITIONS),
    *(
        (name, "small_dataset")
        for name in (
            "daily_run",
            "catch_up_run",
            "backfill_marts",
            "quarantine_damaged_lines",
        )
    ),
    ("stop_on_bad_file", "small_dataset"),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def compare(name, folder):
        assert_matches_definition(
            QUERIES[name](spark, folder), DEFINITIONS[name], folder
        )

    selected = [
        test.callspec.params["case"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(compare, name, request.getfixturevalue(dataset))
        for name, dataset in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_return_no_rows_on_empty_input(spark, empty_dataset, name):
    assert QUERIES[name](spark, empty_dataset).collect() == []


def test_every_query_is_documented():
    page = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )

    assert [name for name in QUERIES if f"| `{name}` |" not in page] == []
