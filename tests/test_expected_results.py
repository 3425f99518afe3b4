"""Test queries against independent reference SQL on typical, edge-case and empty datasets."""

from pathlib import Path

import pytest

from epitally import catalog, expected
from tests.comparing import assert_same_rows, expected_table

QUERIES = catalog.all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if expected.has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not expected.has_sql(name)]


def cases(query_names, *datasets):
    return pytest.mark.parametrize(
        "case", [(q, d) for q in query_names for d in datasets], ids="-".join
    )


@pytest.fixture(scope="module")
def folders(small_data, medium_data, awkward_data, empty_data):
    return {
        "usual": small_data,
        "more": medium_data,
        "awkward": awkward_data,
        "empty": empty_data,
    }


@pytest.fixture(scope="module")
def results(spark, folders, start_cases):
    return start_cases(lambda case: QUERIES[case[0]](spark, folders[case[1]]).toArrow())


@cases(QUERIES_WITH_SQL, "usual", "awkward", "empty")
def test_query_matches_reference_sql(results, folders, case):
    name, dataset = case
    assert_same_rows(results[case].result(), expected_table(name, folders[dataset]))


@cases(["feed_lateness", "ingest_summary_to_feed", "land_window_metrics"], "more")
def test_size_dependent_query_matches_reference_sql_on_larger_dataset(
    results, folders, case
):
    name, dataset = case
    assert_same_rows(results[case].result(), expected_table(name, folders[dataset]))


@cases(QUERIES_WITHOUT_SQL, "awkward", "empty")
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(results, case):
    assert (results[case].result().num_rows == 0) == (case[1] == "empty")


@cases(QUERIES, "empty")
def test_docs_list_query_description_and_columns(results, case):
    docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    name = case[0]
    columns = ", ".join(results[case].result().column_names)
    assert f"| `{name}` | {QUERIES[name].__doc__} | {columns} |" in docs
