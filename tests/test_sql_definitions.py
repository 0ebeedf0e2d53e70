"""Tests that every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from staylens.catalog import get_builtin_queries
from staylens.sql_definitions import load_sql_definition
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, query in get_builtin_queries().items()
    if load_sql_definition(query)
}

# Queries with a separate code path for skewed keys that have too many rows for one task.
SPLITTING_QUERIES = [
    "abandoned_checkout_stream",
    "booking_context_check",
    "booking_funnel",
    "cart_outcomes",
    "event_transitions",
    "frequent_destination_sets",
    "hotel_coviews",
    "hotel_rate_history",
    "overlapping_bookings",
    "sales_by_payment_method",
    "search_booking_join_stream",
    "session_context",
    "time_to_book",
    "top_session_paths",
    "user_peak_activity",
]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_sql_definition(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_splitting_skewed_keys_preserves_results(spark, awkward_dir, crowded, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir),
        load_sql_definition(QUERIES[name]),
        awkward_dir,
    )


@pytest.mark.parametrize("name", ["booking_funnel", "top_session_paths"])
def test_exceeding_skewed_key_limit_preserves_results(
    spark, awkward_dir, crowded, monkeypatch, name
):
    monkeypatch.setattr("staylens.operators.skew.MAX_CROWDED_KEYS", 1)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir),
        load_sql_definition(QUERIES[name]),
        awkward_dir,
    )
