"""Tests for shuffle behavior and edge cases when deduplicating and profiling the raw store."""

import math

import pytest

from staylens.operators.skew import SKEW_THRESHOLD_CONF
from staylens.plans.quality.cleaning import deduplicate_events
from staylens.plans.quality.profiles import compute_field_completeness
from staylens.schema import (
    BOOKING,
    EVENT_FIELDS,
    EVENT_TYPES,
    RAW_EVENTS_SCHEMA,
    SEARCH,
)
from staylens.session import temporary_settings
from staylens.sources import tables
from tests.support import event, events, get_executed_plan, rows, count_shuffled_rows


def test_deduplication_uses_one_shuffle_and_one_sort(spark, awkward_dir):
    plan = get_executed_plan(deduplicate_events(tables.raw_events(spark, awkward_dir)))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1


def test_heavily_duplicated_events_are_aggregated_before_shuffle(spark, crowded):
    events_df = events(spark, event(SEARCH), *[{}] * 600)
    assert rows(deduplicate_events(events_df), "record_id", "copies") == [
        (1, 1),
        (2, 600),
    ]
    assert count_shuffled_rows(spark, lambda: deduplicate_events(events_df)) < 30


@pytest.mark.parametrize("crowded_rows", ["1", "4", "1000"])
def test_deduplication_handles_nulls_and_repeated_ids_at_any_skew_threshold(
    spark, crowded_rows
):
    events_df = events(
        spark,
        *({"batch_id": batch_id} for batch_id in (7, 3, 7, None, 5)),
        event(SEARCH, session_id=None),
        event(SEARCH, session_id=""),
        event(SEARCH, location=None, batch_id=None),
        event(SEARCH, location=""),
        *[event(BOOKING, record_id=9, session_id="other")] * 2,
    )
    with temporary_settings(spark, {SKEW_THRESHOLD_CONF: crowded_rows}):
        actual = rows(
            deduplicate_events(events_df), "record_id", "batch_id", "copies", "batches"
        )
    assert actual == [
        (1, 7, 5, 3),
        (6, 0, 1, 1),
        (7, 0, 1, 1),
        (8, None, 1, 0),
        (9, 0, 1, 1),
        (9, 0, 2, 1),
    ]


def test_deduplication_compares_and_preserves_prices_at_full_precision(spark):
    prices = [
        -0.0,
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.3,
        0.1 + 0.2,
        5e-324,
        2e23,
        1.7976931348623157e308,
    ]
    duplicate_prices = [0.0, *prices[1:]]
    events_df = events(
        spark,
        *(event(BOOKING, total_price=price) for price in prices + duplicate_prices),
    )
    actual = rows(deduplicate_events(events_df), "record_id", "total_price", "copies")
    assert repr(actual) == repr(
        [(record_id, price, 2) for record_id, price in enumerate(duplicate_prices, 1)]
    )


def test_deduplicating_empty_store_returns_no_rows_and_preserves_columns(spark):
    deduplicated_df = deduplicate_events(events(spark))
    assert deduplicated_df.columns == [*RAW_EVENTS_SCHEMA.names, "copies", "batches"]
    assert rows(deduplicated_df) == []


def test_completeness_shuffles_each_value_once_across_event_types(spark):
    events_df = events(
        spark,
        *(event(name, session_id=str(i)) for i in range(200) for name in EVENT_TYPES),
    )
    assert (
        count_shuffled_rows(spark, lambda: compute_field_completeness(events_df))
        < 200 * len(EVENT_TYPES) / 3
    )


@pytest.mark.parametrize("untyped_events", [1, 60])
def test_completeness_groups_common_rare_and_null_event_types_separately(
    spark, untyped_events
):
    locations = [None, "", "  ", "\t", "Rome"]
    times = [None, "10:00", "10:00:00.000001"]
    prices = [None, 0.0, -0.0, 1.5]
    event_types = (
        [None] * untyped_events + [*EVENT_TYPES] * 7 + ["", " ", "Search", "ping"] * 3
    )
    records = [
        event(
            name,
            times[index % 7 % 3],
            location=locations[index % 5],
            total_price=prices[index % 11 % 4],
            record_id=1,
        )
        for index, name in enumerate(event_types)
    ] * 2
    expected = set()
    for name in set(event_types):
        for field in set(EVENT_FIELDS) - {"event_type"}:
            values = [
                record.get(field) for record in records if record["event_type"] == name
            ]
            nulls = values.count(None)
            blanks = values.count("") + values.count("  ")
            total = len(values)
            expected.add(
                (
                    name,
                    field,
                    total,
                    nulls,
                    blanks,
                    len({*values} - {None}),
                    (total - nulls - blanks) / total,
                )
            )
    actual = rows(compute_field_completeness(events(spark, *records)))
    assert set(actual) == expected and len(actual) == len(expected)


def test_completeness_of_empty_store_returns_no_rows(spark):
    assert rows(compute_field_completeness(events(spark))) == []
