"""Tests for the physical plan properties that determine how the most frequently used reports scale."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staylens.catalog import get_builtin_queries
from staylens.models import recommendations
from staylens.operators.skew import CrowdedKeys
from staylens.plans.cities.questions import top_booking_city
from staylens.plans.periods import TimeRange
from staylens.plans.quality.archive import archive
from staylens.plans.sessions import paths
from staylens.plans.sessions.context import attach_context
from staylens.plans.sessions.flows import label_flows
from staylens.schema import BOOKING, RAW_EVENTS_SCHEMA, SEARCH
from staylens.sources import tables
from staylens.streaming.search_matching import find_new_pairs
from tests.support import at, event, events, get_executed_plan, rows

# The built-in query materializes the labels to count them, which would hide the plan that computes them.
QUERIES = get_builtin_queries() | {
    "session_flow_labels": lambda *args: label_flows(tables.raw_events(*args))
}


@pytest.mark.parametrize(
    ("name", "columns_read"),
    [
        ("top_booking_city", 3),
        ("avg_stay_by_city", 5),
        ("city_window_stats", 4),
        ("daily_city_figures", 6),
        ("session_flow_labels", 3),
        ("session_context", 9),
    ],
)
def test_plan_has_one_pruned_and_filtered_scan_and_one_shuffle(
    spark, awkward_dir, name, columns_read
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scanned_columns.split(",")) == columns_read
    assert "PushedFilters: []" not in plan
    assert plan.count("Exchange") == 1


def test_rankings_apply_top_n_limit_per_partition(spark, awkward_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        top_booking_city(spark, awkward_dir)
    )
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES["top_hotels_per_city"](spark, awkward_dir)),
    )


def test_duplicate_events_are_distributed_across_partitions(spark, crowded):
    duplicates_df = events(spark, *[event(SEARCH, location="Rome")] * 600)
    partition_counts = Counter(
        rows(
            attach_context(duplicates_df).select(
                F.spark_partition_id(), "context_location"
            )
        )
    )
    assert partition_counts.total() == 600
    assert max(partition_counts.values()) < 150


def max_task_fraction(df) -> float:
    partition_counts = Counter(rows(df.select(F.spark_partition_id())))
    return max(partition_counts.values()) / partition_counts.total()


def test_pairs_of_newly_skewed_session_are_distributed_across_partitions(
    spark, crowded
):
    events_df = events(
        spark, event(SEARCH, location="Rome"), *[event(BOOKING, location="Rome")] * 600
    )
    pairs_df = find_new_pairs(
        events_df.where("record_id > 1"),
        events_df.where("record_id = 1"),
        timedelta(hours=1),
    )
    assert pairs_df.count() == 600 and max_task_fraction(pairs_df) < 0.7


def test_candidate_ranks_of_heavy_user_are_distributed_across_partitions(spark):
    interest_df = spark.sql(
        "SELECT 'shared account' AS user_id, 'site' AS shelf, 99995L AS seen, 0L AS searches"
    )
    ranks_df = recommendations._generate_candidate_ranks(interest_df, 5)
    assert rows(ranks_df, "place") == [(rank,) for rank in range(1, 100_001)]
    assert max_task_fraction(ranks_df) < 0.6


def test_long_paths_are_built_in_bounded_chunks_and_ranked_exactly(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr(paths, "_PIECE_CHARACTERS", 7)
    sessions = {
        "1": ["a", "bc"] * 30,
        "2": ["a>bc", "a", "bc", "bc"] * 15,
        "3": ["b", "a"] * 40,
        "4": ["b", ""] * 50,
    }
    events_df = events(
        spark,
        event("c"),
        *(event(name, session_id=key) for key in sessions for name in sessions[key]),
    )
    chunks_df = paths._split_paths_into_chunks(
        events_df, CrowdedKeys.measure(events_df, ["session_id"])
    )
    assert max(len(text) for (text,) in rows(chunks_df, "text")) == 7
    expected = [
        (1, ">".join(sessions["1"]), 2, 0.4),
        (2, ">".join(sessions["4"]), 1, 0.2),
    ]
    assert rows(paths.find_most_common_paths(events_df, 2)) == expected


def test_time_range_includes_events_with_null_event_day(spark):
    events_df = events(spark, event(SEARCH), event(SEARCH, "12:00")).withColumn(
        "event_day", F.lit(None).cast("date")
    )
    assert rows(TimeRange(at("09:00"), at("11:00")).select(events_df), "record_id") == [
        (1,)
    ]


def test_archive_preserves_all_events_and_time_range_prunes_partitions(
    spark, awkward_dir, tmp_path
):
    events_df = tables.raw_events(spark, awkward_dir)
    assert rows(archive(events_df, str(tmp_path)), *RAW_EVENTS_SCHEMA.names) == rows(
        events_df
    )
    result_df = top_booking_city(spark, str(tmp_path))
    assert rows(result_df) == rows(top_booking_city(spark, awkward_dir))
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_day#\d+ >= 2025-06-13",
        get_executed_plan(result_df),
    )
