"""Tests that streaming results match their SQL definitions across micro-batches, restarts and a batch retry."""

from collections.abc import Callable
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import schema
from staylens.plans.cities.windows import compute_window_stats
from staylens.plans.users.profiles import UserProfiles, user_profiles_incremental
from staylens.sources import tables
from staylens.sources.messages import parse_messages, payload_bytes
from staylens.sources.topics import FolderTopic
from staylens.sql_definitions import load_sql_definition
from staylens.stores.raw_store import RawStore
from staylens.stores.upsert_table import UpsertTable
from staylens.streaming import (
    checkouts,
    city_stats,
    enrichment,
    ledger,
    messages,
    search_matching,
    visitors,
)
from staylens.streaming.runner import DEFAULT_LATENESS, AVAILABLE_NOW_TRIGGER
from tests.support import (
    TABLE_SCHEMAS,
    StreamInputFolder,
    assert_matches_sql,
    event,
    delete_last_commit,
    rows,
    sql_rows,
)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Return a helper that runs a job on each third of a table, simulating a crash before the second run commits."""

    def run(table: str, start_query: Callable, order_by: str | None = None) -> None:
        records = pq.read_table(tables.table_path(awkward_dir, table))
        records = (records.sort_by(order_by) if order_by else records).to_pylist()
        source = StreamInputFolder(spark, tmp_path / "inbox", TABLE_SCHEMAS[table])
        checkpoint = tmp_path / "checkpoint"
        for run_index in range(3):
            source.add(
                records[
                    len(records) * run_index // 3 : len(records) * (run_index + 1) // 3
                ]
            )
            start_query(
                source.stream, checkpoint=str(checkpoint), trigger=AVAILABLE_NOW_TRIGGER
            ).awaitTermination()
            if run_index == 1:
                delete_last_commit(checkpoint)

    return run


@pytest.fixture
def assert_result_of(awkward_dir) -> Callable[[Callable, DataFrame], None]:
    return lambda query, result_df: assert_matches_sql(
        result_df, load_sql_definition(query), awkward_dir
    )


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "store")


def test_consumer_does_not_double_count(spark, path, feed, assert_result_of):
    counts = messages.MessageCounts(spark, path)
    feed("topic_messages", partial(messages.start_consumer, counts=counts))
    assert_result_of(messages.consume_topic, counts.read())


def test_strict_consumer_reports_partition_and_offset_of_undecodable_message(
    spark, awkward_dir
):
    with pytest.raises(
        StreamingQueryException,
        match=r"Undecodable message in partition \d at offset \d+",
    ):
        messages.consume_topic(spark, awkward_dir, strict=True)


def test_each_message_lands_exactly_once_with_unique_id(
    spark, awkward_dir, path, feed, assert_result_of
):
    store = RawStore.in_folder(spark, path)
    feed("topic_messages", partial(messages.start_raw_landing, store=store))
    landed_df = store.read()
    assert_result_of(
        messages.land_raw_events_stream,
        landed_df.select(*schema.MESSAGE_ID_FIELDS, *schema.EVENT_FIELDS),
    )
    record_ids = rows(landed_df, "record_id")
    assert len(set(record_ids)) == len(record_ids)
    unreadable_count = (
        parse_messages(tables.topic_messages(spark, awkward_dir))
        .where("NOT is_object")
        .count()
    )
    assert store.unreadable_messages() == unreadable_count > 0


def test_every_message_is_either_accepted_or_quarantined(
    spark, awkward_dir, path, feed, assert_result_of
):
    quarantine = messages.Quarantine(spark, path)
    feed("topic_messages", quarantine.start)
    rejected_df = quarantine.rejected().select(
        *schema.MESSAGE_ID_FIELDS, payload_bytes().alias("payload_bytes"), "reason"
    )
    assert_result_of(messages.quarantine_messages, rejected_df)
    all_offsets = rows(quarantine.accepted(), "topic_offset") + rows(
        rejected_df, "topic_offset"
    )
    assert sorted(all_offsets) == sql_rows(
        "SELECT topic_offset FROM topic_messages", awkward_dir
    )


def test_deduplication_forwards_each_payload_once(spark, awkward_dir, path, feed):
    output = FolderTopic(spark, path)
    feed("topic_messages", partial(messages.start_deduplication, output=output))
    input_rows = sql_rows(
        "SELECT payload, topic_offset FROM topic_messages WHERE payload IS NOT NULL",
        awkward_dir,
    )
    output_rows = rows(output.read(), "payload", "topic_offset")
    assert [payload for payload, _ in output_rows] == sorted(
        {payload for payload, _ in input_rows}
    )
    assert set(output_rows) <= set(input_rows)


def test_deduplicated_message_digests_match_distinct_payloads(spark, sample_dir):
    expected_sql = "SELECT DISTINCT sha256(payload), octet_length(payload) FROM topic_messages WHERE payload IS NOT NULL"
    deduplicated_df = messages.dedup_messages_stream(spark, sample_dir)
    assert rows(deduplicated_df, "payload_sha256", "payload_bytes") == sql_rows(
        expected_sql, sample_dir
    )


def test_ledger_handles_out_of_order_events(spark, path, feed, assert_result_of):
    booking_ledger = ledger.BookingLedger(spark, path)
    feed("raw_events", booking_ledger.start)
    assert_result_of(ledger.booking_ledger_upsert, booking_ledger.read())


def test_leaderboard_removes_outranked_entries(spark, path, feed, assert_result_of):
    leaderboard = city_stats.open_leaderboard_table(spark, path)
    feed("raw_events", partial(city_stats.start_daily_leaders, board=leaderboard))
    assert_result_of(city_stats.daily_leaders_stream, leaderboard.read())


def test_session_states_handle_out_of_order_events(spark, path, feed, assert_result_of):
    table = visitors.open_session_state_table(spark, path)
    feed("raw_events", partial(visitors.start_session_states, table=table))
    assert_result_of(visitors.session_state_stream, table.read())


def test_late_events_extend_and_merge_stored_visits(
    spark, path, feed, assert_result_of
):
    table = visitors.open_visit_table(spark, path)
    feed("raw_events", partial(visitors.start_visits, table=table))
    assert_result_of(visitors.user_visits_stream, table.read())


def test_sliding_window_state_persists_across_batches(
    spark, path, feed, assert_result_of
):
    def start_query(events_df: DataFrame, **stream_options):
        stats_df = compute_window_stats(
            events_df, slide=city_stats.REFRESH_INTERVAL, lateness=DEFAULT_LATENESS
        )
        return city_stats.start_changed_windows(stats_df, table, **stream_options)

    table = city_stats.CurrentStats(spark, path)
    feed("raw_events", start_query, order_by="timestamp")
    assert_result_of(
        city_stats.sliding_city_stats_stream, table.read().drop("batch_id")
    )


def test_searches_and_bookings_are_joined_across_batches(
    spark, path, feed, assert_result_of, crowded
):
    matcher = search_matching.SearchMatcher(spark, path)
    feed("raw_events", matcher.start, order_by="timestamp")
    assert_result_of(search_matching.search_booking_join_stream, matcher.read())


def test_each_view_is_enriched_with_city_once(
    spark, awkward_dir, path, feed, assert_result_of
):
    views = enrichment.EnrichedViews(spark, path)
    views.refresh_directory(tables.raw_events(spark, awkward_dir))
    feed("topic_messages", views.start)
    assert_result_of(enrichment.enrich_hotel_views_stream, views.read())


def test_pending_checkouts_survive_restarts(spark, path, feed, assert_result_of):
    alerts = checkouts.CheckoutAlerts(spark, path)
    feed("raw_events", alerts.start, order_by="timestamp")
    alerts.close()
    assert_result_of(checkouts.abandoned_checkout_stream, alerts.read())


def test_alert_is_raised_once_watermark_passes_booking_deadline(spark, path, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", schema.RAW_EVENTS_SCHEMA)
    alerts = checkouts.CheckoutAlerts(spark, path)
    pending_checkouts = (
        event(schema.CHECKOUT, "11:01", session_id=key) for key in "abc"
    )
    source.add_events(event(schema.CHECKOUT, "10:00"), *pending_checkouts)
    alerts.start(
        source.stream, str(tmp_path / "checkpoint"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert rows(alerts.read(), "session_id") == [("s",)]


def test_interrupted_profile_update_does_not_double_count(
    spark, awkward_dir, path, assert_result_of, monkeypatch
):
    def fail_write(*_) -> None:
        raise InterruptedError

    events_df = tables.raw_events(spark, awkward_dir)
    profiles = UserProfiles(spark, path)
    profiles.update(events_df.where(F.col("batch_id") > 5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "write_batch", fail_write)
        profiles.update(events_df.where(F.col("batch_id") > 2))
    profiles.update(events_df)
    profiles.update(events_df)
    assert_result_of(user_profiles_incremental, profiles.read())
    assert rows(profiles.merged_batches(), "batch_id") == rows(
        events_df.select("batch_id").distinct()
    )


def test_profile_update_interrupted_in_later_run_loses_no_batches(
    spark, awkward_dir, path, assert_result_of, monkeypatch
):
    original_write_batch = UpsertTable.write_batch

    def fail_on_second_run(
        table: UpsertTable, batch_df: DataFrame, run_id: int
    ) -> None:
        if run_id == 1:
            raise InterruptedError
        original_write_batch(table, batch_df, run_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "write_batch", fail_on_second_run)
        user_profiles_incremental(spark, awkward_dir, runs=2, folder=path)
    assert_result_of(
        user_profiles_incremental,
        user_profiles_incremental(spark, awkward_dir, runs=2, folder=path),
    )


def test_profile_update_does_not_read_already_merged_batches(
    spark, awkward_dir, path, tmp_path, assert_result_of
):
    events_path = tmp_path / "raw_events.parquet"
    tables.raw_events(spark, awkward_dir).write.partitionBy("batch_id").parquet(
        str(events_path)
    )
    profiles = UserProfiles(spark, path)
    profiles.update(
        tables.raw_events(spark, str(tmp_path)).where(F.col("batch_id") <= 4)
    )
    for file in events_path.glob("batch_id=3/*.parquet"):
        # Deliberately corrupt the file so that reading it would fail the run.
        file.write_bytes(b"no longer Parquet")
    profiles.update(tables.raw_events(spark, str(tmp_path)))
    assert_result_of(user_profiles_incremental, profiles.read())


def test_large_backlog_is_processed_in_multiple_batches(
    spark, awkward_dir, path, tmp_path, assert_result_of, monkeypatch
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_TASK", 1)
    backlog_df = tables.topic_messages(spark, awkward_dir).repartition(3)
    backlog_df.write.parquet(tables.table_path(str(tmp_path), "topic_messages"))
    assert_result_of(
        messages.consume_topic,
        messages.consume_topic(spark, str(tmp_path), folder=path),
    )
    assert len(list(tmp_path.glob("store/counts/batch_id=*"))) == 3


def test_non_empty_store_rejects_stream_with_new_checkpoint(
    spark, awkward_dir, path, tmp_path
):
    counts = messages.MessageCounts(spark, path)
    stream_df = tables.topic_messages_stream(spark, awkward_dir)
    messages.start_consumer(
        stream_df, counts, str(tmp_path / "first"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    with pytest.raises(ValueError, match="already holds batches"):
        messages.start_consumer(
            stream_df, counts, str(tmp_path / "second"), AVAILABLE_NOW_TRIGGER
        )


def test_missing_table_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        messages.consume_topic(spark, str(tmp_path))
