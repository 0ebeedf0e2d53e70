"""Tests that rerunning a job in the same folder ingests new data, preserves existing data and writes no duplicates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from staylens import schema
from staylens.plans.cities.change_log import city_stats_backfill
from staylens.plans.hotels.rates import hotel_rate_history
from staylens.plans.quality.archive import archive_raw_events
from staylens.plans.quality.cleaning import dedup_raw_events
from staylens.plans.quality.erasure import ErasureResult, erase
from staylens.schema import BOOKING, CHECKOUT, SEARCH
from staylens.sources import tables
from staylens.sources.topics import FolderTopic
from staylens.sql_definitions import load_sql_definition
from staylens.stores.batch_log import BatchLog
from staylens.stores.raw_store import RawStore
from staylens.streaming.checkouts import abandoned_checkout_stream
from staylens.streaming.messages import start_topic_ingestion, land_raw_events_stream
from staylens.streaming.runner import AVAILABLE_NOW_TRIGGER
from staylens.streaming.search_matching import search_booking_join_stream
from staylens.streaming.service import report_from_csv
from tests.support import (
    add_to_table,
    make_topic_records,
    assert_matches_sql,
    at,
    event,
    make_df,
    messages,
    with_record_ids,
    payload,
    rows,
)


@pytest.fixture
def data(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def interrupted(monkeypatch):
    """Return a helper that runs a job and fails it just before it writes the given batch to the given table."""
    original_write_batch = BatchLog.write_batch

    def run(job, table: str, failing_batch_id: int) -> None:
        def write_or_fail(store: BatchLog, batch_df, batch_id: int) -> None:
            if store.path.endswith(table) and batch_id == failing_batch_id:
                raise InterruptedError
            original_write_batch(store, batch_df, batch_id)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(BatchLog, "write_batch", write_or_fail)
            job()

    return run


def test_backfill_ingests_new_log_versions_and_rewrites_only_affected_partitions(
    spark, data, folder, tmp_path
):
    def append_versions(*versions: tuple[int, int, int]) -> None:
        values = (
            (at("09:30", days), "Rome", searches, 0, 0.0, batch_id)
            for days, searches, batch_id in versions
        )
        add_to_table(
            data,
            "city_stats_log",
            [dict(zip(schema.CITY_STATS_VERSIONS_SCHEMA.names, row)) for row in values],
        )

    def run(**options) -> list[tuple]:
        return [
            row[2::3]
            for row in rows(
                city_stats_backfill(spark, str(data), folder=folder, **options)
            )
        ]

    append_versions((-10, 5, 3), (-5, 1, 3), (0, 7, 3))
    add_to_table(
        data, "raw_events", with_record_ids([event(SEARCH, location="Rome")] * 2)
    )
    assert run() == [(5, "kept"), (1, "kept"), (2, "updated")]
    append_versions((-5, 9, 4), (0, 6, 2))
    assert run(since=date(2025, 6, 20)) == [(5, "kept"), (9, "kept"), (2, "kept")]
    assert sorted(path.name for path in tmp_path.glob("job/table/run=1/day=*")) == [
        "day=2025-06-08",
        "day=2025-06-13",
    ]


def test_archiving_and_deduplication_preserve_all_landed_columns(
    spark, data, folder, tmp_path
):
    archive_dir = str(tmp_path / "archive")
    clean_dir = str(tmp_path / "clean")
    for offset, times in ((0, ["10:00", "10:00"]), (2, ["11:00"])):
        add_to_table(
            data,
            "topic_messages",
            make_topic_records(
                (payload(SEARCH, "Rome", time) for time in times), offset
            ),
        )
        land_raw_events_stream(spark, str(data), folder)
        archive_raw_events(spark, folder, archive_dir)
    assert rows(
        archive_raw_events(spark, folder, archive_dir), "events", "batches"
    ) == [(3, 2)]
    landed_df = tables.read_raw_events_all_columns(spark, folder)
    assert {"topic_partition", "topic_offset", "event_day"} <= set(landed_df.columns)
    archived_df = tables.read_raw_events_all_columns(spark, archive_dir)
    assert rows(archived_df, *landed_df.columns) == rows(landed_df)
    assert rows(archived_df, "archive_run") == [(0,), (0,), (1,)]

    dedup_raw_events(spark, folder, clean_dir)
    assert (
        rows(tables.read_raw_events_all_columns(spark, clean_dir), *landed_df.columns)
        == rows(landed_df)[::2]
    )
    assert (tmp_path / "clean/raw_events.parquet/event_day=2025-06-13").is_dir()


def test_single_future_timestamp_raises_no_alert_and_closed_stream_can_rerun(
    spark, data, folder
):
    def run(first_id: int, *events: dict, input_ends: bool = True) -> list[tuple]:
        if events:
            add_to_table(data, "raw_events", with_record_ids(events, first_id))
        return rows(
            abandoned_checkout_stream(spark, str(data), input_ends, folder), "record_id"
        )

    other_events = [
        event(CHECKOUT, session_id="a"),
        event(BOOKING, session_id="b"),
        event(BOOKING, "13:00", session_id="c"),
    ]
    assert run(1, event(CHECKOUT), *other_events, input_ends=False) == []
    assert run(10, event(BOOKING, "10:05")) == run(0) == [(2,)]
    assert run(20, event(CHECKOUT, "10:01"), event(CHECKOUT, "10:06")) == [(2,), (21,)]


def test_newly_skewed_session_is_matched_and_expired_state_is_evicted(
    spark, data, folder, crowded
):
    def run(first_id: int, *events: dict) -> int:
        add_to_table(
            data,
            "raw_events",
            with_record_ids(
                (record | {"location": "Rome"} for record in events), first_id
            ),
        )
        return len(set(rows(search_booking_join_stream(spark, str(data), folder))))

    assert (
        run(
            1,
            event(BOOKING, "11:00"),
            event(SEARCH, "09:59:59.9"),
            event(SEARCH, "23:00", session_id="fast"),
        )
        == 0
    )
    assert run(10, *[event(SEARCH)] * 40, *[event(BOOKING)] * 30) == 40 * 31 + 30
    assert (
        run(100, *(event(SEARCH, "12:31", session_id=key) for key in "abc"))
        == 40 * 31 + 30
    )
    assert "s" not in {
        key
        for (key,) in rows(
            spark.read.parquet(f"{folder}/waiting/batch_id=2"), "session_id"
        )
    }


def test_csv_pipeline_publishes_new_files_once_using_initial_time_offset(
    spark, data, folder, interrupted
):
    def run() -> list[tuple]:
        return rows(
            report_from_csv(spark, str(data), folder, at("10:00")), "day", "searches"
        )

    data.mkdir()
    (data / "first.csv").write_text(
        "event_type,location,timestamp\nsearch,Rome,2020-01-05\n"
    )
    assert run() == [(date(2025, 6, 13), 1)]
    (data / "second [50%].csv").write_text(
        "event_type,location,timestamp\nsearch,Rome,2020-01-03\n"
    )
    interrupted(run, "topic_messages.parquet", 1)
    assert run() == run() == [(date(2025, 6, 11), 1), (date(2025, 6, 13), 1)]


def test_topic_ingestion_persists_end_offsets_even_without_new_messages(
    spark, data, folder
):
    topic = FolderTopic(spark, str(data))
    store = RawStore.in_folder(spark, f"{folder}/raw")
    for payloads in (
        [payload(SEARCH, "old", None), b"ping"],
        [payload(SEARCH, "new", None), b"ping"],
        [b"[]"],
    ):
        topic.send(messages(spark, *payloads).select("payload"))
        start_topic_ingestion(
            topic, store, folder, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert rows(store.read(), "location") == [(None,), (None,), ("new",)]
    assert store.unreadable_messages() == 2


def test_interrupted_rate_history_does_not_double_count(
    spark, awkward_dir, folder, interrupted
):
    interrupted(
        lambda: hotel_rate_history(spark, awkward_dir, 2, folder), "snapshots", 1
    )
    history_df = hotel_rate_history(spark, awkward_dir, 1, folder)
    assert_matches_sql(history_df, load_sql_definition(hotel_rate_history), awkward_dir)


def test_erasure_follows_links_one_hop_and_is_idempotent(spark, data, folder):
    links = [
        ("u", "s", "b"),
        (None, "s", "c"),
        (None, None, "b"),
        (None, "t", "c"),
        ("v", "s", "b"),
        (),
    ]
    records = (
        dict(zip(("user_id", "session_id", "booking_id"), link)) for link in links
    )
    add_to_table(data, "raw_events", with_record_ids(records))
    requests_df = make_df(spark, [{"user_id": user_id} for user_id in ("u", "u", None)])
    assert (
        erase(spark, requests_df, str(data), folder)
        == erase(spark, requests_df, str(data), folder)
        == ErasureResult(3, 3)
    )
    assert rows(tables.raw_events(spark, folder), "record_id") == [(4,), (5,), (6,)]
    with pytest.raises(FileExistsError, match="other requests"):
        erase(spark, requests_df.withColumn("user_id", F.lit("v")), str(data), folder)
