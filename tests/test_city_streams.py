"""Tests for streaming city statistics. The malformed payloads here are synthetic."""

import json
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from staylens import schema
from staylens.plans.cities.change_log import current_stats
from staylens.sources import tables
from staylens.sql_definitions import load_sql_definition
from staylens.stores.batch_log import BatchLog
from staylens.stores.console import ConsoleDisplay
from staylens.streaming.city_stats import (
    CurrentStats,
    LateMessageCounter,
    open_parquet_change_log,
    city_stats_updates_stream,
    compute_message_stats,
    start_changed_windows,
    start_closed_windows,
    start_stats_upsert,
)
from staylens.streaming.monitor import ProgressMonitor, stream_progress_monitor
from staylens.streaming.runner import AVAILABLE_NOW_TRIGGER, NO_DELAY_TRIGGER
from staylens.streaming.service import (
    CONSOLE,
    RAW,
    STATS,
    LiveService,
    Stores,
    stream_fan_out,
)
from tests.support import (
    StreamInputFolder,
    add_to_table,
    make_topic_records,
    assert_matches_sql,
    at,
    delete_last_commit,
    make_df,
    payload,
    rows,
    sql_rows,
)

LOG_COLUMNS = ("batch_id", *schema.CITY_STATS_SCHEMA.names)


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "inbox", schema.MESSAGES_SCHEMA)


@pytest.fixture
def change_log(spark, tmp_path):
    return open_parquet_change_log(spark, str(tmp_path / "log"))


@pytest.fixture
def run_batch(inbox, change_log, tmp_path):
    """Return a function that processes payloads in a separate query run, resuming from the checkpoint."""

    def run(*payloads: bytes, start=start_changed_windows) -> None:
        if payloads:
            inbox.add_payloads(*payloads)
        query = start(
            compute_message_stats(inbox.stream),
            change_log,
            str(tmp_path / "checkpoint"),
            AVAILABLE_NOW_TRIGGER,
        )
        query.awaitTermination()

    return run


def search(city: str | None, time_of_day: str) -> bytes:
    return payload("search_hotels", city, time_of_day)


def booking(city: str, time_of_day: str | None, price: str) -> bytes:
    return payload("complete_booking", city, time_of_day, total_price=price)


def test_logs_changed_windows_and_applies_watermark_one_batch_later(
    spark, inbox, run_batch, change_log, tmp_path
):
    def run_and_count_dropped(*payloads: bytes) -> int:
        run_batch(*payloads)
        late_counter = LateMessageCounter(spark, str(tmp_path / "sent"))
        late_counter.start(
            inbox.stream, str(tmp_path / "sent_checkpoint"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        return late_counter.dropped_from(current_stats(change_log.read()))

    dropped_counts = [
        run_and_count_dropped(
            search("Rome", "10:00"),
            booking("Rome", "10:01", "100"),
            booking("Rome", None, "5"),
            b"ping",
        ),
        run_and_count_dropped(
            booking("Rome", "10:05", "50"),
            search("Oslo", "11:30"),
            search(None, "10:02"),
        ),
        run_and_count_dropped(booking("Rome", "10:06", "7")),
        run_and_count_dropped(
            booking("Rome", "10:07", "3"), booking("Oslo", "11:05", "9")
        ),
        run_and_count_dropped(search("Rome", "10:08"), search("Rome", "10:08")),
    ]
    assert dropped_counts == [0, 0, 0, 1, 3]
    assert rows(change_log.read(), *LOG_COLUMNS) == [
        (0, at("09:30"), "Rome", 1, 1, 100.0),
        (1, at("09:30"), "Rome", 1, 2, 150.0),
        (1, at("11:10"), "Oslo", 1, 0, 0.0),
        (2, at("09:30"), "Rome", 1, 3, 157.0),
        (3, at("10:20"), "Oslo", 0, 1, 9.0),
    ]
    assert rows(current_stats(change_log.read()), "sales_volume") == [
        (0.0,),
        (9.0,),
        (157.0,),
    ]


def test_retried_batch_is_logged_once_and_preserves_running_totals(
    run_batch, change_log, tmp_path
):
    run_batch(search("Rome", "10:00"))
    delete_last_commit(tmp_path / "checkpoint")
    run_batch()
    run_batch(search("Rome", "10:10"))
    assert rows(change_log.read(), "batch_id", "search_volume") == [(0, 1), (1, 2)]


def test_window_is_emitted_once_and_only_searches_and_bookings_advance_watermark(
    run_batch, change_log
):
    search_before_cutoff = search("Oslo", "10:49:59.999999")
    run_batch(
        search("Rome", "10:00"),
        search_before_cutoff,
        payload("logout", "Rome", "15:00"),
        start=start_closed_windows,
    )
    assert rows(change_log.read()) == []
    run_batch(
        search("Rome", "10:19"), search("Oslo", "10:50"), start=start_closed_windows
    )
    run_batch(search("Oslo", "10:55"), start=start_closed_windows)
    assert rows(change_log.read(), *schema.CITY_STATS_SCHEMA.names) == [
        (at("09:30"), "Rome", 2, 0, 0.0)
    ]


def test_counts_event_type_with_json_unicode_escapes(run_batch, change_log):
    run_batch(search("Rome", "10:00").replace(b"search_", rb"search\u005f"))
    assert rows(change_log.read(), "search_volume") == [(1,)]


def test_upsert_ignores_stale_and_duplicate_versions(spark, tmp_path):
    table = CurrentStats(spark, str(tmp_path))
    for batch_id, (version, sales) in enumerate(
        [(5, 90.0), (7, 20.0), (6, 95.0), (7, 20.0)]
    ):
        record = dict(
            zip(
                schema.CITY_STATS_VERSIONS_SCHEMA.names,
                (at("09:30"), "Rome", 1, 1, sales, version),
            )
        )
        table.write_batch(
            make_df(spark, [record], schema.CITY_STATS_VERSIONS_SCHEMA), batch_id
        )
    assert rows(table.read(), "batch_id", "sales_volume") == [(7, 20.0)]


def test_upserts_new_change_log_batches_into_current_stats(spark, tmp_path):
    stats_log = Stores.in_folder(spark, str(tmp_path)).change_log
    table = CurrentStats(spark, str(tmp_path / "current"))
    for batch_id, sales in enumerate([90.0, 20.0]):
        record = dict(
            zip(schema.CITY_STATS_SCHEMA.names, (at("09:30"), "Rome", 1, 1, sales))
        )
        stats_log.write_batch(
            make_df(spark, [record], schema.CITY_STATS_SCHEMA), batch_id
        )
        stream = tables.city_stats_log_stream(spark, str(tmp_path))
        start_stats_upsert(
            stream, table, str(tmp_path / "checkpoint"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        assert rows(table.read(), "batch_id", "sales_volume") == [(batch_id, sales)]


def test_replay_resumed_after_failure_produces_same_change_log(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write_batch = BatchLog.write_batch

    def write_then_fail(store: BatchLog, batch, batch_id: int) -> None:
        original_write_batch(store, batch, batch_id)
        if batch_id == 3:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "write_batch", write_then_fail)
        city_stats_updates_stream(spark, awkward_dir, folder=str(tmp_path))
    resumed_df = city_stats_updates_stream(spark, awkward_dir, folder=str(tmp_path))
    assert_matches_sql(
        resumed_df, load_sql_definition(city_stats_updates_stream), awkward_dir
    )


def test_service_restarts_one_query_while_others_keep_running(
    spark, inbox, tmp_path, capsys
):
    city = "A name that is too long for a truncated display"
    stores = Stores.in_folder(spark, str(tmp_path))
    service = LiveService(
        lambda in_portions: inbox.stream,
        stores,
        str(tmp_path / "checkpoints"),
        NO_DELAY_TRIGGER,
    )

    def process_all_available(*query_names: str) -> None:
        for name in query_names * 2:
            service.queries[name].processAllAvailable()

    inbox.add_payloads(search(city, "10:00"), b"ping")
    service.start()
    try:
        process_all_available(RAW, STATS, CONSOLE)
        service.stop(STATS)
        inbox.add_payloads(booking(city, "10:05", "80"), booking(city, None, "5"))
        process_all_available(RAW, CONSOLE)
        assert rows(stores.reconcile()) == [
            (None, 1, 1, 0, 0, 0),
            (city, 3, 1, 1, 1, 0),
        ]
        service.start(STATS)
        process_all_available(STATS)
    finally:
        service.stop()
    assert rows(stores.reconcile()) == [(None, 1, 1, 0, 0, 0), (city, 3, 1, 1, 1, 1)]
    assert capsys.readouterr().out.count(city) == 2
    assert spark.streams.active == []


def test_ingests_backlog_in_micro_batches_without_late_drops_or_console_truncation(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_TASK", 1)
    for file_index, time_of_day in enumerate(["20:00", "15:00", "10:00"]):
        add_to_table(
            tmp_path,
            "topic_messages",
            make_topic_records(
                (search(f"town {n}", time_of_day) for n in range(7)), 7 * file_index
            ),
        )
    reconciled_df = stream_fan_out(spark, str(tmp_path), str(tmp_path / "site"))
    assert set(rows(reconciled_df, "raw_rows", "search_volume")) == {(3, 3)}
    files = tmp_path.glob("site/raw_events.parquet/*/event_day=*/*.parquet")
    assert sorted(path.parts[-3] for path in files) == [
        "batch_id=0",
        "batch_id=1",
        "batch_id=2",
    ]
    assert capsys.readouterr().out.count("town") == 21


def test_console_with_limit_reports_omitted_row_count(spark, capsys):
    ConsoleDisplay([F.desc("id")], limit=2).write_batch(spark.range(30), 7)
    assert capsys.readouterr().out.splitlines() == [
        "Batch 7: 30 rows",
        "id",
        "29",
        "28",
        "28 more rows are not shown.",
    ]


def test_monitor_accounts_for_all_messages_in_both_queries(spark, awkward_dir):
    history = (
        stream_progress_monitor(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .sort_values("batch_id")
    )
    raw_progress, stats_progress = (
        history[history.query_name == name] for name in ("raw_landing", "city_stats")
    )
    [(message_count,)] = sql_rows("SELECT count(*) FROM topic_messages", awkward_dir)
    assert (
        raw_progress.input_rows.sum()
        == stats_progress.input_rows.sum()
        == message_count
    )
    assert (
        list(raw_progress.batch_id)
        == list(stats_progress.batch_id)
        == list(range(len(raw_progress)))
    )
    assert raw_progress.unreadable_rows.sum() > 0
    assert history.lag_seconds.between(0, 4 * 86400).all()
    assert (stats_progress.state_rows > 0).all()
    assert (
        len(stats_progress) > 1 and stats_progress.watermark[1:].is_monotonic_increasing
    )


def test_monitor_distinguishes_overloaded_stuck_and_silent_queries(spark, tmp_path):
    def make_progress(
        batch_id: int, start_time: str, duration_minutes: int, watermark: str
    ) -> SimpleNamespace:
        report = {
            "name": "city_stats-0",
            "batchId": batch_id,
            "timestamp": f"{at(start_time).isoformat()}Z",
            "durationMs": {
                "addBatch": 1,
                "triggerExecution": duration_minutes * 60_000,
            },
            "eventTime": {"watermark": f"{at(watermark).isoformat()}Z"},
        }
        return SimpleNamespace(**report, json=json.dumps(report))

    # Stub the query with synthetic progress reports.
    batches = [
        (0, "10:00", 1, "09:00"),
        (1, "10:10", 11, "09:10"),
        (2, "10:21", 1, "09:10"),
        (3, "10:30", 1, "09:30"),
    ]
    query = SimpleNamespace(recentProgress=[make_progress(*batch) for batch in batches])
    monitor = ProgressMonitor(spark, str(tmp_path))
    monitor.record([query])
    monitor.record([query])
    statuses = rows(monitor.read(), "batch_id", "status")
    assert statuses == [
        (0, "ok"),
        (1, "overloaded"),
        (2, "watermark_stuck"),
        (3, "silent"),
    ]
