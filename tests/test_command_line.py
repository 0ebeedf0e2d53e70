"""End-to-end tests for the CLI commands, run in the order an operator would use them."""

import json
import os
import signal
from datetime import timedelta

import pytest

from staylens.cli import main
from staylens.cli.arguments import build_parser
from staylens.plans.cities.change_log import city_stats_latest
from staylens.plans.quality.cleaning import dedup_raw_events
from staylens.sources import tables
from staylens.sources.topics import FolderTopic
from staylens.streaming.messages import MessageCounts
from tests.support import at, messages, rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments: object) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def csv_path(run, tmp_path):
    """Flatten three JSONL events into CSV files with a non-standard header and return their directory."""
    stay = {
        "location": "Rome",
        "check_in_date": "2025-07-01",
        "check_out_date": "2025-07-04",
    }
    source_events = [
        ("08:00:00", "search_hotels", {**stay, "campaign": "spring, late"}),
        (
            "08:00:01",
            "complete_booking",
            {**stay, "booking_id": "b", "total_price": 240.5},
        ),
        ("08:00:02", "logout", {}),
    ]
    with open(tmp_path / "events.jsonl", "w") as file:
        for event_time, event_type, details in source_events:
            base = {
                "user_id": "u",
                "session_id": "s",
                "timestamp": f"2020-01-01T{event_time}",
                "event_type": event_type,
            }
            print(json.dumps({**base, "event_details": details}), file=file)
    assert "Wrote 10 columns" in run(
        "flatten", tmp_path / "events.jsonl", tmp_path / "csv"
    )
    return tmp_path / "csv"


def test_pipeline_runs_end_to_end_from_csv_to_reports(spark, run, csv_path, tmp_path):
    topic_dir = tmp_path / "topic"
    output_dir = tmp_path / "site"
    assert "Sent 3 events" in run(
        "publish", csv_path, topic_dir, "--anchor", at("10:00")
    )
    assert '"total_price":"240.5"' in run("peek", topic_dir)
    assert "Consumed 3 messages" in run("consume", topic_dir, output_dir, "--once")
    assert "Rome" in run("serve", topic_dir, output_dir, "--once")
    assert "240.5" in run("stats", output_dir)
    assert "raw_landing" in run("status", output_dir)
    assert "|Rome    |3.00" in run("ask", output_dir)
    assert "Rome" not in run(
        "ask", output_dir, "--start", "2025-06-14", "--end", "2025-06-15"
    )

    run("query", "booking_ledger_upsert", output_dir, "--output", tmp_path / "ledger")
    assert rows(
        spark.read.parquet(str(tmp_path / "ledger")), "booking_id", "status"
    ) == [("b", "active")]


def test_sigint_stops_consumer_and_prints_message_count(
    spark, run, tmp_path, monkeypatch
):
    write_batch = MessageCounts.write_batch

    def count_and_interrupt(counts: MessageCounts, batch_df, batch_id: int) -> None:
        write_batch(counts, batch_df, batch_id)
        os.kill(os.getpid(), signal.SIGINT)

    FolderTopic(spark, str(tmp_path / "topic")).send(messages(spark, b"{}", b"[]"))
    monkeypatch.setattr(MessageCounts, "write_batch", count_and_interrupt)
    assert "Consumed 2 messages" in run(
        "consume", tmp_path / "topic", tmp_path / "site"
    )
    assert spark.streams.active == []


def test_restarted_streaming_query_processes_only_new_messages(
    spark, run, csv_path, tmp_path
):
    for _ in range(2):
        run(
            "publish",
            csv_path,
            tmp_path / "topic_messages.parquet",
            "--anchor",
            at("10:00"),
        )
        output = run(
            "query", "city_stats_stream", tmp_path, "--folder", tmp_path / "job"
        )
    assert "|Rome            |2            |2              |481.0" in output
    assert rows(
        city_stats_latest(spark, str(tmp_path / "job")), "batch_id", "versions"
    ) == [(1, 2)]


def test_deduplication_is_idempotent(spark, run, awkward_dir, tmp_path):
    run("query", "dedup_raw_events", awkward_dir, "--folder", tmp_path)
    deduped_rows = rows(tables.raw_events(spark, str(tmp_path)), "record_id")
    assert rows(dedup_raw_events(spark, str(tmp_path)), "record_id", "copies") == [
        (record_id, 1) for (record_id,) in deduped_rows
    ]


def test_query_parameters_are_exposed_as_cli_options(run, awkward_dir):
    assert "Rome" in run("query", "top_search_city", awkward_dir)
    assert "Rome" not in run(
        "query",
        "top_search_city",
        awkward_dir,
        "--period",
        "2030-01-01/2030-01-02T12:00",
    )


def test_chain_command_is_idempotent(run, csv_path, tmp_path):
    reports = [
        run("chain", csv_path, tmp_path / "site", "--anchor", at("10:00"))
        for _ in range(2)
    ]
    assert "|2025-06-13|Rome    |1       |1       |240.5|3.0" in reports[0]
    assert reports[0] == reports[1]


def test_list_command_shows_query_descriptions(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert (
        descriptions["top_booking_city"]
        == "The city with the most bookings in a time range."
    )


def test_serve_uses_default_timing_unless_overridden():
    default_args = build_parser().parse_args(["serve", "topic", "folder"])
    assert (default_args.trigger, default_args.window, default_args.lateness) == tuple(
        timedelta(minutes=n) for n in (10, 50, 30)
    )
    custom_args = build_parser().parse_args(
        ["serve", "topic", "folder", "--window", "1.5h", "--offsets", '{"0": 7}']
    )
    assert (custom_args.window, custom_args.offsets) == (timedelta(minutes=90), {0: 7})
    with pytest.raises(SystemExit):
        build_parser().parse_args(["serve", "topic", "folder", "--window", "soon"])
