"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.catalog import get_optional_parameters, get_builtin_queries
from staylens.cli.signals import stop_request
from staylens.functions.strict_json import decode_utf8
from staylens.plans.cities.questions import (
    compute_average_stays,
    get_longest_stay_city,
    get_top_city,
)
from staylens.plans.ingest.export import export_csv
from staylens.plans.ingest.publish import publish_slices, publish, store_slices
from staylens.plans.periods import TimeRange
from staylens.schema import BOOKING, MESSAGE_ID_FIELDS, SEARCH
from staylens.session import build_session
from staylens.sources.event_files import (
    nested_events,
    read_csv_events,
    read_event_documents,
    read_lines,
)
from staylens.sources.topics import FolderTopic, KafkaTopic, Topic
from staylens.stores.new_table import write_parquet
from staylens.streaming.messages import MessageCounts, start_consumer
from staylens.streaming.monitor import ProgressMonitor
from staylens.streaming.runner import supervise
from staylens.streaming.service import LiveService, Stores, report_from_csv
from staylens.workspace import new_work_folder


def flatten(options: Namespace) -> None:
    """Flatten nested JSON Lines events into a new folder of CSV files, with one column per detail key."""
    header = export_csv(
        nested_events(read_lines(_get_spark_session(options), options.jsonl_path)),
        options.csv_path,
    )
    print(f"Wrote {len(header)} columns: {', '.join(header)}")


def publish_files(options: Namespace) -> None:
    """Publish CSV events to a topic as JSON messages, shifting timestamps to start at the anchor (default: now)."""
    spark = _get_spark_session(options)
    (events, counts), topic = read_csv_events(spark, options.csv_path), _topic(
        spark, options
    )
    print(f"Rejected {counts.rejected} lines that are no records.")
    if options.paced:
        anchor = options.anchor or datetime.now(UTC)
        slices = store_slices(
            events, new_work_folder(spark, "slices"), anchor, options.tick
        )
        publish_slices(slices, topic, anchor, options.tick)
    else:
        shift = publish(events, topic, options.anchor)
        print(
            f"Sent {shift.events} events. The earliest was at {shift.earliest}; all moved by {shift.offset}."
        )


def peek(options: Namespace) -> None:
    """Print the latest messages in a topic."""
    messages = (
        _topic(_get_spark_session(options), options)
        .read()
        .orderBy(F.desc("arrived_at"), F.desc("topic_offset"))
    )
    _show(
        messages.select(
            *MESSAGE_ID_FIELDS,
            "arrived_at",
            decode_utf8(F.col("payload")).alias("text"),
        ),
        options,
    )


def consume(options: Namespace) -> None:
    """Decode and count a topic's messages, resuming from the last checkpoint, and print the total on shutdown."""
    spark = _get_spark_session(options)
    counts = MessageCounts(spark, f"{options.folder}/message_counts")
    messages = _make_stream_reader(spark, options, "consumer")(in_portions=True)
    checkpoint = f"{options.folder}/checkpoints/consumer"
    consumer = start_consumer(
        messages, counts, checkpoint, options.trigger, options.strict
    )
    try:
        with stop_request() as stop_event:
            supervise([consumer], stop_event)
    finally:
        print(f"Consumed {counts.total()} messages.")


def serve(options: Namespace) -> None:
    """Ingest a topic's messages into the raw store, update the city statistics and print the changes."""
    spark = _get_spark_session(options)
    service = LiveService(
        _make_stream_reader(spark, options, "service"),
        _open_stores(spark, options),
        f"{options.folder}/checkpoints",
        options.trigger,
        options.window,
        options.lateness,
        options.strict_price,
        options.console_rows,
    )
    with stop_request() as stop_event:
        service.run(
            *options.only,
            stop=stop_event,
            watcher=_create_progress_monitor(spark, options).record,
        )


def stats(options: Namespace) -> None:
    """Print the current city statistics, newest windows first."""
    _show(
        _open_stores(_get_spark_session(options), options)
        .current_stats()
        .orderBy(F.desc("time"), "destination_name"),
        options,
    )


def status(options: Namespace) -> None:
    """Print progress metrics for the service's latest micro-batches."""
    _show(
        _create_progress_monitor(_get_spark_session(options), options)
        .read(options.trigger)
        .orderBy(F.desc("started_at")),
        options,
    )


def ask(options: Namespace) -> None:
    """Answer the business questions for a time range, reading from the raw store or from event document files."""
    spark = _get_spark_session(options)
    raw_df = (
        read_event_documents(spark, options.folder)
        if options.documents
        else _open_stores(spark, options).raw.read()
    )
    events = TimeRange(options.start, options.end).select(raw_df)
    results = {
        "Most bookings": get_top_city(events, BOOKING, "bookings"),
        "Most searches": get_top_city(events, SEARCH, "searches"),
        "Longest average stay": get_longest_stay_city(events),
        "Average stay in days": compute_average_stays(events)
        .select("location", "avg_text", "stays")
        .orderBy("location"),
    }
    for title, result in results.items():
        print(title)
        _show(result, options)


def chain(options: Namespace) -> None:
    """Run the full pipeline on CSV files and print daily metrics per city. Reruns ingest new data incrementally."""
    report = report_from_csv(
        _get_spark_session(options), options.csv_path, options.folder, options.anchor
    )
    _show(report.orderBy("day", "location"), options)


def list_queries(options: Namespace) -> None:
    """Print the name and description of every built-in query."""
    for name, function in get_builtin_queries().items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")


def query(options: Namespace) -> None:
    """Run a built-in query on the tables in a data folder."""
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in get_optional_parameters(options.query)
    }
    result = options.query(_get_spark_session(options), options.data_dir, **kwargs)
    if options.output:
        write_parquet(result, options.output)
    else:
        _show(result, options)


def _get_spark_session(options: Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _topic(spark: SparkSession, options: Namespace) -> Topic:
    if options.kafka:
        return KafkaTopic(
            spark, options.kafka, options.topic, dict(options.kafka_option)
        )
    return FolderTopic(spark, options.topic)


def _make_stream_reader(
    spark: SparkSession, options: Namespace, job_name: str
) -> Callable[..., DataFrame]:
    topic = _topic(spark, options)
    return partial(
        topic.stream,
        topic.fixed_start(options.offsets, f"{options.folder}/starts/{job_name}"),
    )


def _open_stores(spark: SparkSession, options: Namespace) -> Stores:
    if options.mongodb:
        return Stores.in_mongodb(spark, options.mongodb, options.database)
    return Stores.in_folder(spark, options.folder)


def _create_progress_monitor(
    spark: SparkSession, options: Namespace
) -> ProgressMonitor:
    return ProgressMonitor(spark, f"{options.folder}/progress")


def _show(df: DataFrame, options: Namespace) -> None:
    df.show(options.rows, truncate=False)
