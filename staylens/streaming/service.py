"""The live service, which manages the streaming queries for raw landing, city statistics and console output."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.plans.cities.change_log import current_stats
from staylens.plans.cities.questions import compute_daily_metrics
from staylens.plans.cities.windows import WINDOW_LENGTH
from staylens.plans.ingest.publish import FilePublisher
from staylens.sources import tables
from staylens.sources.topics import FolderTopic
from staylens.stores.console import ConsoleDisplay
from staylens.stores.protocols import BatchStore
from staylens.stores.raw_store import RawStore
from staylens.streaming.city_stats import (
    open_parquet_change_log,
    open_mongodb_change_log,
    compute_message_stats,
    start_changed_windows,
)
from staylens.streaming.messages import start_raw_landing
from staylens.streaming.runner import (
    DEFAULT_LATENESS,
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    Watcher,
    supervise,
)
from staylens.workspace import new_work_folder

RAW = "raw"
STATS = "stats"
CONSOLE = "console"
QUERY_NAMES = (RAW, STATS, CONSOLE)

# Name of the observation in which each query reports a batch's latest arrival time.
ARRIVAL_METRICS = "arrivals"


@dataclass(frozen=True)
class Stores:
    """The raw event store and statistics change log, written by the service and read by the reports."""

    raw: RawStore
    change_log: BatchStore

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "Stores":
        """Open Parquet stores, named so that ``path`` also works as a data directory for the built-in queries."""
        return cls(
            RawStore.in_folder(spark, tables.table_path(path, "raw_events")),
            open_parquet_change_log(spark, tables.table_path(path, "city_stats_log")),
        )

    @classmethod
    def in_mongodb(cls, spark: SparkSession, uri: str, database: str) -> "Stores":
        """Open the ``raw_events`` and ``city_stats`` collections of a MongoDB database."""
        return cls(
            RawStore.in_mongodb(spark, uri, database),
            open_mongodb_change_log(spark, uri, database),
        )

    def current_stats(self) -> DataFrame:
        """Return the latest statistics for each window and city."""
        return current_stats(self.change_log.read())

    def reconcile(self) -> DataFrame:
        """Return raw row counts alongside the current statistics totals for each city."""
        raw_counts = (
            self.raw.read()
            .groupBy("location")
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if(F.col("timestamp").isNull()).alias("untimed_rows"),
            )
        )
        stats_totals = (
            self.current_stats()
            .groupBy(F.col("destination_name").alias("location"))
            .agg(
                F.count("*").alias("windows"),
                F.sum("search_volume").alias("search_volume"),
                F.sum("bookings_volume").alias("bookings_volume"),
            )
        )
        return raw_counts.join(stats_totals, "location", "full").fillna(0)


@dataclass
class LiveService:
    """Runs three streaming queries over one message stream. Each can be stopped and restarted independently.

    ``messages(in_portions=...)`` opens the stream. Raw landing reads a backlog in rate-limited batches to minimise
    reprocessing after a failure. The statistics queries read it in one batch so that no rows are dropped as late.
    The console shows all updated windows unless ``console_rows`` limits them.
    """

    messages: Callable[..., DataFrame]
    stores: Stores
    checkpoints: str
    trigger: Trigger = DEFAULT_TRIGGER
    window: timedelta = WINDOW_LENGTH
    lateness: timedelta = DEFAULT_LATENESS
    strict_price: bool = False
    console_rows: int | None = None
    queries: dict[str, StreamingQuery] = field(default_factory=dict, init=False)

    def start(self, *names: str) -> None:
        """Start the named queries, by default all three."""
        for name in names or QUERY_NAMES:
            self.queries[name] = self._start_query(name)

    def stop(self, *names: str) -> None:
        """Stop the named queries, by default all that were started."""
        for name in names or self.queries:
            self.queries[name].stop()

    def run(
        self, *names: str, stop: Event | None = None, watcher: Watcher | None = None
    ) -> None:
        """Start the named queries, by default all three, and :func:`supervise` them."""
        try:
            self.start(*names)
            supervise(self.queries.values(), stop, watcher)
        finally:
            self.stop()

    def _start_query(self, name: str) -> StreamingQuery:
        latest_arrival = F.unix_micros(F.max("arrived_at")).alias("newest_micros")
        messages = self.messages(in_portions=name == RAW).observe(
            ARRIVAL_METRICS, latest_arrival
        )
        checkpoint = f"{self.checkpoints}/{name}"
        if name == RAW:
            return start_raw_landing(
                messages, self.stores.raw, checkpoint, self.trigger, self.strict_price
            )
        stats = compute_message_stats(
            messages, self.window, self.lateness, self.strict_price
        )
        if name == STATS:
            return start_changed_windows(
                stats, self.stores.change_log, checkpoint, self.trigger
            )
        if name == CONSOLE:
            console_sink = ConsoleDisplay(
                [F.desc("time"), F.col("destination_name")], self.console_rows
            )
            return start_changed_windows(
                stats, console_sink, checkpoint, self.trigger, CONSOLE
            )
        raise ValueError(
            f"The service has no query {name!r}; choose from {', '.join(QUERY_NAMES)}."
        )


def report_from_csv(
    spark: SparkSession, csv_path: str, path: str, anchor: datetime | None = None
) -> DataFrame:
    """Ingest CSV files through a topic into both stores under ``path`` and return daily metrics per city.

    Calling this again with the same ``path`` resumes an interrupted run and ingests any new files.
    """
    topic = FolderTopic(spark, tables.table_path(path, "topic_messages"))
    FilePublisher(topic, f"{path}/publisher").publish_new(csv_path, anchor)
    stores = Stores.in_folder(spark, path)
    LiveService(topic.stream, stores, f"{path}/checkpoints", AVAILABLE_NOW_TRIGGER).run(
        RAW, STATS
    )
    return compute_daily_metrics(stores.raw.read()).drop("stays")


def stream_fan_out(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all three queries over the topic and return the per-city reconciliation of the two stores."""
    folder = folder or new_work_folder(spark, "live-service")
    stores = Stores.in_folder(spark, folder)
    open_messages = partial(tables.topic_messages_stream, spark, data_dir)
    LiveService(
        open_messages, stores, f"{folder}/checkpoints", AVAILABLE_NOW_TRIGGER
    ).run()
    return stores.reconcile()
