"""Streaming jobs that maintain city statistics.

A stream's first batch reads all available data, and the watermark applies only from the next batch, so no part of a
backlog is dropped as late. Do not limit the batch size while these jobs are processing a backlog.
"""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from staylens.functions.times import DAY, time_bucket_index, to_utc_date
from staylens.operators.ranking import top_n_per_group
from staylens.plans.cities.change_log import current_stats, latest_versions
from staylens.plans.cities.windows import (
    STATISTICS_FIELDS,
    WINDOW_LENGTH,
    is_statistics_event,
    compute_window_stats,
)
from staylens.schema import (
    BOOKING,
    CITY_STATS_SCHEMA,
    CITY_STATS_KEY,
    CITY_STATS_VERSIONS_SCHEMA,
    SEARCH,
    struct_of,
)
from staylens.sources import tables
from staylens.sources.messages import may_be_of_type, parse_messages
from staylens.stores.batch_log import BatchLog
from staylens.stores.mongodb import MongoCollection
from staylens.stores.protocols import BatchSink
from staylens.stores.upsert_table import UpsertTable
from staylens.streaming.messages import MessageCounts
from staylens.streaming.replay import Replay
from staylens.streaming.runner import (
    DEFAULT_LATENESS,
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    NO_DELAY_TRIGGER,
    Trigger,
    start_stream,
)
from staylens.workspace import new_work_folder

log = logging.getLogger(__name__)

# Slide interval of the sliding windows.
REFRESH_INTERVAL = timedelta(minutes=10)

_LEADERBOARD_SCHEMA = struct_of(
    day=DateType(),
    event_type=StringType(),
    position=IntegerType(),
    location=StringType(),
    events=LongType(),
)


def open_parquet_change_log(spark: SparkSession, path: str) -> BatchLog:
    """Open a Parquet change log for the city statistics."""
    return BatchLog(spark, path, CITY_STATS_SCHEMA)


def open_mongodb_change_log(
    spark: SparkSession, uri: str, database: str, collection: str = "city_stats"
) -> MongoCollection:
    """Open a MongoDB change log with one document per batch, window and city."""
    return MongoCollection(
        spark,
        uri,
        database,
        collection,
        CITY_STATS_SCHEMA,
        ("batch_id", *CITY_STATS_KEY),
    )


class CurrentStats(UpsertTable):
    """Upsert table keyed by window and city. A row is replaced only by a version from a later batch."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CITY_STATS_VERSIONS_SCHEMA, latest_versions)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert change log rows or new totals. Input without a ``batch_id`` column gets the ID of this batch."""
        versions = (
            df
            if "batch_id" in df.columns
            else df.withColumn("batch_id", F.lit(batch_id))
        )
        super().write_batch(versions, batch_id)


def compute_message_stats(
    messages: DataFrame,
    window_length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = DEFAULT_LATENESS,
    strict_price: bool = False,
    **extra_aggregates: Column,
) -> DataFrame:
    """Compute watermarked statistics from a message stream, decoding only the required messages and fields."""
    return compute_window_stats(
        _parse_statistics_events(messages, strict_price),
        window_length,
        lateness=lateness,
        **extra_aggregates,
    )


def start_changed_windows(
    stats: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    name: str = "city_stats",
) -> StreamingQuery:
    """Start an update-mode query that writes the running totals of the windows changed by each batch."""
    return start_stream(name, stats, sink, checkpoint, trigger, output_mode="update")


def start_closed_windows(
    stats: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start an append-mode query that writes each window's final totals once, when the watermark passes its end."""
    return start_stream(
        "closed_city_stats", stats, sink, checkpoint, trigger, emits_on_watermark=True
    )


def start_stats_upsert(
    versions: DataFrame,
    table: CurrentStats,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert a stream of change log rows into the current statistics table."""
    return start_stream("city_stats_upsert", versions, table, checkpoint, trigger)


class LateMessageCounter:
    """Counts exactly how many searches and bookings the watermark dropped, as input count minus aggregated count.

    Spark's own metric counts a task's late events for the same window and city as one row, and resets on restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._sent = MessageCounts(spark, path)

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Count the messages in each batch that are eligible for the statistics."""
        eligible_events = (
            _parse_statistics_events(messages)
            .where(is_statistics_event())
            .withColumn("is_decoded", F.lit(True))
        )
        return start_stream(
            "late_messages", eligible_events, self._sent, checkpoint, trigger
        )

    def dropped_from(self, stats: DataFrame) -> int:
        """Return the number of messages missing from the current ``stats``, which must cover the same input."""
        aggregated_count = (
            stats.agg(F.sum(F.col("search_volume") + F.col("bookings_volume"))).first()[
                0
            ]
            or 0
        )
        return self._sent.total() - aggregated_count


def _parse_statistics_events(
    messages: DataFrame, strict_price: bool = False
) -> DataFrame:
    return parse_messages(
        messages.where(may_be_of_type(SEARCH, BOOKING)), STATISTICS_FIELDS, strict_price
    )


def open_leaderboard_table(
    spark: SparkSession, path: str, top_n: int = 3
) -> UpsertTable:
    """Open the table of each day's ``top_n`` cities by searches and by bookings.

    Counts never decrease, so it is enough to rank the previous top cities and those updated by the batch.
    """

    def select_top_cities(counts: DataFrame) -> DataFrame:
        max_counts = counts.groupBy("day", "event_type", "location").agg(
            F.max("events").alias("events")
        )
        return top_n_per_group(
            max_counts, ["day", "event_type"], [F.desc("events"), "location"], top_n
        )

    return UpsertTable(spark, path, _LEADERBOARD_SCHEMA, select_top_cities)


def start_daily_leaders(
    events: DataFrame,
    board: UpsertTable,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain the daily leaderboard. There is no watermark, so late events always count toward their event date."""
    counts = (
        events.where(is_statistics_event())
        .groupBy(to_utc_date("timestamp").alias("day"), "event_type", "location")
        .agg(F.count("*").alias("events"))
        .withColumn("position", F.lit(None).cast("int"))
    )
    return start_stream(
        "daily_leaders", counts, board, checkpoint, trigger, output_mode="update"
    )


def city_stats_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the topic and return the latest stored statistics per city and 50-minute window."""
    folder = folder or new_work_folder(spark, "city-stats")
    change_log = open_parquet_change_log(
        spark, tables.table_path(folder, "city_stats_log")
    )
    stats = compute_message_stats(tables.topic_messages_stream(spark, data_dir))
    start_changed_windows(
        stats, change_log, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return current_stats(change_log.read())


def city_stats_updates_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the topic one day per batch and return the change log. The watermark drops late messages."""
    folder = folder or new_work_folder(spark, "city-stats-updates")
    replay = Replay(
        tables.topic_messages(spark, data_dir),
        time_bucket_index("arrived_at", DAY),
        f"{folder}/replay",
    )
    stats = compute_message_stats(
        replay.stream, arrival_day=to_utc_date(F.max("arrived_at"))
    )
    change_log = BatchLog(spark, f"{folder}/log", stats.schema)
    replay.run(
        start_changed_windows(
            stats, change_log, f"{folder}/checkpoint", NO_DELAY_TRIGGER
        )
    )
    late_counter = LateMessageCounter(spark, f"{folder}/sent")
    late_counter.start(
        replay.stream, f"{folder}/sent_checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    log.info(
        "The watermark dropped %d late messages",
        late_counter.dropped_from(current_stats(change_log.read())),
    )
    return change_log.read().select("arrival_day", *CITY_STATS_SCHEMA.names)


def city_stats_closed_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the final statistics of the windows closed by the watermark."""
    folder = folder or new_work_folder(spark, "closed-city-stats")
    sink = open_parquet_change_log(spark, f"{folder}/closed")
    stats = compute_message_stats(tables.topic_messages_stream(spark, data_dir))
    start_closed_windows(
        stats, sink, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return sink.read().drop("batch_id")


def sliding_city_stats_stream(
    spark: SparkSession,
    data_dir: str,
    slide: timedelta = REFRESH_INTERVAL,
    folder: str | None = None,
) -> DataFrame:
    """Return searches, bookings and sales per city over 50-minute windows that slide every 10 minutes by default."""
    folder = folder or new_work_folder(spark, "sliding-city-stats")
    table = CurrentStats(spark, f"{folder}/table")
    stats = compute_window_stats(
        tables.raw_events_stream(spark, data_dir),
        slide=slide,
        lateness=DEFAULT_LATENESS,
    )
    query = start_changed_windows(
        stats,
        table,
        f"{folder}/checkpoint",
        AVAILABLE_NOW_TRIGGER,
        "sliding_city_stats",
    )
    query.awaitTermination()
    return table.read().drop("batch_id")


def city_stats_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3, folder: str | None = None
) -> DataFrame:
    """Upsert the change log in up to ``num_batches`` batches and return the current statistics table."""
    folder = folder or new_work_folder(spark, "city-stats-upsert")
    table = CurrentStats(spark, f"{folder}/table")
    versions = tables.city_stats_log(spark, data_dir)
    min_batch_id, max_batch_id = versions.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    if min_batch_id is not None:
        batch_index = F.floor(
            (F.col("batch_id") - min_batch_id)
            / (max_batch_id - min_batch_id + 1)
            * num_batches
        )
        replay = Replay(versions, batch_index, f"{folder}/replay")
        replay.run(
            start_stats_upsert(
                replay.stream, table, f"{folder}/checkpoint", NO_DELAY_TRIGGER
            )
        )
    return table.read()


def daily_leaders_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each day's top three cities by searches and by bookings."""
    folder = folder or new_work_folder(spark, "daily-leaders")
    board = open_leaderboard_table(spark, f"{folder}/board")
    events = tables.raw_events_stream(spark, data_dir, in_portions=True)
    start_daily_leaders(
        events, board, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return board.read()
