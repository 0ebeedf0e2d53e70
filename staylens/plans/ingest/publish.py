"""Publishing recorded events to a topic with rebased timestamps, in bulk or as a real-time replay."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from staylens.functions.columns import all_not_null
from staylens.functions.numbers import floor_div
from staylens.functions.times import (
    EPOCH,
    as_utc,
    timestamp_literal,
    iso_time,
    micros,
    shift_timestamp,
)
from staylens.operators.running import running_sum, with_running_aggregates
from staylens.schema import EVENT_FIELDS, struct_of
from staylens.sources import tables
from staylens.sources.event_files import RecordCounts, csv_events, read_csv_events
from staylens.sources.messages import ADJUSTED_TIMESTAMP, encode_messages
from staylens.sources.topics import FolderTopic, Topic
from staylens.stores.batch_log import BatchLog
from staylens.stores.new_table import write_new_table
from staylens.stores.run_ledger import FileLedger
from staylens.workspace import new_work_folder

log = logging.getLogger(__name__)

TICK = timedelta(seconds=5)

# About one day of ticks per partition. A replay lists and reads only its current partition.
_SLICES_PER_FOLDER = 2**14

# The built-in queries rebase recordings to this start time so that their results are reproducible.
FIXED_ANCHOR = datetime(2025, 6, 13, 10, tzinfo=UTC)


@dataclass(frozen=True)
class TimeShift:
    """A recording's event count, earliest original timestamp and rebase offset."""

    events: int
    earliest: datetime | None
    offset: timedelta


def rebase_timestamps(
    events: DataFrame, anchor: datetime | None = None
) -> tuple[DataFrame, TimeShift]:
    """Shift all timestamps by the same offset so that the earliest equals ``anchor`` (default: now)."""
    anchor = as_utc(anchor) if anchor else datetime.now(UTC)
    count, earliest_micros = events.agg(
        F.count("*"), F.unix_micros(F.min("timestamp"))
    ).first()
    earliest = (
        None
        if earliest_micros is None
        else EPOCH + timedelta(microseconds=earliest_micros)
    )
    shift = TimeShift(count, earliest, anchor - (earliest or anchor))
    return (
        events.withColumn("timestamp", shift_timestamp("timestamp", shift.offset)),
        shift,
    )


def publish(
    events: DataFrame, topic: Topic, anchor: datetime | None = None
) -> TimeShift:
    """Rebase timestamps and publish one message per event."""
    rebased, shift = rebase_timestamps(events, anchor)
    topic.send(encode_messages(rebased))
    log.info(
        "Sent %d events; the earliest was at %s, and all moved by %s",
        shift.events,
        shift.earliest,
        shift.offset,
    )
    return shift


class FilePublisher:
    """Publishes each CSV file arriving in a folder to a folder topic exactly once, storing state under ``path``.

    The first events with timestamps determine the rebase offset, which is reused for all later files.
    """

    def __init__(self, topic: FolderTopic, path: str):
        self._topic = topic
        self._spark = topic.deliveries.spark
        self._files = FileLedger(self._spark, f"{path}/published_files")
        self._offsets = BatchLog(
            self._spark, f"{path}/offset", struct_of(micros=LongType())
        )

    def publish_new(
        self, csv_path: str, anchor: datetime | None = None
    ) -> RecordCounts:
        """Publish new files from ``csv_path``, completing any interrupted delivery first."""
        total = RecordCounts()
        for delivery_id, files in self._files.runs(
            csv_path, self._topic.deliveries.next_batch_id()
        ):
            events, counts = read_csv_events(self._spark, files)
            rebased = events.withColumn(
                "timestamp", shift_timestamp("timestamp", self._offset(events, anchor))
            )
            self._topic.write_batch(encode_messages(rebased), delivery_id)
            total += counts
        return total

    def _offset(self, events: DataFrame, anchor: datetime | None) -> timedelta:
        if not self._offsets.is_empty():
            return timedelta(microseconds=self._offsets.read().first().micros)
        _, shift = rebase_timestamps(events, anchor)
        if shift.earliest:
            log.info(
                "The earliest event was at %s, and all are moved by %s",
                shift.earliest,
                shift.offset,
            )
            one_row = self._spark.range(1, numPartitions=1)
            self._offsets.write_batch(
                one_row.select(F.lit(micros(shift.offset)).alias("micros")), 0
            )
        return shift.offset


def decode_published_messages(messages: DataFrame) -> DataFrame:
    """Decode published JSON payloads into their field values and ``key_count`` for inspection."""
    payload = F.col("payload").cast("string")
    keys = (*EVENT_FIELDS, ADJUSTED_TIMESTAMP)
    key_count = F.size(F.json_object_keys(payload))
    decoded = messages.select(
        F.json_tuple(payload, *keys).alias(*keys), key_count.alias("key_count")
    )
    return decoded.withColumns(
        {name: iso_time(F.col(name)) for name in ("timestamp", ADJUSTED_TIMESTAMP)}
    )


def store_slices(
    events: DataFrame, path: str, anchor: datetime, tick: timedelta = TICK
) -> DataFrame:
    """Rebase and write timestamped events, setting ``slice_no`` to the first tick at or after each timestamp.

    Sorting within partitions enables data skipping when reading a single slice and requires no shuffle.
    """
    rebased, _ = rebase_timestamps(events.where(all_not_null("timestamp")), anchor)
    slice_no = -floor_div(
        F.unix_micros(timestamp_literal(anchor)) - F.unix_micros("timestamp"),
        micros(tick),
    )
    sliced_events = rebased.withColumns(
        {"slice_no": slice_no, "folder_no": floor_div(slice_no, _SLICES_PER_FOLDER)}
    )
    return write_new_table(
        sliced_events.sortWithinPartitions("folder_no", "slice_no"),
        path,
        partition_by=["folder_no"],
    )


def build_slice_schedule(
    sliced_events: DataFrame, anchor: datetime, tick: timedelta = TICK
) -> DataFrame:
    """Return the release time, event count and cumulative event count of each non-empty slice."""
    release_time = F.timestamp_micros(
        F.unix_micros(timestamp_literal(anchor)) + F.col("slice_no") * micros(tick)
    )
    slice_counts = sliced_events.groupBy("slice_no").agg(F.count("*").alias("events"))
    running_totals = with_running_aggregates(
        slice_counts, [], ["slice_no"], {"events_so_far": running_sum(F.col("events"))}
    )
    return running_totals.select(
        "slice_no", release_time.alias("release_time"), "events", "events_so_far"
    )


def publish_slices(
    sliced_events: DataFrame,
    topic: Topic,
    anchor: datetime,
    tick: timedelta = TICK,
    clock: Callable[[], float] = time.time,
    sleep: Callable[[float], None] = time.sleep,
) -> None:
    """Publish stored slices at their release times, combining overdue slices into one batch."""
    start = as_utc(anchor).timestamp()
    tick_seconds = tick.total_seconds()
    last_sent = -1
    # The driver fetches only slice numbers, one partition at a time; the events stay on the executors.
    for (next_slice,) in (
        sliced_events.select("slice_no")
        .distinct()
        .orderBy("slice_no")
        .toLocalIterator()
    ):
        if next_slice > last_sent:
            sleep(max(0.0, start + next_slice * tick_seconds - clock()))
            last_sent = max(next_slice, int((clock() - start) // tick_seconds))
            partition_filter = F.col("folder_no").between(
                next_slice // _SLICES_PER_FOLDER, last_sent // _SLICES_PER_FOLDER
            )
            topic.send(
                encode_messages(
                    sliced_events.where(
                        partition_filter
                        & F.col("slice_no").between(next_slice, last_sent)
                    )
                )
            )


def replay_slices(
    spark: SparkSession,
    data_dir: str,
    anchor: datetime = FIXED_ANCHOR,
    tick: timedelta = TICK,
    folder: str | None = None,
) -> DataFrame:
    """Split recorded events into time slices (5 seconds by default) and return the replay schedule."""
    folder = folder or new_work_folder(spark, "slices")
    events = csv_events(tables.csv_lines(spark, data_dir))
    return build_slice_schedule(
        store_slices(events, folder, anchor, tick), anchor, tick
    )
