"""Persisted progress metrics for detecting stalled streaming queries."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from staylens.functions.times import (
    EPOCH,
    timestamp_literal,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from staylens.schema import struct_of
from staylens.sources import tables
from staylens.stores.batch_log import BatchLog
from staylens.streaming.messages import LANDING_METRICS
from staylens.streaming.replay import Replay
from staylens.streaming.runner import DEFAULT_TRIGGER, NO_DELAY_TRIGGER
from staylens.streaming.service import ARRIVAL_METRICS, RAW, STATS, LiveService, Stores
from staylens.workspace import new_work_folder

# Subset of Spark's StreamingQueryProgress fields to retain.
_PROGRESS_REPORTS_SCHEMA = f"""array<struct<
    name: string, batchId: long, timestamp: timestamp, numInputRows: long,
    inputRowsPerSecond: double, processedRowsPerSecond: double,
    durationMs: struct<triggerExecution: long>,
    eventTime: struct<watermark: timestamp>,
    stateOperators: array<struct<numRowsTotal: long, memoryUsedBytes: long, numRowsDroppedByWatermark: long>>,
    observedMetrics: struct<{ARRIVAL_METRICS}: struct<newest_micros: long>, {LANDING_METRICS}: struct<unreadable: long>>
>>"""

_HISTORY_SCHEMA = struct_of(
    query_name=StringType(),
    batch_id=LongType(),
    started_at=TimestampType(),
    duration_seconds=DoubleType(),
    input_rows=LongType(),
    input_rows_per_second=DoubleType(),
    processed_rows_per_second=DoubleType(),
    newest_arrival=TimestampType(),
    lag_seconds=DoubleType(),
    watermark=TimestampType(),
    state_rows=LongType(),
    state_bytes=LongType(),
    late_rows_dropped=LongType(),
    unreadable_rows=LongType(),
)


class ProgressMonitor:
    """Stores one row of progress metrics per query and batch.

    Spark retains only the last 100 progress reports per query, so call ``record`` before they are evicted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._history = BatchLog(spark, path, _HISTORY_SCHEMA, id_column="recording")
        self._last_batches: dict[str, int] = {}

    def record(
        self, queries: Iterable[StreamingQuery], replay_time: Column | None = None
    ) -> None:
        """Record metrics for the batches completed since the last call.

        Lag is measured at the batch start time, or at ``replay_time`` when replaying recorded messages.
        """
        new_progress = [
            progress
            for query in queries
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
            and progress.batchId > self._last_batches.get(progress.name, -1)
        ]
        if new_progress:
            reports = F.from_json(
                F.lit(f"[{','.join(progress.json for progress in new_progress)}]"),
                _PROGRESS_REPORTS_SCHEMA,
            )
            progress_df = self._history.spark.range(1, numPartitions=1).select(
                F.inline(reports)
            )
            history_df = _build_history_rows(
                progress_df, F.col("timestamp") if replay_time is None else replay_time
            )
            self._history.write_batch(history_df, self._history.next_batch_id())
            self._last_batches |= {
                progress.name: progress.batchId for progress in new_progress
            }

    def read(self, trigger: timedelta = DEFAULT_TRIGGER) -> DataFrame:
        """Return the progress history with a ``status`` per batch, given the expected ``trigger`` interval.

        The status is ``silent`` if no batch followed within three intervals, ``overloaded`` if the batch took longer
        than one, ``watermark_stuck`` if the previous batch did not advance the watermark, and ``ok`` otherwise.
        """
        query_window = Window.partitionBy("query_name").orderBy("batch_id")
        next_start = F.coalesce(
            F.lead("started_at").over(query_window), F.current_timestamp()
        )
        status = (
            F.when(
                seconds_between("started_at", next_start) > 3 * trigger.total_seconds(),
                "silent",
            )
            .when(F.col("duration_seconds") > trigger.total_seconds(), "overloaded")
            .when(
                F.col("watermark") == F.lag("watermark").over(query_window),
                "watermark_stuck",
            )
            .otherwise("ok")
        )
        return self._history.read().drop("recording").withColumn("status", status)


def _build_history_rows(progress_df: DataFrame, reference_time: Column) -> DataFrame:
    def sum_state_metric(metric: str) -> Column:
        return F.aggregate(
            F.col("stateOperators")[metric],
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    newest_arrival = F.timestamp_micros(
        F.col("observedMetrics")[ARRIVAL_METRICS]["newest_micros"]
    )
    return progress_df.select(
        F.substring_index("name", "-", 1).alias("query_name"),
        F.col("batchId").alias("batch_id"),
        F.col("timestamp").alias("started_at"),
        (F.col("durationMs.triggerExecution") / 1000).alias("duration_seconds"),
        F.col("numInputRows").alias("input_rows"),
        F.col("inputRowsPerSecond").alias("input_rows_per_second"),
        F.col("processedRowsPerSecond").alias("processed_rows_per_second"),
        newest_arrival.alias("newest_arrival"),
        seconds_between(newest_arrival, reference_time).alias("lag_seconds"),
        F.nullif("eventTime.watermark", timestamp_literal(EPOCH)).alias("watermark"),
        sum_state_metric("numRowsTotal").alias("state_rows"),
        sum_state_metric("memoryUsedBytes").alias("state_bytes"),
        sum_state_metric("numRowsDroppedByWatermark").alias("late_rows_dropped"),
        F.col("observedMetrics")[LANDING_METRICS]["unreadable"].alias(
            "unreadable_rows"
        ),
    )


def stream_progress_monitor(
    spark: SparkSession,
    data_dir: str,
    batch_span: timedelta = timedelta(days=4),
    folder: str | None = None,
) -> DataFrame:
    """Replay the topic one ``batch_span`` at a time and return progress metrics for raw landing and city statistics."""
    folder = folder or new_work_folder(spark, "progress")
    replay = Replay(
        tables.topic_messages(spark, data_dir),
        time_bucket_index("arrived_at", batch_span),
        f"{folder}/replay",
    )
    stores = Stores.in_folder(spark, folder)
    service = LiveService(
        lambda in_portions: replay.stream,
        stores,
        f"{folder}/checkpoints",
        NO_DELAY_TRIGGER,
    )
    monitor = ProgressMonitor(spark, f"{folder}/progress")
    try:
        service.start(RAW, STATS)
        for batch_index in replay.deliveries(list(service.queries.values())):
            monitor.record(
                service.queries.values(),
                time_bucket_start(F.lit(batch_index + 1), batch_span),
            )
    finally:
        service.stop()
    return monitor.read()
