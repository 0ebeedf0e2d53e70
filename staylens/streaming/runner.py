"""Start streaming queries with a batch sink and shared settings, and supervise them until they terminate."""

import zlib
from collections.abc import Callable, Collection, Iterable
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.times import format_interval
from staylens.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_settings,
)
from staylens.stores.folders import Folder
from staylens.stores.protocols import BatchSink

# A processing-time interval, or AVAILABLE_NOW_TRIGGER to process all available data and then stop.
Trigger = timedelta | None
DEFAULT_TRIGGER = timedelta(minutes=10)
NO_DELAY_TRIGGER = timedelta(0)
AVAILABLE_NOW_TRIGGER = None

# Watermark delay: how far an event may lag behind the latest event time and still be counted.
DEFAULT_LATENESS = timedelta(minutes=30)

Watcher = Callable[[Iterable[StreamingQuery]], None]

_POLL_INTERVAL_SECONDS = 2

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB keeps state on executor disks instead of the heap; changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted disk, Spark's default checkpoint file manager spawns several processes for every file it renames.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start_stream(
    name: str,
    df: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    output_mode: str = "append",
    emits_on_watermark: bool = False,
) -> StreamingQuery:
    """Start a query that writes each micro-batch of ``df`` to ``sink``. Session settings override the defaults above.

    Spark runs a no-data micro-batch after each batch that advances the watermark. This is disabled unless
    ``emits_on_watermark`` is set, because other queries can evict expired state in the next batch with data.
    """
    spark = df.sparkSession
    checkpoint_folder = Folder(spark, checkpoint)
    if not checkpoint_folder.exists() and not sink.is_empty():
        raise ValueError(
            f"There is no checkpoint at {checkpoint}, but the store of {name} already holds batches. "
            "A new stream numbers its batches from 0, so they would be mistaken for retries."
        )
    defaults = {
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
        **_STATE_SETTINGS,
        **(_MOUNTED_DISK_SETTINGS if checkpoint_folder.is_on_mounted_disk() else {}),
    }
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
        emits_on_watermark
    ).lower()
    trigger_kwargs = (
        {"availableNow": True}
        if trigger is AVAILABLE_NOW_TRIGGER
        else {"processingTime": format_interval(trigger)}
    )

    # A query copies the session's settings when it starts.
    with temporary_settings(spark, settings):
        return (
            df.writeStream.queryName(f"{name}-{zlib.crc32(checkpoint.encode()):08x}")
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs)
            .foreachBatch(sink.write_batch)
            .start()
        )


def supervise(
    queries: Collection[StreamingQuery],
    stop_event: Event | None = None,
    watcher: Watcher | None = None,
) -> None:
    """Block until all queries terminate, one fails, or ``stop_event`` is set. All queries are stopped on exit.

    ``watcher`` is called with the queries every few seconds, and once more after they terminate.
    """
    try:
        all_terminated = False
        while not all_terminated and not (stop_event and stop_event.is_set()):
            all_terminated = all(
                [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
            )
            if watcher:
                watcher(queries)
    finally:
        for query in queries:
            query.stop()
