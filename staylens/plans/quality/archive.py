"""Compaction of the raw store into a read-optimised layout.

Ingestion spreads each day across small files from hundreds of batches, with all event types mixed. Nearly every
report reads only one or two event types over a date range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.times import to_utc_date
from staylens.sources import tables
from staylens.stores.batch_log import BatchLog
from staylens.stores.run_ledger import BatchLedger
from staylens.workspace import new_work_folder

# The record id is the final sort key so that events with the same timestamp can be split across tasks.
_LAYOUT_COLUMNS = ("event_day", "event_type", "timestamp", "record_id")
_RUN_COLUMN = "archive_run"


def archive(events: DataFrame, data_dir: str) -> DataFrame:
    """Append unarchived batches to a separate raw store under ``data_dir`` and return the full archive.

    All columns are preserved. Each run partitions its rows by day into evenly sized files sorted by event type and
    timestamp, without reading or sorting previously archived data.
    """
    spark = events.sparkSession
    events_with_day = events.drop(_RUN_COLUMN).withColumn(
        "event_day", to_utc_date("timestamp")
    )
    archive_log = BatchLog(
        spark,
        tables.table_path(data_dir, "raw_events"),
        events_with_day.schema,
        ["event_day"],
        id_column=_RUN_COLUMN,
    )
    for run_id, new_events in BatchLedger(spark, f"{data_dir}/archived_batches").runs(
        events_with_day, archive_log.next_batch_id()
    ):
        archive_log.write_batch(new_events.orderBy(*_LAYOUT_COLUMNS), run_id)
    return archive_log.read().drop(_RUN_COLUMN)


def archive_raw_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the raw store and return each day's event count, source batch count and timestamp range."""
    folder = folder or new_work_folder(spark, "archive")
    archived = archive(tables.read_raw_events_all_columns(spark, data_dir), folder)
    return archived.groupBy("event_day").agg(
        F.count("*").alias("events"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("timestamp").alias("first_event_at"),
        F.max("timestamp").alias("last_event_at"),
    )
