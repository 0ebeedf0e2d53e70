"""Loading and sorting flat CSV events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.numbers import plain_number
from staylens.operators.running import with_global_row_number
from staylens.schema import EVENT_FIELDS
from staylens.sources import tables
from staylens.sources.event_files import csv_events, parse_csv_lines
from staylens.stores.new_table import write_new_table
from staylens.workspace import new_work_folder


def parse_csv_events(lines: DataFrame) -> DataFrame:
    """Parse typed events with a ``status`` of ok, bad_timestamp or bad_shape. Invalid lines retain their raw text."""
    status = (
        F.when(~F.col("is_record"), "bad_shape")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .otherwise("ok")
    )
    return (
        parse_csv_lines(lines)
        .withColumns(
            {"status": status, "total_price": plain_number(F.col("total_price"))}
        )
        .withColumn("line_text", F.when(F.col("status") != "ok", F.col("line_text")))
        .drop("is_record")
    )


def load_csv(lines: DataFrame, path: str) -> DataFrame:
    """Write valid events to ``path/status=ok`` and quarantine invalid lines in sibling partitions, in one pass."""
    return write_new_table(parse_csv_events(lines), path, partition_by=["status"])


def store_in_time_order(lines: DataFrame, path: str) -> DataFrame:
    """Write CSV events sorted by timestamp, nulls last, with a global row number in ``position``."""
    return write_new_table(
        with_global_row_number(
            csv_events(lines), [F.asc_nulls_last("timestamp"), "line_id"]
        ),
        path,
    )


def load_csv_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load CSV lines as typed events, flagging invalid lines in ``status``."""
    folder = folder or new_work_folder(spark, "csv-events")
    loaded = load_csv(tables.csv_lines(spark, data_dir), folder)
    return loaded.select("line_id", "status", *EVENT_FIELDS)


def events_in_time_order(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return all recorded events, numbered in publishing order."""
    folder = folder or new_work_folder(spark, "ordered-events")
    ordered = store_in_time_order(tables.csv_lines(spark, data_dir), folder)
    return ordered.select(
        "line_id", "position", "timestamp", "session_id", "event_type"
    )
