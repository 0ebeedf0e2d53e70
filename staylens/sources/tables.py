"""Readers for a data folder's five tables. Each is ``NAME.parquet``: a file or an optionally partitioned folder.

The schemas are fixed, so reads do not trigger a schema inference job.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylens import schema
from staylens.session import get_shuffle_partitions
from staylens.stores.folders import Folder

_BATCH_BYTES_PER_TASK = 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw store, one parsed event per stored message. Includes ``event_day`` if partitioned by it."""
    return spark.read.schema(schema.RAW_EVENTS_SCHEMA).parquet(
        table_path(data_dir, "raw_events")
    )


def read_raw_events_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw store including any extra columns in its files, for jobs that rewrite it."""
    base_df = raw_events(spark, data_dir)
    if base_df.isEmpty():
        return base_df
    path = table_path(data_dir, "raw_events")
    merged_schema_df = spark.read.parquet(path, mergeSchema=True)
    extra_fields = (
        field for field in merged_schema_df.schema if field.name not in base_df.columns
    )
    return spark.read.schema(StructType([*base_df.schema, *extra_fields])).parquet(path)


def raw_events_stream(
    spark: SparkSession, data_dir: str, in_portions: bool = False
) -> DataFrame:
    """Stream the raw store. The first micro-batch is the whole backlog unless ``in_portions`` is set."""
    return parquet_stream(
        spark, table_path(data_dir, "raw_events"), schema.RAW_EVENTS_SCHEMA, in_portions
    )


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic archive, one row per record with its payload unparsed."""
    path = table_path(data_dir, "topic_messages")
    return spark.read.schema(schema.MESSAGES_SCHEMA).parquet(
        path, recursiveFileLookup=True
    )


def topic_messages_stream(
    spark: SparkSession, data_dir: str, in_portions: bool = False
) -> DataFrame:
    """Stream the topic archive. The first micro-batch is the whole backlog unless ``in_portions`` is set."""
    path = table_path(data_dir, "topic_messages")
    return parquet_stream(
        spark, path, schema.MESSAGES_SCHEMA, in_portions, recursiveFileLookup=True
    )


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of flat CSV event files, one row per line."""
    return spark.read.schema(schema.LINES_SCHEMA).parquet(
        table_path(data_dir, "csv_lines")
    )


def jsonl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of nested JSON Lines event files, one row per line."""
    return spark.read.schema(schema.LINES_SCHEMA).parquet(
        table_path(data_dir, "jsonl_lines")
    )


def city_stats_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log of the statistics stream, which has multiple versions per window and city."""
    return spark.read.schema(schema.CITY_STATS_VERSIONS_SCHEMA).parquet(
        table_path(data_dir, "city_stats_log")
    )


def city_stats_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log, picking up new files as they arrive."""
    return parquet_stream(
        spark,
        table_path(data_dir, "city_stats_log"),
        schema.CITY_STATS_VERSIONS_SCHEMA,
        in_portions=True,
    )


def parquet_stream(
    spark: SparkSession,
    path: str,
    columns: StructType,
    in_portions: bool = False,
    **options: str | int | bool,
) -> DataFrame:
    """Stream an existing Parquet file, or a folder that receives new files.

    ``in_portions`` caps the micro-batch size in proportion to the cluster, so a failure reprocesses minutes of work
    rather than the whole backlog. Use it for jobs without a watermark; with one, later batches could count as late data.
    """
    if in_portions:
        options["maxBytesPerTrigger"] = _BATCH_BYTES_PER_TASK * get_shuffle_partitions(
            spark
        )
    if Folder(spark, path).is_file():
        # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return spark.readStream.schema(columns).options(**options).parquet(path)
