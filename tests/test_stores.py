"""Tests for batch sink tables, topics and the shared working folder."""

import json
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from staylens.schema import struct_of
from staylens.sources.topics import FolderTopic, KafkaTopic
from staylens.stores.batch_log import BatchLog
from staylens.stores.upsert_table import UpsertTable
from staylens.streaming.city_stats import open_mongodb_change_log
from staylens.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_work_folder,
    get_shared_folder,
)
from tests.support import messages, rows

AMOUNTS_SCHEMA = struct_of(key=LongType(), amount=LongType())

# Dummy credential used only in tests.
PASSWORD = "open-sesame"


def make_unit_amounts_df(spark, num_keys: int) -> DataFrame:
    return spark.range(num_keys).select(
        F.col("id").alias("key"), F.lit(1).alias("amount")
    )


def add_up(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("key").agg(F.sum("amount").alias("amount"))


def get_recorded_options(mock: MagicMock) -> dict:
    """Return the format and options passed to a mocked chain of reader or writer calls."""
    options = {}
    for name, args, kwargs in mock.mock_calls:
        options |= {"format": args[0]} if name.endswith(".format") else kwargs
    return options


def test_batch_log_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchLog(spark, str(tmp_path), AMOUNTS_SCHEMA)
    failing_df = make_unit_amounts_df(spark, 8).withColumn(
        "amount", F.when(F.col("key") < 7, 1).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(SparkRuntimeException):
        table.write_batch(failing_df, 0)
    assert table.is_empty() and rows(table.read()) == []
    table.write_batch(make_unit_amounts_df(spark, 2), 0)
    table.write_batch(make_unit_amounts_df(spark, 2), 0)
    assert rows(table.read()) == [(0, 1, 0), (1, 1, 0)]


def test_large_upsert_table_defers_compaction_until_enough_changes_accumulate(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), AMOUNTS_SCHEMA, add_up, rewrite_bytes=0)
    for batch_id, num_keys in [(0, 20_000), (1, 1), (1, 1), (2, 20_000)]:
        table.write_batch(make_unit_amounts_df(spark, num_keys), batch_id)
    assert table.superseded() == []
    assert rows(table.read().where("key < 2")) == [(0, 3), (1, 2)]

    table.write_batch(make_unit_amounts_df(spark, 2), 3)
    assert [Path(path).name for path in table.superseded()] == [
        "version=0",
        "version=1",
        "version=2",
    ]
    assert rows(table.read().where("key < 3")) == [(0, 4), (1, 3), (2, 2)]


def test_folder_topic_starts_at_given_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    stream_df = topic.stream({0: 2})
    topic.send(messages(spark, b"a", b"b", b"c"))
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.start(str(tmp_path / "copy")).awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "copy")), "payload") == [(b"c",)]


def test_kafka_topic_uses_given_brokers_credentials_and_offsets():
    mock_spark = MagicMock()
    mock_payloads = MagicMock()
    mock_spark.conf.get.return_value = "64"
    topic = KafkaTopic(
        mock_spark,
        "broker.invalid:9092",
        "clicks",
        {"kafka.ssl.key.password": PASSWORD},
    )
    topic.stream({0: 12})
    topic.send(mock_payloads)
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.ssl.key.password": PASSWORD,
    }
    offsets = json.dumps({"clicks": {"0": 12}})
    assert get_recorded_options(mock_spark) == common_options | {
        "subscribe": "clicks",
        "startingOffsets": offsets,
        "minPartitions": "64",
    }
    assert get_recorded_options(mock_payloads) == common_options | {"topic": "clicks"}
    assert PASSWORD not in repr(topic)


def test_mongodb_replaces_documents_on_batch_retry(spark):
    mock_batch = MagicMock()
    uri = f"mongodb://tester:{PASSWORD}@database.invalid"
    change_log = open_mongodb_change_log(spark, uri, "site")
    change_log.write_batch(mock_batch, 4)
    assert get_recorded_options(mock_batch) == {
        "format": "mongodb",
        "connection.uri": uri,
        "database": "site",
        "collection": "city_stats",
        "operationType": "replace",
        "idFieldList": "batch_id,time,destination_name",
    }
    assert PASSWORD not in repr(change_log)


def test_intermediate_data_is_written_to_configured_shared_folder(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    assert materialize(make_unit_amounts_df(spark, 3)).count() == 3
    assert len(set(shared_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert Path(new_work_folder(spark, "job")).is_relative_to(shared_dir)


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert get_shared_folder(mock_spark) == "hdfs:///warehouse/checkpoints"
