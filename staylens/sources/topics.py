"""Message topics backed by Apache Kafka or by a folder.

Both expose ``topic_partition``, ``topic_offset``, ``arrived_at`` and ``payload``, so every job runs on either.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import row_number_in_task
from staylens.schema import MESSAGE_ID_FIELDS, MESSAGES_SCHEMA
from staylens.session import get_shuffle_partitions
from staylens.sources.tables import parquet_stream
from staylens.stores.batch_log import BatchLog
from staylens.stores.folders import Folder

EARLIEST = "earliest"
LATEST = "latest"

# Where a stream without a checkpoint starts: EARLIEST, LATEST or a starting offset per partition.
StartingOffsets = str | Mapping[int, int]

_OFFSETS_PER_DELIVERY = 2**33
_BATCH_MESSAGES_PER_TASK = 2**21


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, for example ``kafka.security.protocol`` and credentials.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self, starting_offsets: StartingOffsets = EARLIEST, in_portions: bool = False
    ) -> DataFrame:
        """Stream the topic. The first micro-batch is the whole backlog unless ``in_portions`` is set."""
        options = (
            {
                "maxOffsetsPerTrigger": _BATCH_MESSAGES_PER_TASK
                * get_shuffle_partitions(self.spark)
            }
            if in_portions
            else {}
        )
        if not isinstance(starting_offsets, str):
            starting_offsets = json.dumps({self.name: dict(starting_offsets)})
        reader = self.spark.readStream.format("kafka").options(**self._subscription())
        return _kafka_records_to_messages(
            reader.options(startingOffsets=starting_offsets, **options).load()
        )

    def fixed_start(
        self, starting_offsets: StartingOffsets, path: str
    ) -> StartingOffsets:
        """Return the offsets unchanged: the connector resolves ``LATEST`` and saves it in each stream's checkpoint."""
        return starting_offsets

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return _kafka_records_to_messages(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def send(self, df: DataFrame) -> None:
        """Publish payloads as records without a key."""
        records = df.select(F.col("payload").alias("value"))
        records.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).mode("append").save()

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch. Kafka cannot detect a retried batch, so delivery is at-least-once."""
        self.send(df)

    def is_empty(self) -> bool:
        """Always return True: Kafka stores no batch IDs that a new stream could collide with."""
        return True

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        # minPartitions splits a hot partition across tasks by offset range; by default one task would read it all.
        return {
            "subscribe": self.name,
            "minPartitions": str(get_shuffle_partitions(self.spark)),
            **self._connection(),
        }


class FolderTopic:
    """A topic stored as Parquet, with one ``delivery`` subfolder per batch of messages."""

    def __init__(self, spark: SparkSession, path: str):
        self.deliveries = BatchLog(spark, path, MESSAGES_SCHEMA, id_column="delivery")

    def stream(
        self, starting_offsets: StartingOffsets = EARLIEST, in_portions: bool = False
    ) -> DataFrame:
        """Stream the topic. The first micro-batch is the whole backlog unless ``in_portions`` is set.

        To start at ``LATEST``, resolve it with :meth:`fixed_start` first.
        """
        batch_log = self.deliveries
        Folder(batch_log.spark, batch_log.path).create()
        messages = parquet_stream(
            batch_log.spark,
            batch_log.path,
            MESSAGES_SCHEMA,
            in_portions,
            recursiveFileLookup=True,
        )
        if starting_offsets == EARLIEST:
            return messages
        if isinstance(starting_offsets, str):
            raise ValueError(
                f"A restart would move {starting_offsets!r} and skip messages; use fixed_start first."
            )
        offsets_by_partition = F.from_json(
            F.lit(json.dumps(dict(starting_offsets))), "map<string,long>"
        )
        start_offset = F.try_element_at(
            offsets_by_partition, F.col("topic_partition").cast("string")
        )
        return messages.where(
            start_offset.isNull() | (F.col("topic_offset") >= start_offset)
        )

    def fixed_start(
        self, starting_offsets: StartingOffsets, path: str
    ) -> StartingOffsets:
        """Resolve ``LATEST`` to the topic's end offsets, which are persisted at ``path`` and reused on every restart."""
        offset_log = BatchLog(
            self.deliveries.spark, path, MESSAGES_SCHEMA[: len(MESSAGE_ID_FIELDS)]
        )
        if offset_log.is_empty():
            if starting_offsets != LATEST:
                return starting_offsets
            end_offsets = (
                self.read()
                .groupBy("topic_partition")
                .agg((F.max("topic_offset") + 1).alias("topic_offset"))
            )
            offset_log.write_batch(end_offsets, 0)
        # Safe to collect: one row per partition.
        return dict(offset_log.read().select(*MESSAGE_ID_FIELDS).collect())

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.deliveries.read().drop("delivery")

    def send(self, df: DataFrame) -> None:
        """Atomically append payloads as a new batch."""
        self.write_batch(df, self.deliveries.next_batch_id())

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write payloads exactly once. Messages forwarded from another topic keep their partition and offset."""
        if "topic_offset" not in df.columns:
            df = df.withColumns(
                {
                    "topic_partition": F.spark_partition_id(),
                    "topic_offset": row_number_in_task()
                    + batch_id * _OFFSETS_PER_DELIVERY,
                    "arrived_at": F.current_timestamp(),
                }
            )
        self.deliveries.write_batch(df, batch_id)

    def is_empty(self) -> bool:
        """Return True if no batch has been written yet."""
        return self.deliveries.is_empty()


Topic = KafkaTopic | FolderTopic


def _kafka_records_to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )
