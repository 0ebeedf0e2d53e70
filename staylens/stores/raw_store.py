"""The raw store, which holds every received message in parsed form and is the input to all batch reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType

from staylens.functions.columns import row_number_in_task
from staylens.functions.times import to_utc_date
from staylens.schema import EVENT_FIELD_TYPES, MESSAGE_ID_FIELDS, struct_of
from staylens.stores.batch_log import BatchLog
from staylens.stores.mongodb import MongoCollection
from staylens.stores.protocols import BatchStore

_STORED_EVENTS_SCHEMA = struct_of(
    record_id=LongType(),
    topic_partition=LongType(),
    topic_offset=LongType(),
    **EVENT_FIELD_TYPES,
    is_unreadable=BooleanType(),
    event_day=DateType(),
)


class RawStore:
    """Adds a unique ``record_id`` and an ``event_day`` to each parsed message and writes it to ``batch_store``."""

    def __init__(self, batch_store: BatchStore):
        self._batches = batch_store

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "RawStore":
        """Create a Parquet store, partitioned by day within each batch so time range queries can prune partitions."""
        return cls(
            BatchLog(spark, path, _STORED_EVENTS_SCHEMA, partition_by=["event_day"])
        )

    @classmethod
    def in_mongodb(
        cls,
        spark: SparkSession,
        uri: str,
        database: str,
        collection: str = "raw_events",
    ) -> "RawStore":
        """Create a MongoDB store with one document per message."""
        return cls(
            MongoCollection(
                spark,
                uri,
                database,
                collection,
                _STORED_EVENTS_SCHEMA,
                MESSAGE_ID_FIELDS,
            )
        )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch of parsed messages. Record IDs are interleaved across partitions.

        Late events span many days, so rows are rebalanced by day to avoid writing one file per task per day.
        """
        num_partitions = df.rdd.getNumPartitions()
        record_id = (
            row_number_in_task() * num_partitions
            + F.spark_partition_id()
            + self._first_free_id(batch_id)
        )
        records = df.withColumns(
            {"record_id": record_id, "event_day": to_utc_date("timestamp")}
        )
        self._batches.write_batch(records.hint("rebalance", "event_day"), batch_id)

    def is_empty(self) -> bool:
        """Return True if no batch has been written yet."""
        return self._batches.is_empty()

    def read(self) -> DataFrame:
        """Read all stored events."""
        return self._batches.read()

    def unreadable_messages(self) -> int:
        """Count the stored messages whose payload was not a JSON object."""
        return self.read().where("is_unreadable").count()

    def _first_free_id(self, batch_id: int) -> int:
        for previous_batch_id in reversed(range(batch_id)):
            max_record_id = (
                self._batches.read_batch(previous_batch_id)
                .agg(F.max("record_id"))
                .first()[0]
            )
            if max_record_id is not None:
                return max_record_id + 1
        return 1
