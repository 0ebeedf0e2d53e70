"""Jobs that handle every message on the topic: counting, landing, validating and deduplicating."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType

from staylens.functions.events import is_event_type
from staylens.functions.strict_json import is_valid_json, decode_utf8
from staylens.schema import (
    BOOKING,
    EVENT_FIELD_TYPES,
    EVENT_FIELDS,
    EVENT_TYPES,
    MESSAGE_ID_FIELDS,
    SEARCH,
    struct_of,
)
from staylens.session import get_shuffle_partitions
from staylens.sources import tables
from staylens.sources.messages import parse_messages, payload_bytes
from staylens.sources.topics import LATEST, FolderTopic, Topic
from staylens.stores.batch_log import BatchLog
from staylens.stores.protocols import BatchSink
from staylens.stores.raw_store import RawStore
from staylens.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
)
from staylens.workspace import new_work_folder

log = logging.getLogger(__name__)

# Name of the observed metrics that raw landing adds to each batch's progress report.
LANDING_METRICS = "landing"

_MESSAGE_ID_FIELD_TYPES = dict.fromkeys(MESSAGE_ID_FIELDS, LongType())
_COUNTS_SCHEMA = struct_of(
    topic_partition=LongType(),
    messages=LongType(),
    decoded=LongType(),
    first_offset=LongType(),
    last_offset=LongType(),
)
_VALIDATED_SCHEMA = struct_of(
    **_MESSAGE_ID_FIELD_TYPES,
    **EVENT_FIELD_TYPES,
    payload=BinaryType(),
    reason=StringType(),
    verdict=StringType(),
)


class MessageCounts:
    """Message counts per topic partition, stored per batch so the stream is stateless and never recounts."""

    def __init__(self, spark: SparkSession, path: str):
        self._tallies = BatchLog(spark, path, _COUNTS_SCHEMA)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write the counts for a batch of messages, which must have an ``is_decoded`` column."""
        partition_counts = df.groupBy("topic_partition").agg(
            F.count("*").alias("messages"),
            F.count_if("is_decoded").alias("decoded"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
        )
        self._tallies.write_batch(partition_counts, batch_id)

    def is_empty(self) -> bool:
        """Return True if no batch has been counted yet."""
        return self._tallies.is_empty()

    def read(self) -> DataFrame:
        """Return the cumulative counts and offset range of each partition."""
        return (
            self._tallies.read()
            .groupBy("topic_partition")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("decoded").alias("decoded"),
                (F.sum("messages") - F.sum("decoded")).alias("undecodable"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )

    def total(self) -> int:
        """Return the total number of messages consumed across all runs."""
        return self._tallies.read().agg(F.sum("messages")).first()[0] or 0


def start_consumer(
    messages: DataFrame,
    counts: MessageCounts,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    strict: bool = False,
) -> StreamingQuery:
    """Decode messages as arbitrary JSON and count them. If ``strict``, an undecodable message fails the query."""
    is_decoded = is_valid_json(decode_utf8(F.col("payload")))
    if strict:
        error_message = F.format_string(
            "Undecodable message in partition %d at offset %d", *MESSAGE_ID_FIELDS
        )
        is_decoded = F.when(is_decoded, True).otherwise(F.raise_error(error_message))
    flagged_df = messages.select(*MESSAGE_ID_FIELDS, is_decoded.alias("is_decoded"))
    return start_stream("consumer", flagged_df, counts, checkpoint, trigger)


def start_raw_landing(
    messages: DataFrame,
    store: RawStore,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    strict_price: bool = False,
) -> StreamingQuery:
    """Parse every message and append it to the raw store, including late, duplicate and malformed messages."""
    events = parse_messages(messages, strict_price=strict_price).observe(
        LANDING_METRICS,
        F.count("*").alias("messages"),
        F.count_if(~F.col("is_object")).alias("unreadable"),
    )
    output_df = events.select(
        *MESSAGE_ID_FIELDS, *EVENT_FIELDS, (~F.col("is_object")).alias("is_unreadable")
    )
    return start_stream("raw_landing", output_df, store, checkpoint, trigger)


def start_topic_ingestion(
    topic: Topic, store: RawStore, path: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Ingest messages published after the first start with this ``path``, with no data loss across restarts."""
    messages = topic.stream(
        topic.fixed_start(LATEST, f"{path}/start"), in_portions=True
    )
    return start_raw_landing(messages, store, f"{path}/checkpoint", trigger)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add a ``reason`` column with the first failed check, or null if all pass.

    The checks catch messages that the statistics would drop or miscount.
    """
    is_object = F.col("is_object")
    reason = (
        F.when(payload_bytes() == 0, "empty")
        .when(~is_object & ~is_valid_json(decode_utf8(F.col("payload"))), "not_json")
        .when(~is_object, "not_object")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(~is_event_type(*EVENT_TYPES).eqNullSafe(True), "unknown_event_type")
        .when(
            is_event_type(SEARCH, BOOKING) & F.col("location").isNull(), "missing_city"
        )
        .when(is_event_type(BOOKING) & F.col("total_price").isNull(), "bad_total_price")
    )
    return parse_messages(messages).withColumn("reason", reason)


class Quarantine:
    """Stores accepted events and rejected messages as two partitions of one write, so each lands in exactly one."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchLog(
            spark, path, _VALIDATED_SCHEMA, partition_by=["verdict"]
        )

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Validate a message stream and write the results to this store."""
        is_rejected = F.col("reason").isNotNull()
        validated_df = validate_messages(messages).withColumns(
            {
                "verdict": F.when(is_rejected, "rejected").otherwise("accepted"),
                "payload": F.when(is_rejected, F.col("payload")),
            }
        )
        return start_stream(
            "quarantine", validated_df, self._batches, checkpoint, trigger
        )

    def accepted(self) -> DataFrame:
        """Return the events that passed validation."""
        return (
            self._batches.read()
            .where(F.col("verdict") == "accepted")
            .select(*MESSAGE_ID_FIELDS, *EVENT_FIELDS)
        )

    def rejected(self) -> DataFrame:
        """Return the messages that failed validation, with their raw payload and rejection reason."""
        return (
            self._batches.read()
            .where(F.col("verdict") == "rejected")
            .select(*MESSAGE_ID_FIELDS, "payload", "reason")
        )


def start_deduplication(
    messages: DataFrame,
    output: BatchSink,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Deduplicate messages by payload, with no time limit. State holds a 32-byte digest per distinct payload.

    Streaming deduplication has no map-side step, so all copies of a hot payload would go to one task. A first stage
    therefore deduplicates on a salted key. Its state expires after an hour of processing time, which only means
    that one more duplicate per salt value reaches the second stage.
    """
    salt = F.pmod(
        F.hash(*MESSAGE_ID_FIELDS), F.lit(get_shuffle_partitions(messages.sparkSession))
    )
    deduplicated_df = (
        messages.where(F.col("payload").isNotNull())
        .withColumns(
            {
                "digest": F.unhex(F.sha2("payload", 256)),
                "lane": salt,
                "handled_at": F.current_timestamp(),
            }
        )
        .withWatermark("handled_at", "1 hour")
        .dropDuplicatesWithinWatermark(["digest", "lane"])
        .select(*messages.columns, "digest")
        .dropDuplicates(["digest"])
    )
    return start_stream(
        "deduplication", deduplicated_df.drop("digest"), output, checkpoint, trigger
    )


def consume_topic(
    spark: SparkSession, data_dir: str, strict: bool = False, folder: str | None = None
) -> DataFrame:
    """Consume and decode the topic from the earliest offset, and return message counts per partition."""
    folder = folder or new_work_folder(spark, "consumer")
    counts = MessageCounts(spark, f"{folder}/counts")
    messages = tables.topic_messages_stream(spark, data_dir, in_portions=True)
    start_consumer(
        messages, counts, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER, strict
    ).awaitTermination()
    log.info("Consumed %d messages", counts.total())
    return counts.read()


def land_raw_events_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land every message on the topic in the raw store and return the stored events."""
    folder = folder or new_work_folder(spark, "raw-landing")
    store = RawStore.in_folder(spark, tables.table_path(folder, "raw_events"))
    messages = tables.topic_messages_stream(spark, data_dir, in_portions=True)
    start_raw_landing(
        messages, store, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    log.info("%d messages were unreadable", store.unreadable_messages())
    return store.read().select(*MESSAGE_ID_FIELDS, *EVENT_FIELDS)


def quarantine_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate the topic and return the quarantined messages with their payload size and rejection reason."""
    folder = folder or new_work_folder(spark, "quarantine")
    quarantine = Quarantine(spark, f"{folder}/messages")
    messages = tables.topic_messages_stream(spark, data_dir, in_portions=True)
    quarantine.start(
        messages, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return quarantine.rejected().select(
        *MESSAGE_ID_FIELDS, payload_bytes().alias("payload_bytes"), "reason"
    )


def dedup_messages_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the topic by payload and return the hash, size and ID of each remaining message."""
    folder = folder or new_work_folder(spark, "deduplication")
    output = FolderTopic(spark, tables.table_path(folder, "topic_messages"))
    messages = tables.topic_messages_stream(spark, data_dir, in_portions=True)
    start_deduplication(
        messages, output, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return output.read().select(
        F.sha2("payload", 256).alias("payload_sha256"),
        payload_bytes().alias("payload_bytes"),
        *MESSAGE_ID_FIELDS,
    )
