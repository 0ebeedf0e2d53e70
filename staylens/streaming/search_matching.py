"""Streaming join of bookings to recent searches in the same session and city."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.times import seconds_between, shift_timestamp, time_bucket_index
from staylens.operators.skew import CrowdedKeys
from staylens.schema import BOOKING, RAW_EVENTS_SCHEMA, SEARCH, struct_of
from staylens.session import get_shuffle_partitions
from staylens.sources import tables
from staylens.stores.batch_log import BatchLog
from staylens.streaming.front import event_time_frontier
from staylens.streaming.runner import (
    DEFAULT_LATENESS,
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
)
from staylens.workspace import materialize, new_work_folder

_JOIN_KEYS = ("session_id", "location", "slot", "booking_is_new")
_PENDING_SCHEMA = StructType(
    [
        RAW_EVENTS_SCHEMA[name]
        for name in ("record_id", "session_id", "location", "timestamp", "event_type")
    ]
)
_PAIRS_SCHEMA = struct_of(
    search_record_id=LongType(),
    booking_record_id=LongType(),
    location=StringType(),
    seconds_between=DoubleType(),
)


class SearchMatcher:
    """Appends each search-booking pair to a table at ``path`` as soon as both events have arrived.

    Rows are buffered until event time has advanced ``within`` plus ``lateness`` past them. The buffer is stored in a
    table between micro-batches, so unlike stream-stream join state it can be repartitioned whenever a session
    becomes a hot key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within: timedelta = timedelta(minutes=60),
        lateness: timedelta = DEFAULT_LATENESS,
    ):
        self._within = within
        self._lateness = lateness
        self._pairs = BatchLog(spark, f"{path}/pairs", _PAIRS_SCHEMA)
        self._waiting = BatchLog(spark, f"{path}/waiting", _PENDING_SCHEMA)

    def start(
        self, events: DataFrame, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the matching query, or resume it from its checkpoint."""
        valid_events = events.where(
            is_event_type(SEARCH, BOOKING)
            & all_not_null("session_id", "location", "timestamp")
        )
        return start_stream(
            "search_matching",
            valid_events.select(*_PENDING_SCHEMA.names),
            self,
            checkpoint,
            trigger,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the new pairs and the updated buffer. Both depend only on this batch and the previous buffer."""
        new_df = materialize(batch_df)
        buffered_df = self._waiting.read_batch(batch_id - 1).drop("batch_id")
        self._pairs.write_batch(
            find_new_pairs(new_df, buffered_df, self._within), batch_id
        )
        is_expired = shift_timestamp(
            "timestamp", self._within + self._lateness
        ) < event_time_frontier(new_df, buffered_df)
        self._waiting.write_batch(
            buffered_df.unionByName(new_df).where(~is_expired.eqNullSafe(True)),
            batch_id,
        )

    def is_empty(self) -> bool:
        """Return True if no batch has been processed yet."""
        return self._pairs.is_empty()

    def read(self) -> DataFrame:
        """Return all pairs matched so far."""
        return self._pairs.read().drop("batch_id")


def find_new_pairs(
    new_df: DataFrame, buffered_df: DataFrame, within: timedelta
) -> DataFrame:
    """Return the search-booking pairs in which at least one row comes from ``new_df``.

    Rows are joined on session, city and time bucket, so a long-running session is not compared with its entire
    history. Skewed join keys are also salted on both sides.
    """
    events = new_df.withColumn("is_new", F.lit(True)).unionByName(
        buffered_df.withColumn("is_new", F.lit(False))
    )
    bucket = time_bucket_index("timestamp", within)
    booking_is_new_values = F.when(F.col("is_new"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    key_columns = {
        SEARCH: {"slot": bucket, "booking_is_new": F.explode(booking_is_new_values)},
        BOOKING: {
            "slot": F.explode(F.array(bucket, bucket - 1)),
            "booking_is_new": F.col("is_new"),
        },
    }
    sides = {
        side: events.where(is_event_type(side)).withColumns(columns)
        for side, columns in key_columns.items()
    }
    skewed_keys = {
        side: CrowdedKeys.measure(side_df, _JOIN_KEYS)
        for side, side_df in sides.items()
    }
    salted_join_keys = [*_JOIN_KEYS, f"{SEARCH}_piece", f"{BOOKING}_piece"]

    def salt_and_repartition(side: str, other_side: str) -> DataFrame:
        # Fix the partition count: AQE would coalesce by input size, but the join output can be many times larger.
        return (
            sides[side]
            .select(
                *_JOIN_KEYS,
                skewed_keys[side].one_piece("record_id").alias(f"{side}_piece"),
                skewed_keys[other_side].every_piece().alias(f"{other_side}_piece"),
                F.col("record_id").alias(f"{side}_record_id"),
                F.col("timestamp").alias(f"{side}_time"),
            )
            .repartition(get_shuffle_partitions(events.sparkSession), *salted_join_keys)
        )

    joined_df = salt_and_repartition(SEARCH, BOOKING).join(
        salt_and_repartition(BOOKING, SEARCH), salted_join_keys
    )
    candidates_df = joined_df.withColumn(
        "seconds_between", seconds_between("search_time", "booking_time")
    )
    return candidates_df.where(
        F.col("seconds_between").between(0, within.total_seconds())
    ).select(*_PAIRS_SCHEMA.names)


def search_booking_join_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each booking to the preceding hour's searches in the same session and city."""
    folder = folder or new_work_folder(spark, "search-matching")
    matcher = SearchMatcher(spark, folder)
    matcher.start(
        tables.raw_events_stream(spark, data_dir),
        f"{folder}/checkpoint",
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return matcher.read()
