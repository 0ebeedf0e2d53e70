"""Streaming ledger that tracks the current status of every booking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.schema import BOOKING, CANCELLATION, struct_of
from staylens.sources import tables
from staylens.stores.upsert_table import UpsertTable
from staylens.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
)
from staylens.workspace import new_work_folder

# The leading fields are the sort key for a booking's records: timestamp (nulls last), then record ID.
_BOOKING_RECORD_SCHEMA = struct_of(
    is_untimed=BooleanType(),
    timestamp=TimestampType(),
    record_id=LongType(),
    user_id=StringType(),
    location=StringType(),
    hotel_id=StringType(),
    total_price=DoubleType(),
)
_ENTRIES_SCHEMA = struct_of(
    booking_id=StringType(),
    booking=_BOOKING_RECORD_SCHEMA,
    is_cancelled=BooleanType(),
    cancelled_at=TimestampType(),
)


class BookingLedger:
    """Upsert table of bookings and their cancellations, keyed by booking ID.

    The merge uses only ``min`` and ``bool_or``, so arrival order, duplicates and batch boundaries do not affect the
    result. A cancellation that arrives before its booking is stored as an unmatched entry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = UpsertTable(spark, path, _ENTRIES_SCHEMA, _merge_entries)

    def start(
        self, events: DataFrame, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Upsert bookings and cancellations from an event stream into the ledger."""
        entries = (
            events.where(
                is_event_type(BOOKING, CANCELLATION) & all_not_null("booking_id")
            )
            .withColumn("is_untimed", F.col("timestamp").isNull())
            .select(
                "booking_id",
                F.when(
                    is_event_type(BOOKING), F.struct(*_BOOKING_RECORD_SCHEMA.names)
                ).alias("booking"),
                is_event_type(CANCELLATION).alias("is_cancelled"),
                F.when(is_event_type(CANCELLATION), F.col("timestamp")).alias(
                    "cancelled_at"
                ),
            )
        )
        return start_stream(
            "booking_ledger", entries, self._entries, checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return each booking's earliest record, cancellation time and ``status`` (active, cancelled or unmatched)."""
        is_unmatched = F.col("booking").isNull()
        status = (
            F.when(is_unmatched, "unmatched")
            .when(F.col("is_cancelled"), "cancelled")
            .otherwise("active")
        )
        return self._entries.read().select(
            "booking_id",
            "booking.user_id",
            "booking.location",
            "booking.hotel_id",
            "booking.total_price",
            F.col("booking.timestamp").alias("booked_at"),
            "cancelled_at",
            status.alias("status"),
        )


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("booking_id").agg(
        F.min("booking").alias("booking"),
        F.bool_or("is_cancelled").alias("is_cancelled"),
        F.min("cancelled_at").alias("cancelled_at"),
    )


def booking_ledger_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream all booking and cancellation events into the ledger and return its contents."""
    folder = folder or new_work_folder(spark, "booking-ledger")
    ledger = BookingLedger(spark, f"{folder}/ledger")
    events = tables.raw_events_stream(spark, data_dir, in_portions=True)
    ledger.start(
        events, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ledger.read()
