"""Streaming alerts for abandoned checkouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from staylens.functions.events import is_event_type
from staylens.functions.times import shift_timestamp
from staylens.operators.running import preceding_last, with_running_aggregates
from staylens.plans.sessions.timeline import SESSION_KEY, filter_session_events
from staylens.schema import BOOKING, CHECKOUT, struct_of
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

_ID_FIELD_TYPES = {
    "record_id": LongType(),
    "session_id": StringType(),
    "user_id": StringType(),
}
_ALERTS_SCHEMA = struct_of(**_ID_FIELD_TYPES, checkout_at=TimestampType())
_PENDING_SCHEMA = struct_of(
    **_ID_FIELD_TYPES, timestamp=TimestampType(), is_booking=BooleanType()
)


class CheckoutAlerts:
    """Emits an alert for each checkout not booked in time, once event time is ``within`` plus ``lateness`` past it.

    Pending checkouts and recent bookings are persisted between batches in a state table. Unlike the state of a
    stream-stream outer join, the table can be flushed when the input ends, and a skewed session is scanned once in
    parallel rather than compared pairwise. Events later than ``lateness`` can cause false alerts but never missed ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within: timedelta = timedelta(minutes=30),
        lateness: timedelta = DEFAULT_LATENESS,
    ):
        self._within = within
        self._lateness = lateness
        self._alerts = BatchLog(spark, f"{path}/alerts", _ALERTS_SCHEMA)
        self._closing_alerts = BatchLog(spark, f"{path}/closing_alerts", _ALERTS_SCHEMA)
        self._waiting = BatchLog(spark, f"{path}/waiting", _PENDING_SCHEMA)

    def start(
        self, events: DataFrame, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the alerting query on an event stream."""
        funnel_events = (
            filter_session_events(events)
            .where(is_event_type(CHECKOUT, BOOKING))
            .withColumn("is_booking", is_event_type(BOOKING))
        )
        return start_stream(
            "checkout_alerts",
            funnel_events.select(*_PENDING_SCHEMA.names),
            self,
            checkpoint,
            trigger,
        )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write alerts for expired checkouts and save the state. Both depend only on the batch and the prior state."""
        batch_df = materialize(df)
        state_df = self._carried_from(batch_id - 1)
        pending_df = materialize(self._without_settled(state_df.unionByName(batch_df)))
        deadline = shift_timestamp("timestamp", self._within + self._lateness)
        is_expired = (deadline < event_time_frontier(batch_df, state_df)).eqNullSafe(
            True
        )
        self._alerts.write_batch(
            _checkouts_to_alerts(pending_df.where(is_expired)), batch_id
        )
        self._waiting.write_batch(pending_df.where(~is_expired), batch_id)

    def is_empty(self) -> bool:
        """Return True if no batch has been processed yet."""
        return self._alerts.is_empty()

    def close(self) -> None:
        """Flush all pending checkouts as abandoned at the end of the input. Stop the query before calling this.

        If more input arrives later, the stream can resume without duplicating these alerts.
        """
        last_batch_id = self._waiting.next_batch_id() - 1
        if self._alerts.folder_of(last_batch_id + 1).exists():
            raise ValueError(
                "The last batch was interrupted; resume the stream before closing it."
            )
        self._closing_alerts.write_batch(
            _checkouts_to_alerts(self._carried_from(last_batch_id)), last_batch_id
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read().union(self._closing_alerts.read()).drop("batch_id")

    def _carried_from(self, batch_id: int) -> DataFrame:
        state_df = self._waiting.read_batch(batch_id).drop("batch_id")
        return (
            state_df.where("is_booking")
            if self._closing_alerts.folder_of(batch_id).exists()
            else state_df
        )

    def _without_settled(self, df: DataFrame) -> DataFrame:
        latest_first = [F.desc("timestamp"), F.desc("is_booking"), "record_id"]
        next_booking = preceding_last(F.when(F.col("is_booking"), F.col("timestamp")))
        is_converted = (
            F.col("next_booking") <= shift_timestamp("timestamp", self._within)
        ).eqNullSafe(True)
        with_next_booking = with_running_aggregates(
            df, SESSION_KEY, latest_first, {"next_booking": next_booking}
        )
        return with_next_booking.where(F.col("is_booking") | ~is_converted).drop(
            "next_booking"
        )


def _checkouts_to_alerts(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_booking")).withColumnRenamed("timestamp", "checkout_at")


def abandoned_checkout_stream(
    spark: SparkSession,
    data_dir: str,
    input_ends: bool = True,
    folder: str | None = None,
) -> DataFrame:
    """Return an alert for each checkout that is not followed by a booking within 30 minutes.

    If ``input_ends`` is false, pending checkouts are retained for the next run with the same ``folder``.
    """
    folder = folder or new_work_folder(spark, "checkout-alerts")
    alerts = CheckoutAlerts(spark, folder)
    alerts.start(
        tables.raw_events_stream(spark, data_dir),
        f"{folder}/checkpoint",
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    if input_ends:
        alerts.close()
    return alerts.read()
