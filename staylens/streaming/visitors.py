"""Streaming views of each session's search state and each user's visits. Both handle late events."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.times import shift_timestamp, time_bucket_index
from staylens.plans.sessions.context import is_hotel_view
from staylens.plans.sessions.timeline import event_sort_key, filter_session_events
from staylens.schema import BOOKING, SEARCH, SEARCH_ENDING_TYPES, struct_of
from staylens.sources import tables
from staylens.stores.upsert_table import UpsertTable
from staylens.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
)
from staylens.workspace import new_work_folder

VISIT_GAP = timedelta(minutes=30)

_SESSION_STATES_SCHEMA = struct_of(
    session_id=StringType(),
    events=LongType(),
    last_seen=TimestampType(),
    last_event_type=StringType(),
    searching=BooleanType(),
    current_location=StringType(),
    current_hotel_id=StringType(),
)
_VISITS_SCHEMA = struct_of(
    user_id=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    events=LongType(),
    bookings=LongType(),
)


def session_states(events: DataFrame) -> DataFrame:
    """Return each session's last event, along with its active search and hotel, if any.

    These depend only on the session's latest search, hotel view and search-ending event, so the state has a fixed
    size and is independent of arrival order.
    """

    def get_latest(condition: Column, column_name: str) -> Column:
        return F.max(
            F.when(condition, event_sort_key(F.col(column_name).alias("value")))
        )

    last_search = F.col("search")
    last_search_end = F.col("ending")
    last_view = F.col("view")
    is_searching = last_search.isNotNull() & (
        last_search_end.isNull() | (last_search_end < last_search)
    )
    return (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            F.count("*").alias("events"),
            get_latest(F.lit(True), "event_type").alias("last"),
            get_latest(is_event_type(SEARCH), "location").alias("search"),
            get_latest(is_event_type(*SEARCH_ENDING_TYPES), "event_type").alias(
                "ending"
            ),
            get_latest(is_hotel_view(), "hotel_id").alias("view"),
        )
        .select(
            "session_id",
            "events",
            F.col("last.timestamp").alias("last_seen"),
            F.col("last.value").alias("last_event_type"),
            is_searching.alias("searching"),
            F.when(is_searching, last_search["value"]).alias("current_location"),
            F.when(is_searching & (last_view > last_search), last_view["value"]).alias(
                "current_hotel_id"
            ),
        )
    )


def open_session_state_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the upsert table with one row per session. The state with the highest event count is the latest."""

    def get_latest_states(states: DataFrame) -> DataFrame:
        latest_state = F.max_by(F.struct(*_SESSION_STATES_SCHEMA.names), "events")
        return (
            states.groupBy("session_id")
            .agg(latest_state.alias("newest"))
            .select("newest.*")
        )

    return UpsertTable(spark, path, _SESSION_STATES_SCHEMA, get_latest_states)


def start_session_states(
    events: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a query that upserts the session states updated by each micro-batch."""
    return start_stream(
        "session_states",
        session_states(events),
        table,
        checkpoint,
        trigger,
        output_mode="update",
    )


def merge_visits(parts: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge each user's activity intervals that are at most ``gap`` apart.

    Intervals that start in the same time bucket of width ``gap`` always belong to one visit, so they are
    pre-aggregated. Even a hot key such as a shared account then sends at most one row per bucket to the window sort.
    """
    aggregations = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("bookings").alias("bookings"),
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    visit_expires_at = shift_timestamp(
        F.max("ended_at").over(user_window.rowsBetween(Window.unboundedPreceding, -1)),
        gap,
    )
    return (
        parts.groupBy("user_id", time_bucket_index("started_at", gap))
        .agg(*aggregations)
        .withColumn("follows_a_gap", F.col("started_at") > visit_expires_at)
        .withColumn("visit", F.count_if("follows_a_gap").over(user_window))
        .groupBy("user_id", "visit")
        .agg(*aggregations)
        .drop("visit")
    )


def open_visit_table(
    spark: SparkSession, path: str, gap: timedelta = VISIT_GAP
) -> UpsertTable:
    """Open the upsert table with one row per visit, including ongoing ones. Late events can extend or merge visits."""
    return UpsertTable(spark, path, _VISITS_SCHEMA, partial(merge_visits, gap=gap))


def start_visits(
    events: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start a query that merges each event into the visit table as a zero-duration visit."""
    single_event_visits = events.where(all_not_null("user_id", "timestamp")).select(
        "user_id",
        F.col("timestamp").alias("started_at"),
        F.col("timestamp").alias("ended_at"),
        F.lit(1).alias("events"),
        F.when(is_event_type(BOOKING), 1).otherwise(0).alias("bookings"),
    )
    return start_stream("visits", single_event_visits, table, checkpoint, trigger)


def session_state_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each session's current search state from a stream of out-of-order events."""
    folder = folder or new_work_folder(spark, "session-states")
    table = open_session_state_table(spark, f"{folder}/table")
    events = tables.raw_events_stream(spark, data_dir, in_portions=True)
    start_session_states(
        events, table, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return table.read()


def user_visits_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each user's events into visits using a 30-minute inactivity gap instead of session ids."""
    folder = folder or new_work_folder(spark, "visits")
    table = open_visit_table(spark, f"{folder}/table")
    events = tables.raw_events_stream(spark, data_dir, in_portions=True)
    start_visits(
        events, table, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return table.read()
