"""Event ordering within a session, shared by all session reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.operators.running import RunningAggregate, with_running_aggregates

SESSION_KEY = ("session_id",)

# Events in a session can share a timestamp, so record_id is the tiebreaker.
EVENT_ORDER = ("timestamp", "record_id")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null session ID and timestamp."""
    return events.where(all_not_null("session_id", "timestamp"))


def event_sort_key(*value_columns: Column | str) -> Column:
    """Build a struct that sorts in event order, so ``min`` and ``max`` return the first and last event's values."""
    return F.struct(*EVENT_ORDER, *value_columns)


def accumulate_over_sessions(
    events: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Return session events with a column for each running aggregate, computed per session in event order."""
    return with_running_aggregates(
        filter_session_events(events), SESSION_KEY, EVENT_ORDER, aggregates
    )
