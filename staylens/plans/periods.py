"""Event-time range filters that enable partition pruning on stores partitioned by ``event_day``."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.times import DAY, EPOCH, as_utc, timestamp_literal


@dataclass(frozen=True)
class TimeRange:
    """An event-time range with inclusive bounds. Naive datetimes are treated as UTC."""

    start: datetime
    end: datetime

    def select(self, events: DataFrame) -> DataFrame:
        """Return events in the range, including those that external writers stored without an ``event_day``."""
        if "event_day" in events.columns:
            day = F.col("event_day")
            events = events.where(
                day.between(as_utc(self.start).date(), as_utc(self.end).date())
                | day.isNull()
            )
        return events.where(
            F.col("timestamp").between(
                timestamp_literal(self.start), timestamp_literal(self.end)
            )
        )


def filter_events_since(
    events: DataFrame, start_date: date | None, window_size: timedelta = DAY
) -> DataFrame:
    """Return events from ``start_date`` (UTC) onwards, or all events if it is None.

    The start is rounded down to a ``window_size`` boundary, so a window spanning midnight is included in full.
    """
    if start_date is None:
        return events
    midnight = datetime.combine(start_date, time(), UTC)
    return TimeRange(midnight - (midnight - EPOCH) % window_size, datetime.max).select(
        events
    )
