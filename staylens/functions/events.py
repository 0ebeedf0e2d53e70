"""Expressions over the standard event fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.times import iso_time, to_utc_date, whole_days_between
from staylens.schema import SHORT_EVENT_TYPES


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def count_events_of_type(*event_types: str) -> Column:
    """Return an aggregate expression that counts events of the given types."""
    return F.count(F.when(is_event_type(*event_types), True))


def short_event_type(event_type: Column) -> Column:
    """Map an event type to the short name used in the raw store. Unmapped types and nulls are left unchanged."""
    result = event_type
    for full_name, short_name in SHORT_EVENT_TYPES.items():
        result = F.when(event_type == full_name, short_name).otherwise(result)
    return result


def parse_stay_date(col_name: str) -> Column:
    """Parse ``check_in_date`` or ``check_out_date`` as a UTC date; null if it is not an ISO date or timestamp."""
    return to_utc_date(iso_time(F.col(col_name)))


def stay_days() -> Column:
    """Return whole days from check-in to check-out: negative if they are reversed, null if either is invalid."""
    return whole_days_between(
        iso_time(F.col("check_in_date")), iso_time(F.col("check_out_date"))
    )


def lead_days() -> Column:
    """Return the lead time in calendar days from the event date to the check-in date."""
    return F.datediff(parse_stay_date("check_in_date"), to_utc_date("timestamp"))
