"""Session context at each event: the active search and the last hotel viewed since that search.

A search starts a new context and resets the viewed hotel. A booking, cancellation or logout ends the context.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.operators.running import preceding_last
from staylens.plans.sessions.timeline import (
    EVENT_ORDER,
    SESSION_KEY,
    accumulate_over_sessions,
)
from staylens.schema import BOOKING, CART_ADD, HOTEL_VIEW, SEARCH, SEARCH_ENDING_TYPES
from staylens.sources import tables

_CONTEXT_COLUMN_NAMES = {
    "location": "context_location",
    "check_in_date": "context_check_in",
    "check_out_date": "context_check_out",
    "num_guests": "context_num_guests",
}


def is_hotel_view() -> Column:
    """Return a predicate matching hotel views with a non-null ``hotel_id``."""
    return is_event_type(HOTEL_VIEW) & all_not_null("hotel_id")


def with_prior_context(events: DataFrame) -> DataFrame:
    """Add the context preceding each event: the ``search`` struct (null if none is active) and ``viewed_hotel``."""
    changes_search = is_event_type(SEARCH, *SEARCH_ENDING_TYPES)
    # Wrap values in structs so that an event can reset its part of the context to null during the forward fill.
    new_search = F.when(changes_search, F.struct(_current_row_search().alias("value")))
    new_hotel = F.when(
        changes_search | is_hotel_view(),
        F.struct(_current_row_viewed_hotel().alias("value")),
    )
    projected = events.select(
        *SESSION_KEY, *EVENT_ORDER, "event_type", "hotel_id", *_CONTEXT_COLUMN_NAMES
    )
    return accumulate_over_sessions(
        projected,
        search=preceding_last(new_search),
        viewed_hotel=preceding_last(new_hotel),
    ).withColumns(
        {
            "search": F.col("search.value"),
            "viewed_hotel": F.when(
                all_not_null("search.value"), F.col("viewed_hotel.value")
            ),
        }
    )


def attach_context(events: DataFrame) -> DataFrame:
    """Return each event's active context, including its own search or view. A context-ending event still reports it."""
    search = F.coalesce(_current_row_search(), "search")
    hotel = F.when(
        _current_row_search().isNull() & all_not_null("search"),
        F.coalesce(_current_row_viewed_hotel(), "viewed_hotel"),
    )
    return with_prior_context(events).select(
        "record_id",
        "session_id",
        *(search[field].alias(name) for field, name in _CONTEXT_COLUMN_NAMES.items()),
        hotel.alias("context_hotel_id"),
    )


def find_context_mismatches(events: DataFrame) -> DataFrame:
    """Return cart additions and bookings that do not match their context, each with the first ``problem`` found."""

    def differs_from_search(field: str) -> Column:
        return ~F.col(field).eqNullSafe(F.col("search")[field])

    mismatch_reason = (
        F.when(F.col("search").isNull(), "no_search")
        .when(differs_from_search("location"), "city_differs")
        .when(
            differs_from_search("check_in_date")
            | differs_from_search("check_out_date"),
            "dates_differ",
        )
        .when(F.col("viewed_hotel").isNull(), "no_hotel_viewed")
        .when(~F.col("hotel_id").eqNullSafe(F.col("viewed_hotel")), "hotel_differs")
    )
    return (
        with_prior_context(
            events.where(
                is_event_type(SEARCH, HOTEL_VIEW, CART_ADD, *SEARCH_ENDING_TYPES)
            )
        )
        .where(is_event_type(CART_ADD, BOOKING))
        .select("record_id", "event_type", mismatch_reason.alias("problem"))
        .where(all_not_null("problem"))
    )


def _current_row_search() -> Column:
    return F.when(is_event_type(SEARCH), F.struct(*_CONTEXT_COLUMN_NAMES))


def _current_row_viewed_hotel() -> Column:
    return F.when(is_event_type(HOTEL_VIEW), F.col("hotel_id"))


def session_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its session's active search and viewed hotel."""
    return attach_context(tables.raw_events(spark, data_dir))


def booking_context_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart and booking events that do not match the preceding search and hotel view."""
    return find_context_mismatches(tables.raw_events(spark, data_dir))
