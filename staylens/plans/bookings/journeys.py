"""Booking funnel reports: search attribution, cart outcomes and payment methods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.numbers import plain_number, sum_or_zero
from staylens.functions.times import seconds_between, to_utc_date
from staylens.operators.running import (
    running_count,
    preceding_last,
    preceding_min,
    with_running_aggregates,
)
from staylens.operators.skew import CrowdedKeys
from staylens.plans.cities.windows import is_statistics_event
from staylens.plans.sessions.timeline import (
    EVENT_ORDER,
    SESSION_KEY,
    accumulate_over_sessions,
    event_sort_key,
    filter_session_events,
)
from staylens.schema import BOOKING, CART_ADD, CART_REMOVE, PAYMENT
from staylens.sources import tables

_CART_ITEM_KEYS = ("session_id", "item_id")


def attribute_bookings_to_searches(events: DataFrame) -> DataFrame:
    """Attribute each booking to the user's searches for that city so far, across sessions, with the elapsed time."""
    is_search = ~F.col("is_booking")
    aggregates = {
        "searches_before": running_count(is_search),
        "first_search_at": preceding_min(F.when(is_search, F.col("timestamp"))),
        "last_search": preceding_last(F.when(is_search, event_sort_key())),
    }
    searches_and_bookings = events.where(
        is_statistics_event() & all_not_null("user_id")
    ).select(
        "user_id", "location", *EVENT_ORDER, is_event_type(BOOKING).alias("is_booking")
    )
    return (
        with_running_aggregates(
            searches_and_bookings,
            ["user_id", "location"],
            ["timestamp", "is_booking", "record_id"],
            aggregates,
        )
        .where("is_booking")
        .select(
            "record_id",
            "searches_before",
            F.col("last_search.record_id").alias("last_search_id"),
            seconds_between("last_search.timestamp", "timestamp").alias(
                "seconds_since_last"
            ),
            seconds_between("first_search_at", "timestamp").alias(
                "seconds_since_first"
            ),
        )
    )


def classify_cart_outcomes(events: DataFrame) -> DataFrame:
    """Classify each cart item as removed or booked, whichever comes first after it is first added, else abandoned."""
    cart_events = filter_session_events(events).where(
        is_event_type(BOOKING)
        | (is_event_type(CART_ADD, CART_REMOVE) & all_not_null("item_id"))
    )
    cart_events = cart_events.select(
        *_CART_ITEM_KEYS, *EVENT_ORDER, "event_type", "hotel_id", "room_type", "price"
    )
    skewed_sessions = CrowdedKeys.measure(cart_events, SESSION_KEY)
    skewed_items = None if skewed_sessions else CrowdedKeys(_CART_ITEM_KEYS, {})

    # In descending order, the last preceding booking or removal is the next one chronologically.
    descending_order = [F.desc(name) for name in EVENT_ORDER]
    next_booking = preceding_last(
        F.when(is_event_type(BOOKING), event_sort_key(F.lit("booked").alias("outcome")))
    )
    next_removal = preceding_last(
        F.when(
            is_event_type(CART_REMOVE),
            event_sort_key(F.lit("removed").alias("outcome")),
        )
    )
    item_events = with_running_aggregates(
        cart_events,
        SESSION_KEY,
        descending_order,
        {"booking": next_booking},
        skewed_sessions,
    ).where(~is_event_type(BOOKING))
    additions = with_running_aggregates(
        item_events,
        _CART_ITEM_KEYS,
        descending_order,
        {"removal": next_removal},
        skewed_items,
    ).where(is_event_type(CART_ADD))

    details = event_sort_key(
        "hotel_id",
        "room_type",
        "price",
        F.least("booking", "removal").alias("decision"),
    )
    return (
        additions.groupBy(*_CART_ITEM_KEYS)
        .agg(F.min(details).alias("first"))
        .select(
            *_CART_ITEM_KEYS,
            "first.hotel_id",
            "first.room_type",
            plain_number(F.col("first.price")).alias("price"),
            F.coalesce("first.decision.outcome", F.lit("abandoned")).alias("outcome"),
            F.col("first.decision.timestamp").alias("decided_at"),
        )
    )


def aggregate_by_payment_method(events: DataFrame) -> DataFrame:
    """Aggregate daily bookings and sales by the last payment method entered in the session before each booking."""
    payments_and_bookings = events.where(is_event_type(PAYMENT, BOOKING)).select(
        *SESSION_KEY, *EVENT_ORDER, "event_type", "payment_method", "total_price"
    )
    return (
        accumulate_over_sessions(
            payments_and_bookings,
            payment=preceding_last(
                F.when(is_event_type(PAYMENT), F.struct("payment_method"))
            ),
        )
        .where(is_event_type(BOOKING))
        .groupBy(
            to_utc_date("timestamp").alias("day"),
            F.col("payment.payment_method").alias("payment_method"),
        )
        .agg(F.count("*").alias("bookings"), sum_or_zero("total_price").alias("sales"))
        .withColumn(
            "share",
            F.col("bookings") / F.sum("bookings").over(Window.partitionBy("day")),
        )
    )


def time_to_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each booking to the user's searches for that city and report the time to book."""
    return attribute_bookings_to_searches(tables.raw_events(spark, data_dir))


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each cart item was booked, removed or abandoned."""
    return classify_cart_outcomes(tables.raw_events(spark, data_dir))


def sales_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bookings and sales by payment method."""
    return aggregate_by_payment_method(tables.raw_events(spark, data_dir))
