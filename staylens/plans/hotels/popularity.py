"""Hotel rankings by bookings and co-views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import count_events_of_type, is_event_type
from staylens.operators.cooccurrence import top_cooccurring_items
from staylens.operators.ranking import top_n_per_group
from staylens.plans.sessions.context import is_hotel_view
from staylens.schema import BOOKING, CART_ADD, HOTEL_VIEW
from staylens.sources import tables


def get_most_booked_hotels(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each city's top hotels by distinct bookings, with their views and cart additions across all locations."""
    booking_counts = (
        events.where(
            is_event_type(BOOKING) & all_not_null("location", "hotel_id", "booking_id")
        )
        .groupBy("location", "hotel_id")
        .agg(F.count_distinct("booking_id").alias("bookings"))
    )
    engagement_counts = (
        events.where(is_event_type(HOTEL_VIEW, CART_ADD) & all_not_null("hotel_id"))
        .groupBy("hotel_id")
        .agg(
            count_events_of_type(HOTEL_VIEW).alias("hotel_views"),
            count_events_of_type(CART_ADD).alias("cart_adds"),
        )
    )
    return (
        top_n_per_group(
            booking_counts, ["location"], [F.desc("bookings"), "hotel_id"], top_n
        )
        .join(engagement_counts, "hotel_id", "left")
        .select(
            "location", "position", "hotel_id", "bookings", "hotel_views", "cart_adds"
        )
        .fillna(0)
    )


def find_co_viewed_hotels(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hotel's top co-viewed hotels by shared sessions. Session length is not capped, even for crawlers."""
    views = events.where(is_hotel_view() & all_not_null("session_id"))
    co_viewed = top_cooccurring_items(views, "session_id", "hotel_id", top_n)
    return co_viewed.toDF(
        "hotel_id", "position", "other_hotel_id", "shared_sessions", "jaccard"
    )


def top_hotels_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's three most booked hotels."""
    return get_most_booked_hotels(tables.raw_events(spark, data_dir))


def hotel_coviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hotel, return the five hotels most often viewed in the same sessions."""
    return find_co_viewed_hotels(tables.raw_events(spark, data_dir))
