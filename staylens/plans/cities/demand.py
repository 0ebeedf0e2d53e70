"""Search demand metrics: conversion rates, lead times and cities frequently searched together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import evaluate_once, all_not_null
from staylens.functions.events import is_event_type, parse_stay_date
from staylens.functions.times import to_utc_date
from staylens.operators.itemsets import frequent_pairs_and_triples
from staylens.plans.cities.windows import is_statistics_event
from staylens.schema import BOOKING, SEARCH
from staylens.sources import tables


def compute_daily_conversion(events: DataFrame) -> DataFrame:
    """Compute the share of sessions that book a city at or after first searching it, per city and first search day."""
    event_time = F.col("timestamp")
    return (
        events.where(is_statistics_event() & all_not_null("session_id"))
        .groupBy("session_id", "location")
        .agg(
            F.min(F.when(is_event_type(SEARCH), event_time)).alias("first_search"),
            F.max(F.when(is_event_type(BOOKING), event_time)).alias("last_booking"),
        )
        .where(all_not_null("first_search"))
        .groupBy(to_utc_date("first_search").alias("day"), "location")
        .agg(
            F.count("*").alias("searching_sessions"),
            F.count_if(F.col("last_booking") >= F.col("first_search")).alias(
                "booking_sessions"
            ),
        )
        .withColumn(
            "conversion", F.col("booking_sessions") / F.col("searching_sessions")
        )
    )


def compute_lead_times(events: DataFrame) -> DataFrame:
    """Compute searches, distinct users and lead days per city and travel month, excluding past check-ins."""
    keys = ["location", "travel_month"]
    searches = (
        events.where(
            is_event_type(SEARCH)
            & all_not_null("location", "timestamp", "check_in_date")
        )
        .withColumn("check_in", evaluate_once(parse_stay_date("check_in_date")))
        .withColumn("travel_month", F.trunc("check_in", "month"))
        .withColumn("lead", F.datediff("check_in", to_utc_date("timestamp")))
        .where(F.col("lead") >= 0)
    )
    # Lead times are whole days, so the exact median needs only one count per value, regardless of search volume.
    lead_time_stats = (
        searches.groupBy(*keys, "lead")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("searches"),
            (F.sum(F.col("lead") * F.col("count")) / F.sum("count")).alias(
                "avg_lead_days"
            ),
            F.percentile("lead", 0.5, F.col("count")).alias("median_lead_days"),
        )
    )
    user_counts = searches.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("users")
    )
    return lead_time_stats.join(user_counts, keys).select(
        *keys, "searches", "users", "avg_lead_days", "median_lead_days"
    )


def find_frequent_destination_sets(
    events: DataFrame, min_users: int = 3, support_denominator: int = 1000
) -> DataFrame:
    """Find city pairs and triples searched by at least ``min_users`` users, with support >= ``1 / support_denominator``."""
    searches = events.where(is_event_type(SEARCH) & all_not_null("user_id", "location"))
    itemsets = frequent_pairs_and_triples(
        searches, "user_id", "location", min_users, support_denominator
    )
    return itemsets.toDF("city_a", "city_b", "city_c", "users", "support", "lift")


def city_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session-level search-to-booking conversion rate per city and day."""
    return compute_daily_conversion(tables.raw_events(spark, data_dir))


def lead_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search demand and lead times per city and travel month."""
    return compute_lead_times(tables.raw_events(spark, data_dir))


def frequent_destination_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs and triples of cities frequently searched by the same users."""
    return find_frequent_destination_sets(tables.raw_events(spark, data_dir))
