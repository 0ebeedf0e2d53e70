"""Recommend hotels that a user has not viewed yet.

Users tend to return to the same few cities. A hotel's score is its share of its city's viewers times the user's
search count for that city, plus a global popularity prior that covers users with little history.

Within a city, and across the cities a user never searched, hotels rank by popularity alone. A user's top unseen
hotels are therefore always near the top of a few ranked candidate pools (the ``shelf`` column): one per searched city
and one global. Taking the top (viewed + N) hotels of each pool gives the exact top N without a user-hotel cross join.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.times import timestamp_literal
from staylens.models import DEFAULT_CUTOFF
from staylens.operators.ranking import top_n_per_group
from staylens.operators.running import (
    preceding_last,
    running_sum,
    with_running_aggregates,
)
from staylens.operators.skew import salted_join
from staylens.plans.sessions.context import is_hotel_view
from staylens.plans.sessions.timeline import (
    EVENT_ORDER,
    SESSION_KEY,
    accumulate_over_sessions,
)
from staylens.schema import HOTEL_VIEW, SEARCH
from staylens.session import get_shuffle_partitions
from staylens.sources import tables
from staylens.workspace import materialize

# Weight of global popularity, as a pseudo-count of searches per user.
_PRIOR_SEARCHES = 2.0

_GLOBAL_POOL = "site"
_RANKS_PER_RANGE = 4096


def recommend(events: DataFrame, count: int = 5) -> DataFrame:
    """For each user with a hotel view, return the top ``count`` hotels viewed only by other users."""
    user_views = materialize(
        events.where(is_hotel_view() & all_not_null("user_id"))
        .select("user_id", "hotel_id")
        .distinct()
    )
    viewer_counts = user_views.groupBy("hotel_id").agg(F.count("*").alias("viewers"))
    hotels = materialize(
        viewer_counts.join(_infer_hotel_cities(events), "hotel_id", "left")
    )

    pool_views = salted_join(user_views, hotels, ["hotel_id"]).select(
        "user_id", _explode_pool_keys(), F.lit(1).alias("seen")
    )
    searches = events.where(
        is_event_type(SEARCH) & all_not_null("user_id", "location")
    ).select("user_id", _city_pool_key().alias("shelf"), F.lit(0).alias("seen"))
    user_pool_counts = (
        pool_views.unionByName(searches)
        .groupBy("user_id", "shelf")
        .agg(
            F.sum("seen").alias("seen"),
            F.count_if(F.col("seen") == 0).alias("searches"),
        )
        .join(user_views.select("user_id").distinct(), "user_id")
    )
    candidate_ranks = _generate_candidate_ranks(materialize(user_pool_counts), count)

    site_share = F.col("viewers") / hotels.agg(F.sum("viewers")).scalar()
    score = F.col("searches") * F.col("shelf_share") + _PRIOR_SEARCHES * site_share
    candidates = salted_join(
        candidate_ranks, _rank_candidate_pools(hotels), ["shelf", "place"]
    ).withColumn("score", score)
    unseen_candidates = (
        candidates.groupBy("user_id", "hotel_id")
        .agg(F.max("score").alias("score"))
        .join(user_views, ["user_id", "hotel_id"], "left_anti")
    )
    top_hotels = top_n_per_group(
        unseen_candidates, ["user_id"], [F.desc("score"), "hotel_id"], count
    )
    return top_hotels.select("user_id", "position", "hotel_id", "score")


def _generate_candidate_ranks(user_pool_counts: DataFrame, count: int) -> DataFrame:
    """Generate the ranks (``place``) to score per user and pool, repartitioned by range to avoid heavy-user skew."""
    max_rank = F.col("seen") + count
    ranges = user_pool_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_RANGE)))
    )
    repartitioned = ranges.repartition(
        get_shuffle_partitions(user_pool_counts.sparkSession),
        "user_id",
        "shelf",
        "first",
    )
    ranks_in_range = F.sequence(
        "first", F.least(F.col("first") + _RANKS_PER_RANGE - 1, max_rank)
    )
    return repartitioned.select(
        "user_id", "shelf", "searches", F.explode(ranks_in_range).alias("place")
    )


def _infer_hotel_cities(events: DataFrame) -> DataFrame:
    """Infer each hotel's ``location`` as the city most often searched just before a view, since views have no city."""
    searches_and_views = events.where(is_event_type(SEARCH, HOTEL_VIEW)).select(
        *SESSION_KEY, *EVENT_ORDER, "event_type", "location", "hotel_id"
    )
    return (
        accumulate_over_sessions(
            searches_and_views,
            searched=preceding_last(F.when(is_event_type(SEARCH), F.col("location"))),
        )
        .where(is_hotel_view() & all_not_null("searched"))
        .groupBy("hotel_id", "searched")
        .count()
        .groupBy("hotel_id")
        .agg(
            F.min_by("searched", F.struct(-F.col("count"), "searched")).alias(
                "location"
            )
        )
    )


def _rank_candidate_pools(hotels: DataFrame) -> DataFrame:
    pool_hotels = hotels.select("hotel_id", "viewers", _explode_pool_keys())
    ranked = with_running_aggregates(
        pool_hotels,
        ["shelf"],
        [F.desc("viewers"), "hotel_id"],
        {"place": running_sum(F.lit(1))},
    )
    pool_totals = pool_hotels.groupBy("shelf").agg(
        F.sum("viewers").alias("shelf_viewers")
    )
    return salted_join(ranked, pool_totals, ["shelf"]).withColumn(
        "shelf_share", F.col("viewers") / F.col("shelf_viewers")
    )


def _city_pool_key() -> Column:
    return F.concat(F.lit("city:"), F.lower(F.trim("location")))


def _explode_pool_keys() -> Column:
    global_key = F.lit(_GLOBAL_POOL)
    return F.explode(
        F.when(
            all_not_null("location"), F.array(global_key, _city_pool_key())
        ).otherwise(F.array(global_key))
    ).alias("shelf")


def hotel_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five unseen hotels to each user, based on the events before the cutoff."""
    return recommend(
        tables.raw_events(spark, data_dir).where(
            F.col("timestamp") < timestamp_literal(cutoff)
        )
    )
