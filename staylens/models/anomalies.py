"""Detect crawlers and other anomalous sessions.

The baseline is estimated from percentiles of the sessions themselves, which, unlike a mean, are robust to outliers.
A session's score is its highest robust z-score: the number of standard deviations a feature lies above the median.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import count_events_of_type, is_event_type
from staylens.functions.times import time_bucket_index
from staylens.plans.cities.windows import is_statistics_event
from staylens.schema import BOOKING, HOTEL_VIEW, SEARCH
from staylens.sources import tables
from staylens.workspace import materialize

DEFAULT_THRESHOLD = 4.0

# The z-score of the 95th percentile of a normal distribution.
_Z_95 = 1.645

# Standard deviation floor, in log scale. Keeps a low-variance feature from flagging every small deviation.
_MIN_DEVIATION = 0.35


def score_sessions(
    events: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each session's counts, anomaly ``score``, ``is_unusual`` flag and, if flagged, the ``reason``."""
    sessions = materialize(
        events.where(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(
                F.when(is_event_type(HOTEL_VIEW), F.col("hotel_id"))
            ).alias("hotels_viewed"),
            count_events_of_type(SEARCH).alias("searches"),
            count_events_of_type(BOOKING).alias("bookings"),
            _count_active_minutes().alias("active_minutes"),
        )
    )
    features = _build_features()
    baselines = sessions.agg(
        *(F.percentile_approx(feature, [0.5, 0.95]) for feature in features.values())
    ).first()
    z_scores = []
    for (reason, feature), baseline in zip(features.items(), baselines):
        median, p95 = baseline or (0.0, 0.0)
        score = (feature - median) / max((p95 - median) / _Z_95, _MIN_DEVIATION)
        z_scores.append(
            F.struct(
                F.greatest(score, F.lit(0.0)).alias("score"),
                F.lit(reason).alias("reason"),
            )
        )

    is_unusual = F.col("worst.score") > threshold
    return sessions.withColumn("worst", F.greatest(*z_scores)).select(
        *sessions.columns,
        "worst.score",
        is_unusual.alias("is_unusual"),
        F.when(is_unusual, F.col("worst.reason")).alias("reason"),
    )


def inflation_by_city(events: DataFrame, scored_sessions: DataFrame) -> DataFrame:
    """Count the searches and bookings included in each city's statistics, and those from anomalous sessions."""
    anomalies = scored_sessions.where("is_unusual").select("session_id", "is_unusual")
    totals = {name: F.sum(name) for name in ("searches", "bookings")}
    unusual_sums = {
        f"unusual_{name}": F.sum(F.when(F.col("is_unusual"), F.col(name)).otherwise(0))
        for name in totals
    }
    # Aggregate before the join so that even a crawler session contributes only one row per city.
    return (
        events.where(is_statistics_event())
        .groupBy("session_id", "location")
        .agg(
            count_events_of_type(SEARCH).alias("searches"),
            count_events_of_type(BOOKING).alias("bookings"),
        )
        .join(anomalies, "session_id", "left")
        .groupBy("location")
        .agg(
            *(count.alias(name) for name, count in (totals | unusual_sums).items()),
            (sum(unusual_sums.values()) / sum(totals.values())).alias("unusual_share"),
        )
    )


def _count_active_minutes() -> Column:
    """Count the distinct minutes with an event. Unlike a duration, this is robust to a single bad timestamp."""
    return F.count_distinct(time_bucket_index("timestamp", timedelta(minutes=1)))


def _build_features() -> dict[str, Column]:
    raw_features = {
        "many_events": F.col("events"),
        "many_hotels": F.col("hotels_viewed"),
        "many_searches": F.col("searches"),
        "many_bookings": F.col("bookings"),
        "fast_clicks": F.try_divide("events", "active_minutes"),
    }
    return {reason: F.log1p(value) for reason, value in raw_features.items()}


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session against the baseline and flag crawlers and other anomalous traffic."""
    return score_sessions(tables.raw_events(spark, data_dir))


def unusual_traffic_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each city's searches and bookings that comes from crawlers and other anomalous sessions."""
    events = tables.raw_events(spark, data_dir)
    return inflation_by_city(events, score_sessions(events))
