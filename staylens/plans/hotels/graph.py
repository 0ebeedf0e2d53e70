"""PageRank and connected components on the graph of visitor transitions between hotel pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.components import connected_components
from staylens.operators.fixed_point import solve_fixed_point
from staylens.operators.running import preceding_last
from staylens.operators.skew import salted_join
from staylens.plans.sessions.context import is_hotel_view
from staylens.plans.sessions.timeline import (
    EVENT_ORDER,
    SESSION_KEY,
    accumulate_over_sessions,
)
from staylens.sources import tables
from staylens.workspace import materialize


def extract_hotel_transitions(events: DataFrame) -> DataFrame:
    """Return each hotel view with ``from_hotel``, the session's previously viewed hotel (null if none or the same)."""
    views = events.where(is_hotel_view()).select(*SESSION_KEY, *EVENT_ORDER, "hotel_id")
    previous = F.col("previous")
    return accumulate_over_sessions(
        views, previous=preceding_last(F.col("hotel_id"))
    ).select(
        "session_id",
        "hotel_id",
        F.when(previous != F.col("hotel_id"), previous).alias("from_hotel"),
    )


def pagerank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each hotel's inbound transition count (``moves_in``) and PageRank ``score``.

    The worst-case relative error is about ``tolerance``. Teleportation and dangling nodes both distribute rank
    uniformly, which only scales the solution, so the iteration omits them and normalises once at the end.
    """
    transitions = materialize(
        extract_hotel_transitions(events).groupBy("from_hotel", "hotel_id").count()
    )
    is_transition = F.col("from_hotel").isNotNull()
    hotels = transitions.groupBy("hotel_id").agg(
        F.sum(F.when(is_transition, F.col("count")).otherwise(0)).alias("moves_in")
    )
    outbound_counts = transitions.groupBy("from_hotel").agg(
        F.sum("count").alias("moves_out")
    )
    edges = salted_join(
        transitions.where(is_transition), outbound_counts, ["from_hotel"], "left"
    ).select(
        F.col("from_hotel").alias("source"),
        F.col("hotel_id").alias("target"),
        (damping * F.col("count") / F.col("moves_out")).alias("weight"),
    )
    ranks = solve_fixed_point(
        hotels.select(F.col("hotel_id").alias("node"), F.lit(1).alias("base")),
        edges,
        tolerance,
    )
    score = F.col("value") / ranks.agg(F.sum("value")).scalar()
    return hotels.join(
        ranks.select(F.col("node").alias("hotel_id"), score.alias("score")), "hotel_id"
    )


def find_competitor_groups(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find connected components of hotels, linking pairs viewed consecutively in at least ``min_sessions`` sessions."""
    # A view without a transition becomes a self-loop, which preserves isolated hotels.
    endpoints = ("hotel_id", "from_hotel")
    edges = materialize(
        extract_hotel_transitions(events)
        .select(
            "session_id",
            F.least(*endpoints).alias("node"),
            F.greatest(*endpoints).alias("neighbour"),
        )
        .distinct()
        .groupBy("node", "neighbour")
        .count()
    )
    hotels = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node")
    ).distinct()
    groups = connected_components(hotels, edges.where(F.col("count") >= min_sessions))
    return groups.toDF("hotel_id", "group_id", "group_size")


def hotel_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hotels by PageRank over visitor transitions between hotel pages."""
    return pagerank(tables.raw_events(spark, data_dir))


def hotel_competitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of hotels that visitors frequently compare, directly or transitively."""
    return find_competitor_groups(tables.raw_events(spark, data_dir))
