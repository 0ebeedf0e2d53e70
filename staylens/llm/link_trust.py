"""Score hosts from the link graph using only built-in DataFrame functions.

Trust propagates from trusted seeds along links, as personalized PageRank (TrustRank; Gyöngyi, Garcia-Molina and
Pedersen, 2004). Distrust propagates from blocked seeds along reversed links, because good hosts rarely link to bad ones.
Both are measured in units of one full seed rather than normalized to sum to 1, so thresholds do not depend on crawl size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.skew import CrowdedKeys, salted_join
from staylens.workspace import materialize

_SCORE_COLUMNS = ("trust", "distrust")
_MAX_MATERIALIZED_STEPS = 8


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return ``trust`` and ``distrust`` for each ``host`` that is a seed or is reached from one; others are omitted.

    ``links`` has ``source`` and ``target`` hosts. Links are deduplicated, and self-loops and links with a null endpoint
    are ignored. ``seeds`` has ``host``, ``trust`` and ``distrust``; duplicate hosts use their maximum values, and null
    is treated as 0. A host's score is its seed value plus ``damping`` times the contributions of its neighbors, each of
    which splits its score evenly. Iteration stops when no score increases by more than ``tolerance`` in a step.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "Propagation ends only with a damping below 1 and a positive tolerance."
        )
    transitions = materialize(_compute_transition_weights(links, damping))
    skewed_keys = CrowdedKeys.measure(transitions, ["host"])
    max_scores = (
        F.coalesce(F.max(score).cast("double"), F.lit(0.0)).alias(score)
        for score in _SCORE_COLUMNS
    )
    delta = materialize(
        seeds.where(F.col("host").isNotNull()).groupBy("host").agg(*max_scores)
    )

    deltas = [delta]
    weighted_sums = [
        F.sum(F.col(score) * F.col(f"{score}_share")).alias(score)
        for score in _SCORE_COLUMNS
    ]
    while not delta.where(F.greatest(*_SCORE_COLUMNS) > tolerance).isEmpty():
        contributions = salted_join(transitions, delta, ["host"], crowded=skewed_keys)
        delta = materialize(
            contributions.groupBy(F.col("receiver").alias("host")).agg(*weighted_sums)
        )
        deltas.append(delta)
        if len(deltas) == _MAX_MATERIALIZED_STEPS:
            deltas = [_sum_scores(deltas)]
    return _sum_scores(deltas)


def _compute_transition_weights(links: DataFrame, damping: float) -> DataFrame:
    """Return the fractions of trust and distrust that each ``host`` propagates to each ``receiver``."""
    edges = materialize(
        links.where(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
    forward = edges.select(
        F.col("source").alias("host"),
        F.col("target").alias("receiver"),
        F.lit(True).alias("along"),
    )
    bidirectional = forward.union(forward.select("receiver", "host", F.lit(False)))
    weights = bidirectional.groupBy("host", "along").agg(
        (damping / F.count("*")).alias("share")
    )
    return salted_join(bidirectional, weights, ["host", "along"]).select(
        "host",
        "receiver",
        F.when(F.col("along"), F.col("share")).otherwise(0.0).alias("trust_share"),
        F.when(~F.col("along"), F.col("share")).otherwise(0.0).alias("distrust_share"),
    )


def _sum_scores(deltas: list[DataFrame]) -> DataFrame:
    combined = reduce(lambda left, right: left.unionByName(right), deltas)
    return materialize(
        combined.groupBy("host").agg(
            *(F.sum(score).alias(score) for score in _SCORE_COLUMNS)
        )
    )
