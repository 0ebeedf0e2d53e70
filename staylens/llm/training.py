"""Stratified sampling of a bounded training set, and logistic regression fitting."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tables import select_id_and_text
from staylens.session import get_shuffle_partitions
from staylens.workspace import materialize

_NEWTON_STEPS = 12
_GRADIENT_STEPS = 15


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id``, ``label`` and ``text``, materialised in the shared folder.

    ``labels`` has ``doc_id`` and a low-cardinality ``label``; rows with a null in either are skipped.
    Classes are balanced as far as their sizes allow. Sampling hashes the ids, so it is deterministic across retries.
    For duplicate ids, the first text in byte order is used.
    """
    labels = labels.select(F.col("doc_id").cast("long"), "label").dropna()
    class_size = F.lit(0)
    for label, size in labels.groupBy("label").count().collect():
        class_size = F.when(F.col("label") == label, size).otherwise(class_size)
    # The row's approximate rank in a random ordering of its class.
    rank = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52 * class_size
    sampled = (
        labels.where(rank < max_examples)
        .distinct()
        .orderBy(rank, "doc_id", "label")
        .limit(max_examples)
    )
    examples = select_id_and_text(docs).join(F.broadcast(sampled), "doc_id")
    repartitioned = examples.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    )
    return materialize(
        repartitioned.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to targets in [0, 1] with Newton-CG and return its weights."""
    weights = np.zeros(features.shape[1], features.dtype)
    targets = targets.astype(features.dtype)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        curvature = predicted * (1 - predicted)
        residual = direction = (targets - predicted) @ features - l2_penalty * weights
        tolerance = max(1e-3 * (residual @ residual), 1e-10)
        for _ in range(_GRADIENT_STEPS):
            squared_norm = residual @ residual
            if squared_norm <= tolerance:
                break
            hessian_product = (
                curvature * (features @ direction)
            ) @ features + l2_penalty * direction
            step = squared_norm / (direction @ hessian_product)
            weights = weights + step * direction
            residual = residual - step * hessian_product
            direction = residual + (residual @ residual) / squared_norm * direction
    return weights
