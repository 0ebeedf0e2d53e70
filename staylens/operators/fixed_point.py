"""Solve x = b + Ax for a sparse matrix of any size, as required by PageRank and absorbing Markov chains.

Plain fixed-point iteration takes over a hundred steps, each with a shuffle. This solver runs the steps in sweeps and
ends each sweep with the linear combination of its steps that minimises the residual (restarted GMRES; Saad and
Schultz, 1986). That more than halves the shuffles. Only a small Gram matrix is collected to the driver.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement, count, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.numbers import sum_or_zero
from staylens.operators.skew import CrowdedKeys
from staylens.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_settings,
)
from staylens.workspace import materialize

_STEPS_PER_SWEEP = 12
_PROGRESS_THRESHOLD = 0.9

# Below this many edges, a task's startup overhead exceeds the work it does in a step.
_MIN_EDGES_PER_TASK = 10_000

# Krylov vectors of a sweep: term_0 is its initial residual, and each later term is the matrix times the previous one.
_TERM_COLUMNS = [f"term_{step}" for step in range(_STEPS_PER_SWEEP + 1)]

# All steps have the same plan. Disabling AQE avoids reshuffling the edges, and all steps share their generated code.
_STEP_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float, max_sweeps: int | None = 200
) -> DataFrame:
    """Solve for the ``value`` of each ``node``: its ``base`` plus the weighted sum of source values on incoming edges.

    ``edges`` has the columns ``source``, ``target`` and ``weight`` and must reference only known nodes. The result
    satisfies every node's equation to within ``tolerance``. The solver converges whenever plain iteration would; if
    convergence is not guaranteed, ``max_sweeps`` makes it raise an error instead of looping forever.
    """
    spark = nodes.sparkSession
    state = materialize(
        nodes.select(
            "node",
            F.lit(0.0).alias("value"),
            F.col("base").cast("double").alias("residual"),
        )
    )
    all_edges = materialize(edges)
    hot_keys = CrowdedKeys.measure(all_edges, ["source"])
    # Use at least two partitions, because Spark would reshuffle a single partition for every join.
    num_partitions = max(
        2, min(get_shuffle_partitions(spark), all_edges.count() // _MIN_EDGES_PER_TASK)
    )

    with temporary_settings(
        spark, {**_STEP_SPARK_CONF, SHUFFLE_PARTITIONS: str(num_partitions)}
    ):
        salted_edges = all_edges.withColumn("piece", hot_keys.one_piece("target"))
        matrix = (
            salted_edges.repartition(*_join_keys(hot_keys))
            .sortWithinPartitions(*_join_keys(hot_keys))
            .persist()
        )
        try:
            best_norm = math.inf
            for _ in islice(count(), max_sweeps):
                state, l1_norm, max_residual = _select_best_estimate(
                    materialize(_run_sweep(state, matrix, hot_keys)), best_norm
                )
                best_norm = min(best_norm, l1_norm)
                if max_residual <= tolerance:
                    return state.select(
                        "node", (F.col("value") + F.col("residual")).alias("value")
                    )
        finally:
            matrix.unpersist()
    raise ArithmeticError(
        f"No convergence in {max_sweeps * _STEPS_PER_SWEEP} steps; the residual is {max_residual}."
    )


def _join_keys(hot_keys: CrowdedKeys) -> list[str]:
    return ["source", "piece"] if hot_keys else ["source"]


def _run_sweep(state: DataFrame, matrix: DataFrame, hot_keys: CrowdedKeys) -> DataFrame:
    """Return each node's ``value`` and terms. Each step shuffles only the latest term; terms are merged at the end."""
    term = state.select("node", F.col("residual").alias("term"))
    term_dfs = [state.withColumnRenamed("residual", _TERM_COLUMNS[0])]
    for name in _TERM_COLUMNS[1:]:
        sources = term.withColumnRenamed("node", "source")
        if hot_keys:
            sources = sources.withColumn("piece", hot_keys.every_piece())
        joined = matrix.join(sources.hint("merge"), _join_keys(hot_keys))
        term = materialize(
            joined.groupBy(F.col("target").alias("node")).agg(
                F.expr("sum(weight * term) AS term")
            )
        )
        term_dfs.append(term.withColumnRenamed("term", name))
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), term_dfs
    )
    return unioned.groupBy("node").agg(
        *(sum_or_zero(name).alias(name) for name in ("value", *_TERM_COLUMNS))
    )


def _select_best_estimate(
    sweep_df: DataFrame, best_norm: float
) -> tuple[DataFrame, float, float]:
    """Return the state for the next sweep, with the L1 norm and maximum absolute value of its residual.

    To avoid stalling, use the least-squares fit only if it beats plain iteration and clearly improves on ``best_norm``.
    """
    pairs = list(combinations_with_replacement(range(len(_TERM_COLUMNS)), 2))
    dot_products = sweep_df.selectExpr(
        *(
            f"sum({_TERM_COLUMNS[left]} * {_TERM_COLUMNS[right]})"
            for left, right in pairs
        )
    ).first()
    gram = np.zeros((len(_TERM_COLUMNS), len(_TERM_COLUMNS)))
    for (left, right), product in zip(pairs, dot_products):
        gram[left, right] = gram[right, left] = product or 0.0

    # Adding term k to the value subtracts term k from the residual and adds term k + 1.
    identity = np.eye(len(_TERM_COLUMNS))
    diff_matrix = identity[:-1] - identity[1:]
    fitted_weights = np.linalg.lstsq(
        diff_matrix @ gram @ diff_matrix.T, diff_matrix @ gram[0], rcond=1e-15
    )[0]
    candidates = [
        (weights, _weighted_term_sum(identity[0] - weights @ diff_matrix))
        for weights in (np.ones_like(fitted_weights), fitted_weights)
    ]

    norms = sweep_df.agg(
        *(
            F.array(F.sum(F.abs(residual)), F.max(F.abs(residual)))
            for _, residual in candidates
        )
    ).first()
    plain_norm, fitted_norm = (l1_norm or 0.0 for l1_norm, _ in norms)
    best_index = int(fitted_norm < min(plain_norm, _PROGRESS_THRESHOLD * best_norm))
    (weights, residual), (l1_norm, max_residual) = (
        candidates[best_index],
        norms[best_index],
    )
    value = F.col("value") + _weighted_term_sum(weights)
    return (
        sweep_df.select("node", value.alias("value"), residual.alias("residual")),
        l1_norm or 0.0,
        max_residual or 0.0,
    )


def _weighted_term_sum(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{term} * {weight:.17e}" for term, weight in zip(_TERM_COLUMNS, weights)
        )
    )
