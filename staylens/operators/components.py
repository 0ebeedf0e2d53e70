"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration assigns new pseudo-random ranks and merges every node into a connected node of low rank. The graph
shrinks by a constant factor each time, so even a long chain needs only O(log n) iterations. A map-side union-find
over each Arrow batch of edges eliminates most of those iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from staylens.operators.skew import CrowdedKeys, salted_join
from staylens.schema import struct_of
from staylens.stores.new_table import write_new_table
from staylens.workspace import materialize, new_work_folder

_EDGE_COLUMNS = ("node", "neighbour")


def connected_components(
    nodes: DataFrame, edges: DataFrame, named_by: str = "node"
) -> DataFrame:
    """Add the ``component`` ID and component ``size`` to ``nodes``, which has one row per ``node``.

    The ID is the minimum of the ``named_by`` column within the component. ``edges`` is an undirected edge list with
    the columns ``node`` and ``neighbour``.
    """
    mappings: list[DataFrame] = []
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        mappings.append(materialize(_find_merge_targets(edges, seed=len(mappings))))
        hot_keys = CrowdedKeys.measure(
            edges.select(F.explode(F.array(*_EDGE_COLUMNS)).alias("end")), ["end"]
        )
        for endpoint in _EDGE_COLUMNS:
            edges = _renamed(edges, endpoint, mappings[-1], hot_keys.renamed(endpoint))
        edges = _materialize_distinct_edges(edges)

    # Compose the mappings in reverse order so that the smallest tables are joined most often.
    while len(mappings) > 1:
        later_mapping = mappings.pop()
        mappings[-1] = _renamed(mappings[-1], "new_name", later_mapping)
    labelled = nodes.withColumn("label", F.col("node"))
    if mappings:
        labelled = materialize(
            _renamed(labelled, "label", mappings[0], CrowdedKeys(["label"], {}))
        )
    components = labelled.groupBy("label").agg(
        F.min(named_by).alias("component"), F.count("*").alias("size")
    )
    # With both sides materialized, Spark can also split a component that is skewed but too small to be salted.
    return salted_join(labelled, materialize(components), ["label"]).drop("label")


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the edges and write them to a new table.

    A checkpoint would retain Spark's size estimate, whose number of digits triples with each iteration's joins.
    """
    non_loop_edges = edges.where(F.col("node") != F.col("neighbour"))
    distinct_edges = non_loop_edges.select(
        F.least(*_EDGE_COLUMNS).alias("node"),
        F.greatest(*_EDGE_COLUMNS).alias("neighbour"),
    ).distinct()
    return write_new_table(distinct_edges, new_work_folder(edges.sparkSession, "links"))


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each endpoint (``old_name``) to the minimum-rank node (``new_name``) connected to it within any one batch."""

    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(
                [batch["node"], batch["neighbour"]]
            ).dictionary_encode()
            node_ids = endpoints.dictionary
            indices = endpoints.indices.to_numpy()
            ranks = np.empty(len(node_ids), np.int64)
            ranks[indices] = np.concatenate(
                [batch["node_rank"], batch["neighbour_rank"]]
            )
            rank_order = np.argsort(ranks)
            left, right = np.split(np.argsort(rank_order)[indices], 2)
            # Union-find: for each edge, attach the larger root index to the smaller one, then compress paths.
            root = np.arange(len(node_ids))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
            root_indices = rank_order[root]
            yield pa.record_batch(
                {
                    "old_name": node_ids.take(rank_order),
                    "name": node_ids.take(root_indices),
                    "rank": ranks[root_indices],
                }
            )

    node_type = edges.schema["node"].dataType
    return (
        edges.withColumns(
            {
                f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in _EDGE_COLUMNS
            }
        )
        .mapInArrow(
            find_batch_roots,
            struct_of(old_name=node_type, name=node_type, rank=LongType()),
        )
        .groupBy("old_name")
        .agg(F.min(F.struct("rank", "name"))["name"].alias("new_name"))
    )


def _renamed(
    df: DataFrame, column: str, mapping: DataFrame, hot_keys: CrowdedKeys | None = None
) -> DataFrame:
    lookup = mapping.select(
        F.col("old_name").alias(column), F.col("new_name").alias("_renamed")
    )
    joined = salted_join(df, lookup, [column], "left", hot_keys)
    return joined.withColumn(column, F.coalesce("_renamed", column)).drop("_renamed")
