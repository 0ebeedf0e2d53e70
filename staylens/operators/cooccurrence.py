"""Exact top-N co-occurring items, without materializing every pair in large groups.

Only groups of at most ``pair_limit`` items are exploded into pairs, which bounds the work per row. Items of larger
groups are indexed in sorted order and split into tiles. For each pair of tiles, a task accumulates the co-occurrence
counts of their members in a fixed-size matrix and emits only each item's top N. No group is dropped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.numbers import floor_div
from staylens.operators.ranking import top_n_per_group
from staylens.operators.running import with_global_row_number
from staylens.operators.skew import CrowdedKeys, salted_join
from staylens.session import get_shuffle_partitions
from staylens.workspace import materialize

DEFAULT_PAIR_LIMIT = 64
_MAX_ITEMS_PER_TILE = 2048


def top_cooccurring_items(
    rows: DataFrame,
    group: str,
    item: str,
    count: int,
    pair_limit: int = DEFAULT_PAIR_LIMIT,
) -> DataFrame:
    """Return each item's top ``count`` co-occurring items, breaking ties by name.

    The output columns are ``item``, ``position``, ``companion``, ``shared`` (groups in common) and ``jaccard``.
    """
    baskets = materialize(
        _build_baskets(
            rows.select(F.col(group).alias("group"), F.col(item).alias("item")),
            pair_limit,
        )
    )
    members = baskets.select("group", F.explode("items").alias("item"), "large")
    large_group_members = materialize(members.where(F.col("large")).drop("large"))
    pairs = _count_small_group_pairs(baskets.where(~F.col("large")))
    if large_group_members.isEmpty():
        pairs = _symmetrize_pairs(pairs)
    else:
        pairs = materialize(pairs)
        tiled_pairs = _top_pairs_in_tiles(large_group_members, pairs, count)
        # Small groups alone undercount a pair that also occurs in large groups, so the maximum is the true count.
        candidates = (
            _best(_symmetrize_pairs(pairs), count)
            .drop("position")
            .unionByName(tiled_pairs)
        )
        pairs = candidates.groupBy("item", "companion").agg(
            F.max("shared").alias("shared")
        )
    top_pairs = _best(pairs, count)

    item_counts = members.groupBy("item").count()
    with_counts = salted_join(
        materialize(top_pairs),
        item_counts.toDF("companion", "companion_count"),
        ["companion"],
    )
    jaccard = F.col("shared") / (
        F.col("count") + F.col("companion_count") - F.col("shared")
    )
    return with_counts.join(item_counts, "item").select(
        "item", "position", "companion", "shared", jaccard.alias("jaccard")
    )


def _best(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(pairs, ["item"], [F.desc("shared"), "companion"], count)


def _build_baskets(members: DataFrame, pair_limit: int) -> DataFrame:
    """Collect each group's sorted distinct ``items`` and flag groups that are too ``large`` to explode into pairs.

    A skewed group is salted by item into several rows, so that no task holds all of it, and is always flagged large.
    The null group is never flagged, because the group is the join key for tiles.
    """
    has_group = F.col("group").isNotNull()
    hot_keys = CrowdedKeys.measure(members.where(has_group), ["group"])
    is_large = has_group & (hot_keys.holds_row() | (F.size("items") > pair_limit))
    return (
        members.groupBy("group", hot_keys.one_piece("item").alias("piece"))
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("group", "items", is_large.alias("large"))
    )


def _count_small_group_pairs(baskets: DataFrame) -> DataFrame:
    """Count the ``shared`` groups of each pair with ``item`` < ``companion``."""
    items = F.col("items")
    return (
        baskets.select(items, F.posexplode(items).alias("index", "item"))
        .select(
            "item",
            F.explode(F.slice(items, F.col("index") + 2, F.size(items))).alias(
                "companion"
            ),
        )
        .groupBy("item", "companion")
        .agg(F.count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "item", "companion", "companion", "item")
    return pairs.select(both_directions.alias("item", "companion"), "shared")


def _top_pairs_in_tiles(
    members: DataFrame, small_pairs: DataFrame, count: int
) -> DataFrame:
    """Return each item's top pairs among the items of large groups, counting co-occurrences in groups of any size."""
    num_partitions = get_shuffle_partitions(members.sparkSession)
    item_index = materialize(
        with_global_row_number(members.select("item").distinct(), ["item"])
    )
    tile_size = min(
        math.ceil((item_index.count() + 1) / math.sqrt(num_partitions)),
        _MAX_ITEMS_PER_TILE,
    )

    def to_tile_coords(index_col: str, prefix: str = "") -> tuple[Column, Column]:
        return floor_div(F.col(index_col), tile_size).alias(f"{prefix}tile"), (
            F.col(index_col) % tile_size
        ).alias(f"{prefix}place")

    tiled_members = salted_join(
        members, item_index.select("item", *to_tile_coords("position")), ["item"]
    )
    tile_offsets = materialize(
        tiled_members.groupBy("group", "tile").agg(
            F.collect_list("place").alias("places")
        )
    )
    # A group has at most one row per tile, and its tile pairs are distributed across all tasks.
    group_tiles = tile_offsets.groupBy("group").agg(
        F.collect_list("tile").alias("tiles")
    )
    tile_pairs = tile_offsets.join(group_tiles, "group").select(
        "group", "tile", "places", F.explode("tiles").alias("other_tile")
    )
    large_group_rows = tile_pairs.join(
        tile_offsets.toDF("group", "other_tile", "other_places"),
        ["group", "other_tile"],
    ).drop("group")

    # Index the pairs before symmetrizing them to halve the data shuffled by the joins.
    hot_keys = CrowdedKeys.measure(_symmetrize_pairs(small_pairs), ["item"])
    for column in ("item", "companion"):
        indexed_pairs = salted_join(
            small_pairs,
            item_index.toDF(column, "position"),
            [column],
            crowded=hot_keys.renamed(column),
        )
        small_pairs = indexed_pairs.drop(column).withColumnRenamed("position", column)
    small_group_rows = _symmetrize_pairs(small_pairs).select(
        *to_tile_coords("item"), *to_tile_coords("companion", "other_"), "shared"
    )

    def score_tile_pair(
        tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile, other_tile = (tile_id.as_py() for tile_id in tile_key)
        matrix = _build_cooccurrence_matrix(batches, tile_size)
        if tile == other_tile:
            np.fill_diagonal(matrix, 0)
        rows, columns = _top_n_per_row(matrix, count)
        result = {
            "item": tile * tile_size + rows,
            "companion": other_tile * tile_size + columns,
            "shared": matrix[rows, columns],
        }
        yield pa.record_batch(result)

    tile_inputs = large_group_rows.unionByName(
        small_group_rows, allowMissingColumns=True
    )
    grouped = tile_inputs.repartition(num_partitions, "tile", "other_tile").groupBy(
        "tile", "other_tile"
    )
    top_pairs = materialize(
        _best(
            grouped.applyInArrow(
                score_tile_pair, "item long, companion long, shared long"
            ),
            count,
        )
    )
    with_names = salted_join(
        top_pairs, item_index.toDF("companion_name", "companion"), ["companion"]
    )
    with_names = with_names.join(item_index.toDF("item_name", "item"), "item")
    return with_names.select(
        F.col("item_name").alias("item"),
        F.col("companion_name").alias("companion"),
        "shared",
    )


def _build_cooccurrence_matrix(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> np.ndarray:
    """Accumulate co-occurrence counts. Each row holds either a pair's count or a large group's members in both tiles."""
    matrix = np.zeros((tile_size, tile_size), np.int64)
    for batch in batches:
        pairs = batch.select(["place", "other_place", "shared"]).drop_null()
        matrix[pairs["place"].to_numpy(), pairs["other_place"].to_numpy()] += pairs[
            "shared"
        ].to_numpy()
        for rows, columns in zip(
            *batch.select(["places", "other_places"]).drop_null().columns
        ):
            matrix[np.ix_(rows.values.to_numpy(), columns.values.to_numpy())] += 1
    return matrix


def _top_n_per_row(shared: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``count`` largest positive entries per row, breaking ties by lowest column index."""
    tile_size = len(shared)
    top_columns = np.argpartition(
        np.arange(tile_size) - shared * tile_size, min(count, tile_size) - 1, axis=1
    )[:, :count]
    rows, positions = np.nonzero(np.take_along_axis(shared, top_columns, axis=1))
    return rows, top_columns[rows, positions]
