"""Spreading a similarity self-join over tasks.

Sets are packed into blocks of bounded size, near copies together. Blocks are joined on the shingles of their prefixes,
and each pair of blocks that meets is one tile. A task compares the sets of a tile and emits a row per linked set,
never the pairs, so a pair is looked at in one tile only and a large group of near copies is shared among many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staylens.llm.ragged import Ragged
from staylens.llm.set_blocks import SetBlock, find_similar_pairs
from staylens.operators.skew import CrowdedKeys, salted_join
from staylens.session import get_shuffle_partitions
from staylens.workspace import materialize

# A block holds about this many shingles or this many sets, whichever is reached first.
_SHINGLES_PER_BLOCK = 2**16
_BLOCK_SETS = 256

# A shingle that lies in the prefixes of more blocks than this is crowded, and its blocks are joined in pieces.
_BLOCKS_PER_PIECE = 32

# A block that takes part in more tiles than this is handed to them by several tasks.
_TILES_PER_SPLIT = 256

_MEMBER_FIELDS = {
    "digests": pa.list_(pa.binary()),
    "copies": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int64()),
}
_BLOCK_CONTENT_TYPE = pa.struct(
    {**_MEMBER_FIELDS, "keys": pa.binary(), "bits": pa.binary()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.binary(),
        "party": pa.binary(),
        "component": pa.binary(),
        "content": _BLOCK_CONTENT_TYPE,
    }
)


@dataclass(frozen=True)
class TiledJoin:
    """Stored ``blocks`` of sets, the ``index`` of their prefixes and its ``crowded`` keys, for one similarity.

    Blocks of one family and known component form one *party* in the join; any other block is a party by itself.
    """

    blocks: DataFrame
    index: DataFrame
    crowded: CrowdedKeys
    percent: int

    @classmethod
    def of(cls, sets: DataFrame, notes: DataFrame, percent: int) -> "TiledJoin":
        """Pack ranked sets. ``notes`` has their other columns, their ``copies``, and a ``component`` where known."""
        blocks = materialize(_build_blocks(sets, notes))
        index = materialize(_build_prefix_index(blocks, percent))
        return cls(
            blocks,
            index,
            CrowdedKeys.measure(index, ["key"], _BLOCKS_PER_PIECE),
            percent,
        )

    def scouted_links(self) -> DataFrame:
        """Some links: each crowded shingle's fullest block is compared with its others, which connects most of them."""
        holders = self.index.where(self.crowded.holds_row())
        hubs = holders.groupBy("key").agg(
            F.max_by("block", F.struct("sets", "block")).alias("one")
        )
        # One row for each of the few thousand keys that can be listed as crowded.
        spokes = holders.join(F.broadcast(hubs), "key").where(
            F.col("one") != F.col("block")
        )
        return self._links_between(
            spokes.select("one", F.col("block").alias("other")).distinct()
        )

    def all_links(self) -> DataFrame:
        """The links of all pairs except those within one known component.

        There is a row for each tile and linked ``node``: how many ``partners`` it has there, one ``neighbour`` that
        stands for them all, and a ``precedence`` that is higher the fuller the tile's first block is.
        """
        mixed = self.blocks.where(
            F.col("component").isNull() & (F.size("content.sizes") > 1)
        )
        return _find_similarity_edges(mixed.select("content"), self.percent).union(
            self._links_between(self._all_tiles())
        )

    def _all_tiles(self) -> DataFrame:
        """The pairs of blocks, ``one`` and ``other``, that are worth comparing."""
        entry = F.struct(
            "party",
            "component",
            F.min("smallest").alias("smallest"),
            F.max("rest").alias("rest"),
        )
        entries = (
            self.index.groupBy("key", "party", "component")
            .agg(entry)
            .drop("party", "component")
        )
        met = salted_join(
            entries.toDF("key", "one"),
            entries.toDF("key", "other"),
            ["key"],
            crowded=self.crowded,
        )
        worthwhile = met.where(self._is_worth_comparing(F.col("one"), F.col("other")))
        tiles = worthwhile.select(
            F.col("one.party").alias("one"), F.col("other.party").alias("other")
        ).distinct()

        members = self.blocks.select("party", "block")
        large = CrowdedKeys.measure(members, ["party"], _BLOCKS_PER_PIECE)
        for side in ("one", "other"):
            expanded = salted_join(
                members,
                tiles.withColumnRenamed(side, "party"),
                ["party"],
                crowded=large,
            )
            tiles = expanded.drop("party").withColumnRenamed("block", side)
        return tiles

    def _links_between(self, tiles: DataFrame) -> DataFrame:
        tiles = materialize(tiles)
        contents = self.blocks.select("block", "content")
        ends = tiles.select(F.explode(F.array("one", "other")).alias("block"))
        busy = CrowdedKeys.measure(ends, ["block"], _TILES_PER_SPLIT)
        for name, side in (("one", "left"), ("other", "right")):
            tiles = salted_join(
                tiles, contents.toDF(name, side), [name], crowded=busy.renamed(name)
            )
        spread = tiles.repartition(
            get_shuffle_partitions(tiles.sparkSession), "one", "other"
        )
        return _find_similarity_edges(spread.select("left", "right"), self.percent)

    def _is_worth_comparing(self, one: Column, other: Column) -> Column:
        """Includes the length and positional filters, for sets whose first common shingle is the one joined on."""
        most_overlap = F.least(one["rest"], other["rest"])
        least_sizes = one["smallest"] + other["smallest"]
        can_overlap_enough = (
            100 + self.percent
        ) * most_overlap >= self.percent * least_sizes
        is_settled = (one["component"] == other["component"]).eqNullSafe(True)
        return (one["party"] < other["party"]) & can_overlap_enough & ~is_settled


def _build_blocks(sets: DataFrame, notes: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = pa.array(
                [
                    _pack_block(*members.values.flatten())
                    for members in batch["members"]
                ],
                _BLOCK_CONTENT_TYPE,
            )
            yield batch.drop_columns("members").append_column("content", contents)

    kin = notes.withColumn("family", F.xxhash64("family", "component"))
    load = F.sum(
        F.greatest(F.col("size") / _SHINGLES_PER_BLOCK, F.lit(1 / _BLOCK_SETS))
    )
    placed = salted_join(
        kin, kin.groupBy("family").agg(F.ceil(load).alias("pieces")), ["family"]
    )
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("digest"), "pieces"))
    members = sets.select("digest", "shared").join(placed, "digest")
    party = F.coalesce(F.concat("component", F.unhex(F.hex("family"))), "block").alias(
        "party"
    )
    # The pieces of a family go to consecutive tasks, where hashing would let some of them collide.
    tasks = get_shuffle_partitions(sets.sparkSession)
    task = (F.pmod("family", F.lit(tasks)) + F.col("piece")) % tasks
    return (
        members.withColumn("task", task.cast("int"))
        .repartitionById(tasks, "task")
        .groupBy("task", "family", "piece", "component")
        .agg(
            F.collect_list(F.struct("digest", "copies", "size", "shared")).alias(
                "members"
            )
        )
        .withColumn("block", F.array_min("members.digest"))
        .select("block", party, "component", "members")
        .mapInArrow(pack, from_arrow_schema(_BLOCK_SCHEMA))
    )


def _pack_block(
    digests: pa.Array, copies: pa.Array, sizes: pa.Array, shared: pa.Array
) -> tuple:
    block = SetBlock(sizes.to_numpy(), Ragged.of_binary(shared, np.uint64))
    return digests.to_pylist(), copies.to_pylist(), sizes.to_pylist(), *block.packed()


def _unpack_block(content: dict) -> SetBlock:
    return SetBlock.unpacked(content["sizes"], content["keys"], content["bits"])


def _build_prefix_index(blocks: DataFrame, percent: int) -> DataFrame:
    """For each ``key`` in a block's prefixes: its ``smallest`` set, and the longest ``rest`` of a set from it on."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, content in enumerate(batch["content"]):
                block = _unpack_block(content.as_py())
                entries, owners = block.prefix_entries(percent)
                keys, numbers = np.unique(
                    block.shared.values[entries], return_inverse=True
                )
                smallest = np.full(len(keys), block.sizes.max())
                rest = np.zeros(len(keys), np.int64)
                np.minimum.at(smallest, numbers, block.sizes[owners])
                np.maximum.at(rest, numbers, block.shared.offsets[owners + 1] - entries)
                parts.append(
                    (np.full(len(keys), row), keys.view(np.int64), smallest, rest)
                )
            rows, *found = map(np.concatenate, zip(*parts))
            names = batch.drop_columns("content").take(rows)
            yield pa.record_batch(
                [*names.columns, *found],
                [*names.column_names, "key", "smallest", "rest"],
            )

    columns = "block binary, party binary, component binary, sets int, key long, smallest long, rest long"
    return blocks.withColumn("sets", F.size("content.sizes")).mapInArrow(index, columns)


def _find_similarity_edges(contents: DataFrame, percent: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = ([side.as_py() for side in sides] for sides in zip(*batch.columns))
            if found := [
                row for sides in tiles for row in _find_edges_in_tile(sides, percent)
            ]:
                yield pa.RecordBatch.from_pylist(found)

    return contents.mapInArrow(
        compare, "node binary, neighbour binary, partners long, precedence binary"
    )


def _find_edges_in_tile(sides: list[dict], percent: int) -> Iterator[dict]:
    """Compare two blocks, or one with itself."""
    blocks = [_unpack_block(side) for side in sides]
    digests, copies = (
        [value for side in sides for value in side[name]]
        for name in ("digests", "copies")
    )
    one, other = find_similar_pairs(blocks[0], blocks[-1], percent)
    other = other + len(digests) - len(blocks[-1].sizes)
    sources = np.concatenate([one, other])
    targets = np.concatenate([other, one])
    partners = np.bincount(sources, np.take(copies, targets))
    roots = np.arange(len(digests))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    precedence = len(blocks[0].sizes).to_bytes(4) + min(sides[0]["digests"])
    for index in np.flatnonzero(partners):
        link = {"node": digests[index], "neighbour": digests[roots[index]]}
        yield {**link, "partners": int(partners[index]), "precedence": precedence}
