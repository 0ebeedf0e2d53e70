"""Detect benchmark contamination in a corpus, including items with substituted numbers, names and units.

Items and documents are split into token windows, hashed both verbatim and as templates (``templates``), and joined on
those hashes. A fixed-size Bloom filter of the benchmark windows drops nearly all other windows before the shuffle.
A template match counts only if its slot substitutions are consistent: equal values in the item map to equal values,
and distinct names remain distinct.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.key_filter import exclude_doc_ids
from staylens.llm.ragged import Ragged
from staylens.llm.stock_phrases import join_windows
from staylens.llm.tables import select_id_and_text
from staylens.llm.templates import TokenType, Tokens
from staylens.llm.words import slice_batches
from staylens.workspace import materialize

_WINDOW_SCHEMA = (
    "doc_id long, window long, position long, width long, n_tokens long, is_verbatim boolean, "
    "values array<long>, kinds array<byte>"
)
_BLOOM_NUM_WORDS = 2**21
_BLOOM_NUM_HASHES = 3

# Takes each text's window hashes, the window width and the text lengths; returns a mask of the windows to keep.
WindowPredicate = Callable[[Ragged, int, np.ndarray], np.ndarray]


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_item_tokens: int = 4,
    min_matched_tokens: int = 13,
    min_item_share: float = 0.5,
    min_consistency: float = 0.8,
    stock_uses: int = 32,
) -> DataFrame:
    """Return a row for each ``doc_id`` and the ``item_id`` of a benchmark item that the document overlaps.

    ``matched_tokens`` counts the item's tokens covered by matching windows, and ``item_share`` is their fraction of the
    item. An overlap must reach ``min_matched_tokens`` or ``min_item_share``. ``reparameterised`` is true if any slot
    value was substituted. Matching ignores case, whitespace and punctuation.

    A passage that occurs more than ``stock_uses`` times in the benchmark still matches, but is reported in one row for
    all ``n_items`` items that share it, under the id of the shortest. In all other rows ``n_items`` is 1.

    ``benchmark`` has an integer ``item_id`` and a ``text``. An item shorter than ``window`` must match in full, and one
    with fewer than ``min_item_tokens`` tokens, such as a null text, never matches. In both inputs, rows that share an
    id, including null, are treated as one.
    """
    items = select_id_and_text(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )

    def has_full_width(hashes: Ragged, width: int, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths, window)[hashes.owners()] == width

    item_windows = materialize(
        _windows(items, range(min(min_item_tokens, window), window + 1), has_full_width)
    )
    widths = item_windows.agg(F.collect_set("width")).first()[0]
    candidates = _windows(
        select_id_and_text(docs), widths, _build_bloom_filter(item_windows)
    )
    # Wrap the ids in structs to make them null-safe join keys.
    doc_key = F.struct("doc_id").alias("doc")
    item_key = F.struct(F.col("doc_id").alias("item_id"))
    doc_windows = materialize(
        candidates.select(
            doc_key, "window", F.struct("position", "values").alias("found")
        )
    )

    end_position = F.col("position") + F.col("width") - 1
    matches = join_windows(
        doc_windows,
        item_windows.withColumn("item", item_key).drop("doc_id"),
        stock_uses,
    ).select(
        "doc.doc_id",
        "item.item_id",
        "n_items",
        "n_tokens",
        "is_verbatim",
        (F.col("found.position") - F.col("position")).alias("shift"),
        F.sequence("position", end_position).alias("covered"),
        F.when(~F.col("is_verbatim"), _slot_substitutions()).alias("changes"),
    )
    # Windows from the same occurrence share a shift, so each group is bounded by the size of one item.
    occurrences = matches.groupBy(
        "doc_id", "item_id", "n_items", "shift", "is_verbatim"
    ).agg(
        F.max("n_tokens").alias("n_tokens"),
        _array_union_agg("covered"),
        _array_union_agg("changes"),
    )
    substitutions = F.col("changes")
    overlaps = (
        occurrences.where(_substitution_consistency(substitutions) >= min_consistency)
        .groupBy("doc_id", "item_id", "n_items")
        .agg(
            F.size(_array_union_agg("covered")).alias("matched_tokens"),
            (F.size(_array_union_agg("covered")) / F.max("n_tokens")).alias(
                "item_share"
            ),
            F.bool_or(
                F.exists(substitutions, lambda slot: slot["old"] != slot["new"])
            ).alias("reparameterised"),
        )
    )
    return overlaps.where(
        (F.col("matched_tokens") >= min_matched_tokens)
        | (F.col("item_share") >= min_item_share)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop every row whose ``doc_id`` is flagged by ``find_benchmark_overlaps``, preserving all columns."""
    return exclude_doc_ids(
        docs,
        materialize(
            find_benchmark_overlaps(docs, benchmark, **thresholds).select("doc_id")
        ),
    )


def _windows(
    texts: DataFrame, widths: Sequence[int], predicate: WindowPredicate
) -> DataFrame:
    """Return the token windows that satisfy ``predicate``, with the ``values`` and ``kinds`` of their slots."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = Tokens.of(batch["text"])
            for width in widths:
                for hashes, is_verbatim in zip(tokens.windows(width), (True, False)):
                    yield build_batch(
                        batch["doc_id"], tokens, hashes, width, is_verbatim
                    )

    def build_batch(
        ids: pa.Array, tokens: Tokens, hashes: Ragged, width: int, is_verbatim: bool
    ) -> pa.RecordBatch:
        selected = np.flatnonzero(predicate(hashes, width, tokens.hashes.lengths))
        row_indices = np.searchsorted(hashes.offsets, selected, "right") - 1
        positions = selected - hashes.offsets[row_indices]
        starts = tokens.hashes.offsets[row_indices] + positions
        slots = tokens.slots(starts, width)
        windows = pa.record_batch(
            {
                "doc_id": ids.take(row_indices),
                "window": hashes.values[selected].view(np.int64),
                "position": positions,
                "width": np.full(len(selected), width),
                "n_tokens": tokens.hashes.lengths[row_indices],
                "is_verbatim": np.full(len(selected), is_verbatim),
                "values": slots.looked_up(
                    tokens.hashes.values.view(np.int64)
                ).to_lists(),
                "kinds": slots.looked_up(tokens.kinds.view(np.int8)).to_lists(),
            }
        )
        return (
            windows if is_verbatim else windows.filter(tokens.is_telling(starts, width))
        )

    return texts.mapInArrow(extract_windows, _WINDOW_SCHEMA)


def _build_bloom_filter(windows: DataFrame) -> WindowPredicate:
    """Build a Bloom filter of ``windows`` and return its membership test. Uses 16 MB regardless of benchmark size."""
    shifts = [32 + 6 * probe for probe in range(_BLOOM_NUM_HASHES)]
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in shifts
        )
    )
    nonzero_words = (
        windows.groupBy(F.col("window").bitwiseAND(_BLOOM_NUM_WORDS - 1))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    bitset = np.zeros(_BLOOM_NUM_WORDS, np.uint64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
    broadcast_bitset = windows.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(hashes: Ragged, _width: int, _lengths: np.ndarray) -> np.ndarray:
        word = broadcast_bitset.value.take(
            (hashes.values & _BLOOM_NUM_WORDS - 1).view(np.int64)
        )
        return np.logical_and.reduce(
            [word >> (hashes.values >> shift & 63) & 1 for shift in shifts]
        )

    return might_contain


def _slot_substitutions() -> Column:
    return F.arrays_zip(
        F.col("kinds").alias("kind"),
        F.col("values").alias("old"),
        F.col("found.values").alias("new"),
    )


def _array_union_agg(column_name: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column_name)))).alias(
        column_name
    )


def _substitution_consistency(substitutions: Column) -> Column:
    """Return the fraction of distinct substitutions that do not conflict, or 1 if there are no substitutions."""
    names = F.filter(substitutions, lambda slot: slot["kind"] == int(TokenType.NAME))
    old_values = F.array_distinct(
        F.transform(substitutions, lambda slot: slot.dropFields("new"))
    )
    value_conflicts = F.size(substitutions) - F.size(old_values)
    name_collisions = F.size(names) - F.size(F.array_distinct(names["new"]))
    return 1 - (value_conflicts + name_collisions) / F.greatest(
        F.size(substitutions), F.lit(1)
    )
