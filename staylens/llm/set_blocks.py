"""Set similarity join between two blocks of sets (PPJoin+; Xiao, Wang, Lin and Yu, 2008)."""

from dataclasses import dataclass

import numpy as np

from staylens.llm.ragged import Ragged
from staylens.llm.shingles import prefix_lengths

_NUM_SUFFIX_PARTITIONS = 4


@dataclass(frozen=True)
class SetBlock:
    """A block of sets: their full ``sizes`` and the ascending keys of their ``shared`` elements, which sort last."""

    sizes: np.ndarray
    shared: Ragged

    def packed(self) -> tuple[bytes, bytes]:
        """Serialize to the distinct keys and one membership bitset per set. Near-duplicates add little space."""
        keys, key_indices = np.unique(self.shared.values, return_inverse=True)
        return (
            keys.tobytes(),
            _pack_bitsets(self.shared.holding(key_indices), len(keys)).tobytes(),
        )

    @classmethod
    def unpacked(cls, sizes: list[int], keys: bytes, bits: bytes) -> "SetBlock":
        """Deserialize a block from its set sizes and the output of ``packed``."""
        matrix = np.unpackbits(
            np.frombuffer(bits, np.uint8).reshape(len(sizes), -1), axis=1
        )
        rows, columns = np.nonzero(matrix.view(bool))
        return cls(
            np.array(sizes),
            Ragged.of_lengths(
                np.frombuffer(keys, np.uint64)[columns], np.bincount(rows)
            ),
        )

    def prefix_entries(self, threshold_pct: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the prefix elements in ``shared.values``, and the set index of each."""
        set_ids = self.shared.owners()
        shared_prefix_lengths = prefix_lengths(self.sizes, threshold_pct) - (
            self.sizes - self.shared.lengths
        )
        entries = np.flatnonzero(self.shared.places() < shared_prefix_lengths[set_ids])
        return entries, set_ids[entries]


def find_similar_pairs(
    left: SetBlock, right: SetBlock, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right set indices of pairs with Jaccard similarity of at least ``threshold_pct`` percent.

    Pass the same block twice for a self-join that returns each pair once.
    """
    keys = np.union1d(left.shared.values, right.shared.values)
    left_sets, right_sets = (
        block.shared.holding(np.searchsorted(keys, block.shared.values))
        for block in (left, right)
    )
    left_ids, right_ids, prefix_overlap, left_next, right_next = _find_prefix_matches(
        left, right, threshold_pct
    )
    left_sizes = left.sizes[left_ids]
    right_sizes = right.sizes[right_ids]
    min_overlap = -(
        -threshold_pct * (left_sizes + right_sizes) // (100 + threshold_pct)
    )

    length_filter = 100 * np.minimum(
        left_sizes, right_sizes
    ) >= threshold_pct * np.maximum(left_sizes, right_sizes)
    remaining = np.minimum(
        left_sets.offsets[left_ids + 1] - left_next,
        right_sets.offsets[right_ids + 1] - right_next,
    )
    positional_filter = prefix_overlap + remaining >= min_overlap
    candidates = np.flatnonzero(
        length_filter
        & positional_filter
        & (left_ids < right_ids if left is right else True)
    )

    suffix_bound = _suffix_overlap_upper_bound(
        left_sets,
        left_ids[candidates],
        left_next[candidates],
        right_sets,
        right_ids[candidates],
        right_next[candidates],
    )
    candidates = candidates[
        prefix_overlap[candidates] + suffix_bound >= min_overlap[candidates]
    ]

    candidates = candidates[
        _intersection_sizes(
            left_sets,
            left_ids[candidates],
            right_sets,
            right_ids[candidates],
            len(keys),
        )
        >= min_overlap[candidates]
    ]
    return left_ids[candidates], right_ids[candidates]


def _find_prefix_matches(
    left: SetBlock, right: SetBlock, threshold_pct: int
) -> tuple[np.ndarray, ...]:
    """Generate candidate pairs by joining on prefix keys.

    Returns each pair's set indices, its prefix overlap and, for each side, the entry index after the last match.
    """
    left_entries, left_ids = left.prefix_entries(threshold_pct)
    right_entries, right_ids = right.prefix_entries(threshold_pct)
    key_order = np.argsort(right.shared.values[right_entries])
    index_keys = right.shared.values[right_entries[key_order]]
    probe_keys = left.shared.values[left_entries]
    starts = np.searchsorted(index_keys, probe_keys)
    counts = np.searchsorted(index_keys, probe_keys, "right") - starts
    hits = Ragged.of_lengths(np.repeat(starts, counts), counts)
    left_hits = hits.owners()
    right_hits = key_order[hits.values + hits.places()]

    pair_ids = left_ids[left_hits] * len(right.sizes) + right_ids[right_hits]
    overlap = np.bincount(pair_ids)
    last_left, last_right = np.zeros((2, len(overlap)), np.int64)
    np.maximum.at(last_left, pair_ids, left_entries[left_hits])
    np.maximum.at(last_right, pair_ids, right_entries[right_hits])
    matched = np.flatnonzero(overlap)
    return (
        *np.divmod(matched, len(right.sizes)),
        overlap[matched],
        last_left[matched] + 1,
        last_right[matched] + 1,
    )


def _suffix_overlap_upper_bound(
    left_sets: Ragged,
    left_ids: np.ndarray,
    left_start: np.ndarray,
    right_sets: Ragged,
    right_ids: np.ndarray,
    right_start: np.ndarray,
) -> np.ndarray:
    """Bound the overlap by splitting both suffixes at the same pivots and summing each partition's shorter length."""
    left_end = left_sets.offsets[left_ids + 1]
    right_end = right_sets.offsets[right_ids + 1]
    composite_keys = right_sets.owners() << 32 | right_sets.values
    left_splits = (
        left_start
        + (left_end - left_start)
        * np.arange(1, _NUM_SUFFIX_PARTITIONS)[:, None]
        // _NUM_SUFFIX_PARTITIONS
    )
    pivots = left_sets.values[np.minimum(left_splits, left_end - 1)]
    right_splits = np.maximum(
        np.searchsorted(composite_keys, right_ids << 32 | pivots), right_start
    )
    left_lengths = np.diff(np.vstack([left_start, left_splits, left_end]), axis=0)
    right_lengths = np.diff(np.vstack([right_start, right_splits, right_end]), axis=0)
    return np.minimum(left_lengths, right_lengths).sum(axis=0)


def _intersection_sizes(
    left_sets: Ragged,
    left_ids: np.ndarray,
    right_sets: Ragged,
    right_ids: np.ndarray,
    num_keys: int,
) -> np.ndarray:
    """Compute the exact intersection size of each pair. ``left_ids`` must be sorted in ascending order."""
    left_bits = _pack_bitsets(left_sets, num_keys)
    right_bits = _pack_bitsets(right_sets, num_keys)
    right_ids_by_left = Ragged.of_lengths(
        right_ids, np.bincount(left_ids, minlength=len(left_sets))
    )
    popcounts = (
        np.bitwise_count(bits & right_bits[ids])
        for bits, ids in zip(left_bits, right_ids_by_left)
    )
    return np.concatenate([counts.sum(axis=1, dtype=np.int64) for counts in popcounts])


def _pack_bitsets(key_indices: Ragged, num_keys: int) -> np.ndarray:
    matrix = np.zeros((len(key_indices), -(-num_keys // 64) * 64), bool)
    matrix[key_indices.owners(), key_indices.values] = True
    return np.packbits(matrix, axis=1).view(np.uint64)
