"""Build word shingle sets, ordered by ascending document frequency across the corpus.

One row per shingle would shuffle many times the size of the corpus. Instead, texts are hash-partitioned into chunks of
a few megabytes. Each chunk sends a four-byte fingerprint per distinct shingle to the reducer responsible for it, and
gets the totals back in the same order. With this pre-aggregation, even a shingle shared by a third of all texts
reaches its reducer only once per chunk.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.ragged import Ragged
from staylens.llm.words import (
    slice_batches,
    hash_lists,
    mix64,
    split_words,
    hash_windows,
)
from staylens.session import get_shuffle_partitions

_CHUNK_BYTES = 4 * 2**20

# A shingle's key is its frequency bucket followed by 58 bits of its hash, so keys sort rarest first.
_HASH_BITS = 58


def prefix_lengths(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the prefix length each set needs for prefix filtering to find all matches at or above the threshold."""
    return sizes - (sizes * threshold_pct + 99) // 100 + 1


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's distinct shingles of ``width`` words after ASCII lowercasing. A shorter text is one shingle."""
    vocabulary, word_ids = split_words(pc.ascii_lower(texts))
    word_hashes = word_ids.looked_up(hash_lists(Ragged.of_binary(vocabulary)))
    sets = [np.sort(windows) for windows in hash_windows(word_hashes, width)]
    short_indices = np.flatnonzero(
        (word_hashes.lengths > 0) & (word_hashes.lengths < width)
    )
    for index, text_hash in zip(
        short_indices, hash_lists(word_hashes.take(short_indices))
    ):
        sets[index] = np.array([text_hash])
    sorted_sets = Ragged.of_lengths(
        np.concatenate(sets), [len(hashes) for hashes in sets]
    )
    return sorted_sets.where(
        (sorted_sets.values != np.roll(sorted_sets.values, 1))
        | (sorted_sets.places() == 0)
    )


def build_frequency_ordered_sets(
    texts: DataFrame, total_bytes: int, width: int, threshold_pct: int
) -> DataFrame:
    """Build a frequency-ordered shingle set for each of the distinct ``texts``, keyed by ``digest``.

    Returns ``digest``, the set ``size``, its ``shared`` keys and its ``family``.

    Shingles unique to one text sort first and cannot match, so ``shared`` lists only the others, as ascending packed
    64-bit keys. It is null if none of them falls within the prefix, in which case the text has no near-duplicate.
    ``family`` is a MinHash signature, which similar sets tend to share.
    """
    num_chunks = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(total_bytes / _CHUNK_BYTES),
    )

    def shingle_chunk(chunk: pa.Table) -> Ragged:
        parts = [
            build_shingle_sets(batch["text"], width)
            for batch in slice_batches(chunk.to_batches())
        ]
        return Ragged.of_lengths(
            *map(np.concatenate, zip(*((part.values, part.lengths) for part in parts)))
        )

    def count_shingles(chunk: pa.Table) -> pa.Table:
        hashes, counts = np.unique(shingle_chunk(chunk).values, return_counts=True)
        reducer_ids, lengths = np.unique(
            (hashes >> 32) * num_chunks >> 32, return_counts=True
        )
        fingerprints = Ragged.of_lengths(hashes.astype(np.uint32), lengths)
        return pa.table(
            {
                "counter": reducer_ids.astype(np.int64),
                "sender": np.full(len(reducer_ids), chunk["parcel"][0].as_py()),
                "tags": fingerprints.to_binary(),
                "counts": fingerprints.holding(counts.astype(np.float32)).to_binary(),
            }
        )

    def sort_by_frequency(chunk: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets = shingle_chunk(chunk)
        buckets = Ragged.of_buffers(
            frequencies.sort_by("counter")["classes"].to_pylist()
        ).values
        buckets = buckets[np.unique(sets.values, return_inverse=True)[1]]
        keys = sets.holding(
            buckets.astype(np.uint64) << _HASH_BITS | sets.values >> 64 - _HASH_BITS
        ).where(buckets > 0)
        candidate_mask = (keys.lengths > 0) & (
            sets.lengths - keys.lengths < prefix_lengths(sets.lengths, threshold_pct)
        )
        shared = [
            np.sort(set_keys) if is_candidate else None
            for set_keys, is_candidate in zip(keys, candidate_mask)
        ]
        return pa.table(
            {
                "digest": chunk["digest"],
                "size": sets.lengths,
                "shared": pa.array(
                    [
                        None if set_keys is None else set_keys.tobytes()
                        for set_keys in shared
                    ],
                    pa.binary(),
                ),
                "family": pa.array(
                    [
                        None if set_keys is None else _minhash_signature(set_keys)
                        for set_keys in shared
                    ],
                    pa.int64(),
                ),
            }
        )

    chunks = texts.select(
        F.pmod(F.xxhash64("digest"), F.lit(num_chunks)).alias("parcel"),
        "digest",
        "text",
    )
    partial_counts = chunks.groupBy("parcel").applyInArrow(
        count_shingles, "counter long, sender long, tags binary, counts binary"
    )
    frequencies = partial_counts.groupBy("counter").applyInArrow(
        _compute_frequency_buckets, "counter long, sender long, classes binary"
    )
    cogrouped = chunks.groupBy("parcel").cogroup(frequencies.groupBy("sender"))
    return cogrouped.applyInArrow(
        sort_by_frequency, "digest binary, size long, shared binary, family long"
    )


def _compute_frequency_buckets(messages: pa.Table) -> pa.Table:
    """Map each fingerprint's total count to a log2 bucket: 0 for one text, 1 for two, 2 for up to four and so on.

    Shingles with colliding fingerprints are counted together. This changes their sort order, but consistently across
    all texts.
    """
    fingerprints = Ragged.of_binary(messages["tags"].combine_chunks(), np.uint32)
    counts = Ragged.of_binary(messages["counts"].combine_chunks(), np.float32)
    inverse = np.unique(fingerprints.values, return_inverse=True)[1]
    buckets = np.ceil(np.log2(np.bincount(inverse, counts.values))).astype(np.uint8)
    return messages.select(["counter", "sender"]).append_column(
        "classes", fingerprints.holding(buckets[inverse]).to_binary()
    )


def _minhash_signature(keys: np.ndarray) -> int:
    """Combine two MinHash values into a single integer."""
    hashes = mix64(keys)
    return int(hashes.min() ^ mix64(hashes).min()) >> 1
