"""Splitting and hashing a batch of texts inside a task.

Most words of a batch are repeats. Operators therefore work on its distinct words and look the results up.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylens.llm.ragged import Ragged

TOKEN_ID_DTYPE = np.dtype("<u4")
STRETCH_BYTES = 128 * 2**20

# Working arrays take some tens of bytes per byte of text.
_SLICE_BYTES = 2**20
_WORDS_PER_CALL = 256

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of ``column``. A longer value is never cut."""
    for batch in batches:
        slice_numbers = Ragged.of_binary(batch[column]).offsets[:-1] // _SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_numbers, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """The distinct words between ASCII white space, and each text as a list of their numbers."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    encoded = flat.dictionary_encode()
    numbers = Ragged.of_lengths(
        encoded.indices.to_numpy(), pc.list_value_length(parts).to_numpy()
    )
    return encoded.dictionary, numbers.where(pc.binary_length(flat).to_numpy() > 0)


def to_code_points(strings: pa.Array) -> Ragged:
    """Each string as a list of its characters' numbers."""
    wide = Ragged.of_binary(strings).values.tobytes().decode().encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(wide, "<u4"), pc.utf8_length(strings).to_numpy()
    )


def map_code_points(
    points: np.ndarray, describe: Callable[[str], int], dtype: type
) -> np.ndarray:
    """``describe`` of each code point, called once for each distinct one."""
    counts = np.bincount(points)
    present = np.flatnonzero(counts)
    table = np.zeros(len(counts), dtype)
    table[present] = [describe(chr(point)) for point in present.tolist()]
    return table.take(points)


def normalize_and_pad_words(words: pa.Array) -> Ragged:
    """The code points of each word's letters in lower case, between two spaces. Other characters are left out."""
    points = to_code_points(words)
    folded = map_code_points(
        points.values,
        lambda sign: ord(sign.lower()[0]) if sign.isalpha() else 0,
        np.uint32,
    )
    letters = points.holding(folded).where(folded > 0)
    padded = np.full(len(letters.values) + 2 * len(letters), ord(" "), np.uint32)
    padded[np.arange(len(letters.values)) + 2 * letters.owners() + 1] = letters.values
    return Ragged.of_lengths(padded, letters.lengths + 2)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers in which every bit depends on all the others."""
    mixed = numbers.astype(np.uint64) + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_lists(lists: Ragged) -> np.ndarray:
    """A 64-bit hash of each list of unsigned numbers, which depends on their order."""
    return lists.holding(
        mix64(lists.places().view(np.uint64) * _GOLDEN_RATIO + lists.values)
    ).sums(np.uint64)


def hash_windows(lists: Ragged, width: int) -> Ragged:
    """For lists of unsigned numbers, a hash of every ``width`` consecutive ones. Shorter lists have none."""
    count = max(len(lists.values) - width + 1, 0)
    combined = lists.values[:count].astype(np.uint64)
    for shift in range(1, width):
        combined *= _FIRST_MULTIPLIER
        combined += lists.values[shift : shift + count]
    lengths = np.maximum(lists.lengths - width + 1, 0)
    runs = np.column_stack([lengths, lists.lengths - lengths]).ravel()
    inside_one_list = np.repeat(np.tile([True, False], len(lists)), runs)[:count]
    return Ragged.of_lengths(mix64(combined[inside_one_list]), lengths)


def encode_by_word(
    batches: Iterable[pa.RecordBatch],
    split: Callable[[pa.Array], tuple[pa.Array, Ragged]],
    encode: Callable[[list], list[list[int]]],
) -> Iterator[tuple[pa.Array, Ragged]]:
    """The ``doc_id`` values and token ids of consecutive slices of the batches.

    ``split`` cuts texts into words that can be encoded apart, as ``split_words`` does. ``encode`` sees each distinct
    word only once for every stretch of about 128 MB of text.
    """
    slices = slice_batches(batches)
    while stretch := _read_next_chunk(slices, split):
        yield from _encode_chunk(stretch, encode)
        stretch.clear()
        # Arrow would otherwise keep the freed memory for as long as this worker waits for another task.
        pa.default_memory_pool().release_unused()


def _read_next_chunk(
    slices: Iterator[pa.RecordBatch], split: Callable
) -> list[tuple[pa.Array, pa.Array, Ragged]]:
    stretch, size = [], 0
    for batch in slices:
        # A copy of the ids lets go of the buffer that they share with the texts.
        stretch.append((pa.concat_arrays([batch["doc_id"]]), *split(batch["text"])))
        size += batch.nbytes
        if size >= STRETCH_BYTES:
            break
    return stretch


def _encode_chunk(
    stretch: list[tuple], encode: Callable
) -> Iterator[tuple[pa.Array, Ragged]]:
    words = (
        pa.chunked_array([distinct for _, distinct, _ in stretch])
        .dictionary_encode()
        .combine_chunks()
    )
    ids = _encode_words(words.dictionary, encode)
    places = words.indices
    for doc_ids, distinct, numbers in stretch:
        yield doc_ids, numbers.expanded(ids.take(places[: len(distinct)].to_numpy()))
        places = places[len(distinct) :]


def _encode_words(words: pa.Array, encode: Callable[[list], list[list[int]]]) -> Ragged:
    ids, lengths = array("I"), array("I")
    for start in range(0, len(words), _WORDS_PER_CALL):
        lists = encode(
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        ids.extend(chain.from_iterable(lists))
        lengths.extend(map(len, lists))
    return Ragged.of_lengths(np.asarray(ids, TOKEN_ID_DTYPE), np.asarray(lengths))
