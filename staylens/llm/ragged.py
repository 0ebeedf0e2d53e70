"""Ragged arrays: variable-length lists in one flat NumPy array, for vectorized processing of document batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose list ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The lists cover all the values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive lists of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_buffers(
        cls, buffers: Sequence[bytes], dtype: DTypeLike = np.uint8
    ) -> "Ragged":
        """Build one list from each buffer of packed ``dtype`` values."""
        byte_lengths = np.fromiter(map(len, buffers), np.int64, len(buffers))
        return cls.of_lengths(
            np.frombuffer(b"".join(buffers), dtype),
            byte_lengths // np.dtype(dtype).itemsize,
        )

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """View an Arrow string or binary array as lists of packed ``dtype`` values."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def looked_up(self, table: np.ndarray) -> "Ragged":
        """Replace each value with the entry it indexes in the lookup table."""
        return self.holding(table.take(self.values, axis=0))

    def expanded(self, table: "Ragged") -> "Ragged":
        """Flat-map each value to the list it indexes in ``table``."""
        gathered = table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at the given indices."""
        starts = self.offsets[:-1].take(indices)
        lengths = self.offsets[1:].take(indices) - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        value_indices = np.repeat(starts - offsets[:-1], lengths)
        value_indices += np.arange(len(value_indices))
        return Ragged(self.values.take(value_indices, axis=0), offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each list by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Return the sum of each list, or zero for an empty list."""
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array, packing each list into one element."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.ravel()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
