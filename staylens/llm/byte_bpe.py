"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid. A piece of text is split in half, each half is encoded recursively, and the results are joined
by re-encoding a window around the boundary. The window grows until it is compatible with the tokens on both sides.

The result is identical to running BPE on the whole piece. Two tokens are compatible if encoding their concatenated
bytes returns the same two tokens. Adjacent tokens in any encoding are compatible. Conversely, if all adjacent pairs are
compatible, the first merge across a token boundary would also occur in that pair alone, so no such merge exists.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from staylens.llm.ragged import Ragged
from staylens.llm.tables import select_id_and_text
from staylens.llm.words import TOKEN_ID_DTYPE, encode_by_word, slice_batches

Ranks = Mapping[bytes, int]
Tokens = tuple[bytes, ...]

# Contractions; letters, digits or symbols with an optional leading space; whitespace. Matches are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"
_LEAF_BYTES = 4
_LEAF_IDS = 4096
_CACHE_SIZE = 2**16
_MAX_CACHED_LENGTH = 32

# Runs of one character merge into tokens of power-of-two length. An unaligned split would shift all subsequent tokens.
_SPLIT_ALIGNMENT = 64


def load_ranks(path: str | Path) -> Ranks:
    """Read a rank file: a Base64 token and its id on each line. Tokens with lower ids are merged first."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``n_tokens`` and ``token_ids`` packed as little-endian uint32 values.

    There are no special tokens. Null or empty text yields no tokens. Rows are encoded independently without a shuffle,
    so null and duplicate document ids are preserved.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(ranks)
        for doc_ids, ids in encode_by_word(
            batches,
            _split_independent_chunks,
            lambda chunks: [*map(encoder.ids, chunks)],
        ):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": ids.lengths,
                    "token_ids": ids.to_binary(),
                }
            )

    return select_id_and_text(docs).mapInArrow(encode, _ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Return the ``encode_documents`` columns plus the ``decoded`` bytes (empty for null or empty ``token_ids``)."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    vocab = Ragged.of_buffers(
        [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
    )

    def decode_ids(ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return vocab.take(ids).values.tobytes()
        return decode_ids(ids[: len(ids) // 2]) + decode_ids(ids[len(ids) // 2 :])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            texts = [
                decode_ids(ids)
                for ids in Ragged.of_binary(batch["token_ids"], TOKEN_ID_DTYPE)
            ]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(
        decode, f"{_ENCODED_SCHEMA}, decoded binary"
    )


class TreeEncoder:
    """Per-task BPE encoder with bounded LRU caches for short halves and boundary windows."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        # This engine's letter and digit classes match tiktoken's; the regex package uses a newer Unicode version.
        self._matches = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._short_half = lru_cache(_CACHE_SIZE)(self.reduced)
        self._short_window = lru_cache(_CACHE_SIZE)(self.merged)

    def ids(self, text: str) -> list[int]:
        """Encode text as token ids. Pieces that are already in the vocabulary are looked up directly."""
        ranks = self._ranks
        pieces = [match.encode() for match, _ in self._matches(text)]
        return [
            ranks[token]
            for piece in pieces
            for token in ((piece,) if piece in ranks else self.reduced(piece))
        ]

    def reduced(self, piece: bytes) -> Tokens:
        """Encode a piece by recursively encoding its halves and joining the results."""
        if len(piece) <= _LEAF_BYTES:
            return self._window(piece)
        encode = self._short_half if len(piece) <= _MAX_CACHED_LENGTH else self.reduced
        half = len(piece) // 2
        split_index = half - half % _SPLIT_ALIGNMENT or half
        return self.joined(encode(piece[:split_index]), encode(piece[split_index:]))

    def joined(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two adjacent spans by re-encoding a window around their boundary."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = self._window(b"".join(left[-n_left:] + right[:n_right]))
            left_ok = (
                n_left >= len(left)
                or window[0] == left[-n_left]
                or self._fit(left[-n_left - 1], window[0])
            )
            right_ok = (
                n_right >= len(right)
                or window[-1] == right[n_right - 1]
                or self._fit(window[-1], right[n_right])
            )
            if left_ok and right_ok:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_ok else 2
            n_right *= 1 if right_ok else 2

    def merged(self, window: bytes) -> Tokens:
        """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties."""
        size, get_rank = len(window), self._ranks.get
        # ends[i] is the end of the token starting at byte i (-1 if none); starts[i] is the start of the one ending at i.
        ends = [*range(1, size + 1), -1]
        starts = list(range(-1, size))
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int, boundary: int, end: int) -> None:
            if (
                start >= 0
                and end >= 0
                and (rank := get_rank(window[start:end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, boundary, end))

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while merge_heap:
            _, start, boundary, end = heapq.heappop(merge_heap)
            if ends[start] == boundary and ends[boundary] == end:
                ends[start], ends[boundary], starts[end] = end, -1, start
                push_candidate(starts[start], start, end)
                push_candidate(start, end, ends[end])
        return tuple([window[start:end] for start, end in enumerate(ends) if end >= 0])

    def _window(self, window: bytes) -> Tokens:
        return (
            self._short_window(window)
            if len(window) <= _MAX_CACHED_LENGTH
            else self.merged(window)
        )

    def _fit(self, left: bytes, right: bytes) -> bool:
        return self._window(left + right) == (left, right)


def _split_independent_chunks(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries; return the distinct chunks and each text's chunk indices.

    Splits at a space or newline after a visible ASCII character, a space before one, and a period or comma after a-z.
    """
    raw = Ragged.of_binary(texts)
    data = raw.values
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_space = data == ord(" ")
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
        | is_lower[:-1] & is_punct[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[raw.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = Ragged(data, offsets).to_binary().dictionary_encode()
    return chunks.dictionary.cast(pa.string()), Ragged(
        chunks.indices.to_numpy(), np.searchsorted(offsets, raw.offsets)
    )
