"""Applying a tokenizer of the tokenizers library to distinct words, where that gives the ids of whole texts."""

import os
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from staylens.llm.ragged import Ragged
from staylens.llm.words import split_words


class WordTokenizer:
    """Encodes words apart if the tokenizer drops the white space between them. Otherwise a whole text is one word.

    Two shortcuts are taken if a probe shows that they leave its ids unchanged. Words are stripped of a first capital
    and of a stop or comma, which makes fewer distinct ones. And words of a-z go straight to the tokenizer's model,
    which takes a quarter of the time of normalising and splitting them first.
    """

    def __init__(self, definition: str):
        # A task has one core, which the library's own threads would only compete for.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.id_count = self._tokenizer.get_vocab_size()

        probes = [
            "wordiest",
            "wordiest wordiest\n wordiest ",
            "Wordiest, Word..",
            "wordiest , word ..",
        ]
        word, three_words, sentence, stripped = self._encoded_in_full(probes)
        self._drops_space = three_words == 3 * word
        self._can_strip = sentence == stripped
        self._can_skip_to_model = word == self._encoded_by_model(probes[0])

    def split(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """The distinct words, and each text as a list of their numbers."""
        if not self._drops_space:
            distinct = texts.dictionary_encode()
            return distinct.dictionary, Ragged(
                distinct.indices.to_numpy(), np.arange(len(texts) + 1)
            )
        return split_words(_prenormalize_texts(texts) if self._can_strip else texts)

    def encode(self, words: list[str]) -> list[Sequence[int]]:
        """The ids of each word."""
        if not self._drops_space:
            # One at a time, as the library's own result takes many times the room of the ids.
            return [array("I", *self._encoded_in_full([text])) for text in words]
        plain = [
            self._can_skip_to_model
            and word.isascii()
            and word.isalpha()
            and word.islower()
            for word in words
        ]
        others = iter(
            self._encoded_in_full(
                [word for word, is_plain in zip(words, plain) if not is_plain]
            )
        )
        return [
            self._encoded_by_model(word) if is_plain else next(others)
            for word, is_plain in zip(words, plain)
        ]

    def _encoded_in_full(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encoded_by_model(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]


def _prenormalize_texts(texts: pa.Array) -> pa.Array:
    """The texts with A-Z lowered after a space or line feed, and a space between a-z and a stop or comma."""
    raw = Ragged.of_binary(texts)
    data = raw.values.copy()
    before = np.roll(raw.values, 1)
    before[raw.offsets[:-1][raw.lengths > 0]] = ord(" ")
    begins_word = (before == ord(" ")) | (before == ord("\n"))
    # A capital before a combining accent stays, since the two may compose differently in lower case.
    is_bare_capital = (
        (data >= ord("A")) & (data <= ord("Z")) & (np.roll(data, -1) < 128)
    )
    data[begins_word & is_bare_capital] += ord("a") - ord("A")
    gaps = np.flatnonzero(
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((data == ord(".")) | (data == ord(",")))
    )
    spaced = Ragged(
        np.insert(data, gaps, ord(" ")),
        raw.offsets + np.searchsorted(gaps, raw.offsets),
    )
    return spaced.to_binary().view(pa.string())
