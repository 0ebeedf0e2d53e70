"""Heuristic labeling functions and hashed features for the quality classifier.

Both are based on word shapes and are language-agnostic.
"""

import unicodedata
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import IntFlag

import numpy as np
import pyarrow as pa

from staylens.llm.ragged import Ragged
from staylens.llm.words import (
    to_code_points,
    hash_lists,
    map_code_points,
    mix64,
    split_words,
)

# Each feature family (words, word shapes and shape bigrams) is hashed into its own range of buckets.
_NUM_FEATURE_FAMILIES = 3
_FEATURES_PER_FAMILY = 1024
FEATURE_COUNT = _NUM_FEATURE_FAMILIES * _FEATURES_PER_FAMILY

_SHORT_WORD_LETTERS = 3
_RECENT_WORDS = 4


class CharFlags(IntFlag):
    """Bit flags for the character classes present in a word."""

    SMALL = 1
    CAPITAL = 2
    DIGIT = 4
    STOP = 8
    PAUSE = 16
    EXCLAMATION = 32
    SYMBOL = 64


# Each function votes 1 (good) or -1 (bad) if its predicate holds for a text's word ratios, and abstains otherwise.
LABELING_FUNCTIONS: Mapping[
    str, tuple[int, Callable[[Mapping[str, np.ndarray]], np.ndarray]]
] = {
    "symbol_heavy": (-1, lambda ratio: ratio["with_symbol"] > 0.25),
    "few_plain_words": (-1, lambda ratio: ratio["plain"] < 0.65),
    "few_letters": (-1, lambda ratio: ratio["without_letter"] > 0.3),
    "shouting": (-1, lambda ratio: ratio["in_capitals"] > 0.4),
    "exclaiming": (-1, lambda ratio: ratio["exclaimed"] > 0.3),
    "stuttering": (-1, lambda ratio: ratio["same_as_last"] > 0.3),
    "looping": (-1, lambda ratio: ratio["recently_used"] > 0.45),
    "no_function_words": (
        -1,
        lambda ratio: (ratio["short"] < 0.05) & (ratio["first"] < 1 / 30),
    ),
    "plain_and_varied": (
        1,
        lambda ratio: (ratio["plain"] > 0.8) & (ratio["recently_used"] < 0.25),
    ),
    "in_sentences": (
        1,
        lambda ratio: (ratio["ends_sentence"] > 0.02)
        & (ratio["plain"] - ratio["same_as_last"] > 0.7),
    ),
    "function_words": (
        1,
        lambda ratio: (ratio["short"] > 0.15)
        & (ratio["plain"] - ratio["recently_used"] > 0.6),
    ),
}


@dataclass(frozen=True)
class Signals:
    """The dictionary-encoded ``words`` of a batch of texts, with each distinct word's hash, flags and letter count."""

    words: Ragged
    hashes: np.ndarray
    kinds: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Signals":
        """Split the texts on whitespace and compute the attributes of each distinct word."""
        vocabulary, words = split_words(texts)
        code_points = to_code_points(vocabulary)
        char_flags = map_code_points(code_points.values, _classify_char, np.uint8)
        word_flags = np.bitwise_or.reduceat(
            np.append(char_flags, np.uint8(0)), code_points.offsets[:-1]
        )
        letter_counts = code_points.holding(
            char_flags & int(CharFlags.SMALL | CharFlags.CAPITAL) > 0
        ).sums()
        return cls(words, hash_lists(code_points), word_flags, letter_counts)

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per entry in ``LABELING_FUNCTIONS``."""
        is_plain = self._has(CharFlags.SMALL) & ~self._has(
            CharFlags.DIGIT | CharFlags.SYMBOL
        )
        vocabulary_masks = {
            "plain": is_plain,
            "short": is_plain & (self.letters <= _SHORT_WORD_LETTERS),
            "ends_sentence": is_plain
            & self._has(CharFlags.STOP | CharFlags.EXCLAMATION),
            "with_symbol": self._has(CharFlags.SYMBOL),
            "without_letter": self.letters == 0,
            "in_capitals": (self.letters > 1) & ~self._has(CharFlags.SMALL),
            "exclaimed": self._has(CharFlags.EXCLAMATION),
        }
        word_masks = {
            name: mask.take(self.words.values)
            for name, mask in vocabulary_masks.items()
        } | {
            "first": self.words.places() == 0,
            "same_as_last": self._repeats(1),
            "recently_used": np.logical_or.reduce(
                [self._repeats(offset + 1) for offset in range(_RECENT_WORDS)]
            ),
        }
        ratios = {name: self.mean_per_text(mask) for name, mask in word_masks.items()}
        return np.column_stack(
            [
                vote * predicate(ratios)
                for vote, predicate in LABELING_FUNCTIONS.values()
            ]
        ).astype(np.int8)

    def features(self) -> list[np.ndarray]:
        """Return the feature index of every word in the texts, as one array per feature family."""
        word_ids = self.words.values
        length_bucket = np.digitize(
            self.letters, [1, 2, _SHORT_WORD_LETTERS + 1, 7, 20]
        )
        shapes = self.kinds.astype(np.int64) << 3 | length_bucket
        flags = self.kinds.take(word_ids).astype(np.int32)
        previous_flags = np.where(self.words.places() > 0, np.roll(flags, 1), 0)
        shape_bigrams = previous_flags << 8 | flags << 1 | self._repeats(1)
        families = [
            (self.hashes, word_ids),
            (mix64(shapes), word_ids),
            (mix64(np.arange(2**15)), shape_bigrams),
        ]
        return [
            (family * _FEATURES_PER_FAMILY + hashes % _FEATURES_PER_FAMILY)
            .view(np.int64)
            .take(indices)
            for family, (hashes, indices) in enumerate(families)
        ]

    def mean_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Average ``word_values`` over each text's words, returning 0 for a text with no words."""
        return self.words.holding(word_values).sums(np.float64) / np.maximum(
            self.words.lengths, 1
        )

    def _has(self, flags: CharFlags) -> np.ndarray:
        return self.kinds & int(flags) > 0

    def _repeats(self, lag: int) -> np.ndarray:
        return (self.words.values == np.roll(self.words.values, lag)) & (
            self.words.places() >= lag
        )


def _classify_char(character: str) -> CharFlags:
    if unicodedata.category(character)[0] in "LM":
        return CharFlags.CAPITAL if character.isupper() else CharFlags.SMALL
    if character.isdigit():
        return CharFlags.DIGIT
    if character in ".?。":
        return CharFlags.STOP
    if character == "!":
        return CharFlags.EXCLAMATION
    return (
        CharFlags.PAUSE if character in ",;:'\"()-–—‘’“”„«»¿¡、，" else CharFlags.SYMBOL
    )
