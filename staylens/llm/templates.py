"""Tokenize texts into templates: words, with typed placeholders for numbers, names and units."""

import unicodedata
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylens.llm.ragged import Ragged
from staylens.llm.words import (
    to_code_points,
    hash_lists,
    map_code_points,
    mix64,
    split_words,
    hash_windows,
)

# Numbers that questions commonly spell out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and others. Each also matches with a plural "s" suffix.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet
    yard mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter millilitre liter litre cup
    pint quart gallon sec second min minute h hr hour day week month year mph kph cent dollar euro yen rupee usd eur
    gbp percent degree celsius fahrenheit kelvin watt volt joule calorie kb mb gb tb
""".split()

# A template with fewer fixed words, such as a row of figures or a headline, would match unrelated text.
_MIN_FIXED_WORDS = 3


class TokenType(IntEnum):
    """The type of a token. All but ``WORD`` are template slots, whose values may vary within the same question."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


class _CharClass(IntEnum):
    OTHER = 0
    POINT = 1
    DIGIT = 2
    CAPITAL = 3
    LETTER = 4
    IDEOGRAPH = 5


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: the ``hashes`` of the case-folded tokens, and their token types (``kinds``)."""

    hashes: Ragged
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts into runs of letters, single ideographs, and numbers, including internal periods and commas.

        Other characters are skipped. A word starting with an uppercase letter followed by a lowercase one counts as a
        name regardless of its position, so a passage is tokenized the same way whatever precedes it.
        """
        vocabulary, word_ids = split_words(texts)
        hashes, token_types = _tokenize_words(vocabulary)
        token_ids = word_ids.expanded(hashes.holding(np.arange(len(token_types))))
        return cls(
            token_ids.looked_up(hashes.values), token_types.take(token_ids.values)
        )

    def windows(self, width: int) -> tuple[Ragged, Ragged]:
        """Return the verbatim and template hashes of each text's sliding windows of ``width`` tokens."""
        placeholders = mix64(np.arange(len(TokenType))).take(self.kinds)
        template = self.hashes.holding(
            np.where(self.kinds == TokenType.WORD, self.hashes.values, placeholders)
        )
        return hash_windows(self.hashes, width), hash_windows(template, width)

    def is_telling(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Check whether each window at ``starts`` has a slot and enough fixed words to be a distinctive template."""
        num_fixed = (
            self.kinds[starts[:, None] + np.arange(width)] == TokenType.WORD
        ).sum(axis=1)
        return (num_fixed >= _MIN_FIXED_WORDS) & (num_fixed < width)

    def slots(self, starts: np.ndarray, width: int) -> Ragged:
        """Return the token indices of the slots in each window at ``starts``."""
        indices = (starts[:, None] + np.arange(width)).ravel()
        return Ragged(indices, np.arange(len(starts) + 1) * width).where(
            self.kinds[indices] != TokenType.WORD
        )


def _tokenize_words(words: pa.Array) -> tuple[Ragged, np.ndarray]:
    # Normalize the German sharp s, the only common letter that expands to two characters when uppercased.
    code_points = to_code_points(pc.replace_substring(words, "ß", "ss"))
    char_classes = map_code_points(code_points.values, _classify_char, np.uint8)
    is_word_start = np.zeros(len(char_classes) + 1, bool)
    is_word_start[code_points.offsets] = True
    is_interior = ~is_word_start[:-1] & ~is_word_start[1:]
    is_digit = char_classes == _CharClass.DIGIT
    is_digit |= (
        (char_classes == _CharClass.POINT)
        & is_interior
        & np.roll(is_digit, 1)
        & np.roll(is_digit, -1)
    )
    is_letter = (char_classes == _CharClass.CAPITAL) | (
        char_classes == _CharClass.LETTER
    )
    in_token = is_digit | is_letter | (char_classes == _CharClass.IDEOGRAPH)
    continues_token = (
        is_digit & np.roll(is_digit, 1) | is_letter & np.roll(is_letter, 1)
    ) & ~is_word_start[:-1]

    starts = np.flatnonzero(in_token & ~continues_token)
    casefolded = map_code_points(
        code_points.values[in_token],
        lambda character: ord(character.casefold()[0]),
        np.uint32,
    )
    hashes = hash_lists(
        Ragged(
            casefolded,
            np.append(np.flatnonzero(~continues_token[in_token]), len(casefolded)),
        )
    )

    is_number = is_digit[starts] | _is_in_vocabulary(hashes, NUMBER_WORDS)
    is_unit = _is_in_vocabulary(hashes, [*UNITS, *(f"{unit}s" for unit in UNITS)])
    is_name = (char_classes[starts] == _CharClass.CAPITAL) & np.roll(
        continues_token & (char_classes == _CharClass.LETTER), -1
    )[starts]
    token_types = np.select(
        [is_number, is_unit, is_name],
        [TokenType.NUMBER, TokenType.UNIT, TokenType.NAME],
        TokenType.WORD,
    )
    return Ragged(
        hashes, np.searchsorted(starts, code_points.offsets)
    ), token_types.astype(np.uint8)


def _classify_char(character: str) -> _CharClass:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _CharClass.IDEOGRAPH
    if category[0] in "LM":
        return _CharClass.CAPITAL if character.isupper() else _CharClass.LETTER
    if category[0] == "N":
        return _CharClass.DIGIT
    return _CharClass.POINT if character in ".," else _CharClass.OTHER


def _is_in_vocabulary(hashes: np.ndarray, vocabulary: list[str]) -> np.ndarray:
    vocabulary_hashes = np.sort(hash_lists(to_code_points(pa.array(vocabulary))))
    return (
        vocabulary_hashes.take(np.searchsorted(vocabulary_hashes, hashes), mode="clip")
        == hashes
    )
