"""Language identification with bit-sliced Bloom filters of character n-grams.

There is one Bloom filter per language, all with the same size and hash functions, and each slot stores one bit per
filter. A few lookups and a bitwise AND thus return the mask of all languages that contain an n-gram. A text's hits are
counted per language and corrected for each filter's false positive rate, and the top-scoring language is predicted.

An n-gram is added to a language's filter only if its frequency there is at least a quarter of its highest frequency in
any language. Otherwise, quotations and boilerplate in a large sample would add every n-gram to every filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.ragged import Ragged
from staylens.llm.tables import select_id_and_text
from staylens.llm.training import sample_training_examples
from staylens.llm.words import (
    slice_batches,
    normalize_and_pad_words,
    split_words,
    hash_windows,
)
from staylens.workspace import materialize

UNDETERMINED = "und"

_NGRAM_LENGTHS = (3, 5)
_MIN_RELATIVE_FREQUENCY = 0.25

# Each hash function is a separate bit range of the n-gram's 64-bit hash.
_SLOT_BITS = 21
_PROBE_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)
_NUM_SLOTS = 2**_SLOT_BITS


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, in ascending order. ``slices`` has one row per slot and one bit per language."""

    languages: list[str]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        columns = (
            self.slices[:, index // 8] & 128 >> index % 8
            for index in range(len(self.languages))
        )
        return (
            np.array([np.count_nonzero(column) for column in columns])
            / (_NUM_SLOTS + 1)
        ) ** len(_PROBE_SHIFTS)

    def popcounts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hit count per language and its total n-gram count."""
        vocabulary, words = split_words(texts)
        per_word = np.zeros((len(vocabulary), len(self.languages) + 1), np.int32)
        for ngrams in _hash_ngrams(vocabulary):
            slots = (
                (ngrams.values >> shift & _NUM_SLOTS - 1).view(np.int64)
                for shift in _PROBE_SHIFTS
            )
            masks = np.bitwise_and.reduce(
                [self.slices.take(slot, axis=0) for slot in slots]
            )
            per_word[:, :-1] += ngrams.holding(
                np.unpackbits(masks, axis=1, count=len(self.languages))
            ).sums(np.int32)
            per_word[:, -1] += ngrams.lengths
        per_text = words.looked_up(per_word).sums()
        return per_text[:, :-1], per_text[:, -1]


def train_language_filters(
    docs: DataFrame, max_examples: int = 20_000
) -> LanguageFilters:
    """Train the filters on the ``text`` and ``lang`` of at most ``max_examples`` rows, balanced across languages.

    Rows with a null ``lang`` or ``doc_id`` are skipped, as are languages whose examples contain no letters.
    The filters use 2 MB per eight languages.
    """
    examples = sample_training_examples(
        docs, docs.select("doc_id", F.col("lang").alias("label")), max_examples
    )
    partial_counts = examples.select("label", "text").mapInArrow(
        _count_ngrams, "label string, gram long, count double"
    )
    counts = materialize(
        partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
    )
    totals = dict(sorted(counts.groupBy("label").sum("count").collect()))

    language_index = (
        F.array_position(
            F.lit(list(totals)).cast("array<string>"), F.col("label")
        ).cast("int")
        - 1
    )
    frequency = (
        F.col("count")
        / F.lit(list(totals.values())).cast("array<double>")[language_index]
    )
    frequencies = counts.withColumn(
        "relative_rate", frequency / F.max(frequency).over(Window.partitionBy("gram"))
    )
    slots = F.array(
        *(
            F.shiftright("gram", shift).bitwiseAND(_NUM_SLOTS - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    set_bits = frequencies.where(
        F.col("relative_rate") >= _MIN_RELATIVE_FREQUENCY
    ).select(F.explode(slots).alias("slot"), language_index.alias("language"))
    # The collect is bounded: at most one row per byte of the filters.
    nonzero_bytes = set_bits.groupBy("slot", F.expr("language div 8")).agg(
        F.bit_or(F.expr("shiftright(128, language % 8)"))
    )
    slot_indices, byte_indices, masks = (
        column.to_numpy() for column in nonzero_bytes.toArrow().columns
    )
    slices = np.zeros((_NUM_SLOTS, len(totals) // 8 + 1), np.uint8)
    slices[slot_indices, byte_indices] = masks
    return LanguageFilters(list(totals), slices)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``, the corrected n-gram hit rate for that language.

    Ties go to the first language. A null text or one without letters gets ``und`` with score 0, as does every text if
    ``filters`` has no languages. Rows are scored independently with no shuffle, so null and duplicate ids pass through.
    """
    fp_rates = filters.false_positive_rates()
    labels = pa.array([*filters.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hit_counts, ngram_counts = filters.popcounts(batch["text"])
            hit_rates = np.maximum(
                hit_counts / np.maximum(ngram_counts, 1)[:, None] - fp_rates, 0
            ) / (1 - fp_rates)
            label_scores = np.column_stack(
                [hit_rates, np.where(ngram_counts == 0, np.inf, -np.inf)]
            )
            predictions = labels.take(label_scores.argmax(axis=1))
            scores = hit_rates.max(axis=1, initial=0.0)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    return select_id_and_text(docs).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _hash_ngrams(words: pa.Array) -> list[Ragged]:
    """Hash the n-grams of each word's lowercased, space-padded letters, returning one array per n-gram length."""
    letters = normalize_and_pad_words(words)
    return [hash_windows(letters, length) for length in _NGRAM_LENGTHS]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].dictionary_encode()
        for label_index, label in enumerate(labels.dictionary):
            for chunk in slice_batches(
                [batch.filter(labels.indices.to_numpy() == label_index)]
            ):
                vocabulary, words = split_words(chunk["text"])
                word_counts = np.bincount(words.values, minlength=len(vocabulary))
                for ngrams in _hash_ngrams(vocabulary):
                    distinct, inverse = np.unique(
                        ngrams.values.view(np.int64), return_inverse=True
                    )
                    counts = np.bincount(inverse, word_counts[ngrams.owners()]).astype(
                        np.float64
                    )
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(distinct)),
                            "gram": distinct,
                            "count": counts,
                        }
                    )
