"""Toxicity scoring by compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text, and every window of a document is
compressed with both. A window is suspect if its compressed size with the toxic dictionary is small, and smaller than
with the non-toxic one. Both thresholds, and the number of suspect windows that makes a document toxic, are calibrated
on a holdout set.

Toxic documents consist mostly of non-toxic words, which would fill the dictionary if zstandard's own trainer were
used. The toxic dictionary is therefore built from words that are significantly more frequent in toxic examples. For
the same reason a window is one word by default: in a wider one, neighbouring words mask the few bytes saved on an
insult.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.ragged import Ragged
from staylens.llm.shingles import build_shingle_sets
from staylens.llm.tables import select_id_and_text
from staylens.llm.training import fit_logistic, sigmoid, sample_training_examples
from staylens.llm.words import (
    encode_by_word,
    slice_batches,
    normalize_and_pad_words,
    split_words,
)
from staylens.workspace import materialize

_DICTIONARY_WORDS = 8000
_MAX_DICTIONARY_WORD_LENGTH = 64

# A word is toxic if it reaches both thresholds: the log-likelihood ratio of per-class rates against a pooled rate,
# and the lift of its toxic rate over its non-toxic rate.
_MIN_EVIDENCE = 8.0
_MIN_LIFT = 8.0

_CALIBRATION_FOLDS = 3
_L2_PENALTY = 0.1

# Windows are binned by compressed size and bytes saved with the toxic dictionary; the last bin of each is open-ended.
_SIZES, _SAVINGS = 48, 8


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw ``toxic`` and ``ordinary`` (non-toxic) dictionaries, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def window_counts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield document ids and their cumulative window histograms.

        ``counts[doc, size, saving]`` counts windows that compress to at most ``size`` and save at least ``saving``.
        """
        toxic_size = _make_compressed_size_fn(self.toxic)
        ordinary_size = _make_compressed_size_fn(self.ordinary)

        def assign_bin(window: bytes) -> list[int]:
            utf16 = _to_utf16(window)
            size = toxic_size(utf16)
            saving = ordinary_size(utf16) - size
            return [
                min(size, _SIZES - 1) * _SAVINGS + max(0, min(saving, _SAVINGS - 1))
            ]

        for doc_ids, bins in encode_by_word(
            batches, self._windows, lambda windows: [*map(assign_bin, windows)]
        ):
            counts = np.zeros((len(bins), _SIZES, _SAVINGS), np.int32)
            np.add.at(
                counts.ravel(),
                bins.owners() * _SIZES * _SAVINGS + bins.values,
                np.int32(1),
            )
            yield doc_ids, counts.cumsum(1, np.int32)[:, :, ::-1].cumsum(2, np.int32)[
                :, :, ::-1
            ]

    def _windows(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct windows as UTF-32, and each text as a list of indices into them."""
        vocabulary, word_ids = _split_normalized_words(texts)
        is_start = word_ids.places() % self.window_words == 0
        windows = Ragged(
            word_ids.values.view(np.uint32),
            np.append(np.flatnonzero(is_start), len(word_ids.values)),
        )
        encoded = windows.to_binary().dictionary_encode()
        code_points = Ragged.of_binary(encoded.dictionary, np.uint32).expanded(
            Ragged.of_binary(vocabulary, np.uint32)
        )
        return code_points.to_binary(), word_ids.where(is_start).holding(
            encoded.indices.to_numpy()
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The compression dictionaries, suspect-window thresholds and document-level logistic regression ``weights``."""

    dictionaries: CompressionDictionaries
    largest_size: int
    least_saving: int
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    window_words: int = 1,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents, with balanced classes if each has enough rows.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are skipped. Exact duplicates and most
    near-duplicates count once. With no training examples, every text scores 0.5.
    """
    labelled = labels.select("doc_id", (F.col("toxic") == 1).alias("label"))
    examples = materialize(
        _deduplicate_by_minhash(sample_training_examples(docs, labelled, max_examples))
    )
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_FOLDS)) == 0
    doc_freqs = materialize(
        _count_document_frequencies(examples.withColumn("is_spare", is_holdout))
    )

    fold_dicts = _train_dictionaries(doc_freqs.where(~F.col("is_spare")), window_words)
    return ToxicityModel(
        _train_dictionaries(doc_freqs, window_words),
        *_calibrate(fold_dicts, examples.where(is_holdout)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and number of ``suspect_windows``.

    A null text or one without letters has no windows and scores like a short non-toxic text. Rows are scored
    independently without a shuffle, so null and duplicate ids pass through.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, counts in model.dictionaries.window_counts(batches):
            num_suspect = counts[:, model.largest_size, model.least_saving]
            scores = sigmoid(
                _build_features(counts, model.largest_size, model.least_saving)
                @ model.weights
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "score": scores, "suspect_windows": num_suspect}
            )

    return select_id_and_text(docs).mapInArrow(
        score, "doc_id long, score double, suspect_windows int"
    )


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Drop duplicates and most near-duplicates within each label, using two MinHash values.

    Duplicates of a toxic text would otherwise make all its rare words look toxic.
    """

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = build_shingle_sets(batch["text"], 5)
            hashes = np.append(shingles.values.view(np.int64), 0)
            positions = {
                "lowest": shingles.offsets[:-1],
                "highest": shingles.offsets[1:] - 1,
            }
            min_hashes = {
                name: hashes[np.where(shingles.lengths > 0, pos, -1)]
                for name, pos in positions.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **min_hashes}
            )

    signatures = examples.mapInArrow(
        compute_minhashes, "doc_id long, label boolean, lowest long, highest long"
    )
    for hash_col in ("lowest", "highest"):
        signatures = (
            signatures.groupBy("label", hash_col)
            .agg(F.min(F.struct("*")).alias("first"))
            .select("first.*")
        )
    # Safe to broadcast: at most one row per training example.
    return examples.join(F.broadcast(signatures), ["doc_id", "label"], "left_semi")


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``ordinary`` examples containing each ``word``, split by holdout flag ``is_spare``."""

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vocabulary, word_ids = _split_normalized_words(batch["text"])
            doc_word_pairs = (
                pa.array(word_ids.owners() << 32 | word_ids.values).unique().to_numpy()
            )
            doc_rows = batch.select(["is_spare", "label"]).take(doc_word_pairs >> 32)
            yield doc_rows.append_column(
                "word", vocabulary.take(doc_word_pairs & 2**32 - 1)
            )

    doc_words = examples.mapInArrow(
        explode_words, "is_spare boolean, label boolean, word binary"
    )
    return doc_words.groupBy("word", "is_spare").agg(
        F.count_if("label").alias("toxic"),
        F.count_if(~F.col("label")).alias("ordinary"),
    )


def _train_dictionaries(
    doc_freqs: DataFrame, window_words: int
) -> CompressionDictionaries:
    sums = [F.sum(label).alias(label) for label in ("toxic", "ordinary")]
    toxic_total, ordinary_total = (
        (total or 0) + 1 for total in doc_freqs.agg(*sums).first()
    )
    counts = (
        doc_freqs.where(F.length("word") <= 4 * _MAX_DICTIONARY_WORD_LENGTH)
        .groupBy("word")
        .agg(*sums)
    )
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    pooled_rate = (toxic + ordinary) / (toxic_total + ordinary_total)
    llr = sum(
        F.coalesce(count * F.log(count / total / pooled_rate), F.lit(0.0))
        for count, total in ((toxic, toxic_total), (ordinary, ordinary_total))
    )
    is_toxic = (llr >= _MIN_EVIDENCE) & (
        toxic / toxic_total >= _MIN_LIFT * ordinary / ordinary_total
    )

    def build_dict(condition: Column, count: Column) -> bytes:
        top_words = (
            counts.where(condition)
            .orderBy(count.desc(), "word")
            .select("word")
            .take(_DICTIONARY_WORDS)
        )
        # Put the most frequent words last, where back-references are cheapest.
        return b"".join(_to_utf16(row.word) for row in reversed(top_words))

    return CompressionDictionaries(
        build_dict(is_toxic, toxic),
        build_dict(~is_toxic & (ordinary > 0), ordinary),
        window_words,
    )


def _calibrate(
    dictionaries: CompressionDictionaries, examples: DataFrame
) -> tuple[int, int, np.ndarray]:
    """Grid-search the size and saving thresholds, and return the pair with the lowest log loss and its weights."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, counts in dictionaries.window_counts(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "counts": [histogram.tobytes() for histogram in counts],
                }
            )

    histograms = examples.mapInArrow(count_windows, "doc_id long, counts binary").join(
        examples.drop("text"), "doc_id"
    )
    table = histograms.toArrow().sort_by("doc_id")
    counts = Ragged.of_binary(
        table["counts"].combine_chunks(), np.int32
    ).values.reshape(-1, _SIZES, _SAVINGS)
    is_toxic = table["label"].to_numpy().astype(float)

    def fit_candidate(size: int, saving: int) -> tuple[float, int, int, np.ndarray]:
        features = _build_features(counts, size, saving)
        weights = fit_logistic(features, is_toxic, _L2_PENALTY)
        return (
            np.logaddexp(0, (1 - 2 * is_toxic) * (features @ weights)).sum(),
            size,
            saving,
            weights,
        )

    return min(
        fit_candidate(size, saving)
        for size in range(_SIZES)
        for saving in range(1, _SAVINGS)
    )[1:]


def _build_features(counts: np.ndarray, max_size: int, min_saving: int) -> np.ndarray:
    """Return an intercept and the log-scaled count and percentage of suspect windows.

    All texts without suspect windows therefore get the same score.
    """
    num_suspect = counts[:, max_size, min_saving]
    num_total = counts[:, -1, 0]
    return np.column_stack(
        [
            np.ones(len(counts)),
            np.log1p(num_suspect),
            np.log1p(100 * num_suspect / (num_total + 1)),
        ]
    )


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the normalised vocabulary (lowercase letters, space-padded, UTF-32) and each text's indices into it."""
    vocabulary, word_ids = split_words(texts)
    normalized = normalize_and_pad_words(vocabulary)
    encoded = normalized.to_binary().dictionary_encode()
    has_letters = normalized.lengths.take(word_ids.values) > 2
    return encoded.dictionary, word_ids.where(has_letters).looked_up(
        encoded.indices.to_numpy()
    )


def _to_utf16(utf32: bytes) -> bytes:
    """Convert UTF-32 to UTF-16. At two bytes per letter, even short words reach zstandard's minimum match length."""
    return utf32.decode("utf-32-le").encode("utf-16-le")


def _make_compressed_size_fn(dictionary: bytes) -> Callable[[bytes], int]:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=6,
        search_log=5,
        window_log=20,
        hash_log=18,
        chain_log=20,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return lambda window: len(compress(window))
