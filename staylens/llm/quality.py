"""A weakly supervised quality classifier that needs no labeled documents.

Heuristic labeling functions vote on every document (``quality_signals``). A label model estimates their accuracies from
their agreement over the whole corpus (``label_model``). Its posterior labels then train a logistic regression on hashed
features, which also scores the documents on which the labeling functions abstain or conflict.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.label_model import LabelModel
from staylens.llm.quality_signals import FEATURE_COUNT, LABELING_FUNCTIONS, Signals
from staylens.llm.ragged import Ragged
from staylens.llm.tables import (
    select_id_and_text,
    set_default_arrow_batch_size,
    sanitize_text,
)
from staylens.llm.training import fit_logistic, sigmoid, sample_training_examples
from staylens.llm.words import slice_batches
from staylens.workspace import materialize

_L2_PENALTY = 0.05


@dataclass(frozen=True)
class QualityModel:
    """The estimated accuracy of each labeling function by name, and the classifier's ``weights`` and ``bias``."""

    accuracies: dict[str, float]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good, or 0 for a text with no words."""
        signals = Signals.of(texts)
        weighted_sum = signals.mean_per_text(
            sum(self.weights.take(indices) for indices in signals.features())
        )
        return np.where(
            signals.words.lengths > 0, sigmoid(self.bias + weighted_sum), 0.0
        )


def train_quality_model(docs: DataFrame, max_examples: int = 4000) -> QualityModel:
    """Fit the label model on all non-blank documents, and the classifier on at most ``max_examples`` of them.

    The sample is balanced between likely good and likely bad documents, and uses 12 kB of driver memory per example.
    Rows with a null id count toward the label model but are not sampled. With no examples, non-blank texts score 0.5.
    """
    votes = materialize(
        select_id_and_text(docs).mapInArrow(
            _apply_labeling_functions, "doc_id long, votes binary"
        )
    )
    # The collect is bounded: one row per combination of votes, at most 2**11.
    vote_counts = votes.groupBy("votes").count().toArrow()
    label_model = LabelModel.fit(
        _unpack_vote_matrix(vote_counts["votes"].combine_chunks()),
        vote_counts["count"].to_numpy(),
    )

    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely_good = (
                label_model.chance_of_good(_unpack_vote_matrix(batch["votes"])) >= 0.5
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "label": likely_good})

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            signals = Signals.of(batch["text"])
            rows = [row.tobytes() for row in _build_feature_matrix(signals)]
            yield pa.record_batch(
                {
                    "features": rows,
                    "target": label_model.chance_of_good(signals.votes()),
                }
            )

    examples = sample_training_examples(
        docs,
        votes.mapInArrow(assign_labels, "doc_id long, label boolean"),
        max_examples,
    )
    table = (
        examples.select("text")
        .mapInArrow(featurize, "features binary, target double")
        .toArrow()
        .sort_by("features")
    )
    features = Ragged.of_binary(
        table["features"].combine_chunks(), np.float32
    ).values.reshape(-1, FEATURE_COUNT + 1)
    *weights, bias = fit_logistic(
        features, table["target"].to_numpy(), _L2_PENALTY
    ).tolist()
    return QualityModel(
        dict(zip(LABELING_FUNCTIONS, label_model.accuracies.tolist())),
        np.array(weights),
        bias,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``kept``, true if the score is at least ``threshold``.

    Null or blank texts score 0. Rows are scored independently with no shuffle, so null and duplicate ids pass through.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    scored = select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, preserving all columns."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            model.scores(chunk["text"])
            for chunk in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate(chunk_scores))

    set_default_arrow_batch_size(docs.sparkSession)
    return docs.where(score(sanitize_text()) >= threshold)


def _apply_labeling_functions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        signals = Signals.of(batch["text"])
        votes = [row.tobytes() for row in signals.votes()]
        yield pa.record_batch({"doc_id": batch["doc_id"], "votes": votes}).filter(
            signals.words.lengths > 0
        )


def _unpack_vote_matrix(packed: pa.Array) -> np.ndarray:
    return Ragged.of_binary(packed, np.int8).values.reshape(-1, len(LABELING_FUNCTIONS))


def _build_feature_matrix(signals: Signals) -> np.ndarray:
    """Return each text's feature counts divided by its word count, with a trailing 1 for the bias term."""
    num_texts = len(signals.words)
    num_cols = FEATURE_COUNT + 1
    flat_indices = np.concatenate(
        [signals.words.owners() * num_cols + indices for indices in signals.features()]
    )
    counts = np.bincount(flat_indices, minlength=num_texts * num_cols).reshape(
        num_texts, num_cols
    )
    matrix = (counts / np.maximum(signals.words.lengths, 1)[:, None]).astype(np.float32)
    matrix[:, -1] = 1
    return matrix
