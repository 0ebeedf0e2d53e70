"""Tests for the quality model, which is trained without labels. The low-quality texts here are synthetic."""

import numpy as np
import pytest

from staylens.llm import tables
from staylens.llm.label_model import LabelModel
from staylens.llm.quality import drop_low_quality, score_quality, train_quality_model
from staylens.llm.queries import document_quality
from tests.llm.corpus import documents, generate_prose
from tests.support import rows


def test_label_model_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.3])
    true_labels = np.where(rng.random((40_000, 1)) < 0.75, 1, -1)
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.7)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)


def test_predictions_match_unseen_ground_truth_labels(spark, sample_dir):
    scored_df = document_quality(spark, sample_dir).join(
        tables.labels(spark, sample_dir), "doc_id"
    )
    quality, kept = np.array(rows(scored_df, "quality", "kept")).T
    assert kept[quality == 1].mean() >= 0.99
    assert kept[quality == 0].mean() <= 0.05


def test_drops_each_corruption_type_and_keeps_short_prose(spark):
    corruption_fns = [
        lambda word: f"{word} |",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} " * 9,
        "{}$#".format,
    ]
    corrupted_texts = [
        " ".join(map(corrupt, generate_prose(seed, 60).split()))
        for seed in range(5)
        for corrupt in corruption_fns
    ]
    docs = documents(
        spark,
        *(generate_prose(seed, 3 + seed) for seed in range(100)),
        *corrupted_texts,
    )
    assert rows(drop_low_quality(docs, train_quality_model(docs, 60)), "doc_id") == [
        (doc_id,) for doc_id in range(100)
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, *(generate_prose(seed, 5 + 3 * seed, "bb") for seed in range(60))
    )
    assert set(rows(score_quality(docs, train_quality_model(docs)), "kept")) == {
        (True,)
    }


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scored_rows = rows(score_quality(odd_docs, train_quality_model(odd_docs)))
    assert [doc_id for doc_id, _, kept in scored_rows if kept] == [None, 4, 4, 5, 2**62]
    assert [row[:2] for row in scored_rows if not row[2]] == [
        (1, 0.0),
        (2, 0.0),
        (3, 0.0),
    ]
    untrained_model = train_quality_model(no_docs)
    assert rows(score_quality(no_docs, untrained_model)) == []
    assert set(rows(score_quality(odd_docs, untrained_model), "score")) == {
        (0.0,),
        (0.5,),
    }
