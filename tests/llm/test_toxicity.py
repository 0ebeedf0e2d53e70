"""Tests for toxicity scoring based on compression lengths. The insults and surrounding texts are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import tables
from staylens.llm.queries import document_toxicity
from staylens.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import documents, generate_prose
from tests.support import rows

INSULTS = ["nitwit", "oaf", "blockhead"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_texts = [
        f"{generate_prose(seed, 20)} {' '.join(rng.sample(INSULTS, 2))} {generate_prose(-seed, 20)}"
        for seed in range(1, 61)
    ]
    duplicate_texts = [f"{generate_prose(999, 40)} zeppelin oaf"] * 40
    docs = documents(
        spark,
        *toxic_texts,
        *duplicate_texts,
        *(generate_prose(seed, 40) for seed in range(100, 300)),
    )
    return train_toxicity_model(
        docs, docs.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("toxic"))
    )


def test_recall_and_precision_on_held_out_documents(spark, large_sample_dir):
    scored_df = document_toxicity(spark, large_sample_dir).join(
        tables.labels(spark, large_sample_dir), "doc_id"
    )
    doc_ids, held_out, toxic, predicted = np.array(
        rows(scored_df, "doc_id", "held_out", "toxic", "predicted")
    ).T
    assert held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in doc_ids
    ]
    assert predicted[(held_out & toxic) == 1].mean() >= 0.85
    assert toxic[(held_out & predicted) == 1].mean() >= 0.97


def test_detects_insults_regardless_of_case_punctuation_or_position(spark, model):
    texts = [
        generate_prose(5000, 40),
        "You NITWIT, you o.a.f!",
        f"{generate_prose(5001, 30_000)} blockhead",
        "loaf blocks zeppelin",
    ]
    _, scores, suspect_counts = zip(
        *rows(score_toxicity(documents(spark, *texts), model))
    )
    assert suspect_counts == (0, 2, 1, 0)
    assert scores[0] == scores[3] < 0.1 and scores[1] > 0.9 and scores[2] > scores[0]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    scored_rows = rows(score_toxicity(odd_docs, model))
    assert [row[0] for row in scored_rows] == [None, 1, 2, 3, 4, 4, 5, 2**62]
    assert all(0 <= score < 0.1 for _, score, _ in scored_rows)
    assert rows(score_toxicity(no_docs, model)) == []


def test_training_handles_edge_case_rows_and_empty_labels(odd_docs):
    labels = odd_docs.select(
        "doc_id", F.nullif(F.col("doc_id") % 3, F.lit(2)).alias("toxic")
    )
    scores = rows(
        score_toxicity(
            odd_docs, train_toxicity_model(odd_docs, labels, window_words=3)
        ),
        "score",
    )
    assert len(scores) == 8 and all(0 <= score <= 1 for (score,) in scores)
    assert set(
        rows(
            score_toxicity(odd_docs, train_toxicity_model(odd_docs, labels.limit(0))),
            "score",
        )
    ) == {(0.5,)}
