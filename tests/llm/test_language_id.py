"""Tests for language identification with per-language n-gram filters."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import tables
from staylens.llm.language_id import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from staylens.llm.queries import document_languages
from staylens.llm.training import sample_training_examples
from tests.llm.corpus import SYLLABLES, documents, generate_prose
from tests.support import rows


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    languages = [*SYLLABLES] * 10
    texts = (
        f"{generate_prose(seed, 200, language)} {generate_prose(seed, 5, 'aa')}"
        for seed, language in enumerate(languages)
    )
    return train_language_filters(documents(spark, *texts, lang=languages))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        tables.documents(spark, sample_dir), "doc_id"
    )
    held_out = rows(predictions_df.where("held_out"), "lang", "lang_pred")
    assert 150 < len(held_out) < 250
    assert np.mean([label == prediction for label, prediction in held_out]) >= 0.98


def test_tolerates_foreign_language_quotes_in_training_data(spark, filters):
    docs = documents(
        spark,
        *(generate_prose(99, 6, language).upper() for language in SYLLABLES),
        "12 + 3",
        "Ж",
    )
    _, languages, scores = zip(*rows(identify_languages(docs, filters)))
    assert languages == ("aa", "bb", "cc", "und", "aa")
    assert min(scores[:3]) > 0.8 and scores[3:] == (0.0, 0.0)


def test_saturated_filter_false_positives_do_not_bias_prediction(spark, filters):
    noise = (np.random.default_rng(0).random(filters.slices.shape) < 0.9).astype(
        np.uint8
    ) << 7
    saturated_filters = LanguageFilters(filters.languages, filters.slices | noise)
    gibberish = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=4000))
    assert saturated_filters.false_positive_rates()[0] == pytest.approx(
        0.9**3, abs=0.01
    )
    docs = documents(spark, f"{generate_prose(7, 300, 'bb')} {gibberish}")
    assert rows(identify_languages(docs, saturated_filters), "lang_pred") == [("bb",)]


def test_supports_more_than_eight_languages(spark):
    docs = documents(
        spark,
        *(letter * 4 for letter in string.ascii_lowercase),
        lang=[*string.ascii_lowercase],
    )
    actual = rows(
        identify_languages(docs, train_language_filters(docs)), "doc_id", "lang_pred"
    )
    assert actual == [*enumerate(string.ascii_lowercase)]


def test_bounded_sample_retains_rare_label_examples(spark):
    docs = documents(spark, *["text"] * 505, lang=["common"] * 500 + ["rare"] * 5)
    examples = sample_training_examples(
        docs, docs.select("doc_id", F.col("lang").alias("label")), 40
    )
    counts = dict(rows(examples.groupBy("label").count()))
    assert counts["rare"] == 5 and 25 <= counts["common"] <= 35


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    trained_filters = train_language_filters(
        odd_docs.withColumn(
            "lang", F.when(F.col("doc_id") > 3, "aa").otherwise("blank")
        )
    )
    actual = rows(identify_languages(odd_docs, trained_filters), "doc_id", "lang_pred")
    assert actual == [
        (None, "aa"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "aa"),
        (4, "aa"),
        (5, "aa"),
        (2**62, "aa"),
    ]
    assert rows(identify_languages(no_docs, trained_filters)) == []
    untrained_filters = train_language_filters(odd_docs)
    assert set(
        rows(identify_languages(odd_docs, untrained_filters), "lang_pred", "score")
    ) == {("und", 0.0)}
