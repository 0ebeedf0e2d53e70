"""Tests that exact deduplication compares text bytes and is unaffected by hash collisions."""

import hashlib

import pytest
from pyspark.sql import functions as F

from staylens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    hash_128,
)
from staylens.llm.queries import exact_duplicates
from staylens.sql_definitions import load_sql_definition
from tests.llm.corpus import documents
from tests.support import assert_matches_sql, rows


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicates(spark, sample_dir),
        load_sql_definition(exact_duplicates),
        sample_dir,
    )


@pytest.mark.parametrize(
    "content_hash",
    [hash_128, lambda text: F.length(text) % 2],
    ids=["real", "colliding"],
)
def test_normalizes_only_ascii_whitespace_runs(spark, content_hash):
    docs = documents(
        spark, "a\t\r\n b", "a b", "a\x0bb", "a b ", "A b", "a\u00a0b", "a  b\n", " a b"
    )
    actual = rows(find_exact_duplicates(docs, content_hash))
    assert [row[1:3] for row in actual] == [
        (0, 3),
        (0, 3),
        (0, 3),
        (3, 2),
        (4, 1),
        (5, 1),
        (3, 2),
        (7, 1),
    ]
    assert actual[0][4] == hashlib.sha256(b"a b").hexdigest()
    assert rows(drop_exact_duplicates(docs, content_hash), "doc_id") == [
        row[:1] for row in actual if row[3]
    ]


def test_counts_all_duplicates_in_skewed_group(spark, crowded):
    docs = documents(spark, *["same"] * 200, "other")
    assert set(rows(find_exact_duplicates(docs), "keep_id", "group_size")) == {
        (0, 200),
        (200, 1),
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert rows(find_exact_duplicates(odd_docs).drop("text_sha256")) == [
        (None, None, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 3, True),
        (4, 4, 3, True),
        (5, 4, 3, False),
        (2**62, 2**62, 1, True),
    ]
    assert rows(find_exact_duplicates(no_docs)) == []
