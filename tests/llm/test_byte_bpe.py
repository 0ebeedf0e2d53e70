"""Tests that tree-reduction BPE produces the same token ids as tiktoken and that decoding round-trips."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import tables
from staylens.llm.byte_bpe import (
    SPLIT_PATTERN,
    TreeEncoder,
    decode_documents,
    encode_documents,
    load_ranks,
)
from staylens.llm.queries import BPE_RANKS_FILE, bpe_round_trip
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, sort_rows
from tests.support import rows

BYTE_STRINGS = st.text("abehnt =.-é語🌊", max_size=40).map(str.encode)
TEXT_FRAGMENTS = [
    *"aZ9's'll.,! \n\t\r\x0b\x1c\x85\u00a0\u2003é語🌊\u0301٣",
    "\u088f",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(tables.resolve_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def packed_ids(ranks):
    reference_encoder = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference_encoder.encode_ordinary(text or ""), "<u4"
    ).tobytes()


def expected_rows(records, packed_ids) -> list[tuple]:
    encoded = (
        (doc_id, packed_ids(text), (text or "").encode()) for doc_id, text in records
    )
    return sort_rows(
        (doc_id, len(ids) // 4, ids, text) for doc_id, ids, text in encoded
    )


@settings(database=None, deadline=None, max_examples=300)
@given(BYTE_STRINGS, BYTE_STRINGS, BYTE_STRINGS)
def test_join_is_associative_and_matches_encoding_concatenated_input(
    ranks, first, second, third
):
    encoder = TreeEncoder(ranks)
    left, middle, right = map(encoder.reduced, (first, second, third))
    expected = encoder.merged(first + second + third)
    assert (
        encoder.joined(encoder.joined(left, middle), right)
        == encoder.joined(left, encoder.joined(middle, right))
        == expected
    )


def test_join_can_change_tokens_far_from_chunk_boundary():
    encoder = TreeEncoder({b"a": 0, b"aa": 1})
    assert encoder.joined((b"a",), (b"aa",) * 20) == (b"aa",) * 20 + (b"a",)


def test_edge_case_texts_match_tiktoken(spark, ranks, packed_ids):
    rng = random.Random(0)
    texts = [
        "a" * 50_001,
        " " * 3000 + "x",
        "=-" * 5000,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(2000)),
    ]
    decoded_df = decode_documents(
        encode_documents(documents(spark, *texts), ranks), ranks
    )
    assert rows(decoded_df) == expected_rows(enumerate(texts), packed_ids)


def test_sample_corpus_matches_tiktoken(spark, sample_dir, packed_ids):
    records = rows(pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    expected = [
        (
            doc_id,
            num_tokens,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, num_tokens, ids, text in expected_rows(records, packed_ids)
    ]
    assert rows(bpe_round_trip(spark, sample_dir)) == expected


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, ranks, packed_ids):
    assert rows(
        decode_documents(encode_documents(odd_docs, ranks), ranks)
    ) == expected_rows(EDGE_CASE_RECORDS, packed_ids)
    assert rows(decode_documents(encode_documents(no_docs, ranks), ranks)) == []
