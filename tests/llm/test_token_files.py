"""Tests that token files round-trip the exact tokenizer output for each full document."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from staylens.llm import stream_vbyte, tables, words
from staylens.llm.queries import WORD_TOKENIZER, token_file_listing
from staylens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, sort_rows, make_documents_df
from tests.support import rows

TEXT_FRAGMENTS = [
    *"aZ9's.,! \n\t\r\x0b\x1c\x85\u00a0éΣİ語🌊\u0301",
    " J\u030c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def expected_rows(records, tokenizer_name=WORD_TOKENIZER) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tables.resolve_tokenizer_path(tokenizer_name)))
    expected = []
    offset = 0
    for doc_id, text in sort_rows(records):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return expected


def stored(docs, output_dir, tokenizer_name=WORD_TOKENIZER) -> list[tuple]:
    write_token_files(
        docs, tables.resolve_tokenizer_path(tokenizer_name), 2, str(output_dir)
    )
    return rows(read_token_files(docs.sparkSession, str(output_dir)))


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([255, 256, 2**16, 2**32 - 1, 7]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([255, 0, 1, 0, 0, 1, 255, 255, 255, 255, 7, 0, 0, 0])


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trips_uint32_values(numbers):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(numbers)), len(numbers)
        ).tolist()
        == numbers
    )


def test_sample_corpus_matches_tokenizer_output(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(words, "_SLICE_BYTES", 2**15)
    monkeypatch.setattr(words, "STRETCH_BYTES", 2**17)
    expected = expected_rows(
        rows(pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    assert rows(token_file_listing(spark, sample_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]


def test_sorts_edge_case_texts_by_id_and_ranks_tokens_by_frequency(spark, tmp_path):
    rng = random.Random(0)
    output_dir = tmp_path / "a folder é"
    records = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=20)))
        for doc_id in rng.sample(range(-500, 500), 600)
    ]
    actual = stored(make_documents_df(spark, records), output_dir)
    assert actual == expected_rows(records)
    token_counts = Counter(
        np.frombuffer(b"".join(row[3] for row in actual), "<u4").tolist()
    )
    ids_by_rank = np.fromfile(output_dir / "ids_by_rank.u32", "<u4")[
        : len(token_counts)
    ].tolist()
    assert ids_by_rank == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_ignores_orphaned_files_and_detects_corruption(spark, tmp_path):
    output_dir = tmp_path / "corpus"
    expected = stored(documents(spark, "one text", "another"), output_dir)
    # Simulate a partial shard left by a failed task attempt, then a corrupted byte.
    (output_dir / "shard-0000000-999999.tokens").write_bytes(b"half a blo")
    assert rows(read_token_files(spark, str(output_dir))) == expected
    shard = output_dir / pq.read_table(output_dir / "index")["file"][0].as_py()
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, tmp_path):
    rng = random.Random(1)
    tokenizer_name = "byte_bpe_50k.json"
    records = [
        *EDGE_CASE_RECORDS,
        *(
            (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=20)))
            for doc_id in range(10, 200)
        ),
    ]
    assert stored(
        make_documents_df(spark, records), tmp_path / "corpus", tokenizer_name
    ) == expected_rows(records, tokenizer_name)


def test_raises_if_output_directory_exists(no_docs, tmp_path):
    with pytest.raises(FileExistsError):
        stored(no_docs, tmp_path)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tmp_path):
    assert stored(odd_docs, tmp_path / "odd") == expected_rows(EDGE_CASE_RECORDS)
    assert stored(no_docs, tmp_path / "empty") == []
