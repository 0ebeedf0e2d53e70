"""Tests that each pipeline stage removes exactly the expected documents."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, generate_prose
from tests.support import rows

QUESTION = generate_prose(500, 30)
STAGES = dict(corpus_pipeline.STAGES)
ALL_EDGE_CASE_IDS = [None, 1, 2, 3, 4, 4, 5, 2**62]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_prose(seed, 120) for seed in range(30)]
    # Synthetic spam, an exact duplicate, a near duplicate and a benchmark-contaminated document.
    bad_texts = [
        "BUY!! NOW!! $$$ " * 40,
        clean_texts[0].replace(" ", "\n"),
        f"{clean_texts[1]} More.",
        f"{generate_prose(99, 90)} {QUESTION}",
    ]
    docs = documents(spark, *clean_texts, *bad_texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    documents(spark, QUESTION).withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_only_its_target_document(spark, data_dir, tmp_path):
    tokenized_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    remaining_bad_ids = [
        rows(pq.read_table(tmp_path / f"{name}.parquet"), "doc_id")[30:]
        for name in STAGES
    ]
    assert remaining_bad_ids == [[(31,), (32,), (33,)], [(32,), (33,)], [(33,)], [], []]
    assert rows(tokenized_df.where("n_tokens > 120"), "doc_id") == [
        (doc_id,) for doc_id in range(30)
    ]


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    def make_stage(name: str, condition: str):
        return name, lambda _, docs, __: started_stages.append(name) or docs.where(
            condition
        )

    started_stages = []
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "prepared")
    for name in ("documents", "benchmark"):
        documents(spark, "one", "two", "three").write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    first_stage = make_stage("first", "doc_id > 0")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "assert_true(doc_id < 2, 'cut') IS NULL")],
    )
    with pytest.raises(Exception, match="cut"):
        corpus_pipeline.run(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id < 2")]
    )
    assert rows(corpus_pipeline.run(spark, data_dir, output_dir), "doc_id", "text") == [
        (1, "two")
    ]
    assert started_stages == ["first", "second", "second"]

    documents(spark, "four").write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.run(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [None, 4, 4, 5, 2**62]),
        ("exact_dedup", [None, 1, 3, 4, 2**62]),
        ("jaccard_join", [None, 1, 2, 3, 4, 4, 2**62]),
        ("decontamination", ALL_EDGE_CASE_IDS),
        ("byte_bpe", ALL_EDGE_CASE_IDS),
    ],
)
def test_handles_edge_cases_and_empty_input(
    spark, data_dir, odd_docs, no_docs, name, kept
):
    result_df = STAGES[name](spark, odd_docs, data_dir)
    actual = rows(result_df)
    assert [row[0] for row in actual] == kept
    if name != "byte_bpe":
        assert result_df.dtypes == odd_docs.dtypes and set(actual) <= set(
            rows(odd_docs)
        )
    assert rows(STAGES[name](spark, no_docs, data_dir)) == []
