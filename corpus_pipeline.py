"""Pipeline that turns raw documents into training tokens. Part of ``staylens.llm``.

Each stage consumes the full output of the previous one. Filter stages preserve all input columns regardless of their
names, and every stage accepts an empty DataFrame. Texts are never truncated.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import tables
from staylens.llm.byte_bpe import encode_documents, load_ranks
from staylens.llm.decontamination import drop_contaminated
from staylens.llm.exact_dedup import drop_exact_duplicates
from staylens.llm.jaccard_join import drop_near_duplicates
from staylens.llm.quality import drop_low_quality, train_quality_model
from staylens.llm.queries import BPE_RANKS_FILE
from staylens.session import build_session
from staylens.stores.folders import Folder
from staylens.stores.new_table import write_atomically
from staylens.workspace import new_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and blank texts. Ignores ids and duplicates."""
    return drop_low_quality(docs, train_quality_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Blank texts are kept; rows sharing an id count as one unit."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Blank texts are kept; rows sharing an id count as one unit."""
    return drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``token_ids`` for each row. Null or empty text yields no tokens."""
    return encode_documents(
        docs, load_ranks(tables.resolve_tokenizer_path(BPE_RANKS_FILE))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet under ``folder``.

    Writes are atomic, so rerunning with the same folder resumes an interrupted run after its last completed stage.
    Raises ``FileExistsError`` if the folder was initialised with different input files.
    """
    folder = folder or new_work_folder(spark, "corpus")
    outputs = {name: Folder(spark, f"{folder}/{name}.parquet") for name, _ in STAGES}
    version = tables.version(spark, sf_dir, "documents", "benchmark")
    stored_versions = Folder(spark, folder).partition_numbers("_input")
    if stored_versions != [version]:
        if stored_versions or any(output.exists() for output in outputs.values()):
            raise FileExistsError(f"{folder} was begun with other input.")
        Folder(spark, f"{folder}/_input={version}").create()

    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        if not outputs[name].exists():
            write_atomically(stage(spark, docs, sf_dir), outputs[name])
        docs = spark.read.parquet(outputs[name].path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate and tokenise the documents of a data folder."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and benchmark"
    )
    parser.add_argument(
        "folder",
        help="where the result of each stage goes; give it again to continue a run",
    )
    options = parser.parse_args()
    tokenized = run(build_session(), options.data_dir, options.folder)
    tokenized.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
