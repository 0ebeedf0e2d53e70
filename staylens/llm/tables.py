"""Readers for the corpus tables in a data directory, and the input columns shared by all operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"
BENCHMARK_SCHEMA = "item_id long, text string"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with one row per document."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels (0 or 1), which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(
        table_path(data_dir, "benchmark")
    )


def version(spark: SparkSession, data_dir: str, *table_names: str) -> int:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads file metadata only."""
    paths = [table_path(data_dir, name) for name in table_names]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return (
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
        or 0
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a vocabulary file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` as input for Python UDFs."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a size.

    The JVM and Python each hold multiple off-heap copies of a batch, which at Spark's 64 MB default costs a few hundred
    megabytes per task. Evaluation is lazy, so the setting has to stay on the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * 2**20)
