"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ta ke mi no ru sa he ko yu wa".split(),
    "bb": "sch ung ber ein lich ver ach keit tz ü".split(),
    "cc": "ción ll ez ado que rr ía os ue ñ".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *"row word key_hash set_bits unwanted_id hash digest count size score kept keep_id label votes".split(),
    *"component_id n_tokens token_ids start item_id window position value path host rule verdict a.b".split(),
]


def generate_prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, mixing short frequent words with longer rare ones."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    tokens = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]) for start in range(0, num_words, 9)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text: str, one_in_n: int, seed: int = 0) -> str:
    """Replace each word with a random token with probability ``1 / one_in_n``."""
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.randrange(50)}" if rng.randrange(one_in_n) == 0 else word
        for word in text.split()
    )


def make_documents_df(
    spark: SparkSession,
    records: Iterable[tuple[int | None, str | None]],
    **extra_columns: list,
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs. ``lang`` and ``source`` default to null."""
    records = list(records)
    columns = {
        "doc_id": [doc_id for doc_id, _ in records],
        "text": [text for _, text in records],
    }
    columns |= {
        "lang": [None] * len(records),
        "source": [None] * len(records),
        **extra_columns,
    }
    types = {name: pa.int64() if name == "doc_id" else pa.string() for name in columns}
    return spark.createDataFrame(pa.table(columns, pa.schema(types)))


def documents(
    spark: SparkSession, *texts: str | None, **extra_columns: list
) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_documents_df(spark, enumerate(texts), **extra_columns)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS)
    )


ORDINARY = generate_prose(1, 60)
NAMELESS = generate_prose(2, 60)
VERY_LONG = generate_prose(3, 250_000)

# Null, empty, blank and very long texts, a null id, a duplicate text and a duplicate row.
EDGE_CASE_RECORDS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, ORDINARY),
    (4, ORDINARY),
    (5, ORDINARY),
    (None, NAMELESS),
    (2**62, VERY_LONG),
]


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``tests.support.rows``."""
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )
