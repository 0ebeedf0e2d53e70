"""Exact deduplication using only built-in DataFrame functions.

Documents are grouped by a 128-bit content hash, which avoids shuffling the text. Only texts that share a hash are
reread and compared byte by byte, so a hash collision never merges different texts. Both groupings use map-side
partial aggregation, which reduces a text with millions of duplicates to one row per task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import evaluate_once
from staylens.llm.key_filter import split_by_bloom_filter
from staylens.operators.skew import CrowdedKeys, salted_join
from staylens.workspace import materialize

ContentHash = Callable[[Column], Column]

# Matches runs of ASCII whitespace, except single spaces, which are already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def hash_128(text: Column) -> Column:
    """Return the 16-byte MD5 digest of ``text``."""
    return F.unhex(F.md5(text))


def find_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = hash_128
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its normalized text.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. The
    smallest id in a group is its ``keep_id``. A null id is kept only if the group has no other id. Duplicate input
    rows are each returned and counted, with the same result.
    """
    normalized = docs.select(
        F.col("doc_id").cast("long"),
        evaluate_once(_normalize_whitespace()).alias("text"),
    )
    hashed = normalized.withColumn("hash", content_hash(F.col("text")))
    digest = F.sha2("text", 256).alias("text_sha256")
    group_aggs = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]

    fingerprints = hashed.select("doc_id", "hash", digest)
    by_hash = materialize(
        fingerprints.groupBy("hash").agg(
            *group_aggs, F.min("text_sha256").alias("text_sha256")
        )
    )
    duplicate_hashes = by_hash.where(F.col("group_size") > 1).select("hash")
    unique_docs = by_hash.where(F.col("group_size") == 1).withColumn(
        "doc_id", F.col("keep_id")
    )

    candidates = materialize(
        split_by_bloom_filter(hashed, F.col("hash"), duplicate_hashes)[0]
    )
    by_text = (
        candidates.groupBy("hash", "text")
        .agg(*group_aggs, digest)
        .join(duplicate_hashes, "hash", "left_semi")
    )
    verified = salted_join(
        candidates,
        by_text,
        ["hash", "text"],
        crowded=CrowdedKeys.measure(candidates, ["hash"]),
    )

    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return unique_docs.unionByName(verified.drop("text")).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = hash_128
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged. Duplicate rows appear once."""
    text_hash = content_hash(_normalize_whitespace())
    duplicate_hashes = materialize(
        docs.groupBy(text_hash.alias("hash"))
        .count()
        .where(F.col("count") > 1)
        .select("hash")
    )
    candidates, unique_docs = split_by_bloom_filter(docs, text_hash, duplicate_hashes)
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text")
    deduped = candidates.groupBy(text_hash, _normalize_whitespace()).agg(
        F.min_by(F.struct("*"), sort_key).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def _normalize_whitespace() -> Column:
    return F.regexp_replace(
        F.coalesce(F.col("text"), F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
