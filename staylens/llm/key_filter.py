"""Bloom filter helpers that avoid shuffling most of a wide table when only a few keys are relevant."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import evaluate_once

_BLOOM_NUM_WORDS = 2**20
_BLOOM_NUM_HASHES = 3


def split_by_bloom_filter(
    df: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the single-column ``lookup_keys`` and definite non-matches.

    Uses a blocked Bloom filter, stored as a table of at most 2**20 64-bit words regardless of the number of keys.
    The false positive rate grows with the number of keys; callers must handle false positives in the first DataFrame.
    """
    word_index, mask = _word_index_and_mask(F.xxhash64(*lookup_keys.columns))
    bloom_filter = lookup_keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("set_bits")
    )
    word_index, mask = _word_index_and_mask(F.col("key_hash"))
    hashed = df.select(
        F.struct("*").alias("row"), evaluate_once(F.xxhash64(key)).alias("key_hash")
    )
    joined = hashed.join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
    might_contain = F.col("set_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(might_contain).select("row.*"), joined.where(
        ~might_contain
    ).select("row.*")


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, using null-safe equality."""
    ids = excluded.select(F.col("doc_id").cast("long").alias("unwanted_id"))
    candidates, unmatched = split_by_bloom_filter(
        docs, F.col("doc_id").cast("long"), ids
    )
    return unmatched.union(
        candidates.join(
            ids, candidates["doc_id"].eqNullSafe(ids["unwanted_id"]), "left_anti"
        )
    )


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    positions = (
        F.shiftright(key_hash, 32 + 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_BLOOM_NUM_HASHES)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return key_hash.bitwiseAND(_BLOOM_NUM_WORDS - 1), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )
