"""Skewed key detection and salted joins."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import get_shuffle_partitions
from staylens.workspace import materialize

SKEW_THRESHOLD_CONF = "spark.staylens.crowdedKeyRows"
DEFAULT_SKEW_THRESHOLD = 50_000

# Maximum number of keys to split. Any remaining key holds less than 1/4096 of the rows.
MAX_CROWDED_KEYS = 4096

_SAMPLED_ROWS_AT_THRESHOLD = 200
_SPLITS_PER_TASK = 4
_SALT_COLUMN = "_salt"


def crowded_rows(spark: SparkSession) -> int:
    """Return the skew threshold: the row count above which a key is split across tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD)))


def get_max_splits(spark: SparkSession) -> int:
    """Return the number of splits beyond which parallelism no longer improves."""
    return _SPLITS_PER_TASK * get_shuffle_partitions(spark)


@dataclass(frozen=True)
class CrowdedKeys:
    """A table's skewed keys, identified by hash, with the number of splits for each.

    The detected keys only affect how work is distributed and never change a result, so they can be
    estimated from a sample.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], threshold: int | None = None
    ) -> "CrowdedKeys":
        """Detect skewed keys in ``df`` with one small job. Lower ``threshold`` if rows are expensive to process."""
        spark = df.sparkSession
        threshold = threshold or crowded_rows(spark)
        fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
        sample_threshold = threshold * fraction
        top_key_counts = (
            df.select(F.xxhash64(*keys).alias("key_hash"))
            .sample(fraction, seed=0)
            .groupBy("key_hash")
            .count()
            .where(F.col("count") > sample_threshold)
            .orderBy(F.desc("count"))
            .take(MAX_CROWDED_KEYS)
        )
        # Use larger splits on large tables so that the split count scales with cluster size, not table size.
        split_size = max(
            sample_threshold,
            sum(count for _, count in top_key_counts) / get_max_splits(spark),
        )
        return cls(
            keys,
            {
                key_hash: math.ceil(count / split_size)
                for key_hash, count in top_key_counts
            },
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def renamed(self, *keys: str) -> "CrowdedKeys":
        """Return the same skewed keys under different column names."""
        return CrowdedKeys(keys, self.pieces)

    def holds_row(self) -> Column:
        """Return whether the row has one of the skewed keys. Never null."""
        return F.xxhash64(*self.keys).isin(*self.pieces)

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows with non-null keys into non-skewed groups, which fit in memory, and all skewed groups.

        If detection reached ``MAX_CROWDED_KEYS``, find the skewed keys by exact count and join them to the rows.
        """
        if len(self.pieces) < MAX_CROWDED_KEYS:
            return df.where(~self.holds_row()), df.where(self.holds_row())
        row_count = F.col("_size")
        skewed_key_counts = (
            df.groupBy(*self.keys)
            .agg(F.count("*").alias("_size"))
            .where(row_count > crowded_rows(df.sparkSession))
        )
        with_counts = salted_join(
            df, materialize(skewed_key_counts), self.keys, "left", self
        )
        return with_counts.where(row_count.isNull()).drop("_size"), with_counts.where(
            row_count.isNotNull()
        ).drop("_size")

    def one_piece(self, *hash_columns: Column | str) -> Column:
        """Return the row's salt, hashed from its values so that it is deterministic across retries."""
        return F.pmod(F.hash(*hash_columns), self._piece_count())

    def every_piece(self) -> Column:
        """Return an expression that explodes a row into one copy per salt value of its key."""
        return F.explode(F.sequence(F.lit(0), self._piece_count() - 1))

    def _piece_count(self) -> Column:
        if not self:
            return F.lit(1)
        splits_by_hash = F.map_from_arrays(
            F.lit(list(self.pieces)).cast("array<long>"),
            F.lit(list(self.pieces.values())),
        )
        return F.when(
            self.holds_row(), splits_by_hash[F.xxhash64(*self.keys)]
        ).otherwise(1)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    crowded: CrowdedKeys | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the skewed keys of ``left`` to distribute them across tasks.

    The salt is hashed from the column values, so the skewed rows should not be duplicates. Rows of
    ``right`` are replicated only for skewed keys. Pass ``crowded`` if those keys are already known.
    """
    if crowded is None:
        crowded = CrowdedKeys.measure(left, join_keys)
    if not crowded:
        return left.join(right, list(join_keys), how)
    # Exclude doubles: a sum recomputed after executor loss can differ in its last bits and change the row's salt.
    # Exclude maps: they cannot be hashed.
    hash_columns = [
        name
        for name, type_name in left.dtypes
        if "double" not in type_name and "map<" not in type_name
    ]
    salted_left = left.withColumn(_SALT_COLUMN, crowded.one_piece(*hash_columns))
    replicated_right = right.withColumn(_SALT_COLUMN, crowded.every_piece())
    return salted_left.join(replicated_right, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
