"""A keyed Parquet table that supports batch upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylens.stores.batch_log import BatchLog, evaluate_without_writing

Merge = Callable[[DataFrame], DataFrame]

DEFAULT_REWRITE_BYTES = 64 * 2**20
_MAX_PENDING_BATCHES = 144
_MAX_PENDING_FRACTION = 0.25


class UpsertTable:
    """Maintains one current row per key by merging each batch with the stored rows.

    ``merge`` reduces any mix of stored and incoming rows to the current ones, and its result must not depend on how
    the rows are batched. A table of up to ``rewrite_bytes`` is rewritten on every batch (copy-on-write). Rewriting a
    large one every few minutes would cost far more than the batches themselves, so its changes are stored as deltas
    (merge-on-read) until enough accumulate to justify compacting them into a new snapshot.

    Old versions are never deleted, so running queries can still read their input; :meth:`superseded` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Merge,
        rewrite_bytes: int = DEFAULT_REWRITE_BYTES,
    ):
        self._columns = schema.names
        self._merge = merge
        self._rewrite_bytes = rewrite_bytes
        self._snapshots = BatchLog(
            spark, f"{path}/snapshots", schema, id_column="version"
        )
        self._changes = BatchLog(spark, f"{path}/changes", schema, id_column="version")

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self._snapshots.next_batch_id(), self._changes.next_batch_id())

    def is_empty(self) -> bool:
        """Return True if no batch has been written yet."""
        return self.next_batch_id() == 0

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed."""
        snapshot_ids, delta_ids = self._live_versions()
        if any(version >= batch_id for version in snapshot_ids + delta_ids):
            evaluate_without_writing(df)
        elif self._snapshot_is_due(snapshot_ids, delta_ids):
            merged_df = self._merge(
                self._rows_of(snapshot_ids, delta_ids).unionByName(
                    df.select(*self._columns)
                )
            )
            self._snapshots.write_batch(merged_df, batch_id)
        else:
            self._changes.write_batch(self._merge(df.select(*self._columns)), batch_id)

    def read(self) -> DataFrame:
        """Read the current rows, merging the latest snapshot with any pending deltas."""
        snapshot_ids, delta_ids = self._live_versions()
        df = self._rows_of(snapshot_ids, delta_ids)
        return self._merge(df).select(*self._columns) if delta_ids else df

    def superseded(self) -> list[str]:
        """List the folders superseded by the latest snapshot, for a retention policy to delete."""
        latest_snapshot_id = self._snapshots.next_batch_id() - 1
        return [
            batch_log.folder_of(version).path
            for batch_log in (self._snapshots, self._changes)
            for version in batch_log.batch_ids()
            if version < latest_snapshot_id
        ]

    def _live_versions(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        return snapshot_ids, [
            version
            for version in self._changes.batch_ids()
            if version > max(snapshot_ids, default=-1)
        ]

    def _rows_of(self, snapshot_ids: list[int], delta_ids: list[int]) -> DataFrame:
        df = self._snapshots.read_batches(snapshot_ids)
        if delta_ids:
            df = df.unionByName(self._changes.read_batches(delta_ids))
        return df.drop("version")

    def _snapshot_is_due(self, snapshot_ids: list[int], delta_ids: list[int]) -> bool:
        snapshot_bytes = sum(
            self._snapshots.folder_of(version).size() for version in snapshot_ids
        )
        if (
            snapshot_bytes <= self._rewrite_bytes
            or len(delta_ids) >= _MAX_PENDING_BATCHES
        ):
            return True
        return (
            sum(self._changes.folder_of(version).size() for version in delta_ids)
            > _MAX_PENDING_FRACTION * snapshot_bytes
        )
