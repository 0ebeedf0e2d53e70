"""Replay a stored table to running queries in micro-batches that reproduce how the data arrived."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylens.sources.tables import parquet_stream
from staylens.stores.batch_log import BatchLog
from staylens.stores.folders import Folder


class Replay:
    """Partitions ``rows`` by a non-null ``batch_index``. Each partition becomes one batch, regardless of file count.

    Reusing the ``path`` of an interrupted replay resumes it with the pending batches.
    """

    def __init__(self, rows: DataFrame, batch_index: Column, path: str):
        self._spark = rows.sparkSession
        indexed_df = rows.withColumn("delivery", batch_index)
        staging = BatchLog(
            self._spark,
            path,
            indexed_df.schema,
            partition_by=["delivery"],
            id_column="waiting",
        )
        if staging.is_empty():
            staging.write_batch(indexed_df, 0)
        self._waiting = staging.folder_of(0)
        self._delivered = Folder(self._spark, f"{path}/delivered")
        self._delivered.create()
        self.stream = parquet_stream(
            self._spark, self._delivered.path, rows.schema, recursiveFileLookup=True
        )

    def deliveries(self, queries: Sequence[StreamingQuery]) -> Iterator[int]:
        """Replay the batches in order, yielding each batch index once all ``queries`` have processed it."""
        _process_all_available(queries)
        for batch_index in self._waiting.partition_numbers("delivery"):
            staged_folder = Folder(
                self._spark, f"{self._waiting.path}/delivery={batch_index}"
            )
            staged_folder.rename_to(
                Folder(self._spark, f"{self._delivered.path}/{batch_index}")
            )
            _process_all_available(queries)
            yield batch_index

    def run(self, *queries: StreamingQuery) -> None:
        """Replay all batches, then stop the queries."""
        try:
            for _ in self.deliveries(queries):
                pass
        finally:
            for query in queries:
                query.stop()


def _process_all_available(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        # The first call can return based on a file listing that began before the new files arrived; the second cannot.
        query.processAllAvailable()
        query.processAllAvailable()
