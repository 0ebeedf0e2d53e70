"""An append-only Parquet table with one folder per batch ID."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staylens.stores.folders import Folder
from staylens.stores.new_table import write_atomically

log = logging.getLogger(__name__)


class BatchLog:
    """A table laid out as ``path/batch_id=N/``, which any Parquet reader can open.

    Each batch is written to a hidden staging folder and then renamed into place. Commits are therefore
    atomic, a retried batch is detected by its existing folder, and nothing is ever overwritten. Like
    Spark's streaming checkpoints, this requires a file system with atomic renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        id_column: str = "batch_id",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.id_column = id_column

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return Folder(self.spark, self.path).partition_numbers(self.id_column)

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self.batch_ids(), default=-1) + 1

    def is_empty(self) -> bool:
        """Return True if no batch has been written yet."""
        return not self.batch_ids()

    def folder_of(self, batch_id: int) -> Folder:
        """Return the folder for a batch, which may not exist yet."""
        return Folder(self.spark, f"{self.path}/{self.id_column}={batch_id}")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        target = self.folder_of(batch_id)
        if target.exists():
            log.info("%s is stored already", target.path)
            evaluate_without_writing(df)
            return
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        write_atomically(typed_df, target, self.partition_by)
        log.info("Stored %s", target.path)

    def read(self) -> DataFrame:
        """Read all rows with their batch ID."""
        return self._read([self.path] if Folder(self.spark, self.path).exists() else [])

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it does not exist."""
        return self.read_batches(
            [batch_id] if self.folder_of(batch_id).exists() else []
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given committed batches without listing the files of other batches."""
        return self._read(
            [f"{self.path}/{self.id_column}={batch_id}" for batch_id in batch_ids]
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(self.id_column, LongType())])
        if not paths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )


def evaluate_without_writing(df: DataFrame) -> None:
    """Evaluate an already committed batch, since a stateful stream commits state only when its rows are consumed."""
    df.write.format("noop").mode("append").save()
