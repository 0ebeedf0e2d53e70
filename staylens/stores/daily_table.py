"""A Parquet table in which each run replaces entire day partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.stores.batch_log import BatchLog


class DailyTable:
    """A table laid out as ``path/run=N/day=D/``. Each day is read from the latest run that contains it.

    Unlike an in-place partition overwrite, a run that fails partway leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._runs = BatchLog(
            spark, path, schema, partition_by=["day"], id_column="run"
        )

    def finished_runs(self) -> int:
        """Return the number of completed runs."""
        return self._runs.next_batch_id()

    def replace_days(self, df: DataFrame) -> None:
        """Replace every day present in ``df``, leaving other days unchanged."""
        self._runs.write_batch(df, self.finished_runs())

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the current rows for the given days, or for all days by default."""
        run_ids = self._runs.batch_ids()
        df = self._runs.read_batches(run_ids)
        if days is not None:
            df = df.where(F.col("day").isin(*days))
        if len(run_ids) > 1:
            # Safe to broadcast: one row per calendar day.
            latest_runs = df.groupBy("day").agg(F.max("run").alias("run"))
            df = df.join(F.broadcast(latest_runs), ["day", "run"], "left_semi")
        return df.select(*self._runs.schema.names)
