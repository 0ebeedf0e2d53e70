"""Track which input batches or files are assigned to each run of an incremental job."""

import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from staylens.schema import struct_of
from staylens.stores.batch_log import BatchLog


class BatchLedger:
    """Assigns the batches of a growing table to numbered runs.

    A run's batches are recorded before it starts. A job that commits once per run ID therefore retries
    an interrupted run with the same input and never processes a batch twice. Batch ID range filters let a table
    partitioned by batch prune the batches already processed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._taken = BatchLog(
            spark, path, struct_of(batch_id=LongType()), id_column="run"
        )

    def runs(
        self, df: DataFrame, completed_runs: int, max_batch_id: int | None = None
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the run ID and rows of any interrupted run after the first ``completed_runs``, then of a new run.

        ``df`` must be the whole table. The new run gets all unassigned batches, up to ``max_batch_id`` if given.
        """
        new_run_id = self._taken.next_batch_id()
        for run_id in range(completed_runs, new_run_id):
            yield run_id, self._rows_of(df, run_id)
        eligible_df = (
            df if max_batch_id is None else df.where(F.col("batch_id") <= max_batch_id)
        )
        self._taken.write_batch(self._new_batches(eligible_df), new_run_id)
        yield new_run_id, self._rows_of(df, new_run_id)

    def taken_by(self, completed_runs: int) -> DataFrame:
        """Return each ``batch_id`` assigned to the first ``completed_runs`` runs, with its ``run``."""
        return self._taken.read_batches(range(completed_runs))

    def _new_batches(self, df: DataFrame) -> DataFrame:
        assigned_batches = self._taken.read()
        min_id, max_id, count = get_batch_range(assigned_batches)
        if count == max_id - min_id + 1:
            df = df.where(~F.col("batch_id").between(min_id, max_id))
        return (
            df.select("batch_id")
            .distinct()
            .join(assigned_batches, "batch_id", "left_anti")
        )

    def _rows_of(self, df: DataFrame, run_id: int) -> DataFrame:
        batches = self._taken.read_batch(run_id)
        min_id, max_id, count = get_batch_range(batches)
        in_range_df = df.where(F.col("batch_id").between(min_id, max_id))
        return (
            in_range_df
            if count == max_id - min_id + 1
            else in_range_df.join(batches, "batch_id", "left_semi")
        )


class FileLedger:
    """Assigns the files that arrive in a folder to numbered runs, as ``BatchLedger`` does for batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._taken = BatchLog(
            spark, path, struct_of(file_name=StringType()), id_column="run"
        )

    def runs(self, folder: str, completed_runs: int) -> Iterator[tuple[int, list[str]]]:
        """Yield the run ID and files of any interrupted run, then of a new run if there are new files."""
        new_run_id = self._taken.next_batch_id()
        if completed_runs > new_run_id:
            raise ValueError(
                f"{completed_runs} runs are stored, but {self._taken.path} knows the files of only {new_run_id}."
            )
        for run_id in range(completed_runs, new_run_id):
            yield run_id, _escape_glob_paths(self._taken.read_batch(run_id))
        # Spark lists a folder's files on the driver for every read, so the names fit in driver memory.
        file_names = pa.array(self._spark.read.text(folder).inputFiles(), pa.string())
        current_files = self._spark.createDataFrame(pa.table({"file_name": file_names}))
        new_files = current_files.join(self._taken.read(), "file_name", "left_anti")
        if paths := _escape_glob_paths(new_files):
            self._taken.write_batch(new_files, new_run_id)
            yield new_run_id, paths


def get_batch_range(df: DataFrame) -> tuple[int, int, int]:
    """Return the minimum and maximum ``batch_id`` and the row count."""
    min_id, max_id, count = df.agg(
        F.min("batch_id"), F.max("batch_id"), F.count("*")
    ).first()
    return (min_id, max_id, count) if count else (0, -1, 0)


def catch_up_in_runs(
    update: Callable[[DataFrame, int | None], None], df: DataFrame, num_runs: int
) -> None:
    """Call ``update`` with the table and a maximum batch ID, splitting the IDs into ``num_runs`` equal ranges."""
    if num_runs > 1:
        min_id, max_id, _ = get_batch_range(df)
        for run in range(1, num_runs):
            update(df, min_id + (max_id - min_id) * run // num_runs)
    update(df, None)


def _escape_glob_paths(files: DataFrame) -> list[str]:
    """Return the URL-decoded file paths with glob metacharacters escaped, so they match literally."""
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(name))
        for (name,) in files.select("file_name").collect()
    ]
