"""Interfaces for the sinks that streaming jobs write to."""

from typing import Protocol

from pyspark.sql import DataFrame


class BatchSink(Protocol):
    """A sink that accepts batches in ascending batch ID order."""

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Implementations must be idempotent."""

    def is_empty(self) -> bool:
        """Return True if no batch has been written yet."""


class BatchStore(BatchSink, Protocol):
    """A sink whose rows can be read back, each with its ``batch_id``."""

    def read(self) -> DataFrame:
        """Read all stored rows."""

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it does not exist."""
