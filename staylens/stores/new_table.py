"""Helpers for write-once Parquet tables."""

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylens.session import temporary_settings
from staylens.stores.folders import Folder

# Spark's default timestamp encoding has no column statistics, so time range filters could not skip row groups.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet files to a path that must not exist yet."""
    with temporary_settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.partitionBy(*partition_by).parquet(path)


def write_atomically(
    df: DataFrame, target: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Write to a hidden staging folder next to ``target``, then rename it, so readers never see a partial write."""
    staging_folder = Folder(
        df.sparkSession,
        posixpath.join(posixpath.dirname(target.path), f"_attempt-{uuid.uuid4().hex}"),
    )
    write_parquet(df, staging_folder.path, partition_by)
    staging_folder.rename_to(target)


def write_new_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table to a path that must not exist yet, and read it back."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
