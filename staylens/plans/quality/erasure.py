"""Erasure of user data from the raw store, including anonymous rows linked by session or booking."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.operators.skew import salted_join
from staylens.sources import tables
from staylens.stores.folders import Folder
from staylens.stores.new_table import write_atomically
from staylens.workspace import materialize

log = logging.getLogger(__name__)

_LINK_KEYS = ("session_id", "booking_id")


@dataclass(frozen=True)
class ErasureResult:
    """Counts of ``erased`` and ``remaining`` rows."""

    erased: int
    remaining: int


def exclude_users(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove events whose ``user_id`` is in ``requests``, preserving all columns.

    Anonymous rows are also removed if they share a session or booking with a requested user's row. Links are not
    followed transitively, and rows belonging to other users are always retained.
    """
    identified = _flag_listed_rows(
        events.where(all_not_null("user_id")), requests, "user_id"
    )
    linked_ids = materialize(
        identified.where("is_listed").select(*_LINK_KEYS).distinct()
    )
    anonymous = events.where(F.col("user_id").isNull())
    for join_key in _LINK_KEYS:
        anonymous = (
            _flag_listed_rows(anonymous, linked_ids, join_key)
            .where(~F.col("is_listed"))
            .drop("is_listed")
        )
    return (
        identified.where(~F.col("is_listed"))
        .select(*events.columns)
        .unionByName(anonymous)
    )


def erase(
    spark: SparkSession, requests: DataFrame, data_dir: str, new_data_dir: str
) -> ErasureResult:
    """Copy the raw store from ``data_dir`` to ``new_data_dir``, excluding the requested users.

    The write is atomic and never includes erased rows, so an interrupted or completed run is safe to repeat. The
    source store is not modified: erasure is complete only once its owner deletes it.
    """
    events = tables.read_raw_events_all_columns(spark, data_dir)
    target = Folder(spark, tables.table_path(new_data_dir, "raw_events"))
    if not target.exists():
        partition_columns = [name for name in events.columns if name == "event_day"]
        write_atomically(
            exclude_users(events, requests).hint("rebalance", *partition_columns),
            target,
            partition_columns,
        )
    remaining = tables.raw_events(spark, new_data_dir)
    if (
        not remaining.select("user_id")
        .distinct()
        .join(requests, "user_id", "left_semi")
        .isEmpty()
    ):
        raise FileExistsError(
            f"{target.path} was written for other requests; erase from it into a further folder."
        )
    remaining_count = remaining.count()
    result = ErasureResult(events.count() - remaining_count, remaining_count)
    log.info("Erased %d rows; %d remain", result.erased, result.remaining)
    return result


def _flag_listed_rows(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    lookup_keys = lookup.select(join_key, F.lit(True).alias("is_listed")).distinct()
    return salted_join(df, lookup_keys, [join_key], "left").fillna(False, "is_listed")
