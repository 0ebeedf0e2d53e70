"""Read the city statistics change log and backfill the statistics table.

The stream appends a window's running totals each time they change, so summing the log's rows would
overcount events. Only the version from the latest batch is current.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from staylens.functions.times import to_utc_date
from staylens.plans.cities.windows import WINDOW_LENGTH, compute_window_stats
from staylens.plans.periods import filter_events_since
from staylens.schema import (
    CITY_STATS_SCHEMA,
    CITY_STATS_KEY,
    CITY_STATS_VERSIONS_SCHEMA,
    CITY_STATS_VOLUMES,
    struct_of,
)
from staylens.sources import tables
from staylens.stores.daily_table import DailyTable
from staylens.stores.run_ledger import BatchLedger
from staylens.workspace import materialize, new_work_folder

_MERGE_METADATA_SCHEMA = struct_of(
    action=StringType(), merged_in=LongType(), day=DateType()
)
_MERGED_STATS_SCHEMA = StructType(
    [*CITY_STATS_VERSIONS_SCHEMA, *_MERGE_METADATA_SCHEMA]
)


def latest_versions(versions: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the volumes and ``batch_id`` from the latest batch for each window and city."""
    # Rows that tie on batch ID are duplicates, so selecting each volume independently still yields one version.
    volumes = (F.max_by(name, "batch_id").alias(name) for name in CITY_STATS_VOLUMES)
    return versions.groupBy(*CITY_STATS_KEY).agg(
        *volumes, F.max("batch_id").alias("batch_id"), *extra_aggregates
    )


def current_stats(versions: DataFrame) -> DataFrame:
    """Return a snapshot of the statistics as of the change log's latest batch."""
    return latest_versions(versions).drop("batch_id")


def roll_up(stats: DataFrame) -> DataFrame:
    """Sum current statistics by day and city, by day, by city and overall. ``level`` identifies the grouping set."""
    level = F.lit(["day_city", "day", "city", "total"])[F.grouping_id().cast("int")]
    return (
        stats.withColumn("day", to_utc_date("time"))
        .cube("day", "destination_name")
        .agg(
            level.alias("level"),
            F.count("*").alias("windows"),
            *(F.sum(name).alias(name) for name in CITY_STATS_VOLUMES),
        )
        .select("level", "day", "destination_name", "windows", *CITY_STATS_VOLUMES)
        .withColumn(
            "bookings_per_search", F.try_divide("bookings_volume", "search_volume")
        )
    )


def merge_recomputed(
    stored: DataFrame, versions: DataFrame, recomputed: DataFrame
) -> DataFrame:
    """Upsert logged and recomputed rows into the stored statistics. ``action`` records the effect of recomputation.

    A change log version replaces a stored row if its ``batch_id`` is greater than any already merged into that
    row. A recomputed window takes precedence over both.
    """
    is_recomputed = F.col("origin") == "recomputed"
    sources = {
        "logged": versions,
        "stored": stored,
        "recomputed": recomputed.withColumn("batch_id", F.lit(None)),
    }
    tagged_sources = (
        df.select(*CITY_STATS_VERSIONS_SCHEMA.names, F.lit(name).alias("origin"))
        for name, df in sources.items()
    )
    precedence = F.struct(is_recomputed, "batch_id", F.col("origin") == "stored")
    action = (
        F.when(F.bool_and(is_recomputed), "inserted")
        .when(F.bool_or(is_recomputed), "updated")
        .otherwise("kept")
    )
    volumes = (F.max_by(name, precedence).alias(name) for name in CITY_STATS_VOLUMES)
    grouped = reduce(DataFrame.unionByName, tagged_sources).groupBy(*CITY_STATS_KEY)
    return grouped.agg(
        *volumes, F.max("batch_id").alias("batch_id"), action.alias("action")
    )


def backfill(versions: DataFrame, events: DataFrame, path: str) -> DataFrame:
    """Backfill the statistics table at ``path`` from raw events, including late events dropped by the stream.

    Each run first ingests new batches from the change log ``versions``. Only the days affected by those batches or
    the events are overwritten. The overwrite is atomic, so an interrupted run leaves the table unchanged.
    """
    spark = events.sparkSession
    table = DailyTable(spark, f"{path}/table", _MERGED_STATS_SCHEMA)
    recomputed = materialize(compute_window_stats(events))
    day = to_utc_date("time")
    for run_id, new_versions in BatchLedger(spark, f"{path}/merged_batches").runs(
        versions, table.finished_runs()
    ):
        # Safe to collect: at most one value per calendar day.
        affected_days = (
            recomputed.select("time")
            .union(new_versions.select("time"))
            .agg(F.collect_set(day))
            .first()[0]
        )
        merged = merge_recomputed(table.read(affected_days), new_versions, recomputed)
        table.replace_days(
            merged.withColumns({"merged_in": F.lit(run_id), "day": day}).hint(
                "rebalance", "day"
            )
        )
    action = F.when(
        F.col("merged_in") == table.finished_runs() - 1, F.col("action")
    ).otherwise("kept")
    return table.read().select(*CITY_STATS_SCHEMA.names, action.alias("action"))


def city_stats_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current statistics from the change log, with each window's version count."""
    return latest_versions(
        tables.city_stats_log(spark, data_dir),
        F.count_distinct("batch_id").alias("versions"),
    )


def city_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current statistics to days, cities and a grand total."""
    return roll_up(current_stats(tables.city_stats_log(spark, data_dir)))


def city_stats_backfill(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Recompute every window from raw events, merge them into the stored statistics and return the result.

    If ``since`` is set, only windows from that day onward are recomputed.
    """
    folder = folder or new_work_folder(spark, "stats-backfill")
    events = filter_events_since(
        tables.raw_events(spark, data_dir), since, WINDOW_LENGTH
    )
    return backfill(tables.city_stats_log(spark, data_dir), events, folder)
