"""Approximate distinct user counts per city, without shuffling or storing user IDs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.times import to_utc_date
from staylens.plans.cities.windows import is_statistics_event
from staylens.plans.periods import filter_events_since
from staylens.schema import SEARCH
from staylens.sources import tables
from staylens.stores.daily_table import DailyTable
from staylens.workspace import new_work_folder

# 2^14 registers: at most 16 KB per city and day, and a standard error of 0.8%.
HLL_PRECISION = 14

# 2^16 hashes: at most about 1 MB per city, and a standard error of 0.4% of the union.
THETA_PRECISION = 16


def store_user_sketches(events: DataFrame, path: str) -> DataFrame:
    """Write a HyperLogLog sketch of searching or booking users for each city and day in ``events``.

    Returns the sketches for all stored days.
    """
    # Sketches skip empty strings, so hash first to count the empty user ID too.
    sketches = (
        events.where(is_statistics_event() & all_not_null("user_id"))
        .groupBy("location", to_utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(F.xxhash64("user_id"), HLL_PRECISION).alias("sketch"),
        )
    )
    table = DailyTable(events.sparkSession, path, sketches.schema)
    table.replace_days(sketches)
    return table.read()


def estimate_daily_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users for each stored city and day."""
    return sketches.select(
        "location", "day", "events", F.hll_sketch_estimate("sketch").alias("users")
    )


def estimate_users_in_range(
    sketches: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Estimate distinct users per city over an inclusive date range, defaulting to all stored days."""
    if first:
        sketches = sketches.where(F.col("day") >= first)
    if last:
        sketches = sketches.where(F.col("day") <= last)
    users = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("location").agg(
        F.sum("events").alias("events"), users.alias("users")
    )


def estimate_audience_overlap(events: DataFrame, city_count: int = 10) -> DataFrame:
    """Use theta sketches to estimate user union and intersection sizes for each pair of the most searched cities."""
    searches = events.where(is_event_type(SEARCH) & all_not_null("user_id", "location"))
    cities_by_volume = (
        searches.groupBy("location").count().orderBy(F.desc("count"), "location")
    )
    top_cities = [row.location for row in cities_by_volume.take(city_count)]
    union_size = F.theta_sketch_estimate(F.theta_union_agg("sketch", THETA_PRECISION))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection_agg("sketch"))
    return (
        searches.where(F.col("location").isin(top_cities))
        .groupBy("location")
        .agg(F.theta_sketch_agg(F.xxhash64("user_id"), THETA_PRECISION).alias("sketch"))
        .withColumn(
            "other",
            F.explode(
                F.array_remove(
                    F.lit(top_cities).cast("array<string>"), F.col("location")
                )
            ),
        )
        .groupBy(
            F.least("location", "other").alias("city_a"),
            F.greatest("location", "other").alias("city_b"),
        )
        .agg(
            union_size.alias("either_users"),
            F.least(intersection_size, union_size).alias("shared_users"),
        )
    )


def approx_city_users(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Estimate distinct users per city and day. Rows with a null day hold each city's estimate over all days.

    If ``since`` is given, only sketches from that date onward are recomputed.
    """
    folder = folder or new_work_folder(spark, "user-sketches")
    sketches = store_user_sketches(
        filter_events_since(tables.raw_events(spark, data_dir), since), folder
    )
    return estimate_daily_users(sketches).unionByName(
        estimate_users_in_range(sketches), allowMissingColumns=True
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap for each pair of the most searched cities."""
    return estimate_audience_overlap(tables.raw_events(spark, data_dir))
