"""Core business metrics: most booked city, most searched city and average length of stay."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import count_events_of_type, is_event_type, stay_days
from staylens.functions.numbers import sum_or_zero, two_decimals
from staylens.functions.times import to_utc_date
from staylens.plans.cities.windows import is_statistics_event
from staylens.plans.periods import TimeRange, filter_events_since
from staylens.schema import BOOKING, SEARCH
from staylens.sources import tables
from staylens.stores.daily_table import DailyTable
from staylens.workspace import materialize, new_work_folder

DEFAULT_RANGE = TimeRange(
    datetime(2025, 6, 13, tzinfo=UTC), datetime(2025, 6, 13, 23, 59, 59, tzinfo=UTC)
)


def get_top_city(events: DataFrame, event_type: str, count_column: str) -> DataFrame:
    """Return the city with the most events of a type, or no rows if there are none. Ties break by code point order."""
    return (
        events.where(is_event_type(event_type) & all_not_null("location"))
        .groupBy("location")
        .agg(F.count("*").alias(count_column))
        .orderBy(F.desc(count_column), "location")
        .limit(1)
    )


def compute_average_stays(events: DataFrame) -> DataFrame:
    """Compute the count, total length and mean length of booked stays per city, skipping invalid or reversed dates."""
    return (
        events.where(
            is_event_type(BOOKING)
            & all_not_null("location", "check_in_date", "check_out_date")
        )
        .withColumn("stay_days", stay_days())
        .groupBy("location")
        .agg(
            F.count(_valid_stay_days()).alias("stays"),
            F.sum(_valid_stay_days()).alias("total_days"),
        )
        .where(F.col("stays") > 0)
        .withColumn("avg_stay_days", F.col("total_days") / F.col("stays"))
        .withColumn("avg_text", two_decimals(F.col("avg_stay_days")))
    )


def get_longest_stay_city(events: DataFrame) -> DataFrame:
    """Return the city with the longest average stay. Ties break by code point order."""
    ranked = compute_average_stays(events).orderBy(F.desc("avg_stay_days"), "location")
    return ranked.limit(1).select("location", "avg_stay_days", "stays")


def compute_daily_metrics(events: DataFrame) -> DataFrame:
    """Aggregate searches, bookings, sales and stays per UTC day and city in a single pass."""
    return _aggregate_city_metrics(events, to_utc_date("timestamp").alias("day"))


def build_daily_report(events: DataFrame) -> DataFrame:
    """Report all three metrics per ``day``, with columns ``question``, ``location``, ``answer`` and ``based_on``."""
    return _build_report_rows(compute_daily_metrics(events), ["day"])


def build_period_report(events: DataFrame, period: TimeRange) -> DataFrame:
    """Report the ``build_daily_report`` metrics for a time range in a single pass. Needs only the 16 event fields."""
    return _build_report_rows(_aggregate_city_metrics(period.select(events)), [])


def store_daily_report(events: DataFrame, path: str) -> DataFrame:
    """Build the report for the days in ``events``, overwrite those days and return the full stored report."""
    report = build_daily_report(events)
    table = DailyTable(events.sparkSession, path, report.schema)
    table.replace_days(report)
    return table.read()


def _aggregate_city_metrics(events: DataFrame, *keys: Column) -> DataFrame:
    return (
        events.where(is_statistics_event())
        .withColumn("stay_days", F.when(is_event_type(BOOKING), stay_days()))
        .groupBy(*keys, "location")
        .agg(
            count_events_of_type(SEARCH).alias("searches"),
            count_events_of_type(BOOKING).alias("bookings"),
            sum_or_zero(F.when(is_event_type(BOOKING), F.col("total_price"))).alias(
                "sales"
            ),
            F.count(_valid_stay_days()).alias("stays"),
            F.avg(_valid_stay_days()).alias("avg_stay_days"),
        )
    )


def _build_report_rows(city_metrics: DataFrame, keys: list[str]) -> DataFrame:
    metrics = materialize(city_metrics.drop("sales"))
    counts = metrics.select(
        *keys,
        "location",
        F.col("bookings").alias("most_bookings"),
        F.col("searches").alias("most_searches"),
    ).unpivot([*keys, "location"], None, "question", "events")
    top_cities = (
        counts.where(F.col("events") > 0)
        .groupBy(*keys, "question")
        .agg(
            F.min_by("location", F.struct(-F.col("events"), "location")).alias(
                "location"
            ),
            F.max("events").cast("double").alias("answer"),
            F.max("events").alias("based_on"),
        )
    )
    average_stays = metrics.where(F.col("stays") > 0).select(
        *keys,
        F.lit("average_stay").alias("question"),
        "location",
        F.col("avg_stay_days").alias("answer"),
        F.col("stays").alias("based_on"),
    )
    return top_cities.unionByName(average_stays)


def _valid_stay_days() -> Column:
    return F.when(F.col("stay_days") >= 0, F.col("stay_days"))


def top_booking_city(
    spark: SparkSession, data_dir: str, period: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """The city with the most bookings in a time range."""
    return get_top_city(
        period.select(tables.raw_events(spark, data_dir)), BOOKING, "bookings"
    )


def top_search_city(
    spark: SparkSession, data_dir: str, period: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Return the city with the most searches in a time range."""
    return get_top_city(
        period.select(tables.raw_events(spark, data_dir)), SEARCH, "searches"
    )


def avg_stay_by_city(
    spark: SparkSession, data_dir: str, period: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Return the average length of stay per city for bookings made in a time range."""
    return compute_average_stays(period.select(tables.raw_events(spark, data_dir)))


def longest_stay_city(
    spark: SparkSession, data_dir: str, period: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Return the city with the longest average stay for bookings made in a time range."""
    return get_longest_stay_city(period.select(tables.raw_events(spark, data_dir)))


def daily_city_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics for every city, from which the daily report is derived."""
    return compute_daily_metrics(tables.raw_events(spark, data_dir))


def daily_city_report(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write and return the daily report of the three business metrics.

    If ``since`` is set, only days from that date onward are recomputed.
    """
    folder = folder or new_work_folder(spark, "daily-report")
    return store_daily_report(
        filter_events_since(tables.raw_events(spark, data_dir), since), folder
    )
