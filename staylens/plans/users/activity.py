"""User cohort retention and peak activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.times import shift_timestamp, to_utc_date
from staylens.operators.running import running_sum, with_running_aggregates
from staylens.schema import BOOKING
from staylens.sources import tables


def retention(events: DataFrame) -> DataFrame:
    """Compute active users, booking users and retention rate by first-visit date and days since that visit.

    Events are first aggregated to one row per user and day, so window partition size is bounded by the number of days.
    """
    cohort_window = Window.partitionBy("cohort_day").orderBy("days_after")
    return (
        events.where(all_not_null("user_id", "timestamp"))
        .groupBy("user_id", to_utc_date("timestamp").alias("day"))
        .agg(F.bool_or(is_event_type(BOOKING)).alias("booked"))
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("booked").alias("booking_users"),
        )
        .withColumn("cohort_users", F.first("active_users").over(cohort_window))
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_peak_activity(
    events: DataFrame, window_length: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return each user's peak event count in a sliding window of ``window_length``, and when it was first reached.

    Each event emits +1 at its timestamp and -1 after ``window_length``. A running sum of these deltas takes linear
    time, whereas a sliding window frame would be recounted for every event, which is expensive for crawlers.
    """
    deltas = F.stack(
        F.lit(2),
        "timestamp",
        F.lit(1),
        shift_timestamp("timestamp", window_length),
        F.lit(-1),
    ).alias("at", "change")
    timeline = events.where(all_not_null("user_id", "timestamp")).select(
        "user_id", "record_id", deltas
    )
    running_counts = with_running_aggregates(
        timeline,
        ["user_id"],
        ["at", "change", "record_id"],
        {"load": running_sum(F.col("change"))},
    )
    return (
        running_counts.where(F.col("change") > 0)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.max("load").alias("peak_events"),
            F.min(F.struct(-F.col("load"), "at"))["at"].alias("peak_at"),
        )
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning users and booking users for each day after their first visit."""
    return retention(tables.raw_events(spark, data_dir))


def user_peak_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's peak ten-minute event count to help detect crawlers and shared accounts."""
    return compute_peak_activity(tables.raw_events(spark, data_dir))
