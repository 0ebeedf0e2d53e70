"""Reports on deduplicated bookings, accounting for cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import evaluate_once, all_not_null
from staylens.functions.events import is_event_type, parse_stay_date
from staylens.functions.numbers import floor_div, sum_or_zero
from staylens.functions.times import to_utc_date
from staylens.operators.running import running_count, with_running_aggregates
from staylens.operators.skew import CrowdedKeys
from staylens.schema import BOOKING, CANCELLATION
from staylens.sources import tables

_NIGHTS_PER_BUCKET = 64


def deduplicate_bookings(events: DataFrame, *fields: str) -> DataFrame:
    """Return one row per booking ID, with the given fields from its first stored record and ``is_cancelled``.

    Bookings and cancellations are aggregated together to avoid a join.
    """
    return (
        events.where(is_event_type(BOOKING, CANCELLATION) & all_not_null("booking_id"))
        .groupBy("booking_id")
        .agg(
            F.min_by(
                F.struct(*fields), F.when(is_event_type(BOOKING), F.col("record_id"))
            ).alias("booking"),
            F.bool_or(is_event_type(CANCELLATION)).alias("is_cancelled"),
        )
        .where(all_not_null("booking"))
        .select("booking_id", "booking.*", "is_cancelled")
    )


def get_active_stays(events: DataFrame, *fields: str) -> DataFrame:
    """Return non-cancelled bookings of at least one night, with parsed ``check_in`` and ``check_out`` dates."""
    dates = F.struct(
        parse_stay_date("check_in_date").alias("check_in"),
        parse_stay_date("check_out_date").alias("check_out"),
    )
    return (
        deduplicate_bookings(events, "check_in_date", "check_out_date", *fields)
        .where(~F.col("is_cancelled"))
        .withColumn("dates", evaluate_once(dates))
        .select("booking_id", *fields, "dates.*")
        .where(F.col("check_in") < F.col("check_out"))
    )


def net_sales(events: DataFrame) -> DataFrame:
    """Compute bookings, cancellations, gross sales and net sales per booking day and city."""
    cancelled_count = F.count_if("is_cancelled")
    return (
        deduplicate_bookings(events, "timestamp", "location", "total_price")
        .where(all_not_null("timestamp", "location"))
        .groupBy(to_utc_date("timestamp").alias("day"), "location")
        .agg(
            F.count("*").alias("bookings"),
            cancelled_count.alias("cancelled"),
            (cancelled_count / F.count("*")).alias("cancel_rate"),
            sum_or_zero("total_price").alias("gross_sales"),
            sum_or_zero(F.when(~F.col("is_cancelled"), F.col("total_price"))).alias(
                "net_sales"
            ),
        )
    )


def compute_occupancy(events: DataFrame) -> DataFrame:
    """Compute active bookings and revenue per city and night, prorating each booking's price over its nights.

    Stays are split into fixed date buckets and identical ranges are pre-aggregated before being exploded into
    nights, so neither a popular weekend nor a multi-year stay causes a row explosion in one task.
    """
    first_night = F.unix_date("check_in")
    last_night = F.unix_date("check_out") - 1
    buckets = F.sequence(
        floor_div(first_night, _NIGHTS_PER_BUCKET),
        floor_div(last_night, _NIGHTS_PER_BUCKET),
    )
    bucket_start = F.col("stretch").cast("int") * _NIGHTS_PER_BUCKET
    return (
        get_active_stays(events, "location", "total_price")
        .where(all_not_null("location"))
        .withColumn("stretch", F.explode(buckets))
        .groupBy(
            "location",
            F.greatest(first_night, bucket_start).alias("first"),
            F.least(last_night, bucket_start + _NIGHTS_PER_BUCKET - 1).alias("last"),
        )
        .agg(
            F.count("*").alias("bookings"),
            sum_or_zero(
                F.col("total_price") / F.datediff("check_out", "check_in")
            ).alias("revenue"),
        )
        .withColumn("night", F.explode(F.sequence("first", "last")))
        .groupBy("location", F.date_from_unix_date("night").alias("night"))
        .agg(F.sum("bookings").alias("bookings"), F.sum("revenue").alias("revenue"))
    )


def count_overlapping_stays(events: DataFrame) -> DataFrame:
    """Return active bookings that overlap the same user's other stays, with the number of overlaps.

    A sweep line avoids pairwise comparisons. The stays that overlap a booking are those that start before its
    check-out, minus those that end by its check-in. One pass over the user's sorted dates gives both counts.
    """
    is_arrival = F.col("is_arrival")
    day = F.when(is_arrival, F.col("check_in")).otherwise(F.col("check_out"))
    stay_endpoints = (
        get_active_stays(events, "user_id")
        .where(all_not_null("user_id"))
        .withColumn("is_arrival", F.explode(F.lit([True, False])))
        .select("user_id", "booking_id", is_arrival, day.alias("day"))
    )
    # Detect skew on the raw bookings to avoid running the aggregation above twice.
    skewed_users = CrowdedKeys.measure(
        events.where(is_event_type(BOOKING) & all_not_null("user_id")), ["user_id"]
    )
    aggregates = {
        "arrivals": running_count(is_arrival),
        "departures": running_count(~is_arrival),
    }
    return (
        with_running_aggregates(
            stay_endpoints,
            ["user_id"],
            ["day", "is_arrival", "booking_id"],
            aggregates,
            skewed_users,
        )
        .groupBy("booking_id", "user_id")
        .agg(
            F.min("day").alias("check_in"),
            F.max("day").alias("check_out"),
            (F.max("arrivals") - F.min("departures") - 1).alias("clashes"),
        )
        .where(F.col("clashes") > 0)
    )


def net_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per city and booking day, net of duplicate and cancelled bookings."""
    return net_sales(tables.raw_events(spark, data_dir))


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupied rooms and revenue per city and night."""
    return compute_occupancy(tables.raw_events(spark, data_dir))


def overlapping_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings whose stay overlaps other active bookings by the same user."""
    return count_overlapping_stays(tables.raw_events(spark, data_dir))
