"""Topic message profiling and audits of the data a fixed schema or a watermark would drop."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.numbers import sum_or_zero
from staylens.functions.strict_json import explode_field_types
from staylens.functions.times import (
    seconds_between,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
)
from staylens.operators.running import preceding_max, with_running_aggregates
from staylens.plans.cities.windows import WINDOW_LENGTH, is_statistics_event
from staylens.schema import BOOKING, EVENT_FIELDS, SEARCH
from staylens.sources import tables
from staylens.sources.messages import (
    bare_price,
    may_be_of_type,
    parse_messages,
    payload_bytes,
)

CANDIDATE_DELAY_MINUTES = (0, 10, 30, 60, 240, 1440)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival times per top-level JSON key and value type."""
    objects = parse_messages(messages, fields=()).where("is_object")
    return (
        explode_field_types(objects, F.col("payload").cast("string"))
        .groupBy("field_name", "value_kind")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .withColumn("in_schema", F.col("field_name").isin(*EVENT_FIELDS))
    )


def compare_price_parsing(messages: DataFrame) -> DataFrame:
    """Compare sales per city under strict parsing (unquoted numbers only) and lenient parsing (quoted numbers too)."""
    return (
        parse_messages(
            messages.where(may_be_of_type(BOOKING)),
            ("event_type", "location", "total_price"),
        )
        .where(is_event_type(BOOKING) & all_not_null("location"))
        .withColumn("bare_price", bare_price(F.col("total_price")))
        .groupBy("location")
        .agg(
            F.count("*").alias("bookings"),
            F.count("bare_price").alias("bare_prices"),
            (F.count("total_price") - F.count("bare_price")).alias("quoted_prices"),
            sum_or_zero("bare_price").alias("strict_sales"),
            sum_or_zero("total_price").alias("tolerant_sales"),
        )
    )


def audit_lateness(
    messages: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    window_length: timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """For each watermark delay, count late searches and bookings and those that arrive after their window closes.

    Lateness is measured against the maximum event time among messages that arrived earlier (the ``front`` column).
    """
    arrival_counts = (
        parse_messages(
            messages.where(may_be_of_type(SEARCH, BOOKING)),
            ("timestamp", "event_type", "location"),
        )
        .where(is_statistics_event())
        .groupBy("arrived_at", "timestamp", is_event_type(BOOKING).alias("is_booking"))
        .count()
    )
    # Messages with the same arrival time are ordered by event time, so they cannot make each other late.
    with_max_event_time = with_running_aggregates(
        arrival_counts,
        [],
        ["arrived_at", "timestamp"],
        {"front": preceding_max(F.col("timestamp"))},
    )
    window_end = time_bucket_start(
        time_bucket_index("timestamp", window_length) + 1, window_length
    )

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def build_lateness_metrics(minutes: int) -> Column:
        watermark = shift_timestamp("front", -timedelta(minutes=minutes))
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            count_where(F.lit(True)).alias("messages"),
            count_where(F.col("timestamp") < watermark).alias("late_messages"),
            count_where(F.col("window_end") <= watermark).alias("lost_messages"),
            count_where((F.col("window_end") <= watermark) & F.col("is_booking")).alias(
                "lost_bookings"
            ),
        )

    metrics_by_delay = F.array(
        *(build_lateness_metrics(minutes) for minutes in delay_minutes)
    )
    return (
        with_max_event_time.withColumn("window_end", window_end)
        .agg(metrics_by_delay.alias("by_delay"))
        .select(F.inline("by_delay"))
    )


def summarize_traffic_by_interval(
    messages: DataFrame,
    interval: timedelta = timedelta(minutes=10),
    delay_threshold: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Summarize message counts, bytes, malformed payloads, missing timestamps and delays per arrival interval."""
    delay = seconds_between("timestamp", "arrived_at")
    return (
        parse_messages(messages, ("timestamp",))
        .groupBy(
            time_bucket_start(
                time_bucket_index("arrived_at", interval), interval
            ).alias("interval_start")
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(payload_bytes()).alias("payload_bytes"),
            F.count_if(~F.col("is_object")).alias("unreadable"),
            F.count_if(F.col("is_object") & F.col("timestamp").isNull()).alias(
                "untimed"
            ),
            F.count_if(delay > delay_threshold.total_seconds()).alias("delayed"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields and their value types to detect schema drift."""
    return profile_fields(tables.topic_messages(spark, data_dir))


def strict_price_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales per city that would be missed if quoted prices were not parsed."""
    return compare_price_parsing(tables.topic_messages(spark, data_dir))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the searches and bookings that each candidate watermark would drop."""
    return audit_lateness(tables.topic_messages(spark, data_dir))


def topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, malformed messages and delivery delay per ten-minute interval."""
    return summarize_traffic_by_interval(tables.topic_messages(spark, data_dir))
