"""Windowed aggregation of searches, bookings and sales per city, shared by batch and streaming jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import count_events_of_type, is_event_type
from staylens.functions.numbers import sum_or_zero
from staylens.functions.times import (
    AFTER_FIRST_WATERMARK,
    timestamp_literal,
    format_interval,
    time_bucket_index,
    time_bucket_start,
)
from staylens.schema import BOOKING, SEARCH
from staylens.sources import tables

WINDOW_LENGTH = timedelta(minutes=50)

# Event fields required to compute the statistics.
STATISTICS_FIELDS = ("timestamp", "event_type", "location", "total_price")


def is_statistics_event() -> Column:
    """Return whether an event is a search or booking with a non-null location and timestamp."""
    return is_event_type(SEARCH, BOOKING) & all_not_null("location", "timestamp")


def compute_window_stats(
    events: DataFrame,
    length: timedelta = WINDOW_LENGTH,
    slide: timedelta | None = None,
    lateness: timedelta | None = None,
    **extra_aggregates: Column,
) -> DataFrame:
    """Aggregate search, booking and sales volumes per window start (``time``) and city (``destination_name``).

    Windows are aligned to the Unix epoch and end-exclusive. They are tumbling by default, or sliding if ``slide``
    is set. For streams, ``lateness`` is the watermark delay: how long a window stays open after its end.
    """
    filtered_events = events.where(is_statistics_event())
    if lateness is not None:
        filtered_events = filtered_events.withWatermark(
            "timestamp", format_interval(lateness)
        )
    # The watermark applies to the column that carries its metadata. It starts at the Unix epoch and would drop older
    # windows even in the first micro-batch, so their close time is clamped to just after the epoch.
    closes_at = F.greatest("window.end", timestamp_literal(AFTER_FIRST_WATERMARK))
    aggregates = {
        "search_volume": count_events_of_type(SEARCH),
        "bookings_volume": count_events_of_type(BOOKING),
        "sales_volume": sum_or_zero(
            F.when(is_event_type(BOOKING), F.col("total_price"))
        ),
        **extra_aggregates,
    }
    return (
        filtered_events.withColumn(
            "window",
            F.window(
                "timestamp", format_interval(length), format_interval(slide or length)
            ),
        )
        .select(
            "*",
            closes_at.alias(
                "closes_at", metadata=filtered_events.schema["timestamp"].metadata
            ),
        )
        .groupBy(
            F.col("window.start").alias("time"),
            F.col("location").alias("destination_name"),
            "closes_at",
        )
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .drop("closes_at")
    )


def score_demand_spikes(
    events: DataFrame, length: timedelta = WINDOW_LENGTH, lookback: int = 12
) -> DataFrame:
    """Compute the z-score of each city's search volume per window against the preceding ``lookback`` windows.

    Windows without searches count as 0 without generating rows, so multi-year gaps add no cost. After aggregation,
    a city has at most one row per window, which keeps even the busiest city's partition small.
    """
    volume = F.col("search_volume")
    lookback_window = (
        Window.partitionBy("location").orderBy("window_no").rangeBetween(-lookback, -1)
    )
    lookback_total = F.coalesce(F.sum(volume).over(lookback_window), F.lit(0))
    # Variance scaled by lookback^2. In decimal arithmetic it is exactly 0 when all counts are equal, and cannot overflow.
    scaled_variance = F.sum(_squared(volume)).over(
        lookback_window
    ) * lookback - _squared(lookback_total)
    return (
        events.where(is_event_type(SEARCH) & all_not_null("location", "timestamp"))
        .groupBy("location", time_bucket_index("timestamp", length).alias("window_no"))
        .agg(F.count("*").alias("search_volume"))
        .select(
            time_bucket_start(F.col("window_no"), length).alias("time"),
            F.col("location").alias("destination_name"),
            volume,
            (lookback_total / lookback).alias("baseline"),
            F.try_divide(
                volume * lookback - lookback_total, F.sqrt(scaled_variance)
            ).alias("z_score"),
        )
    )


def _squared(count: Column) -> Column:
    decimal_count = count.cast("decimal(15,0)")
    return decimal_count * decimal_count


def city_window_stats(
    spark: SparkSession, data_dir: str, length: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Return searches, bookings and sales per city and window (50 minutes by default), including late events."""
    return compute_window_stats(tables.raw_events(spark, data_dir), length)


def city_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city's search volume per window against the preceding ten hours."""
    return score_demand_spikes(tables.raw_events(spark, data_dir))
