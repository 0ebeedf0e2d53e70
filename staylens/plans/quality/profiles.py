"""Data profiling of the raw store: field completeness and city name variants."""

import unicodedata
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.schema import EVENT_FIELDS, EVENT_TYPES
from staylens.sources import tables
from staylens.workspace import materialize


def compute_field_completeness(events: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and the fill rate per event type and field."""
    timestamp_stats = materialize(
        _summarize_value_counts(_count_timestamp_values(events))
    )
    top_type_rows = timestamp_stats.orderBy(F.desc("events"), "event_type").take(
        len(EVENT_TYPES)
    )
    text_stats = _summarize_value_counts(
        _count_text_values(events, [row.event_type for row in top_type_rows])
    )
    filled_rows = F.col("events") - F.col("null_values") - F.col("blank_values")
    return timestamp_stats.unionByName(text_stats).withColumn(
        "filled_share", filled_rows / F.col("events")
    )


def _count_timestamp_values(events: DataFrame) -> DataFrame:
    """Count rows per event type and timestamp. Cardinality is high, so rows are kept narrow to limit shuffle size."""
    counts = events.groupBy(
        "event_type", F.unix_micros("timestamp").alias("value")
    ).count()
    return counts.withColumns(
        {"field_name": F.lit("timestamp"), "value": F.col("value").cast("string")}
    )


def _count_text_values(events: DataFrame, common_types: list[str | None]) -> DataFrame:
    """Count occurrences of each non-timestamp field value per event type.

    Session and user ids occur under many event types, so each value is shuffled as one row with a count column for
    each of the ``common_types``. Other types, including null, are kept in ``other_type`` and counted in ``count_0``.
    """
    field_names = [
        name for name in EVENT_FIELDS if name not in ("event_type", "timestamp")
    ]
    # Adding 0.0 normalises -0.0 to 0.0; otherwise the two would cast to distinct strings.
    overrides = {"total_price": F.col("total_price") + 0.0}
    values = F.array(
        *(overrides.get(name, F.col(name)).cast("string") for name in field_names)
    )
    type_index = F.coalesce(
        F.array_position(
            F.lit(common_types).cast("array<string>"), F.col("event_type")
        ),
        F.lit(0),
    )
    event_types = [F.col("other_type"), *map(F.lit, common_types)]
    count_columns = [f"count_{index}" for index in range(len(event_types))]
    unpivoted_counts = F.stack(
        F.lit(len(event_types)), *chain(*zip(event_types, count_columns))
    ).alias("event_type", "count")
    return (
        events.withColumn("column", type_index)
        .withColumn("other_type", F.when(F.col("column") == 0, F.col("event_type")))
        .select("column", "other_type", F.posexplode(values).alias("field", "value"))
        .groupBy("other_type", "field", "value")
        .agg(
            *(
                F.count_if(F.col("column") == index).alias(name)
                for index, name in enumerate(count_columns)
            )
        )
        .select(
            F.lit(field_names)[F.col("field")].alias("field_name"),
            "value",
            unpivoted_counts,
        )
        .where(F.col("count") > 0)
    )


def _summarize_value_counts(value_counts: DataFrame) -> DataFrame:
    value, frequency = F.col("value"), F.col("count")
    return value_counts.groupBy("event_type", "field_name").agg(
        F.sum(frequency).alias("events"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_values"),
        F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias(
            "blank_values"
        ),
        F.count(value).alias("distinct_values"),
    )


def find_city_name_variants(events: DataFrame) -> DataFrame:
    """Map each city name to its most frequent variant, ignoring padding, case and Unicode composition."""
    variants = (
        events.where(F.trim("location") != "")
        .groupBy("location")
        .agg(F.count("*").alias("events"))
        .withColumn("plain_name", _normalize_name(F.trim("location")))
    )
    city_window = Window.partitionBy("plain_name")
    return variants.select(
        "location",
        "events",
        F.min_by("location", F.struct(-F.col("events"), "location"))
        .over(city_window)
        .alias("usual_name"),
        F.count("*").over(city_window).alias("spellings"),
        F.sum("events").over(city_window).alias("city_events"),
    )


def _normalize_name(name: Column) -> Column:
    # Spark has no built-in Unicode normalisation. The UDF processes each distinct spelling once, not every event.
    @F.pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.map(lambda text: unicodedata.normalize("NFC", text).lower())

    return to_lowercase_nfc(name)


def event_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness metrics for each field of the raw store, per event type."""
    return compute_field_completeness(tables.raw_events(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name variants that fragment a city's statistics, each mapped to the most frequent spelling."""
    return find_city_name_variants(tables.raw_events(spark, data_dir))
