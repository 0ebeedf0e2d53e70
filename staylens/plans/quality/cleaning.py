"""Type conversion and deduplication of the raw store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.numbers import plain_number, small_integer
from staylens.functions.times import iso_time, to_utc_date, whole_days_between
from staylens.operators.skew import CrowdedKeys
from staylens.schema import EVENT_FIELDS
from staylens.sources import tables
from staylens.stores.new_table import write_new_table
from staylens.workspace import new_work_folder

_FIELD_PARSERS = {
    "check_in_date": iso_time,
    "check_out_date": iso_time,
    "num_guests": small_integer,
    "price": plain_number,
}


def with_typed_fields(events: DataFrame) -> DataFrame:
    """Parse stay dates and numeric fields, derive the stay length, and count parse failures in ``bad_fields``."""
    typed = {name: F.col(f"typed_{name}") for name in _FIELD_PARSERS}
    bad_fields = sum(
        (F.col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in typed.items()
    )
    return (
        events.withColumns(
            {
                f"typed_{name}": parse(F.col(name))
                for name, parse in _FIELD_PARSERS.items()
            }
        )
        .withColumns(
            {
                "event_day": to_utc_date("timestamp"),
                "check_in": to_utc_date(typed["check_in_date"]),
                "check_out": to_utc_date(typed["check_out_date"]),
                "stay_days": whole_days_between(
                    typed["check_in_date"], typed["check_out_date"]
                ).cast("int"),
                "num_guests": typed["num_guests"],
                "price": typed["price"],
                "bad_fields": bad_fields,
            }
        )
        .drop(*typed.values())
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all event fields, keeping the lowest record id and adding ``copies`` and ``batches`` counts.

    All columns are preserved. Duplicates share a session, so one shuffle by session serves both counts, and a
    session's rows compress well together. Skewed sessions use map-side partial aggregation instead, so the many
    identical rows produced by malformed messages are never shuffled to a single partition.
    """
    skewed_keys = CrowdedKeys.measure(events, ["session_id"])
    if not skewed_keys:
        return _aggregate_duplicates(events.repartition("session_id"))
    non_skewed = events.where(~skewed_keys.holds_row()).repartition("session_id")
    return _aggregate_duplicates(non_skewed).unionByName(
        _aggregate_duplicates(events.where(skewed_keys.holds_row()))
    )


def _aggregate_duplicates(events: DataFrame) -> DataFrame:
    columns = [name for name in events.columns if name not in ("copies", "batches")]
    metadata = F.struct(*(name for name in columns if name not in EVENT_FIELDS))
    price = F.col("total_price")
    # A double grouping key makes Spark sort twice. Casting to string is lossless; adding 0 normalises -0.0 to 0.0.
    return (
        events.withColumn("total_price", (price + 0).cast("string"))
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.min_by(metadata, "record_id").alias("first"),
            F.count("*").alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
        )
        .withColumn("total_price", price.cast("double"))
        .select("*", "first.*")
        .select(*columns, "copies", "batches")
    )


def typed_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a table of all events with typed dates, stay lengths and numeric fields."""
    folder = folder or new_work_folder(spark, "typed")
    table = write_new_table(
        with_typed_fields(tables.raw_events(spark, data_dir)), folder
    )
    return table.select(
        "record_id",
        "event_day",
        "check_in",
        "check_out",
        "stay_days",
        "num_guests",
        "price",
        "bad_fields",
    )


def dedup_raw_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a new raw store without the duplicates caused by redelivered messages and retried batches."""
    folder = folder or new_work_folder(spark, "deduplicated")
    deduplicated = deduplicate_events(
        tables.read_raw_events_all_columns(spark, data_dir)
    )
    partition_columns = [name for name in deduplicated.columns if name == "event_day"]
    table = write_new_table(
        deduplicated,
        tables.table_path(folder, "raw_events"),
        partition_by=partition_columns,
    )
    return table.select(
        "record_id", "session_id", "timestamp", "event_type", "copies", "batches"
    )
