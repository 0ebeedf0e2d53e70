"""Event exports to flat CSV or nested JSON Lines, with read-back validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.numbers import is_finite
from staylens.functions.times import ISO_TEXT_OPTIONS, iso_time
from staylens.schema import BASE_FIELDS, DETAIL_FIELDS
from staylens.session import temporary_settings
from staylens.sources import tables
from staylens.sources.event_files import CSV_DIALECT, detail
from staylens.workspace import materialize, new_work_folder

_CSV_OPTIONS = {**CSV_DIALECT, "header": "true", "lineSep": "\n"}
_JSON_EXPORT_SCHEMA = (
    "record_id long, user_id string, session_id string, timestamp string, event_type string, "
    "event_details map<string,string>"
)


def discover_header(events: DataFrame) -> list[str]:
    """Return the CSV header for nested events: the base fields, then all other detail keys sorted by code point."""
    keys = events.select(F.explode(F.map_keys("event_details")).alias("key"))
    # The keys become columns in the query plan, so they must fit on the driver anyway.
    key_rows = keys.where(~F.col("key").isin(*BASE_FIELDS)).distinct().collect()
    return [*BASE_FIELDS, *sorted(row.key for row in key_rows)]


def export_csv(events: DataFrame, path: str) -> list[str]:
    """Flatten nested events into a new folder of CSV files with one column per key, and return the header."""
    events = materialize(events.select(*BASE_FIELDS, "event_details"))
    header = discover_header(events)
    flattened = events.select(
        *BASE_FIELDS, *(detail(key) for key in header[len(BASE_FIELDS) :])
    )
    # Keys that differ only in case must remain separate columns.
    with temporary_settings(events.sparkSession, {"spark.sql.caseSensitive": "true"}):
        flattened.toDF(*header).write.options(**_CSV_OPTIONS).csv(path)
    return header


def profile_csv_export(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read a CSV export and count the non-empty cells, distinct values and characters in each column."""
    columns = [f"cell_{index}" for index in range(len(header))]
    reader = spark.read.schema(", ".join(f"{name} string" for name in columns)).options(
        **_CSV_OPTIONS, multiLine=True
    )
    cell, frequency = F.col("cell"), F.col("count")
    column_stats = (
        reader.csv(path, maxColumns=len(header) + 1)
        .select(F.posexplode(F.array(*columns)).alias("index", "cell"))
        .groupBy("index", "cell")
        .count()
        .groupBy("index")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(cell != "", frequency)).alias("filled_cells"),
            F.count_if(cell != "").alias("distinct_values"),
            F.sum(F.length(cell) * frequency).alias("total_chars"),
        )
    )
    column_names = spark.range(1).select(
        F.posexplode(F.lit(list(header))).alias("index", "column_name")
    )
    column_positions = column_names.withColumn("position", F.col("index") + 1)
    return column_positions.join(column_stats, "index", "left").drop("index").fillna(0)


def export_jsonl(events: DataFrame, path: str) -> None:
    """Write raw events to a new folder of JSON Lines files, nesting non-null details under ``event_details``."""
    price = F.col("total_price")
    (
        events.withColumn("total_price", F.when(is_finite(price), price))
        .select(
            "record_id", *BASE_FIELDS, F.struct(*DETAIL_FIELDS).alias("event_details")
        )
        .write.options(**ISO_TEXT_OPTIONS, ignoreNullFields=True)
        .json(path)
    )


def read_jsonl_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines export, returning each event with its detail keys and three representative detail fields."""
    details = F.col("event_details")
    return (
        spark.read.schema(_JSON_EXPORT_SCHEMA)
        .json(path)
        .withColumn("timestamp", iso_time(F.col("timestamp")))
        .select(
            "record_id",
            *BASE_FIELDS,
            F.array_join(F.sort_array(F.map_keys(details)), ",").alias("detail_keys"),
            details["location"].alias("location"),
            details["page_url"].alias("page_url"),
            details["total_price"].try_cast("double").alias("total_price"),
        )
    )


def export_events_to_jsonl(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the raw store as nested JSON Lines files and read them back."""
    folder = folder or new_work_folder(spark, "jsonl-export")
    export_jsonl(tables.raw_events(spark, data_dir), folder)
    return read_jsonl_export(spark, folder)
