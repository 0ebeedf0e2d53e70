"""Streaming enrichment of hotel views with the hotel's city, which view events do not include."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.operators.skew import salted_join
from staylens.schema import BOOKING, CART_ADD, HOTEL_VIEW, MESSAGE_ID_FIELDS, struct_of
from staylens.sources import tables
from staylens.sources.messages import may_be_of_type, parse_messages
from staylens.stores.batch_log import BatchLog
from staylens.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
)
from staylens.workspace import materialize, new_work_folder

_VIEW_FIELD_TYPES = {
    "session_id": StringType(),
    "hotel_id": StringType(),
    "timestamp": TimestampType(),
}
_HOTEL_LOOKUP_SCHEMA = struct_of(hotel_id=StringType(), hotel_city=StringType())
_VIEWS_SCHEMA = struct_of(
    **dict.fromkeys(MESSAGE_ID_FIELDS, LongType()),
    **_VIEW_FIELD_TYPES,
    hotel_city=StringType(),
)


def build_hotel_city_lookup(events: DataFrame) -> DataFrame:
    """Map each hotel to the most frequent city in its cart and booking events, breaking ties lexicographically."""
    return (
        events.where(
            is_event_type(CART_ADD, BOOKING) & all_not_null("hotel_id", "location")
        )
        .groupBy("hotel_id", "location")
        .count()
        .groupBy("hotel_id")
        .agg(
            F.min_by("location", F.struct(-F.col("count"), "location")).alias(
                "hotel_city"
            )
        )
    )


class EnrichedViews:
    """Stores a hotel lookup table and the views enriched from it under ``path``.

    Each batch reads the latest version of the lookup table, so it can be refreshed while the stream runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._directories = BatchLog(
            spark, f"{path}/directory", _HOTEL_LOOKUP_SCHEMA, id_column="edition"
        )
        self._views = BatchLog(spark, f"{path}/views", _VIEWS_SCHEMA)

    def refresh_directory(self, events: DataFrame) -> None:
        """Build and write a new version of the lookup table from raw events."""
        self._directories.write_batch(
            build_hotel_city_lookup(events), self._directories.next_batch_id()
        )

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the query that enriches and appends hotel views from a message stream."""
        events = parse_messages(
            messages.where(may_be_of_type(HOTEL_VIEW)),
            ["event_type", *_VIEW_FIELD_TYPES],
        )
        views = events.where(is_event_type(HOTEL_VIEW)).select(
            *MESSAGE_ID_FIELDS, *_VIEW_FIELD_TYPES
        )
        return start_stream("view_enrichment", views, self, checkpoint, trigger)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Enrich and write a batch of views. The city is null for hotels missing from the lookup table."""
        lookup_df = self._directories.read_batch(self._directories.next_batch_id() - 1)
        self._views.write_batch(
            salted_join(materialize(df), lookup_df, ["hotel_id"], "left"), batch_id
        )

    def is_empty(self) -> bool:
        """Return True if no batch has been written yet."""
        return self._views.is_empty()

    def read(self) -> DataFrame:
        """Return all views enriched so far."""
        return self._views.read().drop("batch_id")


def enrich_hotel_views_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich every hotel view on the topic with its hotel's city, using a lookup table built from the raw store."""
    folder = folder or new_work_folder(spark, "enriched-views")
    views = EnrichedViews(spark, folder)
    views.refresh_directory(tables.raw_events(spark, data_dir))
    messages = tables.topic_messages_stream(spark, data_dir, in_portions=True)
    views.start(
        messages, f"{folder}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return views.read()
