"""Clickstream event fields, event types and table schemas."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event fields, in CSV header order. Every event has the base fields; the event type
# determines which detail fields are populated.
BASE_FIELDS = ("user_id", "session_id", "timestamp", "event_type")
DETAIL_FIELDS = (
    "booking_id",
    "check_in_date",
    "check_out_date",
    "hotel_id",
    "item_id",
    "location",
    "num_guests",
    "page_url",
    "payment_method",
    "price",
    "room_type",
    "total_price",
)
EVENT_FIELDS = BASE_FIELDS + DETAIL_FIELDS

# Event type names used in the raw store.
PAGE_VIEW = "page_view"
SEARCH = "search"
HOTEL_VIEW = "view_hotel_details"
CART_ADD = "add_to_cart"
CART_REMOVE = "remove_from_cart"
CART_VIEW = "view_cart"
CHECKOUT = "start_checkout"
PAYMENT = "add_payment_info"
BOOKING = "booking"
CANCELLATION = "cancel_booking"
HISTORY_VIEW = "view_booking_history"
LOGOUT = "logout"
EVENT_TYPES = (
    PAGE_VIEW,
    SEARCH,
    HOTEL_VIEW,
    CART_ADD,
    CART_REMOVE,
    CART_VIEW,
    CHECKOUT,
    PAYMENT,
    BOOKING,
    CANCELLATION,
    HISTORY_VIEW,
    LOGOUT,
)

# Maps the long event type names sent by the site to the short names used in the raw store.
SHORT_EVENT_TYPES = {"search_hotels": SEARCH, "complete_booking": BOOKING}

# Event types that end a visitor's active search.
SEARCH_ENDING_TYPES = (BOOKING, CANCELLATION, LOGOUT)


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


EVENT_FIELD_TYPES: dict[str, DataType] = dict.fromkeys(EVENT_FIELDS, StringType()) | {
    "timestamp": TimestampType(),
    "total_price": DoubleType(),
}

RAW_EVENTS_SCHEMA = struct_of(
    record_id=LongType(), batch_id=LongType(), **EVENT_FIELD_TYPES
)

MESSAGE_ID_FIELDS = ("topic_partition", "topic_offset")
MESSAGES_SCHEMA = struct_of(
    topic_partition=LongType(),
    topic_offset=LongType(),
    arrived_at=TimestampType(),
    payload=BinaryType(),
)

LINES_SCHEMA = struct_of(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

CITY_STATS_KEY = ("time", "destination_name")
CITY_STATS_VOLUMES = ("search_volume", "bookings_volume", "sales_volume")
CITY_STATS_SCHEMA = struct_of(
    time=TimestampType(),
    destination_name=StringType(),
    search_volume=LongType(),
    bookings_volume=LongType(),
    sales_volume=DoubleType(),
)
CITY_STATS_VERSIONS_SCHEMA = StructType(
    [*CITY_STATS_SCHEMA, StructField("batch_id", LongType())]
)
