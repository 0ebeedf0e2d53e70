"""Serialization and parsing of the topic's JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens.functions.columns import any_of
from staylens.functions.events import short_event_type
from staylens.functions.numbers import plain_number
from staylens.functions.strict_json import (
    is_string_field,
    decode_utf8,
    with_json_object,
)
from staylens.functions.times import ISO_TEXT_OPTIONS, iso_time
from staylens.schema import EVENT_FIELDS, SHORT_EVENT_TYPES, struct_of

# Producers duplicate the event time under this key.
ADJUSTED_TIMESTAMP = "adjusted_timestamp"


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event to a UTF-8 JSON ``payload`` with every field as a string, or null if empty."""
    string_columns = {
        name: F.nullif(F.col(name).cast("string"), F.lit(""))
        for name in EVENT_FIELDS
        if name != "timestamp"
    }
    message = F.struct(*EVENT_FIELDS, F.col("timestamp").alias(ADJUSTED_TIMESTAMP))
    json_text = F.to_json(message, {"ignoreNullFields": "false", **ISO_TEXT_OPTIONS})
    return events.withColumns(string_columns).select(
        json_text.cast("binary").alias("payload")
    )


def parse_messages(
    messages: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    strict_price: bool = False,
) -> DataFrame:
    """Parse batch or streaming messages, adding ``is_object`` and the requested ``fields`` of the event schema.

    Malformed messages are kept and never fail the job: a payload that is not a JSON object yields all nulls,
    and an invalid field does not affect the others. Event types are normalized to their short names. Most producers
    quote numbers, so ``total_price`` may be quoted or unquoted; ``strict_price`` accepts only unquoted numbers.
    """

    def parse_price(text: Column) -> Column:
        return (
            bare_price(text)
            if strict_price
            else F.coalesce(plain_number(text), bare_price(text))
        )

    message = F.col("message")
    parsers = {
        "timestamp": iso_time,
        "event_type": short_event_type,
        "total_price": parse_price,
    }
    schema = struct_of(**dict.fromkeys(fields, StringType()))
    return with_json_object(
        messages, "message", decode_utf8(F.col("payload")), schema
    ).select(
        *messages.columns,
        message.isNotNull().alias("is_object"),
        *(
            (parsers[name](message[name]) if name in parsers else message[name]).alias(
                name
            )
            for name in fields
        ),
    )


def may_be_of_type(*event_types: str) -> Column:
    """Pre-filter raw payloads by event type, with no false negatives, to avoid parsing most other messages."""
    type_names = [
        *event_types,
        *(
            long_name
            for long_name, short_name in SHORT_EVENT_TYPES.items()
            if short_name in event_types
        ),
    ]
    # The only other way to encode a letter in JSON is a Unicode escape starting with \u00.
    substrings = [*(f'"{type_name}"' for type_name in type_names), r"\u00"]
    return any_of(
        F.col("payload").cast("string").contains(substring) for substring in substrings
    )


def bare_price(total_price: Column) -> Column:
    """Cast the parsed ``total_price`` to double with strict typing: return null if it is quoted in the payload."""
    is_unquoted = total_price.isNotNull() & ~is_string_field(
        F.col("payload").cast("string"), "total_price"
    )
    return F.when(is_unquoted, total_price.try_cast("double"))


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 if the payload is null."""
    return F.coalesce(F.octet_length("payload"), F.lit(0))
