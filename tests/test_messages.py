"""Tests for message parsing. The malformed payloads are synthetic."""

import json
import random

from staylens.functions.strict_json import is_valid_json, decode_utf8
from staylens.plans.topic.audits import profile_fields
from staylens.schema import EVENT_FIELDS
from staylens.sources.messages import parse_messages
from staylens.streaming.messages import validate_messages
from tests.support import at, evaluate, get_executed_plan, messages, payload, rows

INVALID_JSON = object()


def decode_strict_json(content: bytes) -> object:
    """Parse a payload with Python's JSON parser, keeping numbers as text. Return INVALID_JSON if it is malformed."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            content.decode(),
            parse_constant=reject_constant,
            parse_float=str,
            parse_int=str,
        )
    except ValueError:
        return INVALID_JSON


def generate_corrupted_payloads(count: int) -> list[bytes]:
    rng = random.Random(1)
    valid_payloads = [
        r'{"location":"Ro\"me\\","price":12.50,"app":{"a":[1,2.5e3,null]},"hotel_id":"hé 1.5"}'.encode(),
        b'{"price":-0.5E+2, "location" : "a,b}" ,"location":"Oslo","tags":[true,{}]}',
        b'[1.5,"x"]',
        b"17",
    ]
    fuzz_tokens = [
        b"",
        b"",
        b" ",
        b"\n",
        b"\xff",
        b"NaN",
        b"//",
        *(bytes([byte]) for byte in b"{}[]\",:'\\.-+0e1"),
    ]
    corrupted_payloads = []
    for _ in range(count):
        content = rng.choice(valid_payloads)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(content) + 1)
            content = (
                content[:start]
                + rng.choice(fuzz_tokens)
                + content[start + rng.choice([0, 0, 1, 3]) :]
            )
        corrupted_payloads.append(content)
    return valid_payloads + corrupted_payloads


def parse_payloads(spark, *payloads, fields, **options) -> list[tuple]:
    return [
        row[1:]
        for row in rows(
            parse_messages(messages(spark, *payloads), **options),
            "topic_offset",
            *fields,
        )
    ]


def test_json_validation_matches_strict_parser(spark):
    payloads = generate_corrupted_payloads(4000) + [
        b"",
        b" ",
        b"null",
        b"1,2",
        b"1],[2",
        b"{} {}",
        b"\xef\xbb\xbf{}",
        b"01",
    ]
    actual = evaluate(
        spark, lambda content: is_valid_json(decode_utf8(content)), payloads
    )
    assert [
        content
        for content, is_valid in zip(payloads, actual)
        if is_valid != (decode_strict_json(content) is not INVALID_JSON)
    ] == []


def test_corrupted_payload_fields_match_strict_parser(spark):
    payloads = generate_corrupted_payloads(4000)
    fields = ("location", "price", "hotel_id")
    for content, (is_object, *values) in zip(
        payloads, parse_payloads(spark, *payloads, fields=("is_object", *fields))
    ):
        decoded = decode_strict_json(content)
        assert is_object == isinstance(decoded, dict), content
        for name, value in zip(fields, values):
            expected = decoded.get(name) if is_object else None
            assert value == expected or isinstance(expected, list | dict), content


def test_non_object_payloads_parse_to_all_nulls(spark):
    valid = payload("search", "Rome", "10:00")
    payloads = [
        None,
        b"",
        b"ping",
        b"7",
        valid[:-1],
        b"[" + valid + b"]",
        valid + b"x",
        valid.replace(b"R", b"\xff"),
    ]
    assert set(parse_payloads(spark, *payloads, fields=EVENT_FIELDS)) == {
        (None,) * len(EVENT_FIELDS)
    }


def test_non_string_values_in_string_fields_keep_raw_json(spark):
    content = b'{"num_guests":2,"price":12345678.90,"room_type":true,"item_id":{"a":[1.50]},"location":"","User_id":1}'
    fields = ("num_guests", "price", "room_type", "item_id", "location", "user_id")
    assert parse_payloads(spark, content, fields=fields) == [
        ("2", "12345678.90", "true", '{"a":[1.50]}', "", None)
    ]


def test_unquoted_amounts_preserve_original_formatting(spark):
    rng = random.Random(2)
    amounts = [
        f"{rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 9):.{rng.randrange(1, 5)}f}"
        for _ in range(5000)
    ]
    amounts += ["0.0", "-0.0", "0.01", "9999999.99", "10000000.0", "1e3", "1e999"]
    payloads = [f'{{"price": {amount}}}'.encode() for amount in amounts]
    assert [
        price for (price,) in parse_payloads(spark, *payloads, fields=["price"])
    ] == amounts


def test_strict_price_checks_last_value_of_duplicate_key(spark):
    payloads = [
        b'{"total_price":"1","total_price":2}',
        b'{"total_price":1,"total_price":"2"}',
    ]
    assert parse_payloads(
        spark, *payloads, fields=["total_price"], strict_price=True
    ) == [(2.0,), (None,)]


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        payload("complete_booking", "Rome", "10:00", total_price="n/a"),
        payload("complete_booking", "Rome", None, timestamp="soon", total_price="9.5"),
    ]
    actual = parse_payloads(
        spark, *payloads, fields=("event_type", "location", "timestamp", "total_price")
    )
    assert actual == [
        ("booking", "Rome", at("10:00"), None),
        ("booking", "Rome", None, 9.5),
    ]


def test_quoted_prices_are_accepted_only_in_permissive_mode(spark):
    prices = [
        b"12.5",
        b"7",
        b"-1e2",
        b'"12.5"',
        b'"1e2"',
        b'"NaN"',
        b"true",
        b"[1]",
        b"null",
    ]
    payloads = [b'{"total_price":' + price + b"}" for price in prices]
    permissive_rows = parse_payloads(spark, *payloads, fields=["total_price"])
    strict_rows = parse_payloads(
        spark, *payloads, fields=["total_price"], strict_price=True
    )
    assert [price for (price,) in permissive_rows] == [12.5, 7.0, -100.0, 12.5] + [
        None
    ] * 5
    assert [price for (price,) in strict_rows] == [12.5, 7.0, -100.0] + [None] * 6


def test_validation_reports_first_rejection_reason(spark):
    cases = [
        (None, "empty"),
        (b" ", "not_json"),
        (b"null", "not_object"),
        (payload("nonsense", None, None), "bad_timestamp"),
        (payload("Search", None, "10:00"), "unknown_event_type"),
        (payload("complete_booking", None, "10:00"), "missing_city"),
        (payload("booking", "", "10:00", total_price="12,50"), "bad_total_price"),
        (payload("logout", None, "10:00"), None),
    ]
    validated_df = validate_messages(
        messages(spark, *(content for content, _ in cases))
    )
    assert [reason for _, reason in rows(validated_df, "topic_offset", "reason")] == [
        reason for _, reason in cases
    ]


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    content = (
        b'{"a":1,"a":"1","b":"{}","c":{"nested":1},"d":[],"e":false,"f":null,"":-0.5}'
    )
    expected_types = {
        "": "number",
        "a": "string",
        "b": "string",
        "c": "object",
        "d": "array",
        "e": "boolean",
        "f": "null",
    }
    assert (
        dict(rows(profile_fields(messages(spark, content)), "field_name", "value_kind"))
        == expected_types
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    messages_df = messages(spark, payload("search", "Rome", "10:00")).repartition(2)
    unfiltered_plan = get_executed_plan(parse_messages(messages_df))
    filtered_plan = get_executed_plan(
        parse_messages(messages_df).where(
            "event_type = 'search' AND location IS NOT NULL"
        )
    )
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")
