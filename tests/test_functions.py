"""Tests for parsing timestamps and numbers from dirty string data."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from staylens.functions.events import short_event_type
from staylens.functions.numbers import (
    floor_div,
    is_finite,
    plain_number,
    small_integer,
    two_decimals,
)
from staylens.functions.times import (
    iso_time,
    time_bucket_index,
    time_bucket_start,
    to_utc_date,
)
from tests.support import at, evaluate


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_iso_timestamps_are_parsed_as_utc(spark):
    cases = {
        "2025-06-13": at("00:00"),
        "2025-06-13T10:20:30": at("10:20:30"),
        "2025-06-13 10:20:30.5": at("10:20:30.500"),
        "2025-06-13T10:20:30.000001Z": at("10:20:30.000001"),
        "2025-06-13T01:00:00+05:30": at("19:30", days=-1),
        "2025-06-13T23:00:00-02:00": at("01:00", days=1),
        "2025-06-13T23:00:00+23:00": at("00:00"),
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    assert_maps(spark, iso_time, cases)


def test_invalid_timestamps_parse_to_null(spark):
    bad_dates = [
        "2025",
        "2025-06",
        "2025-6-13",
        "20250613",
        "13/06/2025",
        "2025-02-30",
        "0000-01-01",
        "２０２５-06-13",
    ]
    malformed = [
        " 2025-06-13",
        "2025-06-13 ",
        "2025-06-13\n",
        "2025-06-13Z",
        "",
        "soon",
        None,
    ]
    bad_times = [
        "10:20",
        "24:00:00",
        "10:60:00",
        "23:59:60",
        "10:20:30.",
        "10:20:30.1234567",
    ]
    bad_zones = ["+0200", "+02", "+24:00", "+02:60", "z", " UTC"]
    inputs = (
        bad_dates
        + malformed
        + [f"2025-06-13T{t}" for t in bad_times]
        + [f"2025-06-13T10:20:30{z}" for z in bad_zones]
    )
    assert_maps(spark, iso_time, dict.fromkeys(inputs))


def test_plain_number_accepts_only_decimal_notation(spark):
    invalid = [
        "1e3",
        "+1",
        ".5",
        "5.",
        "12,50",
        " 4",
        "4\n",
        "4d",
        "NaN",
        "Infinity",
        "٣",
        "-",
        "",
        None,
    ]
    assert_maps(
        spark,
        plain_number,
        {"0": 0.0, "-12.50": -12.5, "007": 7.0} | dict.fromkeys(invalid),
    )


def test_small_integers_have_at_most_nine_digits(spark):
    cases = {
        "2": 2,
        "-999999999": -999999999,
        "1000000000": None,
        "2.0": None,
        "two": None,
    }
    assert_maps(spark, small_integer, cases)


def test_infinities_and_nan_are_not_finite(spark):
    assert evaluate(
        spark, is_finite, [1e308, float("inf"), float("-inf"), float("nan")]
    ) == [True, False, False, False]


def test_floor_div_rounds_down_without_precision_loss(spark):
    values = [-11, -10, -1, 0, 9, 10, 2**62 + 1]
    assert evaluate(spark, lambda value: floor_div(value, 10), values) == [
        value // 10 for value in values
    ]


def test_two_decimals_rounds_exact_binary_value(spark):
    values = [0.0, 3.0, 0.125, 0.375, 1.005, 2.675, 1234567.891] + [
        days / 200 for days in range(2000)
    ]
    assert evaluate(spark, two_decimals, values) == [f"{value:.2f}" for value in values]


def test_event_types_are_normalized_only_on_exact_match(spark):
    unchanged = ["search", "logout", "Search_Hotels", "complete_booking ", None]
    cases = {"search_hotels": "search", "complete_booking": "booking"} | dict(
        zip(unchanged, unchanged)
    )
    assert_maps(spark, short_event_type, cases)


def test_time_buckets_align_to_epoch_not_midnight(spark):
    duration = timedelta(minutes=50)
    cases = {
        "2025-06-13": at("23:30", days=-1),
        "2025-06-14": at("23:40"),
        "2025-06-13T10:19:59.999999": at("09:30"),
        "2025-06-13T10:20:00": at("10:20"),
        "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 10),
    }
    assert_maps(
        spark,
        lambda text: time_bucket_start(
            time_bucket_index(iso_time(text), duration), duration
        ),
        cases,
    )


def test_dates_are_extracted_in_utc(spark):
    cases = {
        "2025-06-13T00:00:00": "2025-06-13",
        "2025-06-13T01:00:00+02:00": "2025-06-12",
    }
    assert_maps(
        spark,
        lambda text: F.to_char(to_utc_date(iso_time(text)), F.lit("yyyy-MM-dd")),
        cases,
    )
