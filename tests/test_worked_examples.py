"""Test report queries on small inputs against hand-computed results, covering tie-breaking and boundary cases.

The invalid values in these tests are synthetic.
"""

import json
import logging
import math
from datetime import date

import pytest

from staylens import schema
from staylens.catalog import get_builtin_queries
from staylens.schema import (
    BOOKING,
    CANCELLATION,
    CART_ADD,
    CART_REMOVE,
    HOTEL_VIEW,
    LOGOUT,
    PAGE_VIEW,
    PAYMENT,
    SEARCH,
)
from tests.support import (
    add_to_table,
    make_topic_records,
    assert_same_rows,
    at,
    event,
    with_record_ids,
    payload,
    rows,
)

QUERIES = get_builtin_queries()
DAY = date(2025, 6, 13)
NEXT_DAY = date(2025, 6, 14)
ROME = {
    "location": "Rome",
    "check_in_date": "2025-07-01",
    "check_out_date": "2025-07-03",
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on raw events, or on tables passed as keyword arguments."""

    def run_query(query_name: str, *events: dict, **tables: list[dict]) -> list[tuple]:
        for table, records in (
            tables or {"raw_events": with_record_ids(events)}
        ).items():
            add_to_table(tmp_path / query_name, table, records)
        return rows(QUERIES[query_name](spark, str(tmp_path / query_name)))

    return run_query


def stay(booking_id: str, check_in_day: int, check_out_day: int, **fields) -> dict:
    dates = {
        "check_in_date": f"2025-07-{check_in_day:02}",
        "check_out_date": f"2025-07-{check_out_day:02}",
    }
    return event(
        BOOKING, booking_id=booking_id, **({"location": "Rome"} | dates | fields)
    )


def make_messages_with_arrival_times(*messages: tuple[str, bytes | None]) -> list[dict]:
    arrival_times, payloads = zip(*messages)
    return [
        record | {"arrived_at": at(time)}
        for record, time in zip(make_topic_records(payloads), arrival_times)
    ]


def make_jsonl_records(*objects: dict) -> list[dict]:
    return [
        {"line_id": index, "file_name": "f", "line_text": json.dumps(obj)}
        for index, obj in enumerate(objects)
    ]


def test_session_context(report):
    rome_search = ("Rome", "2025-07-01", "2025-07-03", "2")
    empty_context = (None,) * 5
    steps = [
        (event(HOTEL_VIEW, hotel_id="before any search"), empty_context),
        (event(SEARCH, num_guests="2", **ROME), (*rome_search, None)),
        (event(HOTEL_VIEW, hotel_id="h"), (*rome_search, "h")),
        (event(HOTEL_VIEW), (*rome_search, "h")),
        (event(SEARCH, num_guests="3"), (None, None, None, "3", None)),
        (event(HOTEL_VIEW, hotel_id="i"), (None, None, None, "3", "i")),
        (event(LOGOUT), (None, None, None, "3", "i")),
        (event(HOTEL_VIEW, hotel_id="after the end"), empty_context),
    ]
    actual = report(
        "session_context", *(step_event for step_event, _ in steps), event(SEARCH, None)
    )
    assert [row[2:] for row in actual] == [context for _, context in steps]


def test_booking_context_check(report):
    assert report(
        "booking_context_check",
        event(SEARCH, **ROME),
        event(CART_ADD, location="rome"),
        event(CART_ADD, **ROME | {"check_out_date": None}),
        event(CART_ADD, **ROME),
        event(HOTEL_VIEW, hotel_id="h"),
        event(CART_ADD, **ROME),
        event(BOOKING, hotel_id="h", **ROME),
        event(BOOKING, hotel_id="h", **ROME),
    ) == [
        (2, CART_ADD, "city_differs"),
        (3, CART_ADD, "dates_differ"),
        (4, CART_ADD, "no_hotel_viewed"),
        (6, CART_ADD, "hotel_differs"),
        (8, BOOKING, "no_search"),
    ]


def test_session_flow_labels_counts_and_logged_metrics(report, caplog):
    events = [
        event(BOOKING, None, session_id="a"),
        event(SEARCH, "10:00:01.5", session_id="b"),
        event(HOTEL_VIEW, session_id="b"),
        event("Search", session_id="c"),
        event(None, session_id="d"),
        event(BOOKING, session_id=None),
    ]
    with caplog.at_level(logging.INFO, "staylens"):
        assert report("session_flow_labels", *events) == [
            ("a", "browse_and_book", 1, 0, 0, 1, None, None),
            ("b", "browse_and_leave", 2, 1, 1, 0, at("10:00"), 1.5),
            ("c", "quick_exit", 1, 0, 0, 0, at("10:00"), 0.0),
            ("d", "quick_exit", 1, 0, 0, 0, at("10:00"), 0.0),
        ]
    assert (
        "{'browse_and_book': 1, 'browse_and_leave': 1, 'quick_exit': 2}" in caplog.text
    )
    expected_counts = [
        ("browse_and_book", 1, 0.25),
        ("browse_and_leave", 1, 0.25),
        ("quick_exit", 2, 0.5),
    ]
    assert report("session_flow_counts", *events) == expected_counts


def test_booking_funnel(report):
    sessions = {
        "a": [SEARCH, PAGE_VIEW, LOGOUT, SEARCH, CART_ADD, BOOKING],
        "b": [SEARCH, PAGE_VIEW, CART_ADD],
    }
    actual = report(
        "booking_funnel",
        *(event(name, session_id=key) for key in sessions for name in sessions[key]),
    )
    assert [row[2:] for row in actual] == [
        (2, None),
        (1, 0.5),
        (1, 1.0),
        (0, 0.0),
        (0, None),
        (0, None),
        (0, None),
    ]


def test_top_session_paths(report):
    sessions = {
        "1": ["b", None, "b", "a"],
        "2": ["b", "a", "a"],
        "3": ["a"],
        "4": ["Z"],
    }
    actual = report(
        "top_session_paths",
        *(event(name, session_id=key) for key in sessions for name in sessions[key]),
    )
    assert actual == [(1, "b>a", 2, 0.5), (2, "Z", 1, 0.25), (3, "a", 1, 0.25)]


def test_event_transitions(report):
    event_seconds = [
        ("a", "00"),
        ("a", "00"),
        (None, "00.5"),
        ("a", "01"),
        ("a", "03"),
        ("a", "12"),
        ("b", "12.25"),
    ]
    actual = report(
        "event_transitions",
        *(event(name, f"10:00:{second}") for name, second in event_seconds),
    )
    assert actual == [("a", "a", 4, 0.8, 3.0, 1.5), ("a", "b", 1, 0.2, 0.25, 0.25)]


def test_time_to_book(report):
    assert report(
        "time_to_book",
        event(BOOKING, location="Rome"),
        event(SEARCH, location="Rome"),
        event(SEARCH, location="Rome"),
        event(SEARCH, "09:59:58.5", location="Rome", session_id="other"),
        event(SEARCH, "10:00:00.000001", location="Rome"),
        event(BOOKING, location="Oslo"),
    ) == [(1, 3, 3, 0.0, 1.5), (6, 0, None, None, None)]


def test_cart_outcomes(report):
    actual = report(
        "cart_outcomes",
        event(CART_REMOVE, item_id="a"),
        event(CART_ADD, item_id="a", price="80.5"),
        event(CART_ADD, item_id="b", price="12,50"),
        event(CART_REMOVE, "10:01", item_id="b"),
        event(CART_ADD, "10:01", item_id="b", price="9"),
        event(BOOKING, "10:02"),
        event(CART_ADD, "10:02", item_id="c"),
    )
    expected = [
        (80.5, "booked", at("10:02")),
        (None, "removed", at("10:01")),
        (None, "abandoned", None),
    ]
    assert [row[4:] for row in actual] == expected


def test_sales_by_payment_method(report):
    assert report(
        "sales_by_payment_method",
        event(BOOKING),
        event(PAYMENT, payment_method="card"),
        event(BOOKING, total_price=10.0),
        event(BOOKING, total_price=-3.0),
        event(PAYMENT),
        event(BOOKING),
    ) == [(DAY, None, 2, 0.0, 0.5), (DAY, "card", 2, 7.0, 0.5)]


def test_net_sales_by_city(report):
    assert report(
        "net_sales_by_city",
        event(CANCELLATION, "09:00", booking_id="a"),
        event(CANCELLATION, booking_id="unknown"),
        stay("a", 1, 2, total_price=100.0),
        stay("b", 1, 2, total_price=-5.0),
        stay("b", 1, 2, total_price=999.0, timestamp=at("08:00")),
        stay("c", 1, 2, location=None),
        stay("c", 1, 2),
    ) == [(DAY, "Rome", 2, 1, 0.5, 95.0, -5.0)]


def test_nightly_occupancy(report):
    assert report(
        "nightly_occupancy",
        stay("a", 1, 3, total_price=100.0),
        stay("b", 1, 3, check_in_date="2025-07-01T23:00:00-02:00"),
        stay("no nights", 2, 2, total_price=7.0),
        stay("cancelled", 1, 9),
        event(CANCELLATION, booking_id="cancelled"),
    ) == [("Rome", date(2025, 7, 1), 1, 50.0), ("Rome", date(2025, 7, 2), 2, 50.0)]


def test_overlapping_bookings(report):
    stays = [
        stay("a", 1, 3),
        stay("b", 3, 5),
        stay("c", 2, 4, location="Oslo"),
        stay("d", 5, 6),
        stay("e", 2, 2),
    ]
    actual = report("overlapping_bookings", *stays, stay("f", 1, 9, user_id="other"))
    assert [(row[0], row[-1]) for row in actual] == [("a", 1), ("b", 1), ("c", 2)]


def test_user_peak_activity(report):
    event_times = [
        "10:00",
        "10:00:00.000001",
        "10:10",
        "10:10",
        "11:00",
        "11:01",
        "11:02",
        None,
    ]
    assert report(
        "user_peak_activity", *(event(None, time) for time in event_times)
    ) == [("u", 7, 3, at("10:10"))]


def test_retention_cohorts(report):
    booking = event(BOOKING, timestamp=at("00:00", days=1))
    actual = report(
        "retention_cohorts",
        event(SEARCH, "23:59:59.999999"),
        booking,
        booking,
        event(SEARCH, user_id="v"),
    )
    assert actual == [(DAY, 0, 2, 0, 2, 1.0), (DAY, 1, 1, 1, 2, 0.5)]


def test_city_conversion(report):
    booked_at = {
        "at once": at("10:00"),
        "next day": at("10:00", days=1),
        "before": at("09:59:59"),
        "untimed": None,
    }
    searches = [event(SEARCH, session_id=key, location="Rome") for key in booked_at]
    repeat_search = event(
        SEARCH, session_id="next day", location="Rome", timestamp=at("11:00", days=1)
    )
    bookings = [
        event(BOOKING, session_id=key, location="Rome", timestamp=ts)
        for key, ts in booked_at.items()
    ]
    assert report("city_conversion", *bookings, *searches, repeat_search) == [
        (DAY, "Rome", 4, 2, 0.5)
    ]


def test_lead_time_demand(report):
    check_ins = [("12", "u"), ("13", "u"), ("14", "u"), ("15", None), ("22", "v")]
    searches = (
        event(SEARCH, location="Rome", check_in_date=f"2025-06-{day}", user_id=user)
        for day, user in check_ins
    )
    assert report("lead_time_demand", *searches) == [
        ("Rome", date(2025, 6, 1), 4, 2, 3.0, 1.5)
    ]


def test_city_demand_spikes(report):
    searches = (
        event(SEARCH, time, location="Rome") for time in ("10:19", "19:30", "20:20")
    )
    actual = report("city_demand_spikes", *searches)
    spike = ("Rome", 1, 1 / 12, math.sqrt(11))
    assert_same_rows(
        actual,
        [
            (at("09:30"), "Rome", 1, 0.0, None),
            (at("19:30"), *spike),
            (at("20:20"), *spike),
        ],
    )


def test_city_stats_rollup(report):
    day1_ts = at("23:40")
    day2_ts = at("00:30", days=1)
    versions = [
        (day1_ts, "Rome", 9, 9, 9.0, 1),
        *[(day1_ts, "Rome", 4, 1, 5.0, 2)] * 2,
        (day2_ts, "Rome", 0, 1, 2.0, 2),
    ]
    stats_log = [
        dict(zip(schema.CITY_STATS_VERSIONS_SCHEMA.names, version))
        for version in versions
    ]
    assert report("city_stats_rollup", city_stats_log=stats_log) == [
        ("city", None, "Rome", 2, 4, 2, 7.0, 0.5),
        ("day", DAY, None, 1, 4, 1, 5.0, 0.25),
        ("day", NEXT_DAY, None, 1, 0, 1, 2.0, None),
        ("day_city", DAY, "Rome", 1, 4, 1, 5.0, 0.25),
        ("day_city", NEXT_DAY, "Rome", 1, 0, 1, 2.0, None),
        ("total", None, None, 2, 4, 2, 7.0, 0.5),
    ]


def test_top_hotels_per_city(report):
    hotel_booking_ids = [
        ("z", "1"),
        ("z", "2"),
        ("b", "3"),
        ("b", "3"),
        ("b", "3"),
        ("a", "4"),
        ("C", "5"),
    ]
    bookings = (
        stay(booking_id, 1, 2, hotel_id=hotel_id)
        for hotel_id, booking_id in hotel_booking_ids
    )
    interactions = [
        event(HOTEL_VIEW, hotel_id="a"),
        event(HOTEL_VIEW, hotel_id="a"),
        event(CART_ADD, hotel_id="a"),
    ]
    expected = [
        ("Rome", 1, "z", 2, 0, 0),
        ("Rome", 2, "C", 1, 0, 0),
        ("Rome", 3, "a", 1, 2, 1),
    ]
    assert report("top_hotels_per_city", *bookings, *interactions) == expected


def test_typed_events(report):
    assert report(
        "typed_events",
        event(
            None,
            check_in_date="2025-07-01 12:00:00",
            check_out_date="2025-07-01",
            num_guests="-2",
            price="1.50",
        ),
        event(
            None, None, check_in_date="2025-02-30", num_guests="1234567890", price=""
        ),
    ) == [
        (1, DAY, date(2025, 7, 1), date(2025, 7, 1), -1, -2, 1.5, 0),
        (2, None, None, None, None, None, None, 3),
    ]


def test_event_completeness(report):
    actual = report(
        "event_completeness",
        *(event(None, location=city) for city in (None, "", "  ", "\t", "\t")),
    )
    assert len(actual) == 15 and (None, "location", 5, 1, 2, 3, 0.4) in actual


def test_city_name_variants(report):
    composed, decomposed = "café", " CAFE\u0301"
    actual = report(
        "city_name_variants",
        *(event(None, location=city) for city in (composed, decomposed, "cafe", " ")),
    )
    assert actual == [
        (decomposed, 1, decomposed, 2, 2),
        ("cafe", 1, "cafe", 1, 1),
        (composed, 1, decomposed, 2, 2),
    ]


def test_late_message_audit(report):
    messages = make_messages_with_arrival_times(
        ("12:00", payload(SEARCH, "Rome", "10:50")),
        ("12:00", payload(SEARCH, "Rome", "01:00")),
        ("12:00", payload(LOGOUT, "Rome", "23:00")),
        ("12:01", payload(SEARCH, "Rome", "10:40")),
        ("12:01", payload("complete_booking", "Rome", "10:19")),
    )
    actual = report("late_message_audit", topic_messages=messages)
    assert actual[:4] == [
        (0, 4, 2, 1, 1),
        (10, 4, 1, 1, 1),
        (30, 4, 1, 1, 1),
        (60, 4, 0, 0, 0),
    ]


def test_topic_traffic(report):
    on_time = payload(SEARCH, None, "11:30")
    delayed = payload(SEARCH, None, "11:29:59.5")
    messages = make_messages_with_arrival_times(
        ("12:00", on_time),
        ("12:00", delayed),
        ("12:09:59.9", b"{}"),
        ("12:10", None),
        ("12:10", b"[]"),
    )
    assert report("topic_traffic", topic_messages=messages) == [
        (at("12:00"), 3, len(on_time) + len(delayed) + 2, 0, 1, 1, 1800.5),
        (at("12:10"), 2, 2, 2, 0, 0, None),
    ]


def test_strict_price_loss(report):
    messages = make_topic_records(
        payload(BOOKING, "Rome", None, total_price=price)
        for price in (10, -2.5, "4", "1e3", None)
    )
    assert report("strict_price_loss", topic_messages=messages) == [
        ("Rome", 5, 2, 1, 7.5, 11.5)
    ]


def test_export_events_to_jsonl(report):
    assert report(
        "export_events_to_jsonl",
        event(
            SEARCH,
            "10:00:00.000001",
            location=' "é" ',
            page_url="",
            total_price=math.inf,
        ),
        {},
    ) == [
        (
            1,
            "u",
            "s",
            at("10:00:00.000001"),
            SEARCH,
            "location,page_url",
            ' "é" ',
            "",
            None,
        ),
        (2, None, None, None, None, "", None, None, None),
    ]


def test_hotel_rate_history(report):
    observations = [
        ("10:00", "80", 0),
        ("12:00", "80.0", 0),
        ("13:00", "80", 0),
        ("11:00", "1", 5),
        ("11:00", "95", 9),
    ]
    room = {"hotel_id": "h", "room_type": "r"}
    cart_adds = (
        event(CART_ADD, time, price=price, batch_id=batch, **room)
        for time, price, batch in observations
    )
    assert [row[2:] for row in report("hotel_rate_history", *cart_adds)] == [
        (80.0, at("10:00"), at("11:00"), 1),
        (95.0, at("11:00"), at("12:00"), 1),
        (80.0, at("12:00"), None, 2),
    ]
