"""Tests for the city business queries and window statistics, using inputs small enough to verify by hand."""

from datetime import date, timedelta

from staylens.plans.cities.change_log import backfill
from staylens.plans.cities.questions import (
    DEFAULT_RANGE,
    compute_average_stays,
    get_longest_stay_city,
    store_daily_report,
    get_top_city,
)
from staylens.plans.cities.windows import WINDOW_LENGTH, compute_window_stats
from staylens.plans.periods import filter_events_since
from staylens.schema import BOOKING, CITY_STATS_VERSIONS_SCHEMA, SEARCH
from tests.support import at, event, events, make_df, rows


def stay(city: str, check_in: str | None, check_out: str) -> dict:
    return event(
        BOOKING, location=city, check_in_date=check_in, check_out_date=check_out
    )


def test_time_range_is_inclusive_and_ties_break_alphabetically(spark):
    times_by_city = {
        "Rome": ["00:00:00", "23:59:59"],
        "Dubai": ["12:00", "23:59:59.5", None],
        None: ["12:00"] * 3,
    }
    bookings = [
        event(BOOKING, time_of_day, location=city)
        for city in times_by_city
        for time_of_day in times_by_city[city]
    ]

    def collect_top_city(*records: dict) -> list[tuple]:
        return rows(
            get_top_city(
                DEFAULT_RANGE.select(events(spark, *records)), BOOKING, "bookings"
            )
        )

    assert collect_top_city(*bookings) == [("Rome", 2)]
    assert collect_top_city(*bookings, event(BOOKING, "13:00", location="Dubai")) == [
        ("Dubai", 2)
    ]
    assert collect_top_city(event(SEARCH, location="Rome")) == []


def test_skips_stays_with_invalid_dates_or_negative_duration(spark):
    bookings = events(
        spark,
        stay("Rome", "2025-07-01", "2025-07-04"),
        stay("Rome", "2025-07-01", "2025-07-01T23:00:00"),
        stay("Rome", "2025-07-04", "2025-07-01"),
        stay("Rome", "2025-07-01T12:00:00", "2025-07-01"),
        stay("Rome", "2025-02-30", "2025-03-02"),
        stay("Rome", "2025", "2026"),
        stay("Oslo", None, "2025-07-01"),
        stay("", "2025-07-01", "2025-07-03"),
    )
    assert rows(compute_average_stays(bookings)) == [
        ("", 1, 2, 2.0, "2.00"),
        ("Rome", 2, 3, 1.5, "1.50"),
    ]
    assert rows(get_longest_stay_city(bookings)) == [("", 2.0, 1)]


def test_window_end_is_exclusive_and_length_is_configurable(spark):
    events_df = events(
        spark,
        event(SEARCH, "10:19:59.999999", location="Rome", total_price=99.0),
        event(BOOKING, "10:20", location="Rome", total_price=-5.0),
        event(BOOKING, "10:21", location="Rome"),
        event("add_to_cart", "10:21", location="Rome"),
    )
    assert rows(compute_window_stats(events_df)) == [
        (at("09:30"), "Rome", 1, 0, 0.0),
        (at("10:20"), "Rome", 0, 2, -5.0),
    ]
    assert rows(compute_window_stats(events_df, timedelta(hours=1))) == [
        (at("10:00"), "Rome", 1, 2, -5.0)
    ]


def test_report_rerun_overwrites_only_affected_days(spark, tmp_path):
    path = str(tmp_path / "report")
    next_day_event = event(SEARCH, location="Oslo") | {"timestamp": at("10:00", days=1)}
    store_daily_report(
        events(
            spark,
            event(SEARCH, location="Rome"),
            event(BOOKING, location="Rome"),
            next_day_event,
        ),
        path,
    )
    report = store_daily_report(events(spark, event(SEARCH, location="Lima")), path)
    assert rows(report, "day", "question", "location") == [
        (date(2025, 6, 13), "most_searches", "Lima"),
        (date(2025, 6, 14), "most_searches", "Oslo"),
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    versions = [
        (at("09:30"), city, batch_id, 0, 0.0, batch_id)
        for city in ("Rome", "Oslo")
        for batch_id in (7, 8)
    ]
    change_log_df = make_df(
        spark,
        [dict(zip(CITY_STATS_VERSIONS_SCHEMA.names, version)) for version in versions],
        CITY_STATS_VERSIONS_SCHEMA,
    )
    events_df = events(
        spark, event(SEARCH, location="Rome"), event(SEARCH, location="Lima")
    )
    columns = ("destination_name", "search_volume", "action")
    first_run, second_run = (
        rows(backfill(change_log_df, events_df, str(tmp_path / "stats")), *columns)
        for _ in range(2)
    )
    assert first_run == [
        ("Lima", 1, "inserted"),
        ("Oslo", 8, "kept"),
        ("Rome", 1, "updated"),
    ]
    assert second_run == [
        ("Lima", 1, "updated"),
        ("Oslo", 8, "kept"),
        ("Rome", 1, "updated"),
    ]


def test_backfill_from_start_date_recomputes_full_window_spanning_midnight(spark):
    timestamps = [at("23:29", -1), at("23:30", -1), at("00:10")]
    events_df = events(
        spark,
        *(
            event(SEARCH, timestamp=timestamp, location="Rome")
            for timestamp in timestamps
        )
    )
    stats_df = compute_window_stats(
        filter_events_since(events_df, at("00:00").date(), WINDOW_LENGTH)
    )
    assert rows(stats_df, "time", "search_volume") == [(at("23:30", -1), 2)]
