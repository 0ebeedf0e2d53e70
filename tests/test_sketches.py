"""Tests that sketch estimates stay within error bounds on the sample tables and on inputs too large for exact mode."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from staylens.plans.bookings.prices import (
    compute_amount_percentiles,
    approx_price_quantiles,
)
from staylens.plans.sketches.audiences import (
    approx_audience_overlap,
    approx_city_users,
    estimate_audience_overlap,
    store_user_sketches,
    estimate_users_in_range,
)
from staylens.plans.sketches.pages import find_frequent_pages
from staylens.schema import BOOKING, SEARCH
from tests.support import event, events, rows, read_stored_events

LARGE_COUNT = 300_000


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_events_with_fields(
    data_dir: str, event_types: tuple[str, ...], *fields: str
) -> list[dict]:
    records = (
        record
        for record in read_stored_events(data_dir)
        if record["event_type"] in event_types
    )
    return [
        record
        for record in records
        if all(record[field] is not None for field in fields)
    ]


def test_users_per_city_and_day_are_within_five_percent(spark, data_dir):
    users_by_city_day = defaultdict(list)
    for record in read_events_with_fields(
        data_dir, (SEARCH, BOOKING), "user_id", "location", "timestamp"
    ):
        for day in (record["timestamp"].date(), None):
            users_by_city_day[record["location"], day].append(record["user_id"])
    actual = rows(approx_city_users(spark, data_dir))
    assert len(actual) == len(users_by_city_day)
    for city, day, event_count, estimated_users in actual:
        assert event_count == len(users_by_city_day[city, day])
        assert estimated_users == pytest.approx(
            len(set(users_by_city_day[city, day])), rel=0.05, abs=2
        )


def test_stored_sketches_merge_over_any_date_range(spark, tmp_path):
    searches_df = spark.range(LARGE_COUNT).selectExpr(
        "'search' AS event_type",
        "'Rome' AS location",
        "timestamp_seconds(id div 100000 * 86400) AS timestamp",
        "string(id % 150000) AS user_id",
    )
    sketches_df = store_user_sketches(searches_df, str(tmp_path / "sketches"))
    assert all(len(sketch) < 17_000 for (sketch,) in rows(sketches_df, "sketch"))
    assert rows(estimate_users_in_range(sketches_df), "users")[0][0] == pytest.approx(
        150_000, rel=0.05
    )
    assert rows(estimate_users_in_range(sketches_df, first=date(1970, 1, 3)), "users")[
        0
    ][0] == pytest.approx(100_000, rel=0.05)


def assert_overlaps_are_close(actual: list[tuple], audiences: dict[str, set]) -> None:
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for city_a, city_b, estimated_union, estimated_overlap in actual:
        union_size = len(audiences[city_a] | audiences[city_b])
        assert estimated_union == pytest.approx(union_size, rel=0.05, abs=2)
        assert estimated_overlap == pytest.approx(
            len(audiences[city_a] & audiences[city_b]), abs=max(2, 0.02 * union_size)
        )


def test_overlaps_cover_every_pair_of_top_cities(spark, data_dir):
    searches = read_events_with_fields(data_dir, (SEARCH,), "user_id", "location")
    search_counts = Counter(search["location"] for search in searches)
    top_cities = sorted(search_counts, key=lambda city: (-search_counts[city], city))[
        :10
    ]
    audiences = {
        city: {search["user_id"] for search in searches if search["location"] == city}
        for city in top_cities
    }
    assert_overlaps_are_close(rows(approx_audience_overlap(spark, data_dir)), audiences)


def test_overlaps_of_large_audiences_are_within_tolerance(spark):
    searches_df = spark.range(LARGE_COUNT * 2).selectExpr(
        "'search' AS event_type",
        f"string(id div {LARGE_COUNT}) AS location",
        "string(id % 400000) AS user_id",
    )
    audiences = {
        str(city): {
            i % 400_000 for i in range(city * LARGE_COUNT, (city + 1) * LARGE_COUNT)
        }
        for city in (0, 1)
    }
    assert_overlaps_are_close(rows(estimate_audience_overlap(searches_df)), audiences)


def test_percentile_rank_error_is_within_one_percentage_point(spark, data_dir):
    amounts_by_city = defaultdict(list)
    for booking in read_events_with_fields(
        data_dir, (BOOKING,), "location", "total_price"
    ):
        amounts_by_city[booking["location"]].append(booking["total_price"])
    actual = rows(approx_price_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (city, percentile)
        for city in sorted(amounts_by_city)
        for percentile in (50, 90, 99)
    ]
    for city, percentile, count, amount in actual:
        sorted_amounts = sorted(amounts_by_city[city])
        assert count == len(sorted_amounts)
        assert amount in sorted_amounts
        assert bisect_left(sorted_amounts, amount) * 100 <= (percentile + 1) * count
        assert bisect_right(sorted_amounts, amount) * 100 >= (percentile - 1) * count


def test_percentiles_exclude_non_finite_amounts(spark):
    prices = (float("nan"), float("inf"), float("-inf"), -2.0)
    bookings_df = events(
        spark, *(event(BOOKING, location="Rome", total_price=price) for price in prices)
    )
    assert set(rows(compute_amount_percentiles(bookings_df), "bookings", "amount")) == {
        (1, -2.0)
    }


def test_frequent_pages_are_found_among_unique_urls(spark):
    page_expr = "CASE WHEN id % 1000 = 0 THEN '/just?' WHEN id % 3 = 0 THEN '/hot?' WHEN id % 2003 = 0 THEN '/rare?' END"
    requests_df = spark.range(LARGE_COUNT, numPartitions=7).selectExpr(
        f"concat(coalesce({page_expr}, '/once/'), id) AS page_url"
    )
    assert rows(find_frequent_pages(requests_df)) == [("/hot", 99_900), ("/just", 300)]
