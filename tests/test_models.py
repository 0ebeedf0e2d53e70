"""Tests that the models beat simple baselines on held-out days, avoid target leakage and handle dirty input."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from staylens.functions.events import is_event_type
from staylens.functions.times import timestamp_literal
from staylens.models import DEFAULT_CUTOFF
from staylens.models.anomalies import (
    score_sessions,
    unusual_sessions,
    unusual_traffic_by_city,
)
from staylens.models.booking_value import booking_value_model, estimate_amounts
from staylens.models.forecast import (
    DEFAULT_DAY,
    city_demand_forecast,
    forecast_searches,
)
from staylens.models.propensity import booking_propensity, predict_bookings
from staylens.models.recommendations import hotel_recommendations
from staylens.models.segments import segment_users, user_segments
from staylens.schema import BOOKING, HOTEL_VIEW, PAGE_VIEW, SEARCH
from staylens.sources import tables
from tests.support import (
    assert_same_rows,
    at,
    event,
    events,
    rows,
    group_into_sorted_sessions,
    read_stored_events,
)

CUTOFF = DEFAULT_CUTOFF.replace(tzinfo=None)
FORECAST_START = datetime.fromisoformat(DEFAULT_DAY.isoformat())


@pytest.fixture(scope="module")
def history(large_sample_dir) -> list[dict]:
    return [row for row in read_stored_events(large_sample_dir) if row["timestamp"]]


def test_propensity_ranks_booking_sessions_higher_and_is_calibrated(
    spark, large_sample_dir
):
    predictions = rows(
        booking_propensity(spark, large_sample_dir), "booked", "probability"
    )
    booked, probability = map(np.array, zip(*predictions))
    ranks = pd.Series(probability).rank()
    roc_auc = (ranks[booked].mean() - (booked.sum() + 1) / 2) / (~booked).sum()
    assert roc_auc >= 0.62
    assert probability.mean() == pytest.approx(booked.mean(), abs=0.05)


def test_propensity_scores_all_holdout_sessions_without_target_leakage(
    spark, awkward_dir
):
    expected = []
    for session in group_into_sorted_sessions(read_stored_events(awkward_dir)):
        searches = [row for row in session if row["event_type"] == SEARCH]
        if searches and searches[0]["timestamp"] >= CUTOFF:
            expected.append(
                (
                    session[0]["session_id"],
                    any(row["event_type"] == BOOKING for row in session),
                )
            )
    predictions = rows(booking_propensity(spark, awkward_dir))
    assert [row[:2] for row in predictions] == sorted(expected)
    assert all(0 <= probability <= 1 for _, _, probability in predictions)

    is_holdout_booking = is_event_type(BOOKING) & F.col("session_id").isin(
        [session for session, _ in expected]
    )
    masked_predictions_df = predict_bookings(
        tables.raw_events(spark, awkward_dir).where(~is_holdout_booking), DEFAULT_CUTOFF
    )
    assert_same_rows(
        rows(masked_predictions_df, "session_id", "probability"),
        [row[::2] for row in predictions],
        tolerance=1e-6,
    )


def test_propensity_runs_in_spark_session_with_observed_metrics(spark, awkward_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert rows(booking_propensity(spark, awkward_dir))


def test_estimated_amounts_beat_median_baseline(spark, large_sample_dir, history):
    bookings = (
        row
        for row in history
        if row["event_type"] == BOOKING and row["timestamp"] < CUTOFF
    )
    median = np.median(
        [
            row["total_price"]
            for row in bookings
            if 0 < (row["total_price"] or 0) < math.inf
        ]
    )
    estimates_df = booking_value_model(spark, large_sample_dir).where(
        "actual IS NOT NULL"
    )
    actual, predicted = np.array(rows(estimates_df, "actual", "predicted")).T
    assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - median).mean()


def test_holdout_prices_do_not_affect_estimated_amounts(spark, awkward_dir):
    raw_df = tables.raw_events(spark, awkward_dir)
    factor = F.when(F.col("timestamp") >= timestamp_literal(CUTOFF), 1000).otherwise(1)
    baseline, perturbed = (
        rows(estimate_amounts(df, CUTOFF), "record_id", "predicted")
        for df in (
            raw_df,
            raw_df.withColumn("total_price", F.col("total_price") * factor),
        )
    )
    assert all(0 <= predicted < math.inf for _, predicted in baseline)
    assert_same_rows(perturbed, baseline)


def test_estimated_amounts_scale_linearly_with_stay_length(spark):
    def make_booking(nights: int, **fields) -> dict:
        return event(
            BOOKING,
            check_in_date="2025-06-13",
            check_out_date=str(at("00:00", nights).date()),
            **fields,
        )

    priced_bookings = [
        make_booking(nights, total_price=100.0 * nights) for nights in (1, 2, 3, 7, 14)
    ]
    estimates = rows(
        estimate_amounts(
            events(
                spark,
                *priced_bookings,
                make_booking(90),
                make_booking(91),
                make_booking(400),
            ),
            CUTOFF,
        ),
        "predicted",
    )
    assert_same_rows(estimates, [(9000.0,), (9100.0,), (40_000.0,)], tolerance=1e-6)


def test_city_forecasts_are_robust_to_single_city_spike(spark):
    def make_searches(
        city: str, time_of_day: str, day_offset: int, count: int
    ) -> list[dict]:
        return [
            event(SEARCH, location=city, timestamp=at(time_of_day, day_offset))
        ] * count

    baseline_events = [
        row
        for city in "AB"
        for day_offset in range(-9, 0)
        for row in make_searches(city, "10:00", day_offset, 20)
    ]
    forecast_df = forecast_searches(
        events(spark, *baseline_events, *make_searches("B", "03:00", -8, 5000)),
        at("00:00").date(),
    )
    daily_totals = dict(rows(forecast_df.groupBy("location").sum("forecast")))
    assert daily_totals["A"] == pytest.approx(20, rel=0.02)
    assert 20 < daily_totals["B"] < 30


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir, history):
    searches = (row for row in history if row["event_type"] == SEARCH)
    hourly_counts = Counter(
        (row["location"], row["timestamp"].replace(minute=0, second=0, microsecond=0))
        for row in searches
    )
    forecasts = rows(city_demand_forecast(spark, large_sample_dir))
    known_cities = {
        city
        for city, hour in hourly_counts
        if hour < FORECAST_START and city is not None
    }
    hours = [FORECAST_START + timedelta(hours=hour) for hour in range(24)]
    assert [row[:3] for row in forecasts] == [
        (city, hour, hourly_counts[city, hour])
        for city in sorted(known_cities)
        for hour in hours
    ]
    error = sum((actual - forecast) ** 2 for _, _, actual, forecast in forecasts)
    naive_error = sum(
        (actual - hourly_counts[city, hour - timedelta(days=1)]) ** 2
        for city, hour, actual, _ in forecasts
    )
    assert error <= 0.75 * naive_error


def test_forecast_has_no_lookahead_bias(spark, awkward_dir):
    raw_df = tables.raw_events(spark, awkward_dir)
    start = at("00:00", days=4)
    full_data_forecast, history_only_forecast = (
        rows(forecast_searches(df, start.date()), "location", "hour_start", "forecast")
        for df in (raw_df, raw_df.where(F.col("timestamp") < timestamp_literal(start)))
    )
    assert full_data_forecast
    assert all(0 <= forecast < math.inf for _, _, forecast in full_data_forecast)
    assert_same_rows(history_only_forecast, full_data_forecast)


def split_viewed_hotels_at_cutoff(
    records: list[dict],
) -> tuple[dict[str, set], dict[str, set]]:
    """Split each user's viewed hotels into training (before the cutoff) and holdout (at or after it) sets."""
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    for row in records:
        if row["event_type"] == HOTEL_VIEW and None not in (
            row["user_id"],
            row["hotel_id"],
            row["timestamp"],
        ):
            (train_views if row["timestamp"] < CUTOFF else holdout_views)[
                row["user_id"]
            ].add(row["hotel_id"])
    return train_views, holdout_views


def get_validated_recommendations(
    spark, data_dir: str, train_views: dict[str, set]
) -> dict[str, set]:
    recs_by_user = defaultdict(list)
    for user, *rec in rows(hotel_recommendations(spark, data_dir)):
        recs_by_user[user].append(rec)
    known_hotels = set().union(*train_views.values())
    assert set(recs_by_user) == {
        user for user, seen in train_views.items() if known_hotels - seen
    }
    for user, recs in recs_by_user.items():
        ranks, hotels, scores = zip(*recs)
        assert list(ranks) == list(
            range(1, min(5, len(known_hotels) - len(train_views[user])) + 1)
        )
        assert len((set(hotels) & known_hotels) - train_views[user]) == len(hotels)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        user: {hotel for _, hotel, _ in recs} for user, recs in recs_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir, history):
    train_views, holdout_views = split_viewed_hotels_at_cutoff(history)
    viewer_counts = Counter(hotel for seen in train_views.values() for hotel in seen)
    popular_hotels = sorted(
        viewer_counts, key=lambda hotel: (-viewer_counts[hotel], hotel)
    )
    recs_by_user = get_validated_recommendations(spark, large_sample_dir, train_views)
    returning_users = recs_by_user.keys() & holdout_views.keys()
    hits = sum(
        bool(recs_by_user[user] & holdout_views[user]) for user in returning_users
    )
    baseline_recs = {
        user: [hotel for hotel in popular_hotels if hotel not in train_views[user]][:5]
        for user in returning_users
    }
    assert hits > sum(
        not holdout_views[user].isdisjoint(baseline_recs[user])
        for user in returning_users
    )


def test_recommends_remaining_hotels_when_few_are_unseen(spark, awkward_dir, crowded):
    assert get_validated_recommendations(
        spark,
        awkward_dir,
        split_viewed_hotels_at_cutoff(read_stored_events(awkward_dir))[0],
    )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, large_sample_dir
):
    user_rows = np.array(
        [row[1:] for row in rows(user_segments(spark, large_sample_dir))]
    )
    features = np.log1p(user_rows[:, :4])
    segments = user_rows[:, 4]
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert (
        distances[range(len(features)), segments].sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_feature_vectors_get_separate_segments(spark, kinds):
    searches = [
        event(SEARCH, user_id=f"{profile}{suffix}")
        for profile in range(kinds)
        for suffix in "ab"
        for _ in range(profile + 1)
    ]
    actual = rows(segment_users(events(spark, *searches)), "user_id", "segment")
    assert actual == [
        (f"{profile}{suffix}", profile) for profile in range(kinds) for suffix in "ab"
    ]


def test_flags_crawler_but_not_normal_sessions(spark):
    normal_events = [
        event(event_type, f"10:0{minute}", session_id=f"s{i}", hotel_id=f"h{minute}")
        for i in range(60)
        for minute, event_type in enumerate(
            [PAGE_VIEW, SEARCH, *[HOTEL_VIEW] * (i % 5)]
        )
    ]
    crawler_events = [
        event(HOTEL_VIEW, session_id="crawler", hotel_id=f"h{i}") for i in range(300)
    ]
    clock_skew_event = event(PAGE_VIEW, session_id="s1", timestamp=datetime(2021, 1, 1))
    scored_df = score_sessions(
        events(
            spark,
            *normal_events,
            *crawler_events,
            clock_skew_event,
            event(None, None, session_id="untimed"),
        )
    )
    assert rows(scored_df.where("is_unusual"), "session_id") == [("crawler",)]


def test_active_minutes_are_counted_exactly_and_slow_clicks_are_not_flagged(spark):
    def make_page_views(
        session_id: str, count: int, interval_minutes: int
    ) -> list[dict]:
        timestamps = (
            at("00:00") + timedelta(minutes=i * interval_minutes) for i in range(count)
        )
        return [
            event(PAGE_VIEW, session_id=session_id, timestamp=timestamp)
            for timestamp in timestamps
        ]

    normal_events = [
        row for i in range(50) for row in make_page_views(str(i), 3 + i % 6, 1)
    ]
    scored_df = score_sessions(
        events(
            spark,
            *normal_events,
            *make_page_views("long", 300, 1),
            *make_page_views("slow", 10, 64),
        )
    )
    actual = rows(scored_df, "session_id", "active_minutes", "reason")
    assert actual[-2:] == [("long", 300, "many_events"), ("slow", 10, None)]


def test_flags_all_crawlers_with_low_overall_anomaly_rate(spark, large_sample_dir):
    scored_rows = rows(
        unusual_sessions(spark, large_sample_dir), "hotels_viewed", "is_unusual"
    )
    assert {
        is_unusual for hotels_viewed, is_unusual in scored_rows if hotels_viewed >= 30
    } == {True}
    assert np.mean([is_unusual for _, is_unusual in scored_rows]) < 0.03


def test_unusual_traffic_aggregates_flagged_session_events_by_city(spark, awkward_dir):
    flagged_ids = {
        session
        for (session,) in rows(
            unusual_sessions(spark, awkward_dir).where("is_unusual"), "session_id"
        )
    }
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for row in read_stored_events(awkward_dir):
        if (
            row["event_type"] in (SEARCH, BOOKING)
            and row["location"] is not None
            and row["timestamp"]
        ):
            type_index = (SEARCH, BOOKING).index(row["event_type"])
            counts[row["location"]][type_index] += 1
            counts[row["location"]][type_index + 2] += row["session_id"] in flagged_ids
    expected = sorted(
        (city, *values, sum(values[2:]) / sum(values[:2]))
        for city, values in counts.items()
    )
    assert flagged_ids and rows(unusual_traffic_by_city(spark, awkward_dir)) == expected


@pytest.mark.parametrize(
    "model",
    [
        booking_propensity,
        booking_value_model,
        city_demand_forecast,
        hotel_recommendations,
        unusual_sessions,
        unusual_traffic_by_city,
        user_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert rows(model(spark, empty_dir)) == []
