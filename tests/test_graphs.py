"""Tests comparing the hotel and event-type graph queries with in-memory reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from staylens.plans.hotels.graph import hotel_competitor_groups, hotel_pagerank
from staylens.plans.sessions.transitions import (
    booking_chance_by_step,
    compute_booking_probabilities,
)
from staylens.schema import BOOKING, HOTEL_VIEW, LOGOUT, PAGE_VIEW, SEARCH
from tests.support import (
    assert_same_rows,
    event,
    events,
    rows,
    group_into_sorted_sessions,
    read_stored_events,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_hotel_view_sequences(data_dir: str) -> list[list[str]]:
    hotel_events = (
        row for row in read_stored_events(data_dir) if row["hotel_id"] is not None
    )
    views = [row for row in hotel_events if row["event_type"] == HOTEL_VIEW]
    return [
        [view["hotel_id"] for view in session]
        for session in group_into_sorted_sessions(views)
    ]


def test_pagerank_matches_power_iteration(spark, data_dir):
    sequences = read_hotel_view_sequences(data_dir)
    hotel_index = {
        hotel: index
        for index, hotel in enumerate(
            sorted({hotel for seq in sequences for hotel in seq})
        )
    }
    edge_weights = np.zeros((len(hotel_index), len(hotel_index)))
    for seq in sequences:
        for source, target in pairwise(seq):
            edge_weights[hotel_index[source], hotel_index[target]] += source != target
    teleport = np.ones(len(hotel_index)) / max(len(hotel_index), 1)
    out_degree = edge_weights.sum(axis=1, keepdims=True)
    transition_matrix = (
        0.85
        * np.where(out_degree > 0, edge_weights / np.maximum(out_degree, 1), teleport)
        + 0.15 * teleport
    )
    scores = teleport
    for _ in range(300):
        scores = scores @ transition_matrix
    expected = [
        (hotel, int(edge_weights[:, index].sum()), scores[index])
        for hotel, index in hotel_index.items()
    ]
    assert_same_rows(rows(hotel_pagerank(spark, data_dir)), expected, tolerance=1e-7)


def test_competitor_groups_are_connected_components_of_frequent_pairs(spark, data_dir):
    sequences = read_hotel_view_sequences(data_dir)
    session_counts = Counter(
        pair for seq in sequences for pair in set(map(frozenset, pairwise(seq)))
    )
    groups = {hotel: {hotel} for seq in sequences for hotel in seq}
    for pair in (pair for pair, count in session_counts.items() if count >= 3):
        merged = set().union(*(groups[hotel] for hotel in pair))
        groups |= dict.fromkeys(merged, merged)
    expected = sorted(
        (hotel, min(group), len(group)) for hotel, group in groups.items()
    )
    assert rows(hotel_competitor_groups(spark, data_dir)) == expected


def test_booking_probabilities_match_markov_chain(spark, data_dir):
    transitions = defaultdict(Counter)
    for session in group_into_sorted_sessions(
        row for row in read_stored_events(data_dir) if row["event_type"] is not None
    ):
        event_types = [row["event_type"] for row in session]
        states = (
            event_types[: event_types.index(BOOKING) + 1]
            if BOOKING in event_types
            else [*event_types, None]
        )
        for source, target in pairwise(states):
            transitions[source][target] += 1

    def average_over_next_states(event_type: str, values: dict) -> float:
        target_counts = transitions[event_type]
        return (
            sum(
                values.get(target, 0.0) * count
                for target, count in target_counts.items()
            )
            / target_counts.total()
        )

    probabilities, remaining_steps = {}, {}
    for _ in range(1000):
        probabilities = {
            state: average_over_next_states(state, probabilities)
            for state in transitions
        } | {BOOKING: 1.0}
        remaining_steps = {
            state: average_over_next_states(state, remaining_steps) + 1
            for state in transitions
        }
    expected = [
        (
            state,
            transitions[state].total(),
            probabilities[state],
            remaining_steps[state],
        )
        for state in sorted(transitions)
    ]
    assert_same_rows(rows(booking_chance_by_step(spark, data_dir)), expected)


def test_booking_probabilities_handle_many_event_types_and_long_loops(spark):
    rare_type_sessions = [
        [f"step {i:03}", SEARCH, *[BOOKING] * (i % 4 == 0)] for i in range(600)
    ]
    sessions = [*rare_type_sessions, [PAGE_VIEW, LOGOUT] * 2000 + [BOOKING]]
    raw_df = events(
        spark,
        *(
            event(event_type, session_id=str(i))
            for i, session in enumerate(sessions)
            for event_type in session
        ),
    )
    common_type_rows = [
        (LOGOUT, 2000, 1.0, 3999.0),
        (PAGE_VIEW, 2000, 1.0, 4000.0),
        (SEARCH, 600, 0.25, 1.0),
    ]
    assert_same_rows(
        rows(compute_booking_probabilities(raw_df)),
        [
            *common_type_rows,
            *((session[0], 1, 0.25, 2.0) for session in rare_type_sessions),
        ],
    )
