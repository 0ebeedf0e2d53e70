"""Tests comparing the generic operators with brute force on skewed data, where one key holds a third of the rows."""

import random
import subprocess
import sys
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from staylens.operators import cooccurrence
from staylens.operators.components import connected_components
from staylens.operators.cooccurrence import top_cooccurring_items
from staylens.operators.fixed_point import solve_fixed_point
from staylens.operators.itemsets import frequent_pairs_and_triples
from staylens.operators.quantiles import exact_quantiles
from staylens.operators.running import (
    preceding_last,
    preceding_max,
    preceding_min,
    running_sum,
    with_global_row_number,
    with_running_aggregates,
)
from staylens.operators.skew import CrowdedKeys, salted_join
from staylens.session import temporary_settings
from tests.support import assert_same_rows, make_df, rows, count_shuffled_rows


@pytest.fixture
def skewed() -> list[dict]:
    rng = random.Random(2)
    keys = rng.choices(
        ["hot", "warm", None, *map(str, range(100))], [67, 20, 13, *[1] * 100], k=600
    )
    return [
        {"id": index, "key": key, "value": rng.choice([None, rng.randrange(99)])}
        for index, key in enumerate(keys)
    ]


def make_memberships_df(spark, groups: list[set[str]]):
    return make_df(
        spark,
        [
            {"group": index, "item": item}
            for index, items in enumerate(groups)
            for item in items
        ]
        * 2,
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_blocks(spark, crowded, skewed, keys):
    value = F.col("value")
    aggregates = {
        "total": running_sum(F.coalesce(value, F.lit(0))),
        "last": preceding_last(value),
        "most": preceding_max(value),
        "least": preceding_min(value),
    }
    expected, values_by_key = [], defaultdict(list)
    for record in skewed:
        seen = values_by_key[tuple(record[key] for key in keys)]
        total = sum(seen) + (record["value"] or 0)
        expected.append(
            (
                record["id"],
                total,
                (seen or [None])[-1],
                max(seen, default=None),
                min(seen, default=None),
            )
        )
        seen += [] if record["value"] is None else [record["value"]]
    assert (
        rows(
            with_running_aggregates(make_df(spark, skewed), keys, ["id"], aggregates),
            "id",
            *aggregates,
        )
        == expected
    )


def test_running_aggregates_evaluate_input_once_for_hot_and_normal_keys(
    spark, crowded, skewed
):
    df = make_df(spark, skewed)
    rows_evaluated = spark.sparkContext.accumulator(0)
    instrumented_df = df.mapInArrow(
        lambda batches: (rows_evaluated.add(len(batch)) or batch for batch in batches),
        df.schema,
    )
    result_df = with_running_aggregates(
        instrumented_df,
        ["key"],
        ["id"],
        {"n": running_sum(F.lit(1))},
        CrowdedKeys.measure(df, ["key"]),
    )
    assert len(rows(result_df)) == rows_evaluated.value == len(skewed)


def test_global_row_numbers_have_no_gaps(spark, skewed):
    numbered_df = with_global_row_number(make_df(spark, skewed), [F.desc("id")])
    assert rows(numbered_df, "position", "id") == list(
        zip(range(1, 601), reversed(range(600)))
    )


def test_hot_key_is_detected_and_salted(spark, crowded, skewed):
    df = make_df(spark, skewed)
    hot_keys = CrowdedKeys.measure(df, ["key"])
    salt_counts = Counter(
        rows(df.where("key = 'hot'").select(hot_keys.one_piece("id").alias("piece")))
    )
    assert max(salt_counts.values()) < sum(salt_counts.values()) / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, crowded, skewed, how):
    skewed_df = make_df(spark, skewed)
    lookup_df = make_df(
        spark, [{"key": key, "tag": 1} for key in ("hot", "hot", "7", None)]
    )
    assert rows(salted_join(skewed_df, lookup_df, ["key"], how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_separates_hot_keys_beyond_tracking_limit(spark, crowded, monkeypatch):
    monkeypatch.setattr("staylens.operators.skew.MAX_CROWDED_KEYS", 1)
    df = make_df(
        spark,
        [
            {"key": key, "index": index}
            for index, key in enumerate("a" * 30 + "b" * 9 + "c" * 8)
        ],
    )
    normal_df, hot_df = CrowdedKeys.measure(df, ["key"]).separate(df)
    assert Counter(rows(normal_df, "key")) == {("c",): 8}
    assert Counter(rows(hot_df, "key")) == {("a",): 30, ("b",): 9}


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.normal(0, 1000, 1001),
        "one_bin": 100 + rng.random(500) / 1e6,
        "ties": rng.integers(0, 3, 400).astype(float),
        "extreme": np.array([-1e300, -1e-300, 0.0, 1e-300, 5.0, 3e300]),
        "single": np.array([4.0]),
    }
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.99, "most": 1}
    records = [
        {"key": key, "value": value}
        for key in groups
        for value in [*groups[key].tolist(), None]
    ]
    expected = [
        (
            key,
            len(values),
            values.mean(),
            *np.quantile(values, list(probabilities.values())),
        )
        for key, values in sorted(groups.items())
    ]
    assert_same_rows(
        rows(exact_quantiles(make_df(spark, records), ["key"], "value", probabilities)),
        expected,
    )


@pytest.mark.parametrize("pair_limit", [3, 100])
def test_cooccurrence_is_exact_for_any_group_size(spark, pair_limit):
    rng = random.Random(4)
    items = [f"h{i:02}" for i in range(60)]
    groups = [
        set(rng.sample(items, size))
        for size in [1, 2, 2, 3] * 12 + [5, 9, 20, 30, 45, 58]
    ]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    expected = []
    for item in items:
        top_items = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item
        )[:3]
        for rank, (_, other) in enumerate(top_items, 1):
            pair_count = pair_counts[item, other]
            expected.append(
                (
                    item,
                    rank,
                    other,
                    pair_count,
                    pair_count / (item_counts[item] + item_counts[other] - pair_count),
                )
            )
    assert_same_rows(
        rows(
            top_cooccurring_items(
                make_memberships_df(spark, groups), "group", "item", 3, pair_limit
            )
        ),
        expected,
    )


def test_large_overlapping_groups_are_scored_without_materializing_all_pairs(
    spark, monkeypatch
):
    membership_matrix = np.random.default_rng(0).random((24, 3000)) < 0.5
    pair_counts = (membership_matrix.T.astype(float) @ membership_matrix).astype(int)
    np.fill_diagonal(pair_counts, 0)
    top_items = np.argsort(-pair_counts, axis=1, kind="stable")[:, :5]
    expected = [
        (item, index + 1, other, pair_counts[item, other])
        for (item, index), other in np.ndenumerate(top_items)
    ]

    rank_pairs = cooccurrence._best
    candidate_counts = []
    monkeypatch.setattr(
        cooccurrence,
        "_best",
        lambda pairs, count: candidate_counts.append(pairs.count())
        or rank_pairs(pairs, count),
    )
    memberships_df = make_df(
        spark,
        [
            {"group": int(group), "item": int(item)}
            for group, item in np.argwhere(membership_matrix)
        ],
    )
    assert (
        rows(top_cooccurring_items(memberships_df, "group", "item", 5).drop("jaccard"))
        == expected
    )
    assert max(candidate_counts) <= 3000 * 5 * 2


@pytest.mark.parametrize("pair_limit", [2, 64])
def test_cooccurrence_handles_skewed_groups_duplicates_and_nulls(
    spark, crowded, pair_limit
):
    groups = {
        "crawler": "abcd" * 9,
        "reloader": "a" * 30 + "b",
        None: "bcd" * 9,
        "": ["c", None, "d"],
        "lone": "e",
    }
    records = [
        {"group": group, "item": item}
        for group, items in groups.items()
        for item in items
    ]
    memberships_df = make_df(spark, [*records, {"group": "nothing seen", "item": None}])
    assert rows(
        top_cooccurring_items(memberships_df, "group", "item", 2, pair_limit)
    ) == [
        ("a", 1, "b", 2, 2 / 3),
        ("a", 2, "c", 1, 1 / 4),
        ("b", 1, "a", 2, 2 / 3),
        ("b", 2, "c", 2, 2 / 4),
        ("c", 1, "d", 3, 3 / 3),
        ("c", 2, "b", 2, 2 / 4),
        ("d", 1, "c", 3, 3 / 3),
        ("d", 2, "b", 2, 2 / 4),
    ]
    assert (
        rows(
            top_cooccurring_items(
                memberships_df.limit(0), "group", "item", 2, pair_limit
            )
        )
        == []
    )


def test_group_items_are_collected_and_counted_in_one_shuffle(spark):
    memberships_df = spark.range(8000).selectExpr("id div 4 AS group", "id % 7 AS item")
    assert (
        count_shuffled_rows(
            spark, lambda: top_cooccurring_items(memberships_df, "group", "item", 3)
        )
        < 8000 / 2
    )


def test_symmetric_pairs_are_not_duplicated_in_joins(spark):
    small_groups = [{f"{group}-{item}" for item in range(60)} for group in range(5)]
    memberships_df = make_memberships_df(
        spark, [*small_groups, {f"large-{item}" for item in range(70)}]
    )
    pair_count = 5 * 60 * 59 / 2
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(
                spark, lambda: top_cooccurring_items(memberships_df, "group", "item", 1)
            )
            < 3 * pair_count
        )


@pytest.mark.parametrize("wide_baskets", [2, 6])
def test_frequent_itemset_counts_are_exact_with_large_baskets(spark, wide_baskets):
    rng = random.Random(5)
    baskets = [
        set(rng.sample("abcdefghijkl", size))
        for size in [1, 2, 3, 4] * 12 + [11] * wide_baskets
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = {
        (*itemset, None)[:3]: count for itemset, count in counts.items() if count >= 3
    }
    itemsets_df = frequent_pairs_and_triples(
        make_memberships_df(spark, baskets), "group", "item", 3, 1000, pair_limit=4
    )
    assert {row[:3]: row[3] for row in rows(itemsets_df)} == expected


@pytest.mark.parametrize("links_per_batch", ["6", "1000"])
def test_connected_components_handle_long_chains_and_large_stars(
    spark, crowded, links_per_batch
):
    chain = [(node, node + 1) for node in range(40)]
    star = [(199, leaf) for leaf in range(100, 130)]
    edges_df = make_df(
        spark,
        [
            {"node": source, "neighbour": target}
            for source, target in [*chain, *star, (500, 500), (1, 0)]
        ],
    )
    expected = {
        0: list(range(41)),
        100: [*range(100, 130), 199],
        500: [500],
        600: [600],
    }
    nodes_df = make_df(
        spark, [{"node": node} for members in expected.values() for node in members]
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        actual = rows(
            connected_components(nodes_df, edges_df), "node", "component", "size"
        )
    assert actual == [
        (node, component_id, len(members))
        for component_id, members in expected.items()
        for node in members
    ]


def test_fixed_point_matches_direct_solution(spark, crowded):
    rng = np.random.default_rng(6)
    weights = rng.random((30, 30)) * (rng.random((30, 30)) < 0.1)
    weights[:, 0] = 1
    weights *= 0.6 / np.maximum(weights.sum(axis=0), 1e-9)
    base = rng.random(30)
    nodes_df = make_df(
        spark, [{"node": node, "base": float(value)} for node, value in enumerate(base)]
    )
    edges = [
        {"target": target, "source": source, "weight": float(weight)}
        for (target, source), weight in np.ndenumerate(weights)
        if weight
    ]
    actual = rows(solve_fixed_point(nodes_df, make_df(spark, edges), tolerance=1e-9))
    assert_same_rows(
        actual,
        list(enumerate(np.linalg.solve(np.eye(30) - weights, base))),
        tolerance=1e-7,
    )


def test_task_function_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['staylens'] = None; pickle.load(sys.stdin.buffer)"
    pickled_function = cloudpickle.dumps(cooccurrence._top_n_per_row)
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_function,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )
