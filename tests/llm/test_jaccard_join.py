"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from staylens.llm import set_tiles
from staylens.llm.jaccard_join import find_near_duplicates
from staylens.llm.queries import near_duplicates
from staylens.llm.ragged import Ragged
from staylens.llm.set_blocks import SetBlock, find_similar_pairs
from staylens.llm.set_tiles import TiledJoin
from tests.llm.corpus import VERY_LONG, documents, replace_words, generate_prose
from tests.support import rows


def make_shingles(text: str | None, shingle_size: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def are_similar(left: set, right: set, threshold_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def cluster_by_brute_force(
    texts: list[str | None], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingle_sets = [make_shingles(text, shingle_size) for text in texts]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and are_similar(left, right, threshold_pct)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    components: dict[int, int] = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return [
        (i, len(shingles), components[i], len(neighbors[i]))
        for i, shingles in enumerate(shingle_sets)
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert rows(near_duplicates(spark, sample_dir)) == [
        row[:3] for row in cluster_by_brute_force(texts)
    ]


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        "a b c d e f g",
        "A b\nc d e f g h",
        "a b c d e f g h i j",
        "Two words",
        "two  WORDS",
        "é",
        "É",
        "é",
    ]
    actual = rows(find_near_duplicates(documents(spark, *texts), count_links=True))
    assert [component for _, _, component, _ in actual] == [0, 0, 2, 3, 3, 5, 6, 5]
    assert actual == cluster_by_brute_force(texts)


@pytest.fixture
def small_blocks(crowded, monkeypatch) -> None:
    monkeypatch.setattr(set_tiles, "_BLOCK_SETS", 8)
    monkeypatch.setattr(set_tiles, "_BLOCKS_PER_PIECE", 3)


def test_finds_all_links_in_large_group_near_threshold(spark, small_blocks):
    chain_words = generate_prose(2, 200).split()
    texts = [
        *(
            replace_words(generate_prose(1, 80), interval, seed)
            for seed in range(150)
            for interval in (14, 30)
        ),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)),
        *(
            f"{generate_prose(3, 40)} {generate_prose(seed, seed - 100)}"
            for seed in range(100, 130)
        ),
    ]
    docs = documents(spark, *texts)
    expected = cluster_by_brute_force(texts, 3, 60)
    assert rows(find_near_duplicates(docs, 3, 60, count_links=True)) == expected
    assert rows(find_near_duplicates(docs, 3, 60)) == [row[:3] for row in expected]


def test_connects_large_near_duplicate_group_without_comparing_all_blocks(
    spark, small_blocks, monkeypatch
):
    original = TiledJoin._links_between
    tile_counts = []
    monkeypatch.setattr(
        TiledJoin,
        "_links_between",
        lambda self, tiles: tile_counts.append(tiles.count()) or original(self, tiles),
    )
    docs = documents(spark, *(f"{generate_prose(1, 80)} {i}" for i in range(400)))
    assert set(rows(find_near_duplicates(docs), "component_id")) == {(0,)}
    assert sum(tile_counts) < 400 / 8


@pytest.mark.parametrize("percent", [1, 50, 75, 90, 100])
def test_candidate_filters_have_no_false_negatives(percent):
    def make_random_block() -> tuple[SetBlock, list[set]]:
        shared_keys = [
            sorted(rng.sample(range(universe_size), rng.randint(1, universe_size)))
            for _ in range(25)
        ]
        sets = [
            {*keys, *(object() for _ in range(rng.choice([0, 0, 1, 3])))}
            for keys in shared_keys
        ]
        keys = Ragged.of_lengths(
            np.concatenate(shared_keys).astype(np.uint64), [*map(len, shared_keys)]
        )
        sizes = [*map(len, sets)]
        return SetBlock.unpacked(sizes, *SetBlock(np.array(sizes), keys).packed()), sets

    rng = random.Random(percent)
    for universe_size in [1, 2, 4, 8, 12, 30, 70] * 5:
        (left, left_sets), (right, right_sets) = (
            make_random_block(),
            make_random_block(),
        )
        for block, block_sets in ((right, right_sets), (left, left_sets)):
            pairs = (
                pair
                for pair in product(range(25), repeat=2)
                if block is right or pair[0] < pair[1]
            )
            expected = [
                (i, j)
                for i, j in pairs
                if are_similar(left_sets[i], block_sets[j], percent)
            ]
            assert [*zip(*find_similar_pairs(left, block, percent))] == expected


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert rows(find_near_duplicates(odd_docs, count_links=True)) == [
        (None, 56, None, 0),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 56, 4, 2),
        (4, 56, 4, 2),
        (5, 56, 4, 2),
        (2**62, len(make_shingles(VERY_LONG)), 2**62, 0),
    ]
    assert rows(find_near_duplicates(no_docs)) == []
