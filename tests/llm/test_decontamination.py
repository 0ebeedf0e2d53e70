"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from staylens.llm.decontamination import find_benchmark_overlaps
from staylens.llm.queries import leaked_benchmark_items
from tests.llm.corpus import (
    NAMELESS,
    ORDINARY,
    VERY_LONG,
    documents,
    generate_prose,
    make_documents_df,
)
from tests.support import rows

QUESTION_TEMPLATE = "{} walks {} {} to the shop and {} walks {} {}. How much further than {} does {} walk?"
ORIGINAL = QUESTION_TEMPLATE.format("Ada", 12, "km", "Ben", 7, "km", "Ben", "Ada")
UNSPACED = "水は摂氏何度で沸騰しますか"
BENCHMARK_ITEMS = [
    ORIGINAL,
    generate_prose(7, 60),
    "what is the deepest lake",
    "yes",
    None,
    "1 2 3 4 5 6 7 8 9 10",
    UNSPACED,
]


def items(spark, texts):
    return make_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )


CASES = {
    "verbatim": (ORIGINAL, [(0, 1.0, False)]),
    "shouted": (ORIGINAL.upper().replace(" ", "!!\n"), [(0, 1.0, False)]),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Zoë", "3.5", "miles", "Li", "two", "miles", "Li", "Zoë"
        ),
        [(0, 1.0, True)],
    ),
    "unrelated names": (
        QUESTION_TEMPLATE.format("Kim", 1, "m", "Lou", 2, "kg", "Max", "Noa"),
        [],
    ),
    "merged names": (
        QUESTION_TEMPLATE.format("Kim", 1, "m", "Kim", 2, "kg", "Kim", "Kim"),
        [],
    ),
    "long excerpt": (" ".join(BENCHMARK_ITEMS[1].split()[20:35]), [(1, 0.25, False)]),
    "short excerpt": (" ".join(BENCHMARK_ITEMS[1].split()[20:29]), []),
    "short item": ("“What is the deepest lake?”", [(2, 1.0, False)]),
    "too short to tell": ("yes", []),
    "other figures": ("9 9 8 7 6 5 4 3 2 1", []),
    "without spaces": (f"問題：{UNSPACED}？", [(6, 1.0, False)]),
}


@pytest.fixture(scope="module")
def overlaps(spark) -> list[tuple]:
    docs = documents(
        spark,
        *(
            f"{generate_prose(1, 30)} qq {text} qq {generate_prose(2, 30)}"
            for text, _ in CASES.values()
        ),
    )
    return rows(
        find_benchmark_overlaps(docs, items(spark, BENCHMARK_ITEMS)),
        "doc_id",
        "item_id",
        "item_share",
        "reparameterised",
    )


@pytest.mark.parametrize("case", CASES)
def test_embedded_passage_yields_expected_overlaps(overlaps, case):
    assert [row[1:] for row in overlaps if row[0] == list(CASES).index(case)] == CASES[
        case
    ][1]


def test_finds_shared_item_in_every_document_under_skew(spark, crowded):
    docs = documents(
        spark, *(f"{generate_prose(seed, 10)} {ORIGINAL}" for seed in range(100))
    )
    assert rows(
        find_benchmark_overlaps(docs, items(spark, BENCHMARK_ITEMS)), "doc_id"
    ) == [(doc_id,) for doc_id in range(100)]


def test_collapses_boilerplate_matches_without_missing_documents(spark):
    instruction = generate_prose(11, 18)
    prefix = "pick the best answer to this short question now"
    instruction_items = [
        f"{instruction} q{'x' * i} {generate_prose(100 + i, 30 + i)}" for i in range(40)
    ]
    prefixed_items = [
        f"{prefix} z{'x' * i} {generate_prose(200 + i, 40)}" for i in range(40)
    ]
    templated_items = [
        QUESTION_TEMPLATE.format("Ada", 100 + i, "km", "Ben", 7, "km", "Ben", "Ada")
        for i in range(40)
    ]
    unrelated_names_item = QUESTION_TEMPLATE.format(
        "Ada", 12, "km", "Ben", 7, "m", "Cy", "Di"
    )
    benchmark = make_documents_df(
        spark,
        [
            *enumerate(
                [
                    *instruction_items,
                    *prefixed_items[:-1],
                    *templated_items,
                    unrelated_names_item,
                ]
            ),
            (None, prefixed_items[-1]),
        ],
    )
    benchmark = benchmark.withColumnRenamed("doc_id", "item_id")
    texts = [
        instruction,
        instruction_items[7],
        prefix,
        CASES["other values"][0],
        CASES["unrelated names"][0],
        ORDINARY,
    ]
    # Thirteen matching tokens flag an item, but this excerpt's non-boilerplate n-grams cover only eleven.
    docs = make_documents_df(
        spark, [*enumerate(texts), (None, " ".join(prefixed_items[-1].split()[:13]))]
    )

    actual = rows(
        find_benchmark_overlaps(docs, benchmark),
        "doc_id",
        "item_id",
        "matched_tokens",
        "n_items",
    )
    assert [row[:3] for row in actual if row[3] == 1] == [
        (None, None, 13),
        (1, 7, 56),
        (4, 119, 20),
    ]
    assert [row for row in actual if row[3] > 1] == [
        (0, 0, 18, 40),
        (1, 0, 18, 40),
        (3, 79, 20, 40),
    ]
    all_pairs = rows(
        find_benchmark_overlaps(docs, benchmark, stock_uses=10**6),
        "doc_id",
        "item_id",
        "matched_tokens",
    )
    assert {row[:3] for row in actual} < set(all_pairs)
    assert {row[0] for row in actual} == {row[0] for row in all_pairs}


def test_sample_corpus_matches_substring_search_for_item_halves(spark, sample_dir):
    def load_words_by_id(table_name: str) -> dict[int, list[str]]:
        records = rows(pq.read_table(f"{sample_dir}/{table_name}.parquet"))
        return {key: re.findall(r"\w+", text.casefold()) for key, text, *_ in records}

    texts = {
        doc_id: " ".join(words)
        for doc_id, words in load_words_by_id("documents").items()
    }
    expected = {
        (doc_id, item_id)
        for item_id, words in load_words_by_id("benchmark").items()
        for half in (words[: len(words) // 2], words[len(words) // 2 :])
        for doc_id, text in texts.items()
        if " ".join(half) in text
    }
    assert expected and rows(
        leaked_benchmark_items(spark, sample_dir), "doc_id", "item_id"
    ) == sorted(expected)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    benchmark = items(spark, [ORDINARY, NAMELESS, VERY_LONG[-300:], None, ""])
    overlaps_df = find_benchmark_overlaps(odd_docs, benchmark.union(benchmark))
    assert rows(overlaps_df, "doc_id", "item_id") == [
        (None, 1),
        (4, 0),
        (5, 0),
        (2**62, 2),
    ]
    assert (
        rows(find_benchmark_overlaps(no_docs, benchmark))
        == rows(find_benchmark_overlaps(odd_docs, items(spark, [])))
        == []
    )
