"""Tests for page classification using URL rules and the link graph. All hosts are fictitious."""

import random

import numpy as np
import pytest

from staylens.llm.link_trust import propagate_trust
from staylens.llm.queries import URL_RULES, page_verdicts
from staylens.llm.tables import PAGES_SCHEMA, pages
from staylens.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    classify_pages,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, rows

URL_CASES = {
    "https://Blog.EXAMPLE.com/en/A?x=/y#z": (
        "blog.example.com",
        "/en/A",
        "example.com/en/",
        BLOCK,
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://example.com?next=http://x.net/es/": ("example.com", "", None, ALLOW),
    "ftp://net/fr/1#/es/": ("net", "/fr/1", "net/fr/", BLOCK),
    "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, *records: tuple):
    return spark.createDataFrame(list(records), PAGES_SCHEMA)


def make_anchor_tags(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">more</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_pages(
        make_pages_df(
            spark, *((index, url, None) for index, url in enumerate(URL_CASES))
        ),
        URL_RULES,
    )
    assert [row[1:5] for row in rows(classified_df)] == list(URL_CASES.values())


def test_extracts_links_only_from_anchors_with_a_host(spark):
    html = """<A class=x HREF = 'HTTP://One.test?q'><a href=//two.test><a href="/local"><link href="http://three.test">
        <a data-href="http://four.test" href="mailto:someone"><a href="//two.test/again">"""
    links = extract_host_links(
        make_pages_df(spark, (1, "http://own.test/", html), (2, None, html))
    )
    assert rows(links) == [("own.test", "one.test"), ("own.test", "two.test")]


def test_propagates_distrust_backward_and_trust_forward(spark):
    outlinks = {
        "bad.test": ["victim.test"],
        "farm.test": ["bad.test"],
        "feeder.test": ["farm.test"],
        "good.test": ["vouched.test"],
        "vouched.test": ["feeder.test", "victim.test"],
        "victim.test": [],
    }
    pages_df = make_pages_df(
        spark,
        *(
            (1, f"http://{host}/", make_anchor_tags(*targets))
            for host, targets in outlinks.items()
        ),
    )
    classified_df = classify_pages(
        pages_df,
        [Rule(BLOCK, "bad.test"), Rule(ALLOW, "bad.test"), Rule(ALLOW, "good.test")],
    )
    assert rows(classified_df.where(f"verdict = '{BLOCK}'"), "host") == [
        ("bad.test",),
        ("farm.test",),
        ("feeder.test",),
    ]


def test_scores_match_exact_pagerank_on_graph_with_hub(spark, crowded):
    rng = random.Random(0)
    num_hosts = 30
    damping = 0.3
    edges = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    ]
    matrix = np.zeros((num_hosts, num_hosts))
    matrix[tuple(zip(*edges))] = 1
    np.fill_diagonal(matrix, 0)

    def solve_pagerank(adjacency: np.ndarray, seed_host: int) -> np.ndarray:
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        return np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            np.eye(num_hosts)[seed_host],
        )

    links = make_df(
        spark,
        [
            {"source": source, "target": target}
            for source, target in [*edges, (None, 1)]
        ],
    )
    seeds = make_df(
        spark,
        [
            {"host": 3, "trust": 1.0, "distrust": None},
            {"host": 0, "trust": 0.0, "distrust": 1.0},
        ],
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in rows(propagate_trust(links, seeds, damping, 1e-5)):
        actual[host] = scores
    assert actual == pytest.approx(
        np.column_stack([solve_pagerank(matrix, 3), solve_pagerank(matrix.T, 0)]),
        abs=1e-4,
    )


def test_classifies_each_sample_page_exactly_once(spark, sample_dir):
    verdicts = rows(page_verdicts(spark, sample_dir), "page_id", "verdict")
    assert [row[:1] for row in verdicts] == rows(pages(spark, sample_dir), "page_id")
    assert {verdict for _, verdict in verdicts} == {ALLOW, BLOCK}


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicate_page = (1, "http://a.net/es/", None)
    long_page = (None, f"http://a.net/{'x' * 10**6}", "<a " * 10**5)
    edge_case_df = with_conflicting_columns(
        make_pages_df(spark, duplicate_page, duplicate_page, long_page, (2, "", ""))
    )
    expected = [
        (None, None, BLOCK),
        (1, "net/es/", BLOCK),
        (1, "net/es/", BLOCK),
        (2, None, ALLOW),
    ]
    assert (
        rows(classify_pages(edge_case_df, URL_RULES), "page_id", "rule", "verdict")
        == expected
    )
    assert rows(classify_pages(make_pages_df(spark), [])) == []
