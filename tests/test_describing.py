"""Tests for retrieving all triples of selected nodes, including high-degree nodes. All triples are synthetic."""

import re

from graphdocs.operators import joins
from graphdocs.operators.patterns import GraphPattern, match_triples
from graphdocs.workspace import small_table
from tests.support import graph, link, rows

NEIGHBOURS_PATTERN = GraphPattern(
    (
        ("?member", "is", "Firm"),
        ("?member", "?via", "?subject"),
        ("?subject", "?predicate", "?object"),
    )
)


def test_triples_of_non_skewed_neighbours_are_shuffled_once(
    spark, like_a_cluster, capsys
):
    triples = [
        link("firm", "is", "Firm"),
        *(link("firm", "owns", f"n{n}") for n in range(10)),
    ]
    triples += [link(f"n{n % 10}", "lists", f"item{n}") for n in range(900)]
    matched = match_triples(graph(spark, triples + triples[::50]), NEIGHBOURS_PATTERN)
    assert [row.copies for row in matched.collect()] == [1] * 900
    matched.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 900 <= sum(map(float, shuffle_row_counts)) < 1_200


def test_distinct_join_matches_skewed_and_null_keys(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(joins, "HUB_ROWS", 10)
    rows_per_key = {
        "hub": 30,
        "unwanted hub": 30,
        "nearly a hub": 5,
        "small": 2,
        "unwanted": 2,
        None: 2,
    }
    pairs = [
        (key, item)
        for key, row_count in rows_per_key.items()
        for item in range(row_count)
    ]
    weights = {"hub": 1, "nearly a hub": 2, "small": 3, None: 4, "absent": 5}
    joined = joins.distinct_join(
        small_table(spark, 2 * pairs, "key string, item int"),
        small_table(spark, weights.items(), "key string, weight int"),
        ["key"],
    )
    expected = {(key, item, weights[key]) for key, item in pairs if key in weights}
    actual = rows(joined, "key", "item", "weight")
    assert (len(actual), set(actual)) == (len(expected), expected)
