"""Tests that the triples of selected nodes are buffered and shuffled only once. All triples are synthetic."""

import re

import pytest

from graphdocs.model import TRIPLE
from graphdocs.operators import joins
from graphdocs.operators.patterns import GraphPattern, match_triples
from graphdocs.workspace import materialize
from tests.support import executed_plan, graph, link, literal, rows

FIRMS, BANKS = (
    GraphPattern((("?subject", "is", rdf_class), ("?subject", "?predicate", "?object")))
    for rdf_class in ("Firm", "Bank")
)

# Matches an aggregate or sort keyed on all triple columns, and captures the exchange or scan that feeds its stage.
TRIPLE_AGG_OR_SORT_PATTERN = re.compile(
    r"(?:Aggregate\(keys=|Sort )\[[^\]]*_lang#(?=.*?(Exchange|Scan))", re.DOTALL
)


@pytest.fixture
def repeated(spark, like_a_cluster):
    types = [link("a", "is", "Firm"), link("a", "is", "Bank"), link("b", "is", "Bank")]
    names = [
        literal(s, "name", str(n), lang=lang)
        for s in "ab"
        for n in range(50)
        for lang in (None, "en")
    ]
    register_triples = [link("register", "lists", f"item{n}") for n in range(300)]
    return materialize(graph(spark, 2 * (types + names + register_triples)))


@pytest.mark.parametrize("broadcast_keys", [0, joins.BROADCAST_KEYS])
def test_joined_triples_are_buffered_once_after_shuffle(
    repeated, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    nodes = materialize(repeated.filter("o = 'Bank'").select("s").distinct())
    targets = nodes.hint("broadcast") if broadcast_keys else nodes
    joined = joins.distinct_join(repeated.select(*TRIPLE), targets, ["s"])
    assert rows(joined) == rows(
        repeated.filter("s != 'register'").select(*TRIPLE).distinct()
    )
    assert TRIPLE_AGG_OR_SORT_PATTERN.findall(executed_plan(joined)) == ["Exchange"]


def test_sources_reuse_shuffle_exchange_on_skewed_graph(repeated, monkeypatch):
    monkeypatch.setattr(joins, "HUB_ROWS", 500)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    matched = joins.union_all(
        match_triples(repeated, pattern) for pattern in (FIRMS, BANKS)
    )
    totals = matched.groupBy("s").sum("copies")
    assert rows(totals) == [("a", 2 * 102), ("b", 101)]
    assert re.search(r"ReusedExchange \[[^\]]*_lang#", executed_plan(totals))
