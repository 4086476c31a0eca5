"""Full triples are never aggregated in the scan stage. All test triples are synthetic."""

import re

import pytest

from graphdocs.jobs.dataset import VOCABULARY
from graphdocs.operators import joins
from graphdocs.operators.changes import apply_edits
from graphdocs.operators.patterns import GraphPattern, match, match_triples
from graphdocs.operators.profiles import summarize_shapes
from tests.support import executed_plan, graph, link, literal, rows


@pytest.fixture
def repeated(spark, like_a_cluster):
    return graph(
        spark,
        2
        * [
            link("a", "is", "Firm"),
            literal("a", "name", "A"),
            literal("b", "name", "B"),
        ],
    )


def aggregates_triples_in_scan_stage(df) -> bool:
    """Return whether any aggregation keyed on full triples reads from a scan with no shuffle in between."""
    upstream_nodes = re.findall(
        r"Aggregate\(keys=\[[^\]]*_lang#.*?(Exchange|Scan)",
        executed_plan(df),
        re.DOTALL,
    )
    assert upstream_nodes
    return "Scan" in upstream_nodes


def test_apply_edits_aggregates_after_shuffle(repeated):
    latest_edits = repeated.filter("p = 'name'").selectExpr(
        "*", "s = 'a' AS is_present", "7L AS change_id"
    )
    edited = apply_edits(repeated, latest_edits)
    assert rows(edited, "s", "o", "change_id") == [("a", "A", 7), ("a", "Firm", None)]
    assert not aggregates_triples_in_scan_stage(edited)


def test_match_deduplicates_after_shuffle(repeated):
    counts = match(
        repeated, GraphPattern((("?s", "is", "Firm"), ("?s", "?p", "?o"))), []
    )
    assert rows(counts) == [(2,)]
    assert not aggregates_triples_in_scan_stage(counts)


def test_summarize_shapes_deduplicates_after_shuffle(repeated):
    shapes = summarize_shapes(repeated, VOCABULARY)
    assert rows(shapes) == [("is name", 1, 2, "a", "none"), ("name", 1, 1, "b", "none")]
    assert not aggregates_triples_in_scan_stage(shapes)


def test_match_triples_deduplicates_skewed_key_after_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "HUB_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    triples = [
        link("firm", "in", "hub"),
        *(link("hub", "lists", f"item{n}") for n in range(1_000)),
    ]
    pattern = GraphPattern(
        (("?firm", "in", "?subject"), ("?subject", "?predicate", "?object"))
    )
    matched = match_triples(graph(spark, 2 * triples), pattern)
    assert rows(matched, "o", "copies") == sorted((f"item{n}", 1) for n in range(1_000))
    assert not aggregates_triples_in_scan_stage(matched)
