"""Test graph pattern matching against a brute-force matcher."""

import random
from collections import Counter

import pytest

from graphdocs.jobs.dataset import read_graphs, table
from graphdocs.jobs.harvests import source_counts
from graphdocs.model import TRIPLE
from graphdocs.operators.patterns import (
    GraphPattern,
    PatternError,
    match,
    match_triples,
)
from graphdocs.plans.sizing import count_sources
from graphdocs.workspace import small_table
from tests import brute_force
from tests.support import graph, link, literal, read_published, rows

PREFIXES = {"x": "x/"}

DESCRIBE_PATTERNS = [
    "?subject x:p x:0 . ?subject ?predicate ?object",
    "?subject ?predicate ?object . ?root ?via ?subject . ?root x:p x:0",
    "?root x:p x:0 . ?root x:q ?subject . ?root ?predicate ?object . FILTER(regex(str(?subject),'^x'))",
]
NON_DESCRIBE_PATTERNS = [
    "?subject ?predicate ?object",
    "?subject ?predicate ?object . ?object x:p ?other",
    "?subject x:p x:0 . ?subject ?predicate ?object . FILTER(regex(str(?object),'1'))",
    "?subject x:q ?object . ?other ?predicate ?object",
]


def pattern(text: str) -> GraphPattern:
    return GraphPattern.from_text(text, PREFIXES)


@pytest.fixture(scope="module")
def tangle(spark):
    """Build a dense graph with duplicate triples, literals equal to node IDs, and a predicate used as a node."""
    rng = random.Random(3)
    nodes = ["x/0", "x/1", "x/2", "x/3", "x/p", "_:b"]
    factories = [
        link,
        link,
        link,
        literal,
        lambda *spo: literal(*spo, "string"),
        lambda *spo: literal(*spo, lang="en"),
    ]
    terms = (nodes, ["x/p", "x/q", "x/r"], nodes)
    return graph(
        spark, [rng.choice(factories)(*map(rng.choice, terms)) for _ in range(150)]
    )


@pytest.mark.parametrize(
    "texts",
    [
        *zip(DESCRIBE_PATTERNS + NON_DESCRIBE_PATTERNS),
        DESCRIBE_PATTERNS[:2],
        DESCRIBE_PATTERNS + NON_DESCRIBE_PATTERNS[:1],
    ],
    ids=" | ".join,
)
def test_match_triples_yields_one_copy_per_solution(tangle, texts):
    triples, actual = rows(tangle, *TRIPLE), Counter()
    for *triple, copies in rows(match_triples(tangle, *map(pattern, texts))):
        actual[tuple(triple)] += copies
    assert actual
    assert actual == Counter(
        (bindings["?subject"][0], bindings["?predicate"][0], *bindings["?object"])
        for text in texts
        for bindings in brute_force.solutions(triples, pattern(text))
    )


@pytest.mark.parametrize(
    "text",
    [
        "?a x:p ?b . ?b x:q ?c . ?a x:r ?c",
        "?a x:p ?b . ?b x:q ?c . ?c x:r ?a",
        "?a x:p ?b . ?a x:q ?c . ?b ?A ?d . ?c ?A ?d",
        "?a x:p ?c . ?b x:q ?c",
        "?a ?b ?a",
        "?a x:p ?b . ?a x:q ?b",
    ],
)
def test_match_handles_cycles_and_shared_objects(tangle, text):
    expected = brute_force.solutions(rows(tangle, *TRIPLE), pattern(text))
    actual = {
        (a, b, kind): copies
        for a, b, kind, copies in rows(
            match(tangle, pattern(text), ["a", "b", "b.kind"])
        )
    }
    assert actual
    assert actual == Counter(
        (bindings["?a"][0], *bindings["?b"][:2]) for bindings in expected
    )


def test_count_sources_continues_after_invalid_sources(spark, tangle):
    valid_queries = [
        *DESCRIBE_PATTERNS,
        "?a x:p ?b . ?c x:q ?d",
        "?a x:p ?b . FILTER(regex(str(?unbound),'x'))",
        "?a x:absent ?b",
        *(f"x:0 x:p x:{n}" for n in range(4)),
    ]
    invalid_queries = [
        "",
        "?a y:p ?b",
        "?a x:p",
        "?a x:p ?b . ",
        "?a  x:p ?b",
        "?a x:p ?b . FILTER(regex(str(?b),'('))",
    ]
    queries = [
        *(("g", text) for text in valid_queries + invalid_queries),
        ("elsewhere", valid_queries[0]),
    ]
    sources_df = small_table(spark, queries, "endpoint string, query_text string")

    count_rows = rows(count_sources(sources_df, {"g": tangle}, PREFIXES))

    triples = rows(tangle, *TRIPLE)
    expected = {
        ("g", text): len(brute_force.solutions(triples, pattern(text)))
        for text in valid_queries
    }
    assert {
        (endpoint, text): n for endpoint, text, n, _ in count_rows
    } == dict.fromkeys(queries) | expected
    assert all((n is None) == bool(error) for *_, n, error in count_rows)


def random_patterns(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    nodes = ["?a", "?a", "?b", "?b", "?c", "?d", "x:1"]
    predicates = ["x:p", "x:q", "x:r", "?c", "?p"]

    def random_clause() -> str:
        return " ".join(map(rng.choice, (nodes, predicates, nodes)))

    return [
        " . ".join(random_clause() for _ in range(rng.randint(2, 3)))
        for _ in range(count)
    ]


def test_random_pattern_counts_match_brute_force(spark, tangle):
    texts = random_patterns(seed=8, count=16)
    triples = rows(tangle, *TRIPLE)
    sources_df = small_table(
        spark, [("g", text) for text in texts], "endpoint string, query_text string"
    )
    assert dict(
        rows(
            count_sources(sources_df, {"g": tangle}, PREFIXES),
            "query_text",
            "n_solutions",
        )
    ) == {text: len(brute_force.solutions(triples, pattern(text))) for text in texts}


def test_match_counts_solutions_without_materializing_them(spark):
    star_df = graph(spark, [link("x/hub", "x/p", f"x/{n}") for n in range(2_000)])
    assert rows(
        match(star_df, pattern("?h x:p ?a . ?h x:p ?b . ?h x:p ?c . ?h x:p ?d"), [])
    ) == [(2_000**4,)]


def test_match_rejects_cartesian_product(tangle):
    with pytest.raises(PatternError, match="share no variable"):
        match(tangle, pattern("?a x:p ?b . ?c x:q ?d"), ["a", "c"])


def test_source_counts(spark, small_data, tmp_path):
    triples = {
        name: rows(df, *TRIPLE) for name, df in read_graphs(spark, small_data).items()
    }
    prefixes = dict(rows(table(spark, small_data, "uri_prefixes")))
    sources = rows(
        table(spark, small_data, "harvest_sources"),
        "source_id",
        "endpoint",
        "query_text",
    )

    def count_solutions(endpoint: str, text: str) -> int | None:
        try:
            return len(
                brute_force.solutions(
                    triples[endpoint], GraphPattern.from_text(text, prefixes)
                )
            )
        except (KeyError, PatternError):
            return None

    counts = {
        query: count_solutions(*query) for query in {source[1:] for source in sources}
    }
    expected = [(source[0], counts[source[1:]]) for source in sources]
    assert rows(source_counts(spark, small_data, str(tmp_path))) == expected
    uncounted_ids = rows(
        read_published(spark, tmp_path / "uncounted_sources"), "source_id"
    )
    assert uncounted_ids == [(source_id,) for source_id, n in expected if n is None]
