"""Tests for the combined triples harvested from a table of sources with different row limits and exclusions."""

from collections import Counter

from graphdocs.jobs.harvests import harvest_live_endpoints
from graphdocs.operators import ordering
from tests.support import link, literal, read_published, rows, write_dataset


def test_sorts_only_solutions_within_row_limit(spark, tmp_path, monkeypatch):
    sorted_row_counts = []
    original_in_blocks = ordering.in_blocks

    def spy_in_blocks(df, sort_cols):
        blocks_df = original_in_blocks(df, sort_cols)
        sorted_row_counts.append(blocks_df.count())
        return blocks_df

    monkeypatch.setattr(ordering, "in_blocks", spy_in_blocks)
    subjects = [f"x:s{n:02}" for n in range(20)]
    subject_triples = [
        literal(s, f"x:p{n}", "v") for s in subjects for n in range(9)
    ] + [link(s, "x:a", "_:b") for s in subjects]
    root_links = [link(root, "x:to", s) for root in ("x:r1", "x:r2") for s in subjects]
    source_configs = [
        (group, limit, excluded)
        for group, excluded in (
            ("entities", None),
            ("entities", ["P1"]),
            ("enrichments", ["p2"]),
        )
        for limit in (None, None, 0, 1, 3, 4, 20, 32, 33, 33, 400, 401)
    ]
    query = "?root x:to ?subject . ?subject ?predicate ?object"
    sources = [
        (source_id, group, "entity_triples", query, limit, 10, 400, excluded)
        for source_id, (group, limit, excluded) in enumerate(source_configs)
    ]
    graphs = {"entity_triples": subject_triples + root_links, "linked_triples": []}
    data_dir = write_dataset(
        spark, tmp_path, **graphs, harvest_sources=sources, uri_prefixes=[("x", "x:")]
    )
    outcomes_df = harvest_live_endpoints(spark, data_dir, str(tmp_path / "output"))

    solutions = sorted(2 * subject_triples)
    expected = Counter(
        (group, s, p)
        for group, limit, excluded in source_configs
        for s, _, p, _, kind, *_ in solutions[:limit]
        if kind != "bnode"
        and not any(pattern.lower() in p for pattern in excluded or ())
    )
    triples_df = read_published(spark, tmp_path / "output/triples")
    assert rows(triples_df, "source_group", "s", "p", "copies") == sorted(
        (*key, n) for key, n in expected.items()
    )
    assert rows(outcomes_df, "source_id", "n_solutions") == [
        (row[0], len(solutions[: row[4]])) for row in sources
    ]
    assert max(sorted_row_counts) == 20
