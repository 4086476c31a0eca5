"""Tests for applying enrichment hooks to a bag (multiset) of triples."""

from graphdocs.operators import enrichment
from graphdocs.operators.joins import union_all
from graphdocs.operators.triples import count_copies
from tests.support import graph, link, literal, rows


def test_append_only_hooks_do_not_double_shuffled_rows(spark, monkeypatch):
    union_dfs = []

    def spy_union_all(dfs):
        union_dfs.append(union_all(dfs))
        return union_dfs[-1]

    monkeypatch.setattr(enrichment, "union_all", spy_union_all)
    bag_df = count_copies(
        graph(
            spark,
            2
            * [
                link("a", "parent", "b"),
                *(literal("a", "name", str(n)) for n in range(50)),
            ],
        )
    )
    enriched_df = enrichment.enrich_bag(
        bag_df, [enrichment.make_inverse_links_hook("parent", "child")]
    )
    assert rows(enriched_df.groupBy("p", "copies").count()) == [
        ("child", 1, 1),
        ("name", 2, 50),
        ("parent", 2, 1),
    ]
    assert [df.count() for df in union_dfs] == [52]
