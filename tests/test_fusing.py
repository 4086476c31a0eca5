"""Tests for rewriting graph nodes to their canonical URIs."""

from graphdocs.jobs.dataset import VOCABULARY
from graphdocs.operators import linking
from graphdocs.operators.joins import skew_join
from graphdocs.workspace import small_table
from tests.support import graph, link, literal, rows


def test_merge_joins_only_links_on_object_and_counts_duplicates_once(
    spark, monkeypatch, like_a_cluster
):
    left_row_counts = []

    def spy_skew_join(left_df, *args):
        left_row_counts.append(left_df.count())
        return skew_join(left_df, *args)

    monkeypatch.setattr(linking, "skew_join", spy_skew_join)
    links = [link(s, "knows", o) for s in "abb" for o in "ab"]
    literals = [literal(s, "name", text) for s in "abb" for text in "abc"]
    canonical_df = small_table(
        spark, [("a", "a"), ("b", "a")], "node string, canonical_uri string"
    )
    merged_df = linking.merge_equivalent_nodes(
        graph(spark, links + literals), canonical_df, VOCABULARY
    )
    assert rows(merged_df, "s", "p", "o", "n_merged") == [
        ("a", "knows", "a", 4),
        *(("a", "name", o, 2) for o in "abc"),
    ]
    assert min(left_row_counts) == len(links)
