"""Test publishing triples with a hub node as node and edge tables. All triples are synthetic."""

from dataclasses import replace

from pyspark.sql.functions import expr

from graphdocs.jobs.dataset import RULES
from graphdocs.plans import property_graph
from graphdocs.sinks.editions import publish_table
from tests.support import executed_plan, graph, link, literal, rows

N_LINKS = 10_500


def test_features_are_shuffled_once_and_links_twice(
    spark, tmp_path, like_a_cluster, monkeypatch
):
    shuffle_counts = []

    def spy_publish_table(df, output_dir):
        shuffle_counts.append(executed_plan(df).count("Exchange hashpartitioning"))
        return publish_table(df, output_dir)

    monkeypatch.setattr(property_graph, "publish_table", spy_publish_table)
    items = sorted(f"item{n}" for n in range(N_LINKS))
    triples = 2 * [link("hub", "lists", item) for item in items]
    triples += [literal("hub", "code", str(n)) for n in range(50)] + [
        literal("lone", "code", "0")
    ]
    triples_df = graph(spark, triples).withColumn("copies", expr("3L"))
    published_graph = property_graph.publish_property_graph(
        triples_df, replace(RULES, part_bytes=500), str(tmp_path)
    )

    expected = [
        ("hub", 0, "none", 150, "lists", item, n, 6) for n, item in enumerate(items, 1)
    ]
    expected += [
        (item, n, "external", 0, None, None, None, 0) for n, item in enumerate(items, 1)
    ]
    assert rows(published_graph.adjacency()) == [
        *expected,
        ("lone", N_LINKS + 1, "none", 3, None, None, None, 0),
    ]
    # Each shuffle of the links also requires a shuffle of the node IDs.
    assert shuffle_counts == [1, 4]
