"""Convert a triple pool to node and edge tables with the dense integer ids that graph libraries expect."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, count_if, expr, lit

from graphdocs.functions.terms import is_link
from graphdocs.operators.documents import DocumentRules, Documents
from graphdocs.operators.joins import HUB_ROWS, skew_join, union_all
from graphdocs.operators.ordering import with_position
from graphdocs.sinks.editions import publish_table
from graphdocs.workspace import materialize

# Node type for link targets that never appear as a subject.
EXTERNAL = "external"


class PropertyGraph(NamedTuple):
    """``nodes`` hold document features, one row per part. ``edges`` link ``src`` to ``dst`` with predicate ``p``."""

    nodes: DataFrame
    edges: DataFrame

    def adjacency(self) -> DataFrame:
        """Return one row per edge with both node URIs, plus a null-target row per node without outgoing edges."""
        node_cols = ["node", "node_id", "node_type"]
        n_values = expr(
            "coalesce(aggregate(flatten(features.copies), 0L, (n, copies) -> n + copies), 0)"
        )
        single_part = self.nodes.filter("n_parts = 1").select(
            *node_cols, n_values.alias("n_values")
        )
        multi_part = (
            self.nodes.filter("n_parts > 1")
            .groupBy(*node_cols)
            .agg(F.sum(n_values).alias("n_values"))
        )
        nodes = materialize(union_all([single_part, multi_part]))
        edges = self.edges.selectExpr(
            "src AS node_id", "p", "dst AS target_id", "copies"
        )
        outgoing = skew_join(
            edges,
            nodes.selectExpr("node_id AS target_id", "node AS target"),
            "target_id",
        )
        sink_nodes = nodes.join(
            edges.select("node_id").distinct(), "node_id", "anti"
        ).withColumn("copies", lit(0))
        rows = union_all([skew_join(outgoing, nodes, "node_id"), sink_nodes])
        return rows.select(*nodes.columns, "p", "target", "target_id", "copies")


def publish_property_graph(
    pool: DataFrame, rules: DocumentRules, folder: str
) -> PropertyGraph:
    """Publish ``nodes`` and ``edges``. Nodes are all subjects and link targets, numbered in lexicographic order.

    Node ids are assigned before documents are assembled, so the features are shuffled only once.
    """
    links = pool.filter(is_link())
    documents = Documents.of_bag(pool, rules)
    sizes = documents.measure(ceil(count_if(is_link()) / HUB_ROWS).alias("n_bands"))
    external_uris = skew_join(
        links.selectExpr("o AS s").distinct(), sizes.table.select("s"), "s", "anti"
    )
    numbered = with_position(union_all([sizes.table, external_uris]), ["s"])
    ids = materialize(numbered.withColumnRenamed("position", "node_id"))

    document_nodes = documents.nested(
        sizes.carrying(ids.filter("n_parts IS NOT NULL"), "node_id")
    )
    external_nodes = ids.filter("n_parts IS NULL").selectExpr(
        "node_id",
        "s AS doc_uri",
        f"'{EXTERNAL}' AS doc_type",
        "0 AS part",
        "1 AS n_parts",
    )
    nodes = union_all([document_nodes, external_nodes]).selectExpr(
        "node_id",
        "doc_uri AS node",
        "doc_type AS node_type",
        "part",
        "n_parts",
        "features",
    )
    edges = skew_join(
        _aggregate_edges(links, ids), ids.selectExpr("s AS o", "node_id AS dst"), "o"
    )
    return PropertyGraph(
        publish_table(nodes, f"{folder}/nodes"),
        publish_table(edges.select("src", "p", "dst", "copies"), f"{folder}/edges"),
    )


def _aggregate_edges(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate links, summing ``copies``, and add the subject's node id as ``src``.

    Each subject's links are salted by hash into ``n_bands`` buckets. Duplicate links get the same salt, so one
    shuffle serves both the join and the aggregation, and no task receives all rows of a hot key.
    """
    hot_keys = broadcast(ids.filter("n_bands > 1").select("s", "n_bands"))
    salt = expr("pmod(xxhash64(p, o), coalesce(n_bands, 1))")
    salted_ids = ids.filter("n_bands > 0").selectExpr(
        "s", "node_id AS src", "explode(sequence(0L, n_bands - 1)) AS band"
    )
    return (
        links.join(hot_keys, "s", "left")
        .withColumn("band", salt)
        .join(salted_ids, ["s", "band"])
        .groupBy("s", "band", "src", "p", "o")
        .agg(F.sum("copies").alias("copies"))
        .drop("s", "band")
    )
