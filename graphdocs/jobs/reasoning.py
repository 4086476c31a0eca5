"""Graph traversal and ontology inference jobs with no depth limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphdocs.functions.terms import is_link, is_node, is_link_by
from graphdocs.graph.paths import (
    find_chain_roots,
    reachable_from_any,
    transitive_closure,
)
from graphdocs.graph.rank import page_rank
from graphdocs.jobs.dataset import (
    CLASS_PREDICATES,
    DIRECT,
    ENTITY,
    STATEMENT_PATTERNS,
    VOCABULARY,
    read_combined_graph,
    is_company,
    main_graph,
    resolve_output_dir,
    table,
)
from graphdocs.operators.linking import assign_canonical_uris, merge_equivalent_nodes
from graphdocs.operators.ontology import infer_class_memberships, infer_triples
from graphdocs.operators.triples import (
    edges,
    min_object_per_subject,
    distinct_subjects,
    without_predicates,
)
from graphdocs.sinks.editions import publish_table


def sameas_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical URI from the main graph to each connected component of sameAs links.

    Links are treated as symmetric and transitive. Returns one row per linked node, with its cluster size.
    """
    return assign_canonical_uris(
        read_combined_graph(spark, data_dir), ENTITY, VOCABULARY
    )


def merge_equal_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge both graphs by canonical URI and publish ``canonical_uris`` and ``fused_graph``.

    Returns the merged triples. ``n_merged`` is the number of input triples merged into each one.
    """
    output_path = resolve_output_dir(spark, output_dir)
    clusters = sameas_clusters(spark, data_dir).select("node", "canonical_uri")
    canonical_uris = publish_table(clusters, f"{output_path}/canonical_uris")
    return publish_table(
        merge_equivalent_nodes(
            read_combined_graph(spark, data_dir), canonical_uris, VOCABULARY
        ),
        f"{output_path}/fused_graph",
    )


def subclass_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's direct and inherited classes.

    This lets a harvest of companies include subclasses such as banks. ``distance`` is 0 for an asserted class.
    """
    ontology = table(spark, data_dir, "ontology_triples")
    return infer_class_memberships(
        main_graph(spark, data_dir), ontology, CLASS_PREDICATES, VOCABULARY
    )


def rdfs_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer triples from RDFS subproperty, domain, range and subclass axioms.

    Returns only triples not already in the main graph, ready to be added as an enrichment.
    """
    return infer_triples(
        main_graph(spark, data_dir),
        table(spark, data_dir, "ontology_triples"),
        VOCABULARY,
    )


def place_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of ``locatedIn``, so a search by country also finds its towns.

    Returns one row per place and container, with the ``distance`` in hops.
    """
    located_in = edges(
        main_graph(spark, data_dir).filter(is_link_by(f"{DIRECT}locatedIn"))
    )
    return transitive_closure(located_in).toDF("place", "container", "distance")


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ownership chain to its ultimate parent and flag chains that end in a cycle.

    Returns one row per subject with a parent. If there are several direct parents, the smallest URI is used.
    """
    is_parent_link = is_link_by(f"{DIRECT}parent") & (col("s") != col("o"))
    parents = min_object_per_subject(
        main_graph(spark, data_dir), is_parent_link, "dst"
    ).toDF("src", "dst")
    return find_chain_roots(parents).selectExpr(
        "src AS s",
        "dst AS direct_parent",
        "root AS ultimate_parent",
        "depth",
        "group_size",
        "root IS NULL AS ends_in_ring",
    )


def neighbourhood_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all nodes reachable from any company, along with the nearest company to each.

    Returns one row per node, showing what a deeper harvest would add. Links to statements are excluded.
    """
    graph = main_graph(spark, data_dir)
    edges_df = edges(without_predicates(graph.filter(is_node()), STATEMENT_PATTERNS))
    reachable_nodes = reachable_from_any(
        edges_df, distinct_subjects(graph.filter(is_company()))
    )
    return reachable_nodes.selectExpr("node", "hops", "origin AS nearest_member")


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank score for ranking search results.

    Scores have a mean of 1. Class membership links and self-loops are excluded.
    """
    is_ranking_edge = (
        is_link() & ~col("p").isin(*CLASS_PREDICATES) & (col("s") != col("o"))
    )
    return page_rank(edges(main_graph(spark, data_dir).filter(is_ranking_edge)))
