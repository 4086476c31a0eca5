"""Alignment of a linked graph with the main graph through its owl:sameAs links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    some,
    when,
)

from graphdocs.functions.terms import (
    is_blank_node,
    is_link,
    is_value,
    is_link_by,
    is_value_of,
)
from graphdocs.graph.components import connected_components
from graphdocs.model import OBJECT, TRIPLE
from graphdocs.operators.grouping import with_group_totals
from graphdocs.operators.joins import (
    join_common_items,
    fan_out_join,
    grid_join,
    skew_join,
    union_all,
)
from graphdocs.operators.ontology import get_axiom_pairs
from graphdocs.operators.triples import filter_resolved, distinct_subjects
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize


def find_same_as_claims(
    linked: DataFrame, namespace: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return the sameAs triples whose object, of any kind, starts with the main graph's ``namespace``."""
    return linked.filter(
        (col("p") == vocabulary.same_as) & col("o").startswith(namespace)
    )


def _get_entity_links(
    linked: DataFrame, namespace: str, vocabulary: Vocabulary
) -> DataFrame:
    links = find_same_as_claims(linked, namespace, vocabulary).filter(is_link())
    return links.selectExpr("s", "o AS entity_uri").distinct()


def match_shared_identifiers(
    main: DataFrame, main_predicate: str, linked: DataFrame, linked_predicate: str
) -> DataFrame:
    """Match the subjects of two graphs that share an object under the given predicates. Blank nodes never match."""

    def get_identifiers(
        graph: DataFrame, predicate: str, subject_col: str
    ) -> DataFrame:
        identifiers = graph.filter((col("p") == predicate) & ~is_blank_node())
        return identifiers.select(col("s").alias(subject_col), *OBJECT).distinct()

    main_ids = get_identifiers(main, main_predicate, "entity_uri")
    linked_ids = get_identifiers(linked, linked_predicate, "linked_uri")
    return grid_join(main_ids, linked_ids, OBJECT).select(
        "entity_uri", "linked_uri", *OBJECT
    )


def audit_same_as(
    main: DataFrame, linked: DataFrame, namespace: str, vocabulary: Vocabulary
) -> DataFrame:
    """Check whether each sameAs claim is a link, has a known target, is one-to-one and has matching labels."""
    endpoint_cols = ["linked_uri", "entity_uri"]
    claims = materialize(
        find_same_as_claims(linked, namespace, vocabulary)
        .groupBy(col("s").alias("linked_uri"), col("o").alias("entity_uri"))
        .agg(some(is_link()).alias("is_link"))
    )
    linked_labels, main_labels = (
        materialize(
            graph.filter(is_value_of(vocabulary.label))
            .selectExpr(f"s AS {uri_col}", "lower(o) AS label")
            .distinct()
        )
        for graph, uri_col in zip((linked, main), endpoint_cols)
    )
    shared_labels = join_common_items(
        claims.select(*endpoint_cols), linked_labels, main_labels, ["label"]
    )

    def flag_keys(df: DataFrame, keys: list[str], flag_col: str) -> DataFrame:
        return df.select(*keys).distinct().withColumn(flag_col, lit(True))

    # Alternate the join keys so that consecutive joins don't share a shuffle and each can split hot keys.
    checks = (
        claims.groupBy("entity_uri").agg(count("*").alias("n_claimants")),
        claims.groupBy("linked_uri").agg(count("*").alias("n_targets")),
        flag_keys(distinct_subjects(main, "entity_uri"), ["entity_uri"], "is_known"),
        flag_keys(linked_labels, ["linked_uri"], "linked_has_label"),
        flag_keys(main_labels, ["entity_uri"], "entity_has_label"),
        flag_keys(shared_labels, endpoint_cols, "shares_label"),
    )
    audited = claims
    for check in checks:
        audited = skew_join(audited, check, check.columns[:-1], "left")
    return audited.selectExpr(
        *endpoint_cols,
        "is_link",
        "is_known IS TRUE AS target_known",
        "n_targets",
        "n_claimants",
        "if(linked_has_label AND entity_has_label, shares_label IS TRUE, NULL) AS labels_agree",
    )


def compare_equivalent_properties(
    main: DataFrame,
    linked: DataFrame,
    ontology: DataFrame,
    namespace: str,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Compare each linked entity's values for equivalent properties across the two graphs, by text only."""
    axioms = get_axiom_pairs(ontology, vocabulary.equivalent_property).toDF(
        "linked_predicate", "main_predicate"
    )
    links = _get_entity_links(linked, namespace, vocabulary)

    def get_property_values(graph: DataFrame, predicate_col: str) -> DataFrame:
        return skew_join(
            graph.filter(is_value()).selectExpr("s", f"p AS {predicate_col}", "o"),
            axioms,
            predicate_col,
        )

    main_values = get_property_values(main, "main_predicate").withColumnRenamed(
        "s", "entity_uri"
    )
    main_values = skew_join(
        main_values, links.select("entity_uri").distinct(), "entity_uri", "semi"
    )
    linked_values = fan_out_join(
        get_property_values(linked, "linked_predicate").distinct(), links, ["s"]
    )
    group_keys = ["entity_uri", "main_predicate", "linked_predicate"]
    return (
        union_all(
            [
                main_values.selectExpr("*", "true AS in_main"),
                linked_values.selectExpr("*", "true AS in_linked"),
            ]
        )
        .groupBy(*group_keys, "o")
        .agg(some("in_main").alias("in_main"), some("in_linked").alias("in_linked"))
        .groupBy(*group_keys)
        .agg(
            count("in_main").alias("n_main"),
            count("in_linked").alias("n_linked"),
            expr("count_if(in_main AND in_linked) AS n_shared"),
        )
        .selectExpr(
            "*",
            """CASE WHEN n_linked = 0 THEN 'only_main'
                    WHEN n_main = 0 THEN 'only_linked'
                    WHEN n_shared = n_main AND n_shared = n_linked THEN 'agree'
                    WHEN n_shared = 0 THEN 'conflict'
                    ELSE 'overlap' END AS verdict""",
        )
    )


def align_predicates(
    main: DataFrame,
    linked: DataFrame,
    ontology: DataFrame,
    namespace: str,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Find predicate pairs for which at least one linked entity has the same value text in both graphs.

    ``n_both`` counts entities with values for both predicates, and ``n_agree`` those with a shared value. ``hit_rank``
    ranks the matches for each linked predicate, and ``declared`` flags pairs that already have an equivalence axiom.
    """
    pair_cols = ["linked_predicate", "main_predicate"]
    links = _get_entity_links(linked, namespace, vocabulary)
    linked_values = fan_out_join(
        linked.filter(is_value()).selectExpr("s", "p AS linked_predicate", "o"),
        links,
        ["s"],
    )
    main_values = main.filter(is_value()).selectExpr(
        "s AS entity_uri", "p AS main_predicate", "o"
    )
    main_values = skew_join(
        main_values, links.select("entity_uri").distinct(), "entity_uri", "semi"
    )
    distinct_values = [
        materialize(side.distinct()) for side in (linked_values.drop("s"), main_values)
    ]

    shared_values = grid_join(*distinct_values, ["entity_uri", "o"])
    agreement_counts = shared_values.groupBy(*pair_cols).agg(
        count_distinct("entity_uri").alias("n_agree")
    )
    entity_predicates = [side.drop("o").distinct() for side in distinct_values]
    cooccurrence_counts = (
        grid_join(*entity_predicates, ["entity_uri"])
        .groupBy(*pair_cols)
        .agg(count("*").alias("n_both"))
    )
    axioms = get_axiom_pairs(ontology, vocabulary.equivalent_property)
    declared_pairs = (
        union_all([axioms.toDF(*pair_cols), axioms.toDF(*pair_cols[::-1])])
        .distinct()
        .withColumn("declared", lit(True))
    )
    rank_window = Window.partitionBy("linked_predicate").orderBy(
        desc("n_agree"), "main_predicate"
    )
    return (
        cooccurrence_counts.join(agreement_counts, pair_cols)
        .join(declared_pairs, pair_cols, "left")
        .withColumn("hit_rank", row_number().over(rank_window))
        .withColumn("confidence", expr("n_agree / n_both"))
        .selectExpr(
            *pair_cols,
            "n_both",
            "n_agree",
            "confidence",
            "hit_rank",
            "declared IS TRUE AS declared",
        )
    )


def assign_canonical_uris(
    triples: DataFrame, preferred_prefix: str, vocabulary: Vocabulary
) -> DataFrame:
    """Assign each node in a sameAs link the ``canonical_uri`` of its connected component.

    This is the component's smallest URI that starts with ``preferred_prefix``, or its smallest URI if none does.
    """
    links = triples.filter(is_link_by(vocabulary.same_as)).selectExpr(
        "s AS src", "o AS dst"
    )
    main_node = when(col("node").startswith(preferred_prefix), col("node"))
    return with_group_totals(
        connected_components(links),
        ["component"],
        coalesce(F.min(main_node), F.min("node")).alias("canonical_uri"),
        count("*").alias("cluster_size"),
        count(main_node).alias("n_main"),
    ).drop("component")


def merge_equivalent_nodes(
    triples: DataFrame, canonical_uris: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Replace each ``node`` in the resolved triples with its ``canonical_uri``, and drop the sameAs links.

    ``n_merged`` counts the distinct triples merged into each output triple. Rows carry their replaced URIs, so a
    single shuffle handles both deduplication and counting.
    """
    uri_mapping = canonical_uris.filter("node <> canonical_uri")

    def canonicalize(df: DataFrame, term_col: str) -> DataFrame:
        joined = skew_join(
            df,
            uri_mapping.selectExpr(f"node AS {term_col}", "canonical_uri"),
            term_col,
            "left",
        )
        old_uri = when(isnotnull("canonical_uri"), col(term_col))
        return joined.withColumns(
            {term_col: coalesce("canonical_uri", term_col), f"old_{term_col}": old_uri}
        ).drop("canonical_uri")

    graph = (
        filter_resolved(triples).filter(~is_link_by(vocabulary.same_as)).select(*TRIPLE)
    )
    return (
        canonicalize(
            union_all(
                [canonicalize(graph.filter(is_link()), "o"), graph.filter(~is_link())]
            ),
            "s",
        )
        .repartition(*TRIPLE)
        .distinct()
        .groupBy(*TRIPLE)
        .agg(count("*").alias("n_merged"))
    )
