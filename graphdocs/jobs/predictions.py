"""Jobs that predict missing links, types and properties.

The supervised jobs log evaluation metrics on a holdout set.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, substring

from graphdocs.functions.terms import is_link_by
from graphdocs.functions.text import normalize_alphanumeric
from graphdocs.jobs.dataset import (
    CLASS_PREDICATES,
    DIRECT,
    LINKED_ONTOLOGY,
    LINKED_PROPERTY,
    MAIN,
    VOCABULARY,
    read_linked_graph,
    main_graph,
    table,
)
from graphdocs.learning import links, matcher, types
from graphdocs.learning.clusters import cluster_untyped
from graphdocs.learning.embeddings import embed_graph
from graphdocs.learning.rules import suggest_properties
from graphdocs.operators.linking import find_same_as_claims
from graphdocs.operators.similarity import similar_names
from graphdocs.operators.triples import labels, distinct_subjects
from graphdocs.workspace import materialize

log = logging.getLogger(__name__)

# Source predicates in each graph for the fields that the sameAs matcher compares.
MAIN_EVIDENCE_PREDICATES = {
    "name": [VOCABULARY.label, f"{DIRECT}name"],
    "spelling": [VOCABULARY.label],
    "year": [
        DIRECT + name for name in ("founded", "birthDate", "released", "chartered")
    ]
    + [f"{LINKED_PROPERTY}establishedDate"],
    "code": [f"{DIRECT}registryCode"],
    "amount": [f"{DIRECT}employees", f"{DIRECT}population"],
    "country": [f"{DIRECT}country"],
}
LINKED_EVIDENCE_PREDICATES = {
    "name": [VOCABULARY.label, f"{LINKED_PROPERTY}name"],
    "spelling": [VOCABULARY.label],
    "year": [f"{LINKED_PROPERTY}startYear", f"{LINKED_PROPERTY}establishedDate"],
    "code": [f"{LINKED_PROPERTY}registryCode"],
    "amount": [f"{LINKED_PROPERTY}staff", f"{LINKED_PROPERTY}inhabitants"],
    "country": [f"{LINKED_ONTOLOGY}country"],
}

# Attributes that partner companies often share.
PARTNER_ATTRIBUTES = [
    DIRECT + name for name in ("headquarters", "chief", "parent", "website")
]


def similar_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest sameAs links from unlinked resources to entities by fuzzy matching their English names.

    Returns one row per pair with a trigram Jaccard ``similarity`` of at least 0.7, with no false negatives.
    """
    linked_graph = read_linked_graph(spark, data_dir)
    name = normalize_alphanumeric(col("label")).alias("name")
    unlinked = labels(linked_graph, VOCABULARY, "en").join(
        distinct_subjects(find_same_as_claims(linked_graph, MAIN, VOCABULARY)),
        "s",
        "anti",
    )
    resources = unlinked.select(col("s").alias("linked_uri"), name)
    entities = labels(main_graph(spark, data_dir), VOCABULARY, "en").select(
        col("s").alias("entity_uri"), name
    )
    return similar_names(resources, entities, threshold=0.7).select(
        "linked_uri", "entity_uri", "similarity"
    )


def predict_missing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for untyped subjects. Typed subjects whose URI ends in 0 or 5 form the holdout set.

    Returns one row per untyped or holdout subject, with a ``confidence`` score for thresholding.
    """
    is_holdout = substring("s", -1, 1).isin("0", "5")
    predictions = materialize(
        types.predict_types(
            main_graph(spark, data_dir), CLASS_PREDICATES, is_holdout, VOCABULARY
        )
    )
    log.info("Accuracy on held-out subjects: %s", types.held_out_accuracy(predictions))
    return predictions.drop("subject_type")


def learn_sameas_matcher(
    spark: SparkSession, data_dir: str, train_before: str = "2024-02-01"
) -> DataFrame:
    """Train a matcher on labelled sameAs candidates proposed before ``train_before`` and score the rest.

    Returns one row per candidate outside the training set, with its match ``probability``, so that
    curators can review uncertain matches first.
    """
    reviews = table(spark, data_dir, "link_reviews")
    linked_fields = matcher.gather_evidence(
        read_linked_graph(spark, data_dir),
        reviews.select("linked_uri"),
        LINKED_EVIDENCE_PREDICATES,
        VOCABULARY,
    )
    main_fields = matcher.gather_evidence(
        main_graph(spark, data_dir),
        reviews.select("entity_uri"),
        MAIN_EVIDENCE_PREDICATES,
        VOCABULARY,
    )
    is_before_cutoff = col("proposed_at") < lit(train_before).cast("timestamp_ntz")
    scored = matcher.score_reviews(
        reviews,
        matcher.build_pair_features(reviews, linked_fields, main_fields),
        is_before_cutoff,
    )
    log.info("Accuracy on later verdicts: %s", matcher.verdict_accuracy(scored))
    return scored.drop("is_same")


def predict_partner_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top 10 partners per company, holding out 10% of the known pairs for evaluation.

    Candidates either share a partner, headquarters, chief, parent or website with the company, or are popular overall.
    """
    graph = main_graph(spark, data_dir)
    pairs = materialize(
        graph.filter(is_link_by(f"{DIRECT}partner") & (col("s") != col("o")))
        .groupBy(least("s", "o").alias("a"), greatest("s", "o").alias("b"))
        .agg((F.min("triple_id") % 10 == 0).alias("is_hidden"))
    )
    attributes = graph.filter(is_link_by(*PARTNER_ATTRIBUTES))
    suggestions = materialize(
        links.suggest_links(pairs.filter("NOT is_hidden"), attributes, top=10)
    )
    log.info(
        "Share of hidden pairs found: %s",
        links.held_out_recall(suggestions, pairs.filter("is_hidden")),
    )
    return suggestions


def discover_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster untyped subjects by their predicates into at most eight candidate types.

    Returns one row per subject. Logs a summary of each cluster to help with naming it.
    """
    clustering = cluster_untyped(main_graph(spark, data_dir), VOCABULARY, splits=3)
    for cluster in sorted(clustering.summary.collect()):
        log.info("Cluster %d has %d subjects, mostly with %s", *cluster)
    return clustering.members


def suggest_missing_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top three missing properties for each entity using association rules.

    ``because_of`` is the rule's antecedent property. Rules require a minimum support of 20 subjects
    and a minimum confidence of 0.5.
    """
    return suggest_properties(
        main_graph(spark, data_dir), top=3, min_support=20, min_confidence=0.5
    )


def entity_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train entity and predicate embeddings for similarity search and link prediction.

    Similar entities have nearby embeddings. Use ``learning.embeddings.link_distances`` to score candidate links.
    """
    return embed_graph(main_graph(spark, data_dir))
