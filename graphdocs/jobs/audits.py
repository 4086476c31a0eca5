"""Data quality checks for the two graphs, the links between them, and the document store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from graphdocs.jobs.dataset import (
    CLASS,
    CLASS_PREDICATES,
    DIRECT,
    MAIN,
    VOCABULARY,
    read_linked_graph,
    main_graph,
    resolve_output_dir,
    table,
)
from graphdocs.operators import linking, quality
from graphdocs.operators.documents import flatten
from graphdocs.operators.ontology import find_violations
from graphdocs.sinks.editions import publish_and_count

log = logging.getLogger(__name__)


def literal_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and parse numbers, booleans and dates, and quarantine invalid rows in ``invalid_literals``.

    Returns one row per literal of a supported datatype, with ``number_value`` or ``date_value`` for valid ones.
    """
    triples = table(spark, data_dir, "entity_triples")
    validated = quality.check_literals(triples, VOCABULARY)
    quarantine_path = f"{resolve_output_dir(spark, output_dir)}/invalid_literals"
    if n_invalid := publish_and_count(
        validated.filter("NOT is_valid").select(*triples.columns), quarantine_path
    ):
        log.warning(
            "%d literals do not fit their datatype; see %s", n_invalid, quarantine_path
        )
    return validated.selectExpr(
        "triple_id", "o_datatype AS datatype", "is_valid", "number_value", "date_value"
    )


def store_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored documents against the stored schemas to detect schema drift.

    Returns one row per document and key with a ``problem``: ``unknown_key`` or ``bad_value``. A document
    with an ``unknown_type`` produces a single row.
    """
    flattened_docs = flatten(table(spark, data_dir, "stored_documents"))
    return quality.find_nonconforming_documents(
        flattened_docs, table(spark, data_dir, "stored_schemas"), VOCABULARY
    )


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the main graph's URIs that are referenced but never described, for the next harvest.

    Returns one row per URI with its inbound links from each graph, so the most referenced can be fetched first.
    """
    return quality.find_dangling_references(
        main_graph(spark, data_dir), read_linked_graph(spark, data_dir), MAIN
    )


def ontology_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated single-valued properties, disjoint class conflicts, and literals where URIs are expected.

    Returns one row per subject and violated axiom, with the number of objects or classes involved.
    """
    ontology = table(spark, data_dir, "ontology_triples")
    return find_violations(
        main_graph(spark, data_dir), ontology, CLASS_PREDICATES, CLASS, VOCABULARY
    )


def duplicate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate entities that share an English name, type and country.

    Returns one row per member of each duplicate group, with the ``survivor`` to merge it into.
    """
    return quality.find_duplicate_entities(
        main_graph(spark, data_dir), "en", f"{DIRECT}country", VOCABULARY
    )


def sameas_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the targets, fan-out and labels of the sameAs links used for enrichment.

    Returns one row per resource and target entity. An incorrect link adds facts to the wrong entity's document.
    """
    return linking.audit_same_as(
        main_graph(spark, data_dir),
        read_linked_graph(spark, data_dir),
        MAIN,
        VOCABULARY,
    )


def cross_graph_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the linked graph confirms, fills in or contradicts the main graph's values.

    Returns one row per linked entity and pair of equivalent properties, with a ``verdict`` comparing their value sets.
    """
    ontology = table(spark, data_dir, "ontology_triples")
    return linking.compare_equivalent_properties(
        main_graph(spark, data_dir),
        read_linked_graph(spark, data_dir),
        ontology,
        MAIN,
        VOCABULARY,
    )


def align_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer equivalent properties between the linked and main graphs by comparing their values.

    Returns one row per predicate pair that agrees for at least one entity. High-confidence pairs not yet
    ``declared`` are candidates for the ontology; until they are added, documents store them under separate keys.
    """
    ontology = table(spark, data_dir, "ontology_triples")
    main = main_graph(spark, data_dir)
    linked = read_linked_graph(spark, data_dir)
    return linking.align_predicates(main, linked, ontology, MAIN, VOCABULARY)
