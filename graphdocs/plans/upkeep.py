"""Maintenance operations for an existing document store, each returning a report of its outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from graphdocs.operators.changes import apply_edits, get_latest_edits
from graphdocs.operators.documents import (
    DocumentRules,
    Documents,
    compute_document_sizes,
    flatten,
    summarize_documents,
)
from graphdocs.operators.joins import prepare_lookup, skew_join, union_all
from graphdocs.operators.schemas import flatten_schemas
from graphdocs.operators.triples import filter_resolved, distinct_subjects
from graphdocs.sinks.editions import publish_table
from graphdocs.sinks.store import FileStore
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize


def merge_documents(store: FileStore, updates: DataFrame) -> DataFrame:
    """Upsert nested documents and return a summary of every document in the updated store.

    ``outcome`` is ``inserted``, ``replaced``, ``unchanged``, or ``kept`` if the document is not in ``updates``.
    """
    outcomes = store.upsert_documents(updates)
    summary = compute_document_sizes(store.documents.read()).join(outcomes, "doc_uri")
    return summary.select("doc_uri", "doc_type", "outcome", "n_keys", "n_values")


def merge_schemas(store: FileStore, updates: DataFrame) -> DataFrame:
    """Upsert nested schemas and return the store's definitions with each type's ``outcome``."""
    existing_types = store.schemas.read().selectExpr("type_name", "true AS was_stored")
    upserted_types = store.schemas.upsert(updates).selectExpr(
        "type_name", "true AS is_fresh"
    )
    outcome = (
        when(isnull("was_stored"), "inserted")
        .when(isnull("is_fresh"), "kept")
        .otherwise("replaced")
    )
    outcomes = existing_types.join(upserted_types, "type_name", "full").select(
        "type_name", outcome.alias("outcome")
    )
    return skew_join(flatten_schemas(store.schemas.read()), outcomes, "type_name")


def purge_documents(
    store: FileStore,
    entities: DataFrame,
    enrichments: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Delete orphaned documents and return each document's ``outcome``.

    A document is retained if its URI is a subject in ``entities`` or a sameAs target in ``enrichments``.
    """
    same_as_links = enrichments.filter(col("p") == vocabulary.same_as)
    referenced_uris = (
        union_all(
            [
                filter_resolved(entities).selectExpr(
                    "s AS doc_uri", "true AS is_entity"
                ),
                same_as_links.selectExpr("o AS doc_uri", "false AS is_entity"),
            ]
        )
        .groupBy("doc_uri")
        .agg(expr("if(some(is_entity), 'kept_entity', 'kept_enrichment') AS outcome"))
    )
    stored_documents = (
        store.documents.read().select("doc_uri", "doc_type", "stored_at").distinct()
    )
    outcomes = materialize(
        stored_documents.join(referenced_uris, "doc_uri", "left").fillna(
            "purged", ["outcome"]
        )
    )
    store.documents.delete(outcomes.filter("outcome = 'purged'"))
    return outcomes


def prepare_refresh(
    graph: DataFrame, changes: DataFrame, rules: DocumentRules, folder: str
) -> DataFrame:
    """Rebuild only the documents whose subject was edited, and return each one's ``outcome``.

    Publishes ``upserts`` (created and updated documents) and ``deletes`` (ids of deleted documents).
    Pass both to ``KeyedTable.upsert`` to update a store incrementally.
    """
    edits = materialize(get_latest_edits(changes))
    edited_subjects = distinct_subjects(edits)
    old_triples = materialize(
        skew_join(filter_resolved(graph), prepare_lookup(edited_subjects), "s", "semi")
    )
    new_triples = materialize(
        apply_edits(old_triples, edits).withColumn("copies", expr("1L"))
    )
    new_documents = materialize(Documents.of_bag(new_triples, rules).nested())

    old_summaries = summarize_documents(Documents.of_graph(old_triples, rules).flat())
    outcomes = materialize(
        edited_subjects.toDF("doc_uri")
        .join(
            old_summaries.selectExpr("doc_uri", "content AS old_content"),
            "doc_uri",
            "left",
        )
        .join(summarize_documents(flatten(new_documents)), "doc_uri", "left")
        .selectExpr(
            "doc_uri",
            """CASE WHEN old_content IS NULL AND content IS NULL THEN 'absent'
                    WHEN old_content IS NULL THEN 'created'
                    WHEN content IS NULL THEN 'deleted'
                    WHEN content = old_content THEN 'unchanged'
                    ELSE 'updated' END AS outcome""",
            "doc_type",
            "coalesce(n_keys, 0) AS n_keys",
            "coalesce(n_values, 0) AS n_values",
        )
    )
    upsert_uris = outcomes.filter("outcome IN ('created', 'updated')").select("doc_uri")
    publish_table(
        skew_join(new_documents, prepare_lookup(upsert_uris), "doc_uri", "semi"),
        f"{folder}/upserts",
    )
    publish_table(
        outcomes.filter("outcome = 'deleted'").select("doc_uri"), f"{folder}/deletes"
    )
    return outcomes
