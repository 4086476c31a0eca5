"""Batch maintenance jobs for the store and the exported graph.

Jobs that modify the store use the one under ``output_dir``. If it does not exist, it is initialized
from the ``stored_documents`` and ``stored_schemas`` tables written by previous runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from graphdocs.jobs.dataset import (
    COMPANY_SPEC,
    RULES,
    VOCABULARY,
    main_graph,
    resolve_output_dir,
    table,
)
from graphdocs.operators.changes import (
    apply_edits,
    compute_editor_stats,
    get_latest_edits,
    compute_validity_periods,
)
from graphdocs.operators.documents import Documents, diff_values
from graphdocs.operators.schemas import infer_schemas
from graphdocs.operators.triples import normalize
from graphdocs.plans import upkeep
from graphdocs.plans.build import open_store
from graphdocs.sinks.editions import publish_table
from graphdocs.sinks.store import FileStore


def _open_company_store(spark: SparkSession, output_dir: str | None) -> FileStore:
    return open_store(spark, COMPANY_SPEC.store, resolve_output_dir(spark, output_dir))


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(table(spark, data_dir, "triple_changes"), VOCABULARY)


def upsert_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the main graph's documents by id and report the outcome for each stored document.

    Matching documents are replaced in full. Returns one row per document in the resulting store.
    """
    store = _open_company_store(spark, output_dir)
    store.documents.initialize(table(spark, data_dir, "stored_documents"))
    return upkeep.merge_documents(
        store, Documents.of_graph(main_graph(spark, data_dir), RULES).nested()
    )


def upsert_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the main graph's type schemas by name and report the outcome for each stored schema.

    Matching schemas are replaced in full. Returns one row per definition in the resulting store.
    """
    store = _open_company_store(spark, output_dir)
    store.schemas.initialize(table(spark, data_dir, "stored_schemas"))
    return upkeep.merge_schemas(
        store, infer_schemas(main_graph(spark, data_dir), RULES)
    )


def document_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value-level changes that an upsert would make to existing documents.

    Nothing is written. Returns one row per value that would be ``added``, ``removed`` or ``recounted``.
    """
    return diff_values(
        table(spark, data_dir, "stored_documents"), main_graph(spark, data_dir), RULES
    )


def purge_stale_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete documents whose subject is no longer in either graph, since upserts never delete.

    Returns one row per document in the original store, with the reason it was kept, or ``purged``.
    """
    store = _open_company_store(spark, output_dir)
    store.documents.initialize(table(spark, data_dir, "stored_documents"))
    main_triples, linked_triples = (
        table(spark, data_dir, name) for name in ("entity_triples", "linked_triples")
    )
    return upkeep.purge_documents(store, main_triples, linked_triples, VOCABULARY)


def apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the exported main graph and publish the result as ``graph``.

    This avoids a new harvest. The latest edit to each triple wins, by event time rather than arrival order.
    """
    merged = apply_edits(
        main_graph(spark, data_dir), get_latest_edits(_read_changes(spark, data_dir))
    )
    return publish_table(merged, f"{resolve_output_dir(spark, output_dir)}/graph")


def triple_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the change feed into validity periods for point-in-time queries on the graph.

    Returns one row per edited triple and period in which it was present.
    """
    return compute_validity_periods(
        main_graph(spark, data_dir), _read_changes(spark, data_dir)
    )


def graph_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2024-03-08 00:00:00"
) -> DataFrame:
    """Reconstruct the main graph at ``as_of`` (UTC), to reproduce or debug an earlier build.

    Returns one row per distinct triple, with the ``change_id`` that added it, if any.
    """
    changes = _read_changes(spark, data_dir).filter(
        col("changed_at") <= lit(as_of).cast("timestamp_ntz")
    )
    return apply_edits(main_graph(spark, data_dir), get_latest_edits(changes))


def editor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each editor's no-op and reverted changes, which cause unnecessary reindexing.

    Returns one row per editor, plus one with a null editor for anonymous edits.
    """
    return compute_editor_stats(
        main_graph(spark, data_dir), _read_changes(spark, data_dir)
    )


def incremental_document_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild only the documents affected by the change feed, as ``upserts`` and ``deletes``.

    Returns one row per edited subject: ``created``, ``updated``, ``deleted``, ``unchanged``, or
    ``absent`` if it has no document either before or after the changes.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    return upkeep.prepare_refresh(
        main_graph(spark, data_dir), _read_changes(spark, data_dir), RULES, resolved_dir
    )
