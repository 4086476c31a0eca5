"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. To run a job continuously,
call ``start`` on its class in ``graphdocs.streaming``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from graphdocs.jobs.dataset import (
    RULES,
    VOCABULARY,
    read_table_stream,
    is_company,
    main_graph,
    resolve_output_dir,
    table,
)
from graphdocs.jobs.selections import sameas_rekey
from graphdocs.operators.documents import flatten
from graphdocs.operators.triples import normalize
from graphdocs.streaming.changes import (
    DocumentSync,
    EditBursts,
    GraphState,
    NewMemberEnrichment,
    SchemaDiscovery,
)
from graphdocs.streaming.responses import FetchHealth, PageIngest


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(read_table_stream(spark, data_dir, "triple_changes"), VOCABULARY)


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest triples from the response stream, keeping the latest valid response for each page.

    Maintains the ``triples``, ``pages`` and ``quarantine`` tables and returns the ingestion result per page.
    """
    sources = table(spark, data_dir, "harvest_sources")
    job = PageIngest(spark, resolve_output_dir(spark, output_dir), sources, VOCABULARY)
    return job.catch_up(read_table_stream(spark, data_dir, "result_pages"))


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor requests, failures and delivered rows per endpoint and hour.

    Maintains the ``hours`` table. Each response is counted once, in its fetch hour, however late it arrives.
    """
    job = FetchHealth(
        spark,
        resolve_output_dir(spark, output_dir),
        table(spark, data_dir, "harvest_sources"),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "result_pages"))


def stream_graph_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest state of every edited triple.

    Maintains the ``triple_states`` table, which can be merged into the export to get the current graph.
    """
    return GraphState(spark, resolve_output_dir(spark, output_dir)).catch_up(
        _read_change_stream(spark, data_dir)
    )


def stream_document_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the main graph's documents with the change feed and return them as feature rows.

    The first run bootstraps ``store`` from the export. After that, only edited subjects are rebuilt or deleted.
    """
    job = DocumentSync(
        spark, resolve_output_dir(spark, output_dir), main_graph(spark, data_dir), RULES
    )
    return flatten(job.catch_up(_read_change_stream(spark, data_dir)))


def stream_schema_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect schema drift: properties and datatypes that are missing from the stored schemas.

    Maintains the ``findings`` table, with one row per key and datatype: ``known``, ``new_datatype`` or ``new_key``.
    """
    schemas = table(spark, data_dir, "stored_schemas")
    job = SchemaDiscovery(spark, resolve_output_dir(spark, output_dir), schemas, RULES)
    return job.catch_up(_read_change_stream(spark, data_dir))


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each subject's edits into bursts, so that it is reindexed once per burst.

    Maintains the ``bursts`` table. A burst ends after an inactivity gap of more than 30 minutes.
    """
    job = EditBursts(
        spark, resolve_output_dir(spark, output_dir), gap=timedelta(minutes=30)
    )
    return job.catch_up(_read_change_stream(spark, data_dir))


def stream_enrich_new_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich new companies from the linked graph as they appear in the change feed.

    Maintains the ``members`` and ``enrichment_triples`` tables and returns one row per new company.
    """
    job = NewMemberEnrichment(
        spark,
        resolve_output_dir(spark, output_dir),
        main_graph(spark, data_dir),
        is_company(),
        sameas_rekey(spark, data_dir),
        VOCABULARY,
    )
    return job.catch_up(_read_change_stream(spark, data_dir))
