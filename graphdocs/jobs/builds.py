"""End-to-end build jobs that read a YAML job spec and write a document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from graphdocs.jobs.dataset import (
    COMPANY_SPEC,
    RULES,
    SPECS,
    VOCABULARY,
    resolve_output_dir,
    table,
)
from graphdocs.operators.documents import (
    Documents,
    explode_fields,
    flatten,
    find_largest_documents,
    summarize_documents,
)
from graphdocs.operators.schemas import flatten_schemas
from graphdocs.operators.triples import distinct_subjects
from graphdocs.plans.build import open_store, run_build
from graphdocs.plans.harvest import harvest, find_truncated_subjects
from graphdocs.plans.property_graph import publish_property_graph
from graphdocs.plans.spec import load_spec
from graphdocs.sinks.store import FileStore
from graphdocs.sources.dumps import ingest_dump
from graphdocs.workspace import materialize


def _build_store(
    spark: SparkSession, spec_name: str, data_dir: str, output_dir: str | None
) -> FileStore:
    return run_build(
        spark, SPECS / spec_name, data_dir, resolve_output_dir(spark, output_dir)
    ).store


def build_company_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store documents for companies and their neighbours, enriched from the linked graph.

    Returns the stored documents as feature rows. ``copies`` is the number of solutions that produced a value.
    """
    return flatten(
        _build_store(spark, "companies.yaml", data_dir, output_dir).documents.read()
    )


def build_company_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the company build and return the type schemas stored with the documents.

    Returns one row per type and document key, with the expected datatype.
    """
    store = _build_store(spark, "companies.yaml", data_dir, output_dir)
    resource_name = lit(store.schema_resource).alias("resource_name")
    return flatten_schemas(store.schemas.read()).select(resource_name, "*")


def build_neighbour_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store documents only for the entities that companies link to, with enrichment disabled.

    Returns feature rows. Each value is counted once per incoming link to its subject.
    """
    return flatten(
        _build_store(spark, "neighbours.yaml", data_dir, output_dir).documents.read()
    )


def build_budgeted_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the company build with a deterministic row limit on each source.

    Each source returns its solutions ordered by triple, up to its limit. Returns feature rows;
    use ``budget_losses`` to see what was dropped.
    """
    return flatten(
        _build_store(
            spark, "companies_budgeted.yaml", data_dir, output_dir
        ).documents.read()
    )


def build_with_hooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the company build with hooks that add subsidiary links and the labels of linked entities.

    Returns feature rows. Derived triples are deduplicated across the links and labels that produce them.
    """
    return flatten(
        _build_store(
            spark, "companies_hooked.yaml", data_dir, output_dir
        ).documents.read()
    )


def build_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the company build with group fields, so a single query can search all labels or all names.

    Returns one row per stored document, field and distinct value.
    """
    return explode_fields(
        _build_store(
            spark, "companies_indexed.yaml", data_dir, output_dir
        ).documents.read()
    )


def build_property_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the company graph as ``nodes`` and ``edges`` tables, including the links that documents omit.

    Returns the joined tables: one row per edge, plus one row for each node with no outgoing edges.
    """
    output_path = resolve_output_dir(spark, output_dir)
    triples = materialize(harvest(spark, COMPANY_SPEC, data_dir, output_path))
    return publish_property_graph(triples, RULES, output_path).adjacency()


def build_from_saved_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the store from saved endpoint responses and report pages with no valid response.

    Replays a build without querying the endpoints again. Returns feature rows.
    """
    return flatten(
        _build_store(spark, "saved_pages.yaml", data_dir, output_dir).documents.read()
    )


def build_from_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the store from N-Triples dumps, for graphs too large to fetch from a paginated endpoint.

    The dumps are ingested first, as in ``dump_ingest``. Returns feature rows.
    """
    output_path = resolve_output_dir(spark, output_dir)
    ingest_dump(table(spark, data_dir, "dump_lines"), output_path, VOCABULARY)
    return flatten(
        _build_store(spark, "dumps.yaml", output_path, output_path).documents.read()
    )


def build_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build into the existing store, stopping after the schemas are written and resuming in a second run.

    Returns the size of each document in the final store, with a ``rebuilt`` flag.
    """
    spec = load_spec(SPECS / "saved_pages.yaml")
    output_path = resolve_output_dir(spark, output_dir)
    store = open_store(spark, spec.store, output_path)
    store.schemas.initialize(table(spark, data_dir, "stored_schemas"))
    store.documents.initialize(table(spark, data_dir, "stored_documents"))

    run_build(spark, spec, data_dir, output_path, stop_after_schemas=True)
    report = run_build(spark, spec, data_dir, output_path)

    rebuilt_uris = distinct_subjects(report.pool, "doc_uri").withColumn(
        "rebuilt", lit(True)
    )
    return (
        summarize_documents(flatten(store.documents.read()))
        .join(rebuilt_uris, "doc_uri", "left")
        .selectExpr(
            "doc_uri", "doc_type", "rebuilt IS TRUE AS rebuilt", "n_keys", "n_values"
        )
    )


def oversized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 largest documents the company build would produce, without writing to the store.

    Sizes are reported with and without duplicates, to distinguish large documents from heavily linked ones.
    """
    triples = materialize(
        harvest(spark, COMPANY_SPEC, data_dir, resolve_output_dir(spark, None))
    )
    return find_largest_documents(Documents.of_bag(triples, RULES).flat(), top=100)


def budget_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subjects truncated or dropped by the row limits, as the store does not record this.

    Returns one row per source and affected subject, with its total and delivered solution counts.
    """
    return find_truncated_subjects(
        spark, load_spec(SPECS / "companies_budgeted.yaml"), data_dir
    )
