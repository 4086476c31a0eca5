"""Table schemas, readers and URI namespaces for the company dataset.

Each table is stored as a Parquet file or directory named ``<name>.parquet``.

- ``entity_triples``: an export of the main graph of companies, people, places and products.
- ``linked_triples``: a second graph whose resources link to the main graph via owl:sameAs.
- ``ontology_triples`` and ``uri_prefixes``: axioms for both graphs, and prefixes for base URIs.
- ``harvest_sources`` and ``result_pages``: the queries and all responses from previous harvests.
- ``dump_lines``: raw lines from N-Triples dumps.
- ``triple_changes``: inserts and deletes applied to the main graph since its export.
- ``stored_documents`` and ``stored_schemas``: a snapshot of the store from previous builds.
- ``name_lookups``: name search queries from users.
- ``link_reviews``: candidate sameAs links, some labelled by a curator.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from graphdocs import model
from graphdocs.functions.terms import is_link_to
from graphdocs.operators.documents import to_store_schema
from graphdocs.operators.triples import normalize
from graphdocs.plans.spec import load_spec
from graphdocs.session import tune_shuffle_partitions
from graphdocs.sources.tables import resolve_location
from graphdocs.streaming.base import read_feed
from graphdocs.workspace import new_folder

SPECS = Path(__file__).parent / "specs"
COMPANY_SPEC = load_spec(SPECS / "companies.yaml")
RULES = COMPANY_SPEC.rules
VOCABULARY = RULES.vocabulary

MAIN = "http://kb.example/"
ENTITY = f"{MAIN}entity/"
CLASS = f"{MAIN}class/"
DIRECT = f"{MAIN}prop/direct/"
LINKED_ONTOLOGY = "http://linked.example/ontology/"
LINKED_PROPERTY = "http://linked.example/property/"

CLASS_PREDICATES = (VOCABULARY.type, f"{DIRECT}instanceOf")

# Substrings that identify predicates describing statements rather than entities.
STATEMENT_PATTERNS = COMPANY_SPEC.source("class_members").exclude_patterns

TABLE_SCHEMAS = {
    "entity_triples": model.EXPORT_SCHEMA,
    "linked_triples": model.EXPORT_SCHEMA,
    "ontology_triples": "s string, p string, o string",
    "uri_prefixes": "prefix_name string, base_uri string",
    "harvest_sources": model.SOURCE_SCHEMA,
    "result_pages": model.RESPONSE_SCHEMA,
    "dump_lines": "line_id bigint, file_name string, line_text string",
    "triple_changes": model.CHANGE_SCHEMA,
    "stored_documents": model.DOCUMENT_SCHEMA,
    "stored_schemas": model.TYPE_SCHEMA,
    "name_lookups": "lookup_id bigint, lookup_text string, wanted_type string",
    "link_reviews": (
        "review_id bigint, linked_uri string, entity_uri string, proposed_at timestamp_ntz, is_same boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return resolve_location(f"{name}.parquet", data_dir)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema and tune the session's shuffle partitions to its size."""
    tune_shuffle_partitions(spark, table_path(data_dir, name))
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return to_store_schema(df) if name == "stored_documents" else df


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a streaming DataFrame."""
    return read_feed(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def main_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(table(spark, data_dir, "entity_triples"), VOCABULARY)


def read_linked_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(table(spark, data_dir, "linked_triples"), VOCABULARY)


def read_graphs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the main and linked graphs, keyed by table name."""
    return {
        "entity_triples": main_graph(spark, data_dir),
        "linked_triples": read_linked_graph(spark, data_dir),
    }


def read_combined_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the main and linked graphs."""
    return main_graph(spark, data_dir).unionByName(read_linked_graph(spark, data_dir))


def is_company() -> Column:
    """Return a condition matching triples that declare their subject an instance of Company."""
    return is_link_to(f"{DIRECT}instanceOf", f"{CLASS}Company")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new directory accessible to all executors."""
    return output_dir or new_folder(spark, "output")
