"""Document stores, with documents keyed by ID in one resource and type schemas keyed by name in another."""

from collections.abc import Mapping
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count_if, expr, flatten, lit

from graphdocs.functions.arrays import runs
from graphdocs.functions.keys import SEARCH_GROUPS
from graphdocs.model import DOCUMENT_SCHEMA, TYPE_SCHEMA
from graphdocs.operators.documents import (
    NON_EMPTY_ENTRIES_SQL,
    compare_documents,
    to_store_schema,
    with_group_fields,
)
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.sinks.keyed_table import KeyedTable
from graphdocs.workspace import drop_materialized, materialize, materialize_with_metrics

# Elasticsearch connector options, also used for naming in the file-based store.
RESOURCE_OPTION = "es.resource"
ID_FIELD_OPTION = "es.mapping.id"
DEFAULT_RESOURCE = "kg/subjects"
CONNECTOR_FORMAT = "org.elasticsearch.spark.sql"


def get_document_resource(options: Mapping[str, str]) -> str:
    """Return the ``index/type`` resource that documents are written to."""
    return options.get(RESOURCE_OPTION, DEFAULT_RESOURCE)


def schema_resource(options: Mapping[str, str]) -> str:
    """Return the schema resource, e.g. ``schemas/kg:subjects`` for documents in ``kg/subjects``."""
    return "schemas/" + get_document_resource(options).replace("/", ":")


class FileStore:
    """A document store under ``root`` on any file system. Each resource is a keyed table.

    With ``group_fields``, documents also include their labels and names as ``labelsGroup`` and ``namesGroup``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        options: Mapping[str, str] | None = None,
        file_format: str = "parquet",
        group_fields: bool = False,
    ):
        options = options or {}

        def open_table(resource: str, schema: str, key: str) -> KeyedTable:
            # URL-encode the name, since Hadoop paths cannot contain the colon in a schema resource.
            return KeyedTable(
                spark, f"{root}/{quote(resource)}", schema, [key], file_format, options
            )

        self.root = root
        self.group_fields = group_fields
        self.schema_resource = schema_resource(options)
        self.documents = open_table(
            get_document_resource(options), DOCUMENT_SCHEMA, "doc_uri"
        )
        self.schemas = open_table(self.schema_resource, TYPE_SCHEMA, "type_name")

    def upsert_schemas(self, schemas_df: DataFrame) -> None:
        self.schemas.upsert(schemas_df)

    def upsert_documents(self, documents_df: DataFrame) -> DataFrame:
        """Upsert new and changed documents and return the ``outcome`` for every stored document.

        Other documents are left untouched and keep their ``stored_at``. See ``compare_documents``.
        """
        if not self.documents.exists():
            written_df = self.documents.upsert(self.prepare(documents_df))
            return written_df.filter("part = 0").selectExpr(
                "doc_uri", "'inserted' AS outcome"
            )
        incoming_df = materialize(self.prepare(documents_df))
        is_changed = expr("outcome IN ('inserted', 'replaced')")
        is_unchanged = expr("outcome = 'unchanged'")
        outcomes_df, counts = materialize_with_metrics(
            compare_documents(self.documents.read(), incoming_df),
            changed=count_if(is_changed),
            unchanged=count_if(is_unchanged),
        )
        if counts["changed"]:
            # Join on the smaller key set: it is more likely to be broadcast, which avoids shuffling the documents.
            condition, how = (
                (is_changed, "semi")
                if counts["changed"] < counts["unchanged"]
                else (is_unchanged, "anti")
            )
            self.documents.upsert(
                skew_join(
                    incoming_df,
                    outcomes_df.filter(condition).select("doc_uri"),
                    "doc_uri",
                    how,
                )
            )
        drop_materialized(incoming_df)
        return outcomes_df

    def prepare(self, documents_df: DataFrame) -> DataFrame:
        """Convert nested documents to the store schema, setting ``stored_at`` to the current UTC time."""
        now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        enriched_df = (
            with_group_fields(documents_df) if self.group_fields else documents_df
        )
        return to_store_schema(enriched_df.withColumn("stored_at", now))


class ConnectorStore:
    """A search index written through a Spark connector, which upserts documents by their ID field.

    Connectors expect one row per document, so all parts of a document are combined in a single task. No size limit
    is enforced here: if the index rejects a document, the job fails. File stores and bulk files support any size.
    """

    def __init__(
        self,
        options: Mapping[str, str],
        connector: str = CONNECTOR_FORMAT,
        group_fields: bool = False,
    ):
        self.options = {
            ID_FIELD_OPTION: "id",
            **options,
            RESOURCE_OPTION: get_document_resource(options),
        }
        self.connector = connector
        self.group_fields = group_fields

    def upsert_schemas(self, schemas_df: DataFrame) -> None:
        df = schemas_df.selectExpr(
            "type_name AS name", "map_from_entries(definitions) AS propertiesDefinition"
        )
        self._write(
            df,
            {RESOURCE_OPTION: schema_resource(self.options), ID_FIELD_OPTION: "name"},
        )

    def upsert_documents(self, documents_df: DataFrame) -> None:
        documents_df = materialize(to_store_schema(documents_df))
        features = flatten(collect_list("features")).alias("features")
        merged_df = (
            documents_df.filter("n_parts > 1")
            .groupBy("doc_uri", "doc_type")
            .agg(features)
        )
        self._write(
            to_index_documents(
                union_all([documents_df.filter("n_parts = 1"), merged_df]),
                self.group_fields,
            ),
            {},
        )
        drop_materialized(documents_df)

    def _write(self, df: DataFrame, overrides: Mapping[str, str]) -> None:
        df.write.format(self.connector).options(**{**self.options, **overrides}).mode(
            "append"
        ).save()


def to_index_documents(
    documents_df: DataFrame, group_fields: bool = False
) -> DataFrame:
    """Convert single-row documents to the index format: ``id``, ``type``, a ``features`` map and any group fields.

    The index has no notion of copy counts, so each value is repeated ``copies`` times.
    """

    def build_values_sql(entries: str) -> str:
        return f"flatten(transform(flatten({entries}.items), item -> array_repeat(item.value, int(item.copies))))"

    group_exprs = [
        build_values_sql(f"filter(entries, entry -> endswith(entry.key, '{suffix}'))")
        + f" AS {name}"
        for suffix, name in SEARCH_GROUPS.items()
        if group_fields
    ]
    return (
        documents_df.selectExpr(
            "doc_uri AS id",
            "doc_type AS type",
            f"sort_array({NON_EMPTY_ENTRIES_SQL}) AS entries",
        )
        .withColumn("runs", runs("entries", "key"))
        .selectExpr(
            "id",
            "type",
            f"map_from_entries(transform(runs, run -> struct(run[0].key, {build_values_sql('run')}))) AS features",
            *group_exprs,
        )
    )
