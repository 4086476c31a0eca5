"""Bulk-load files for a search index: newline-delimited JSON, two lines per document."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    struct,
    to_json,
)

from graphdocs.functions.keys import SEARCH_GROUPS, search_group
from graphdocs.operators.documents import (
    NON_EMPTY_ENTRIES_SQL,
    flatten,
    to_store_schema,
)
from graphdocs.operators.joins import get_shuffle_partitions
from graphdocs.operators.records import PART_BYTES
from graphdocs.sinks import long_lines
from graphdocs.sinks.editions import (
    stage_version,
    complete_edition,
    get_current_path,
    list_versions,
    get_next_version,
    cleanup_versions,
)
from graphdocs.sinks.store import (
    ID_FIELD_OPTION,
    get_document_resource,
    to_index_documents,
)
from graphdocs.workspace import drop_materialized, hadoop_path, materialize_and_count

cloudpickle.register_pickle_by_value(long_lines)

log = logging.getLogger(__name__)

# Store options that set the number of documents per batch, in order of precedence.
BATCH_SIZE_OPTIONS = ("es.batch.size.entries", "es.batch.flush.manual")
DEFAULT_BATCH_SIZE = 5_000

_DOCUMENT_LINE_SCHEMA = "id string, type string, features map<string, array<string>>"


def get_batch_size(options: Mapping[str, str]) -> int:
    """Return the maximum number of documents per bulk file."""
    size = next(
        (options[name] for name in BATCH_SIZE_OPTIONS if name in options),
        DEFAULT_BATCH_SIZE,
    )
    if not str(size).isdigit() or int(size) < 1:
        raise ValueError(f"The batch size must be a positive number, not {size!r}")
    return int(size)


def write_bulk_files(
    documents: DataFrame,
    folder: str,
    options: Mapping[str, str],
    group_fields: bool = False,
    row_bytes: int = PART_BYTES,
) -> str:
    """Export documents as a new version of ``folder`` and return that version's path.

    Multi-part documents and those with more than ``row_bytes`` of values use the same two-line format,
    but are streamed to a file value by value and never held in memory in full. Earlier exports from
    this run are deleted. Exports from other runs are kept and listed in a warning.
    """
    spark = documents.sparkSession
    documents = to_store_schema(documents)
    version = get_next_version(spark, folder)
    # Each value takes 3 extra bytes: two quotes and a comma.
    add_bytes_sql = "(n, item) -> n + (octet_length(item.value) + 3D) * item.copies"
    n_bytes_sql = (
        f"aggregate(flatten({NON_EMPTY_ENTRIES_SQL}.items), 0D, {add_bytes_sql})"
    )
    is_oversized = expr(f"n_parts > 1 OR {n_bytes_sql} > {row_bytes}")

    index_documents = to_index_documents(documents.filter(~is_oversized), group_fields)
    # Write the action and document lines as one record, so they are never split across files.
    records = index_documents.select(
        concat_ws(
            "\n",
            _build_index_action(options),
            to_json(struct(*index_documents.columns)),
        )
    )
    stage_version(
        records.write.format("text").option(
            "maxRecordsPerFile", get_batch_size(options)
        ),
        version,
    )

    oversized_documents, n_oversized = materialize_and_count(
        documents.filter(is_oversized)
    )
    if n_oversized:
        _stream_documents(oversized_documents, version.path, options, group_fields)
    drop_materialized(oversized_documents)
    complete_edition(spark, version)

    if stale_versions := cleanup_versions(spark, list_versions(spark, folder)[:-1]):
        log.warning(
            "Load only %s. It supersedes %s",
            version.path,
            ", ".join(stale.path for stale in stale_versions),
        )
    return version.path


def _build_index_action(options: Mapping[str, str]) -> Column:
    index, _, mapping_type = get_document_resource(options).partition("/")
    metadata = struct(
        lit(index).alias("_index"),
        lit(mapping_type or None).cast("string").alias("_type"),
        col(options.get(ID_FIELD_OPTION, "id")).alias("_id"),
    )
    return to_json(struct(metadata.alias("index")))


def _stream_documents(
    documents: DataFrame, location: str, options: Mapping[str, str], group_fields: bool
) -> None:
    """Stream each document to a file from one task. Spark sorts its distinct values, spilling to disk if needed."""
    groups = sorted(SEARCH_GROUPS.values()) if group_fields else []
    fields = [
        lit("features"),
        *([search_group(col("feature_key"))] if group_fields else []),
    ]
    file_system, path = hadoop_path(documents.sparkSession, location)
    uri = file_system.makeQualified(path).toUri().toASCIIString()
    (
        flatten(documents)
        .withColumnsRenamed({"doc_uri": "id", "doc_type": "type"})
        .withColumn("field", explode(array_compact(array(*fields))))
        .repartition(get_shuffle_partitions(documents), "id")
        .sortWithinPartitions("id", "field", "feature_key", "feature_value")
        .select(
            "id",
            "type",
            _build_index_action(options).alias("action"),
            "field",
            "feature_key",
            "feature_value",
            "copies",
        )
        .mapInArrow(partial(long_lines.write, uri, groups), "n bigint")
        .write.save(format="noop", mode="append")
    )


def read_bulk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export as nested documents, each with its ``file_name``."""
    lines = spark.read.schema(_DOCUMENT_LINE_SCHEMA).json(
        get_current_path(spark, folder)
    )
    return lines.filter("id IS NOT NULL").selectExpr(
        "id AS doc_uri",
        "type AS doc_type",
        """transform(map_entries(features), entry -> struct(
               entry.key AS feature_key, entry.value AS vals, CAST(NULL AS array<bigint>) AS copies
           )) AS features""",
        "_metadata.file_name AS file_name",
    )
