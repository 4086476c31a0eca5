"""Import and export jobs for triples and documents."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdocs.jobs.dataset import (
    SPECS,
    VOCABULARY,
    read_combined_graph,
    read_linked_graph,
    resolve_output_dir,
    table,
    table_path,
)
from graphdocs.operators.documents import FEATURE, flatten
from graphdocs.operators.joins import union_all
from graphdocs.operators.views import build_uri_dictionary
from graphdocs.plans.spec import load_spec
from graphdocs.sinks.bulk import read_bulk_files, write_bulk_files
from graphdocs.sinks.dumps import write_dump
from graphdocs.sinks.editions import publish_table, read_text
from graphdocs.sources.dumps import ingest_dump, read_dump_files
from graphdocs.sources.triplify import load_mappings, triplify


def dump_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dump_folder: str | None = None,
) -> DataFrame:
    """Parse N-Triples lines into ``triples`` and quarantine invalid lines in ``rejected_lines``.

    Reads the text files in ``dump_folder`` if set, otherwise the ``dump_lines`` table.
    """
    lines = (
        read_dump_files(spark, dump_folder)
        if dump_folder
        else table(spark, data_dir, "dump_lines")
    )
    return ingest_dump(lines, resolve_output_dir(spark, output_dir), VOCABULARY)


def dump_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the linked graph as N-Triples files in ``dump`` and return the written lines.

    Writes one line per distinct triple, without cleaning, so another triple store can load the graph unchanged.
    """
    dump_path = f"{resolve_output_dir(spark, output_dir)}/dump"
    return read_text(
        spark, write_dump(read_linked_graph(spark, data_dir), dump_path, VOCABULARY)
    )


def triplify_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping_file: str | PathLike = SPECS / "trade_mapping.yaml",
) -> DataFrame:
    """Convert relational tables to ``triples`` using a YAML mapping, which defaults to the trade tables.

    Duplicate input rows produce duplicate triples. The output table can be used as an endpoint in a job spec.
    """
    triples = union_all(
        triplify(spark.read.parquet(table_path(data_dir, mapping.table)), mapping)
        for mapping in load_mappings(mapping_file)
    )
    return publish_table(triples, f"{resolve_output_dir(spark, output_dir)}/triples")


def export_bulk_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: str | PathLike = SPECS / "companies.yaml",
) -> DataFrame:
    """Export the stored documents as bulk load files in ``bulk`` and return their contents as feature rows.

    The resource, id field, batch size and group fields come from the store settings in ``spec``. Each row
    includes its ``file_name``.
    """
    bulk_path = f"{resolve_output_dir(spark, output_dir)}/bulk"
    store_spec = load_spec(spec).store
    write_bulk_files(
        table(spark, data_dir, "stored_documents"),
        bulk_path,
        store_spec.options,
        store_spec.group_fields,
    )
    return (
        flatten(read_bulk_files(spark, bulk_path), "file_name")
        .groupBy(*FEATURE, "doc_type", "file_name")
        .agg(F.sum("copies").alias("copies"))
        .select(
            "doc_uri", "doc_type", "feature_key", "feature_value", "copies", "file_name"
        )
    )


def compact_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every URI in both graphs with its compact form, where a prefix matches.

    Sort the unmatched URIs by ``n_uses`` to see which prefixes are worth adding.
    """
    return build_uri_dictionary(
        read_combined_graph(spark, data_dir), table(spark, data_dir, "uri_prefixes")
    )
