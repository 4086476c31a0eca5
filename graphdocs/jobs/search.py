"""Jobs that build search index fields and look up stored documents by name."""

from pyspark.sql import DataFrame, SparkSession

from graphdocs.jobs.dataset import RULES, main_graph, resolve_output_dir, table
from graphdocs.operators import search
from graphdocs.operators.documents import Documents, flatten
from graphdocs.sinks.editions import publish_table


def _read_stored_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(table(spark, data_dir, "stored_documents"))


def search_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the labels and names of the main graph's documents into the two group fields.

    Returns one row per document, group and value, so a query can target one field regardless of the source predicate.
    """
    return search.collect_group_fields(
        Documents.of_graph(main_graph(spark, data_dir), RULES).flat()
    )


def index_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the index fields created by the stored documents, with their group and size.

    Returns one row per key. Use it to check the index's limits on field count and value length.
    """
    return search.build_field_catalog(_read_stored_feature_rows(spark, data_dir))


def name_token_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``token_index``, an inverted index over the stored labels and names.

    Returns one row per group, token and document, with the counts needed for relevance scoring.
    """
    index = search.token_index(_read_stored_feature_rows(spark, data_dir))
    return publish_table(index, f"{resolve_output_dir(spark, output_dir)}/token_index")


def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names to stored documents, ignoring case and punctuation.

    Returns one row per lookup, classified as ``unique``, ``ambiguous`` or ``unmatched``.
    """
    return search.look_up_names(
        table(spark, data_dir, "name_lookups"),
        _read_stored_feature_rows(spark, data_dir),
    )


def ranked_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stored documents for each name query, ranked by BM25.

    A document must contain all query tokens, in any order.
    """
    return search.rank_by_name(
        table(spark, data_dir, "name_lookups"),
        _read_stored_feature_rows(spark, data_dir),
        top=5,
    )
