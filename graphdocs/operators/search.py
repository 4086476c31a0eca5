"""Document search by name. All operators take feature rows (see ``operators.documents``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    log,
    octet_length,
    sort_array,
    split,
)

from graphdocs.functions.keys import search_group
from graphdocs.functions.text import name_key, tokens
from graphdocs.operators.grouping import top_n_per_group, with_group_totals
from graphdocs.operators.joins import grid_join, skew_join
from graphdocs.workspace import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def _filter_name_fields(features: DataFrame) -> DataFrame:
    with_search_group = features.withColumn(
        "search_group", search_group(col("feature_key"))
    )
    return with_search_group.filter("search_group IS NOT NULL")


def collect_group_fields(features: DataFrame) -> DataFrame:
    """Aggregate each document's labels and names into the index's group fields."""
    return (
        _filter_name_fields(features)
        .groupBy(
            "doc_uri",
            "doc_type",
            "search_group",
            col("feature_value").alias("group_value"),
        )
        .agg(F.sum("copies").alias("copies"))
    )


def build_field_catalog(features: DataFrame) -> DataFrame:
    """List the index fields the documents create, with their search group and size statistics."""
    values = features.filter("copies > 0")
    field_stats = (
        values.groupBy("feature_key", "doc_type", "doc_uri")
        .agg(
            F.sum("copies").alias("n_values"),
            F.max(octet_length("feature_value")).alias("max_bytes"),
        )
        .groupBy("feature_key")
        .agg(
            count("*").alias("n_documents"),
            count_distinct("doc_type").alias("n_types"),
            F.sum("n_values").alias("n_values"),
            F.max("max_bytes").cast("bigint").alias("max_bytes"),
            F.max("n_values").alias("max_per_document"),
        )
    )
    distinct_counts = values.groupBy("feature_key").agg(
        count_distinct("feature_value").alias("n_distinct")
    )
    return field_stats.join(distinct_counts, "feature_key").select(
        "feature_key",
        search_group(col("feature_key")).alias("search_group"),
        "n_documents",
        "n_types",
        "n_values",
        "n_distinct",
        "max_bytes",
        "max_per_document",
    )


def token_index(features: DataFrame) -> DataFrame:
    """Build an inverted index of the group fields, with one row per group, token and document."""
    postings = (
        _filter_name_fields(features)
        .withColumn("token", explode(tokens(col("feature_value"))))
        .groupBy("search_group", "token", "doc_uri")
        .agg(F.sum("copies").alias("n_occurrences"))
    )
    return with_group_totals(
        postings, ["search_group", "token"], count("n_occurrences").alias("n_documents")
    )


def look_up_names(lookups: DataFrame, features: DataFrame) -> DataFrame:
    """Resolve each lookup to the documents that have a name with the same tokens in the same order.

    Matches are pre-aggregated by name and type, which avoids a many-to-many join between
    lookups and documents on common names.
    """
    name_matches = (
        _filter_name_fields(features)
        .select(name_key(col("feature_value")).alias("name"), "doc_uri", "doc_type")
        .filter("name <> ''")
        .distinct()
        .selectExpr("name", "doc_uri", "explode(array(doc_type, NULL)) AS wanted_type")
        .groupBy("name", "wanted_type")
        .agg(count("*").alias("n_matches"), F.min("doc_uri").alias("doc_uri"))
    )
    normalized_lookups = lookups.withColumn("name", name_key(col("lookup_text")))
    return skew_join(
        normalized_lookups, name_matches, ["name", "wanted_type"], "left"
    ).selectExpr(
        "lookup_id",
        "CASE WHEN n_matches > 1 THEN 'ambiguous' WHEN n_matches = 1 THEN 'unique' ELSE 'unmatched' END AS status",
        "coalesce(n_matches, 0) AS n_matches",
        "doc_uri",
    )


def _build_bm25_postings(features: DataFrame) -> DataFrame:
    """Return the BM25 ``weight`` and document frequency ``df`` per token of each document's distinct names."""
    term_frequencies = (
        _filter_name_fields(features)
        .select("doc_uri", "doc_type", "feature_value")
        .distinct()
        .withColumn("token", explode(tokens(col("feature_value"))))
        .groupBy("doc_uri", "doc_type", "token")
        .agg(count("*").alias("tf"))
    )
    postings = materialize(term_frequencies)
    n_documents, n_tokens = postings.agg(count_distinct("doc_uri"), F.sum("tf")).first()
    avg_doc_length = n_tokens / n_documents if n_documents else 1.0

    doc_lengths = postings.groupBy("doc_uri").agg(F.sum("tf").alias("length"))
    doc_frequencies = postings.groupBy("token").agg(count("*").alias("df"))
    term_freq, doc_freq = col("tf"), col("df")
    idf = log(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
    saturation = term_freq + BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / avg_doc_length
    )
    weight = (idf * (BM25_K1 + 1) * term_freq / saturation).alias("weight")
    joined = skew_join(
        skew_join(postings, doc_lengths, "doc_uri"), doc_frequencies, "token"
    )
    return materialize(joined.select("token", "doc_uri", "doc_type", "df", weight))


def rank_by_name(lookups: DataFrame, features: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` documents by BM25 score among those containing every token of a lookup.

    Duplicate lookups are evaluated once. Candidates are retrieved using only a lookup's rarest token.
    The other tokens are then joined by document, to avoid traversing the long posting lists of common terms.
    """
    postings = _build_bm25_postings(features)
    sorted_tokens = sort_array(array_distinct(tokens(col("lookup_text"))))
    queries = lookups.select(
        "lookup_id", "wanted_type", concat_ws(" ", sorted_tokens).alias("query")
    )
    query_keys = ["query", "wanted_type"]
    exploded_token = explode(split("query", " ")).alias("token")

    query_terms = (
        queries.select(*query_keys).distinct().select(*query_keys, exploded_token)
    )
    rarest_terms = materialize(
        skew_join(
            query_terms, postings.select("token", "df").distinct(), "token", "left"
        )
        .groupBy(*query_keys)
        .agg(expr("min(struct(coalesce(df, 0), token)).token AS token"))
    )
    typed_postings = postings.selectExpr(
        "token",
        "doc_uri",
        "explode(array_distinct(array(doc_type, NULL))) AS wanted_type",
    )
    candidates = grid_join(typed_postings, rarest_terms, ["token", "wanted_type"])
    weights = postings.select("token", "doc_uri", "weight")
    scored = (
        skew_join(
            candidates.select(*query_keys, "doc_uri", exploded_token),
            weights,
            ["token", "doc_uri"],
        )
        .groupBy(*query_keys, "doc_uri")
        .agg(F.sum("weight").alias("score"), count("*").alias("n_found"))
        .filter("n_found = size(split(query, ' '))")
    )
    hits = top_n_per_group(
        scored, query_keys, [F.round("score", 6).desc(), "doc_uri"], top
    )
    return skew_join(queries, hits, query_keys).select(
        "lookup_id", "hit_rank", "doc_uri", "score"
    )
