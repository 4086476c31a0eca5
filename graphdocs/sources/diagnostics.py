"""Diagnostic reports on harvested data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    map_entries,
    posexplode_outer,
    sha2,
    sort_array,
    to_json,
    unhex,
    when,
)

from graphdocs.functions.terms import is_blank_node, is_no_value, predicate_contains
from graphdocs.operators.joins import skew_join
from graphdocs.sources.responses import (
    parse_bindings,
    is_bound,
    extract_solution_triples,
)
from graphdocs.vocabulary import Vocabulary

_FILTER_OUTCOMES = ("unbound", "blank", "marker", "excluded", "kept")


def compute_filter_funnel(
    sources_df: DataFrame, pages_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count each source's solutions by the first filter that drops them, if any."""
    joined_df = skew_join(
        pages_df, sources_df.select("source_id", "exclude_patterns"), "source_id"
    )
    filter_outcome = (
        when(~is_bound(), "unbound")
        .when(is_blank_node(), "blank")
        .when(is_no_value(), "marker")
        .when(predicate_contains(col("exclude_patterns")), "excluded")
        .otherwise("kept")
    )
    counts_df = (
        extract_solution_triples(joined_df, vocabulary)
        .select("source_id", filter_outcome.alias("fate"))
        .groupBy("source_id")
        .agg(
            count("*").alias("n_solutions"),
            *(
                count_if(col("fate") == name).alias(f"n_{name}")
                for name in _FILTER_OUTCOMES
            ),
        )
    )
    return (
        sources_df.select("source_id", "source_group")
        .join(counts_df, "source_id", "left")
        .fillna(0)
    )


def count_page_overlaps(pages_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each source's total solutions, distinct solutions and solutions that appear on multiple pages.

    Solutions are compared by a SHA-256 digest of their sorted terms to avoid shuffling their text.
    """
    terms = sort_array(map_entries(parse_bindings(col("solution"), vocabulary)))
    digest = unhex(sha2(coalesce(to_json(terms), lit("[]")), 256))
    return (
        pages_df.select(
            "source_id",
            "page_offset",
            posexplode_outer("solutions").alias("row_no", "solution"),
        )
        .groupBy("source_id", when(isnotnull("row_no"), digest).alias("digest"))
        .agg(
            expr("count_if(coalesce(row_no, 0) = 0) AS pages_opened"),
            expr("count(row_no) AS copies"),
            expr("min(page_offset) < max(page_offset) AS on_several_pages"),
        )
        .groupBy("source_id")
        .agg(
            F.sum("pages_opened").alias("n_pages"),
            F.sum("copies").alias("n_solutions"),
            count("digest").alias("n_distinct"),
            expr("count_if(on_several_pages AND copies > 0) AS n_overlapping"),
        )
    )
