"""Plan offset/limit pagination for sources and audit the outcome of each page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from graphdocs.model import PAGE
from graphdocs.operators.grouping import top_n_per_group
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.ordering import explode_range

FAILURE_SCHEMA = (
    "source_id bigint, page_offset bigint, endpoint string, query_text string, cause string, http_status int, "
    "error string"
)

# Minimum number of solutions a page must contain. Unlike a reported count, a row limit can exceed the source size,
# so with a limit only pages before the last non-empty one must be full. Pages outside the plan have no minimum.
_EXPECTED_ROWS_SQL = """
    CASE WHEN total > 0 AND size > 0 AND page_offset BETWEEN 0 AND total - 1 AND try_mod(page_offset, size) = 0
              AND (row_limit IS NULL OR page_offset < last_filled_offset)
         THEN least(size, total - page_offset) ELSE 0 END
"""


def _validate_sources(sources_df: DataFrame) -> DataFrame:
    return sources_df.selectExpr(
        "source_id", "coalesce(row_limit, reported_count) AS total", "page_size"
    ).selectExpr(
        "*",
        "CASE WHEN total < 0 THEN 'negative total' WHEN page_size < 1 THEN 'page size below 1' END AS reason",
    )


def rejected_sources(sources_df: DataFrame) -> DataFrame:
    """Return the sources that cannot be paginated, with the ``reason``."""
    return _validate_sources(sources_df).filter("reason IS NOT NULL")


def plan_pages(sources_df: DataFrame) -> DataFrame:
    """Return one row per page for every valid source.

    A source's total is its ``row_limit``, falling back to ``reported_count``; with neither, it has no
    pages. Without a ``page_size``, it has a single page. ``page_limit`` is the page size even on the last
    page, while ``expected_rows`` is capped at the number of rows remaining.
    """
    page_ranges_df = (
        _validate_sources(sources_df)
        .filter("reason IS NULL AND total > 0")
        .selectExpr("source_id", "total", "coalesce(page_size, total) AS size")
        .selectExpr("*", "0L AS first_page", "(total - 1) DIV size AS last_page")
    )
    return explode_range(
        page_ranges_df, "first_page", "last_page", "page_no"
    ).selectExpr(
        "source_id",
        "page_no",
        "page_no * size AS page_offset",
        "size AS page_limit",
        "least(size, total - page_no * size) AS expected_rows",
    )


def summarize_attempts(validated_df: DataFrame) -> DataFrame:
    """For each attempted page, count attempts, failed attempts and solutions in the latest successful response."""
    recency = when(isnotnull("n_solutions"), struct("fetched_at", "fetch_id"))
    return (
        validated_df.select(*PAGE, "fetch_id", "fetched_at", "n_solutions")
        .distinct()
        .groupBy(*PAGE)
        .agg(
            count("*").alias("n_attempts"),
            count_if(isnull("n_solutions")).alias("n_failed"),
            max_by("n_solutions", recency).alias("n_solutions"),
        )
    )


def audit_pages(plan_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Mark each planned page ``ok``, ``failed`` or ``missing``, and add its missing row count as ``shortfall``."""
    return (
        plan_df.join(summarize_attempts(validated_df), list(PAGE), "left")
        .fillna(0, ["n_attempts", "n_failed"])
        .selectExpr(
            "*",
            """CASE WHEN n_attempts = 0 THEN 'missing'
                    WHEN n_attempts = n_failed THEN 'failed'
                    ELSE 'ok' END AS status""",
            "greatest(expected_rows - coalesce(n_solutions, 0), 0) AS shortfall",
        )
    )


def find_request_failures(sources_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return every failed attempt and missing count, with its ``cause``, endpoint and query.

    An otherwise valid response fails as ``short`` if it has fewer rows than its page requires, e.g. when an
    endpoint caps its results. An attempt is ``recovered`` if its page's latest successful response is complete.
    """
    pages_df = summarize_attempts(validated_df)
    last_offsets_df = (
        pages_df.filter("n_solutions > 0")
        .groupBy("source_id")
        .agg(F.max("page_offset").alias("last_filled_offset"))
    )
    page_status_df = (
        skew_join(
            pages_df,
            sources_df.join(last_offsets_df, "source_id", "left"),
            "source_id",
            "left",
        )
        .selectExpr(
            "*",
            "coalesce(row_limit, reported_count) AS total",
            "coalesce(page_size, total) AS size",
        )
        .withColumn("owed", expr(_EXPECTED_ROWS_SQL))
        .selectExpr(
            *PAGE,
            "endpoint",
            "query_text",
            "owed",
            "(n_solutions >= owed) IS TRUE AS recovered"
        )
    )
    request_columns = ("source_id", "fetch_id", "page_offset", "endpoint", "query_text")
    failed_attempts_df = (
        skew_join(validated_df.drop("solutions"), page_status_df, PAGE)
        .withColumn(
            "cause", expr("coalesce(fault, if(n_solutions < owed, 'short', NULL))")
        )
        .filter("cause IS NOT NULL")
        .select(*request_columns, "cause", "http_status", "response_body", "recovered")
    )
    failed_counts_df = sources_df.filter(
        "row_limit IS NULL AND reported_count IS NULL"
    ).selectExpr(
        "source_id",
        "endpoint",
        "query_text",
        "'count_failed' AS cause",
        "false AS recovered",
    )
    return union_all([failed_attempts_df.distinct(), failed_counts_df])


def find_unresolved_failures(
    sources_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Return count and page requests that never succeeded, with the ``cause`` and ``error`` of the last attempt.

    ``sources_df`` must have a ``count_error`` column. ``page_offset`` is null for count requests.
    """
    failures_df = find_request_failures(sources_df, validated_df).filter(
        "NOT recovered"
    )
    timestamped_df = failures_df.join(
        validated_df.select(*PAGE, "fetch_id", "fetched_at"),
        [*PAGE, "fetch_id"],
        "left",
    )
    latest_df = top_n_per_group(timestamped_df, PAGE, [desc("fetched_at")], top=1)
    error_sql = """
        CASE cause WHEN 'count_failed' THEN count_error
                   WHEN 'short' THEN 'The endpoint sent too few rows; it may cap results below the page size'
                   ELSE response_body END AS error
    """
    return skew_join(
        latest_df, sources_df.select("source_id", "count_error"), "source_id", "left"
    ).selectExpr(*PAGE, "endpoint", "query_text", "cause", "http_status", error_sql)
