"""Ingest the triples from all of a job's sources into one pool.

The *pool* is a bag (multiset) of resolved triples, each tagged with its ``source_group``.
Enrichments are combined by union, so a subject that appears only in an enrichment source is also included.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, some, struct

from graphdocs.config import ConfigError
from graphdocs.model import BAG_SCHEMA, PAGE, RESPONSE_SCHEMA, SOURCE_SCHEMA, TRIPLE
from graphdocs.operators.joins import grid_join, skew_join, union_all
from graphdocs.operators.ordering import UNLIMITED, with_offset, limit_copies_per_group
from graphdocs.operators.patterns import match_triples
from graphdocs.operators.triples import (
    count_copies,
    filter_resolved,
    without_predicates,
)
from graphdocs.plans.sizing import match_sources
from graphdocs.plans.spec import JobSpec, Source
from graphdocs.sinks.editions import (
    list_versions,
    publish_and_count,
    publish_table,
    read_table,
)
from graphdocs.sources import responses
from graphdocs.sources.endpoints import (
    HTTP_URL_PATTERN,
    EndpointClient,
    is_remote,
    prologue,
)
from graphdocs.sources.paged import report_failures
from graphdocs.sources.paging import (
    find_unresolved_failures,
    plan_pages,
    rejected_sources,
    summarize_attempts,
)
from graphdocs.sources.tables import resolve_location, read_graph
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize, small_table

log = logging.getLogger(__name__)

POOL_SCHEMA = f"source_group string, {BAG_SCHEMA}"

# Sort order for a table source's query solutions, so that row limits are deterministic.
DELIVERY_ORDER = ("s", "p", "o_kind", "o", "o_datatype", "o_lang")


def harvest(
    spark: SparkSession,
    spec: JobSpec,
    data_dir: str | None,
    harvest_dir: str,
    resume: bool = True,
) -> DataFrame:
    """Build the pool from all sources in ``spec``. See ``fetch_sources`` for ``harvest_dir`` and ``resume``."""
    vocabulary = spec.rules.vocabulary
    active_sources = [source for source in spec.sources if source.row_limit != 0]
    table_sources = [
        source for source in active_sources if not is_remote(source.endpoint)
    ]
    graphs = read_graphs(spark, table_sources, data_dir, vocabulary)
    pools = [
        small_table(spark, [], POOL_SCHEMA),
        *_build_table_pools(table_sources, graphs),
    ]

    if remote_sources := [
        source for source in active_sources if is_remote(source.endpoint)
    ]:
        fetched = fetch_sources(
            create_sources_table(spark, remote_sources),
            spec.client,
            harvest_dir,
            spec.on_error,
            resume,
        )
        pools.append(
            build_pool_from_responses(fetched.sources, fetched.responses, vocabulary)
        )

    if spec.saved_pages:
        sources = read_table(
            spark, resolve_location(spec.saved_pages.sources, data_dir), SOURCE_SCHEMA
        )
        validated_responses = responses.validate_responses(
            read_table(
                spark,
                resolve_location(spec.saved_pages.responses, data_dir),
                RESPONSE_SCHEMA,
            )
        )
        unanswered_path = f"{harvest_dir}/unanswered_pages"
        if n_unanswered := publish_and_count(
            unanswered_pages(sources, validated_responses), unanswered_path
        ):
            log.warning(
                "%d pages have no good response and are left out; see %s",
                n_unanswered,
                unanswered_path,
            )
        pools.append(
            build_pool_from_responses(sources, validated_responses, vocabulary)
        )
    return union_all(pools)


def read_graphs(
    spark: SparkSession,
    sources: Sequence[Source],
    data_dir: str | None,
    vocabulary: Vocabulary,
) -> dict[str, DataFrame]:
    """Read the tables referenced by ``sources``, keyed by endpoint."""
    endpoints = {source.endpoint for source in sources}
    return {
        endpoint: read_graph(spark, resolve_location(endpoint, data_dir), vocabulary)
        for endpoint in endpoints
    }


def _build_table_pools(
    sources: Sequence[Source], graphs: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Match each source against its table. Row limits apply before unresolved or excluded triples are dropped.

    Unlimited sources that differ only in their query are matched together. All limits are applied in one pass.
    """
    patterns_by_settings = defaultdict(list)
    for source in sources:
        if source.row_limit is None:
            patterns_by_settings[
                source.endpoint, source.group, source.exclude_patterns
            ].append(source.pattern)
    pools = [
        _to_pool_rows(
            match_triples(graphs[endpoint], *patterns), lit(group), exclude_patterns
        )
        for (
            endpoint,
            group,
            exclude_patterns,
        ), patterns in patterns_by_settings.items()
    ]
    if limited_sources := [
        source for source in sources if source.row_limit is not None
    ]:
        solutions = _apply_row_limits(
            materialize(_match_limited_sources(limited_sources, graphs)),
            len(limited_sources),
        )
        groups = _lookup_source_setting([source.group for source in limited_sources])
        exclusions = _lookup_source_setting(
            [list(source.exclude_patterns) for source in limited_sources]
        ).cast("array<string>")
        pools.append(_to_pool_rows(solutions, groups, exclusions))
    return pools


def _lookup_source_setting(settings: list) -> Column:
    """Return an expression that indexes ``settings`` by each row's ``source_no``."""
    return lit(settings)[col("source_no")]


def _to_pool_rows(
    bag: DataFrame, group: Column, exclude_patterns: Sequence[str] | Column
) -> DataFrame:
    return without_predicates(filter_resolved(bag), exclude_patterns).select(
        group.alias("source_group"), *TRIPLE, "copies"
    )


def _match_limited_sources(
    limited_sources: Sequence[Source], graphs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return all solutions of row-limited sources, tagged with their ``source_no`` and row limit (``budget``)."""
    return union_all(
        match_triples(graphs[source.endpoint], source.pattern).selectExpr(
            "*", f"{source_no} AS source_no", f"{source.row_limit}L AS budget"
        )
        for source_no, source in enumerate(limited_sources)
    )


def _sum_copies_by_subject(solutions: DataFrame) -> DataFrame:
    return solutions.groupBy("source_no", "budget", "s").agg(
        F.sum("copies").alias("copies")
    )


def _apply_row_limits(solutions: DataFrame, n_sources: int) -> DataFrame:
    """Truncate each source to its row limit, sorting only the solutions of the subject at the cutoff."""
    retained_counts = limit_copies_per_group(
        _sum_copies_by_subject(solutions), "source_no", ["s"]
    )
    cutoffs = dict(
        retained_counts.groupBy("source_no").agg(F.max(struct("s", "copies"))).collect()
    )
    last_subject, remaining_limit = (
        _lookup_source_setting(
            [cutoffs.get(n, ("", 0))[field] for n in range(n_sources)]
        )
        for field in (0, 1)
    )
    boundary_rows = solutions.filter(col("s") == last_subject).withColumn(
        "budget", remaining_limit
    )
    return union_all(
        [
            solutions.filter(col("s") < last_subject),
            limit_copies_per_group(boundary_rows, "source_no", DELIVERY_ORDER),
        ]
    )


def find_truncated_subjects(
    spark: SparkSession, spec: JobSpec, data_dir: str | None
) -> DataFrame:
    """Find the subjects that a table source's row limit removes partially (``cut``) or entirely (``dropped``).

    Solutions are ordered by subject, so only the per-subject counts need to be sorted.
    """
    limited_sources = [
        source
        for source in spec.sources
        if source.row_limit is not None and not is_remote(source.endpoint)
    ]
    if not limited_sources:
        raise ConfigError("The job spec has no table source with a limit")
    graphs = read_graphs(spark, limited_sources, data_dir, spec.rules.vocabulary)
    subject_counts = materialize(
        _sum_copies_by_subject(_match_limited_sources(limited_sources, graphs))
    )
    retained_counts = limit_copies_per_group(
        subject_counts, "source_no", ["s"]
    ).selectExpr("source_no", "s", "copies AS n_delivered")
    return (
        subject_counts.join(retained_counts, ["source_no", "s"], "left")
        .filter("NOT n_delivered <=> copies")
        .withColumn(
            "source_name",
            _lookup_source_setting([source.name for source in limited_sources]),
        )
        .selectExpr(
            "source_name",
            "s",
            "if(n_delivered IS NULL, 'dropped', 'cut') AS loss",
            "copies AS n_solutions",
            "coalesce(n_delivered, 0) AS n_delivered",
        )
    )


def create_sources_table(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Create a DataFrame from ``sources``, using each source's index as its ``source_id``."""
    rows = [
        (
            source_id,
            source.group,
            source.endpoint,
            source.query_text,
            source.row_limit,
            source.page_size,
            None,
            source.exclude_patterns,
            prologue(source.prefixes),
        )
        for source_id, source in enumerate(sources)
    ]
    return small_table(spark, rows, f"{SOURCE_SCHEMA}, prologue string")


class FetchResult(NamedTuple):
    """Sources with refreshed counts, validated responses, and the output of ``find_unresolved_failures``."""

    sources: DataFrame
    responses: DataFrame
    failures: DataFrame


def harvest_sources_table(
    sources: DataFrame,
    graphs: Mapping[str, DataFrame],
    prefixes: Mapping[str, str],
    client: EndpointClient,
    vocabulary: Vocabulary,
    harvest_dir: str,
) -> DataFrame:
    """Harvest a table of sources and publish the pool as ``triples``, continuing if a source fails.

    HTTP endpoints are fetched with ``fetch_sources``. Endpoints named in ``graphs`` are matched using joins.
    Return each source's status (``complete``, ``incomplete``, ``uncounted`` or ``rejected``) and any ``problem``.
    """
    rejected = rejected_sources(sources).selectExpr(
        "source_id", "'rejected' AS status", "reason AS problem"
    )
    accepted = sources.join(rejected, "source_id", "anti")
    is_http_url = col("endpoint").rlike(HTTP_URL_PATTERN)
    pool, outcomes = _harvest_local_sources(
        accepted.filter(~is_http_url), graphs, prefixes
    )
    if not (remote_sources := accepted.filter(is_http_url)).isEmpty():
        fetched = fetch_sources(
            remote_sources.withColumn("prologue", lit(prologue(prefixes))),
            client,
            harvest_dir,
            "skip",
        )
        pool = union_all(
            [
                pool,
                build_pool_from_responses(
                    fetched.sources, fetched.responses, vocabulary
                ),
            ]
        )
        outcomes = union_all([outcomes, _summarize_fetch_outcomes(fetched)])
    publish_table(pool, f"{harvest_dir}/triples")
    return union_all([outcomes, rejected]).fillna(0, ["n_solutions"])


def _harvest_local_sources(
    sources: DataFrame, graphs: Mapping[str, DataFrame], prefixes: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the pool and outcomes of table sources. Duplicate sources are evaluated once, but each adds its copies."""
    sources_with_limits = sources.withColumn(
        "budget", coalesce("row_limit", lit(UNLIMITED))
    )
    sources, solutions = match_sources(sources_with_limits, graphs, prefixes)
    subject_counts = materialize(
        solutions.groupBy("query_no", "s").agg(F.sum("copies").alias("copies"))
    )
    query_totals = subject_counts.groupBy("query_no").agg(
        F.sum("copies").alias("total")
    )
    sources = materialize(skew_join(sources, query_totals, "query_no", "left"))
    source_configs = sources.groupBy(
        "query_no", "source_group", "exclude_patterns", "budget", "total"
    ).count()
    pools = [
        _harvest_untruncated_sources(
            solutions, source_configs.filter("budget >= total")
        ),
        _harvest_truncated_sources(
            solutions,
            subject_counts,
            source_configs.filter("budget > 0 AND budget < total"),
        ),
    ]
    pool = (
        union_all(pools)
        .groupBy("source_group", *TRIPLE)
        .agg(F.sum("copies").alias("copies"))
    )
    return pool, sources.selectExpr(
        "source_id",
        "if(problem IS NULL, 'complete', 'rejected') AS status",
        "least(coalesce(total, 0), budget) AS n_solutions",
        "problem",
    )


def _harvest_untruncated_sources(
    solutions: DataFrame, source_configs: DataFrame
) -> DataFrame:
    """Return the pool rows for sources that keep all solutions of their query and so need no sorting.

    Source counts are pre-aggregated by predicate, so a triple joins to one row per source group, not per source.
    """
    source_counts = source_configs.groupBy(
        "query_no", "source_group", "exclude_patterns"
    ).agg(F.sum("count").alias("count"))
    predicates = materialize(solutions.select("query_no", "p").distinct())
    weights = materialize(
        without_predicates(
            grid_join(predicates, source_counts, ["query_no"]), col("exclude_patterns")
        )
        .groupBy("query_no", "p", "source_group")
        .agg(F.sum("count").alias("count"))
    )
    weighted = skew_join(filter_resolved(solutions), weights, ["query_no", "p"])
    return weighted.selectExpr("source_group", *TRIPLE, "count * copies AS copies")


def _harvest_truncated_sources(
    solutions: DataFrame, subject_counts: DataFrame, source_configs: DataFrame
) -> DataFrame:
    """Return the pool rows for truncated sources. ``subject_counts`` holds the ``copies`` per query and subject.

    Only the solutions of subjects within a query's largest row limit are sorted.
    """
    max_limits = materialize(
        source_configs.groupBy("query_no").agg(F.max("budget").alias("budget"))
    )
    retained_subjects = materialize(
        limit_copies_per_group(
            subject_counts.join(max_limits, "query_no"), "query_no", ["s"]
        ).select("query_no", "s")
    )
    candidates = materialize(
        skew_join(solutions, retained_subjects, ["query_no", "s"], "semi")
    )
    candidates_with_offsets = materialize(
        filter_resolved(with_offset(candidates, "query_no", DELIVERY_ORDER))
    )
    # Bucket the range join by bit length: a limit joins only to offsets with no more bits, so small limits stay cheap.
    joined = grid_join(
        candidates_with_offsets.selectExpr("*", "length(bin(offset)) AS digits"),
        source_configs.selectExpr(
            "*", "explode(sequence(1, length(bin(budget)))) AS digits"
        ),
        ["query_no", "digits"],
    )
    retained_solutions = without_predicates(
        joined.filter("offset < budget"), col("exclude_patterns")
    )
    return retained_solutions.selectExpr(
        "source_group", *TRIPLE, "count * least(copies, budget - offset) AS copies"
    )


def _summarize_fetch_outcomes(fetched: FetchResult) -> DataFrame:
    pages = summarize_attempts(fetched.responses)
    solution_counts = pages.groupBy("source_id").agg(
        F.sum("n_solutions").alias("n_solutions")
    )
    failure_summary = fetched.failures.groupBy("source_id").agg(
        expr("if(some(cause = 'count_failed'), 'uncounted', 'incomplete') AS status"),
        expr(
            "count(*) || ' failed, such as ' || min(concat_ws(': ', cause, left(error, 300))) AS problem"
        ),
    )
    return (
        fetched.sources.join(solution_counts, "source_id", "left")
        .join(failure_summary, "source_id", "left")
        .selectExpr(
            "source_id",
            "coalesce(status, 'complete') AS status",
            "n_solutions",
            "problem",
        )
    )


def fetch_sources(
    sources: DataFrame,
    client: EndpointClient,
    harvest_dir: str,
    on_error: str = "fail",
    resume: bool = True,
) -> FetchResult:
    """Count, paginate and fetch remote sources.

    ``sources`` and ``responses`` are published under ``harvest_dir`` in the format expected by a spec's
    ``savedPages``. ``failed_requests`` lists failed or incomplete count and page requests with their causes.
    Unless ``on_error`` is ``skip``, any such request fails the harvest. With ``resume``, the run after
    such a failure requests only the missing pages.
    """
    failures_path = f"{harvest_dir}/failed_requests"
    counted_sources = materialize(client.count(sources))
    page_plan = plan_pages(counted_sources)
    if (
        resume
        and on_error != "skip"
        and _has_recorded_failures(sources.sparkSession, failures_path)
    ):
        reused_responses = _load_reusable_responses(
            counted_sources, page_plan, harvest_dir
        )
        next_id = reused_responses.selectExpr("coalesce(max(fetch_id) + 1, 0)").first()[
            0
        ]
        new_responses = client.fetch(
            counted_sources, page_plan.join(reused_responses, list(PAGE), "anti")
        )
        attempts = union_all(
            [
                reused_responses,
                new_responses.withColumn("fetch_id", col("fetch_id") + next_id),
            ]
        )
    else:
        attempts = client.fetch(counted_sources, page_plan)
    # Publish the counts second, so that a crash between the writes cannot make stale responses look current.
    publish_table(attempts.drop("solutions"), f"{harvest_dir}/responses")
    publish_table(counted_sources, f"{harvest_dir}/sources")

    failures = publish_table(
        find_unresolved_failures(counted_sources, attempts), failures_path
    )
    report_failures(failures, on_error, failures_path)
    return FetchResult(counted_sources, attempts, failures)


def _has_recorded_failures(spark: SparkSession, failures_path: str) -> bool:
    return (
        bool(list_versions(spark, failures_path))
        and not read_table(spark, failures_path, "source_id bigint").isEmpty()
    )


def _load_reusable_responses(
    counted_sources: DataFrame, page_plan: DataFrame, harvest_dir: str
) -> DataFrame:
    """Load the previous run's complete pages for unchanged sources only, since a changed count shifts the pages."""
    spark = counted_sources.sparkSession
    previous_sources = read_table(spark, f"{harvest_dir}/sources", SOURCE_SCHEMA)
    pagination_keys = [
        "source_id",
        "endpoint",
        "query_text",
        "row_limit",
        "page_size",
        "reported_count",
    ]
    unchanged_sources = skew_join(
        counted_sources, previous_sources, pagination_keys, "semi"
    )
    saved_responses = read_table(spark, f"{harvest_dir}/responses", RESPONSE_SCHEMA)
    validated_responses = responses.validate_responses(
        skew_join(saved_responses, unchanged_sources, "source_id", "semi")
    )
    complete_pages = validated_responses.join(
        page_plan.select(*PAGE, "expected_rows"), list(PAGE)
    ).filter("n_solutions >= expected_rows")
    return materialize(complete_pages.select(*validated_responses.columns))


def build_pool_from_responses(
    sources: DataFrame, validated_responses: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build a pool from the current responses of known sources, dropping each source's excluded predicates."""
    source_settings = sources.select("source_id", "source_group", "exclude_patterns")
    pages = skew_join(
        responses.get_current_responses(validated_responses),
        source_settings,
        "source_id",
    )
    triples = without_predicates(
        responses.extract_resolved_triples(pages, vocabulary), col("exclude_patterns")
    )
    return count_copies(triples, "source_group")


def unanswered_pages(sources: DataFrame, validated_responses: DataFrame) -> DataFrame:
    """Return the planned or attempted pages of known sources that have no valid response."""
    attempted_pages = validated_responses.selectExpr(
        *PAGE, "page_limit", "fault IS NULL AS is_good"
    )
    planned_pages = plan_pages(sources).selectExpr(
        *PAGE, "page_limit", "false AS is_good"
    )
    return (
        union_all(
            [
                skew_join(
                    attempted_pages, sources.select("source_id"), "source_id", "semi"
                ),
                planned_pages,
            ]
        )
        .groupBy(*PAGE)
        .agg(F.max("page_limit").alias("page_limit"), some("is_good").alias("is_good"))
        .filter("NOT is_good")
        .drop("is_good")
    )
