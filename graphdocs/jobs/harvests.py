"""Jobs that plan, fetch, decode and audit paginated harvests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from graphdocs.jobs.dataset import (
    COMPANY_SPEC,
    VOCABULARY,
    read_graphs,
    resolve_output_dir,
    table,
)
from graphdocs.model import PAGE, RAW_TRIPLE, TRIPLE
from graphdocs.plans.harvest import harvest_sources_table
from graphdocs.plans.landing import PagedHarvest
from graphdocs.plans.sizing import count_sources
from graphdocs.plans.spec import SOURCE_GROUPS
from graphdocs.sinks.editions import publish_and_count, publish_table
from graphdocs.sources import responses
from graphdocs.sources.diagnostics import compute_filter_funnel, count_page_overlaps
from graphdocs.sources.endpoints import EndpointClient
from graphdocs.sources.paged import read_configured
from graphdocs.sources.paging import (
    audit_pages,
    plan_pages,
    rejected_sources,
    find_request_failures,
)
from graphdocs.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


def _read_validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.validate_responses(table(spark, data_dir, "result_pages"))


def _load_prefixes(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Load the prefixes needed to parse queries. The table is fixed-size configuration, so it is safe to collect."""
    return dict(table(spark, data_dir, "uri_prefixes").collect())


def page_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each source into offset/limit pages and write invalid sources to ``rejected_sources``.

    Returns one row per page. A page is the unit of parallel fetching and of retry.
    """
    sources = table(spark, data_dir, "harvest_sources")
    report_path = f"{resolve_output_dir(spark, output_dir)}/rejected_sources"
    if count := publish_and_count(rejected_sources(sources), report_path):
        log.warning(
            "%d sources cannot be paged; the reasons are in %s", count, report_path
        )
    return plan_pages(sources)


def source_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each source's solutions in the current graphs and write failures to ``uncounted_sources``.

    Returns one row per source. The count determines the number of pages and is null if the query cannot be evaluated.
    """
    sources = table(spark, data_dir, "harvest_sources")
    counts_df = count_sources(
        sources, read_graphs(spark, data_dir), _load_prefixes(spark, data_dir)
    )
    report_path = f"{resolve_output_dir(spark, output_dir)}/uncounted_sources"
    if count := publish_and_count(
        counts_df.filter("problem IS NOT NULL").select("source_id", "problem"),
        report_path,
    ):
        log.warning(
            "%d sources cannot be counted; the reasons are in %s", count, report_path
        )
    return counts_df.select("source_id", "n_solutions")


def paged_source_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: EndpointClient = EndpointClient(),
) -> DataFrame:
    """Read the configured source's pages in parallel and write failures to ``skipped_pages``.

    Defaults to the main graph with a page size of 10,000. Override with the ``spark.graphdocs.source.*`` settings.
    """
    defaults = {"endpoint": "entity_triples.parquet", "pageSize": "10000"}
    read_result = read_configured(spark, data_dir, defaults, VOCABULARY, client)
    publish_table(
        read_result.failures, f"{resolve_output_dir(spark, output_dir)}/skipped_pages"
    )
    return read_result.rows.select("triple_id", "page_no", *RAW_TRIPLE)


def harvest_live_endpoints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: EndpointClient = EndpointClient(),
) -> DataFrame:
    """Harvest current data from every listed source into ``triples``, skipping and reporting failures.

    HTTP sources are counted and then fetched in pages. Sources that name a dataset graph are evaluated against
    it. Returns one row per source, with its ``status``, delivered solution count and any ``problem``.
    """
    sources = table(spark, data_dir, "harvest_sources")
    output_path = resolve_output_dir(spark, output_dir)
    return harvest_sources_table(
        sources,
        read_graphs(spark, data_dir),
        _load_prefixes(spark, data_dir),
        client,
        VOCABULARY,
        output_path,
    )


def harvest_resume_by_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the company sources page by page, stopping after one page and resuming in a second run.

    Returns one row per ingested page, with the ``run_no`` that wrote it. No page is requested twice.
    """
    output_path = resolve_output_dir(spark, output_dir)
    PagedHarvest(spark, COMPANY_SPEC, data_dir, output_path).run(max_pages=1)
    restarted = PagedHarvest(spark, COMPANY_SPEC, data_dir, output_path)
    restarted.run()
    return restarted.pages().select(
        "source_name",
        "page_no",
        "n_solutions",
        "first_s",
        "last_s",
        "n_triples",
        "run_no",
    )


def failed_request_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed requests by cause, to distinguish invalid queries, outages and truncated results.

    Returns one row per failed attempt or count, with its endpoint, query and whether a retry ``recovered``.
    """
    return find_request_failures(
        table(spark, data_dir, "harvest_sources"),
        _read_validated_responses(spark, data_dir),
    )


def page_fault_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify planned pages as ok, failed or missing, and write those to retry to ``pages_to_fetch``.

    Returns one row per planned page. ``shortfall`` is the number of its rows silently missing from the graph.
    """
    plan = plan_pages(table(spark, data_dir, "harvest_sources"))
    audit = materialize(audit_pages(plan, _read_validated_responses(spark, data_dir)))
    retry_pages = audit.filter("status <> 'ok'").select(*plan.columns, "status")
    publish_table(
        retry_pages, f"{resolve_output_dir(spark, output_dir)}/pages_to_fetch"
    )
    return audit.select(
        *PAGE, "status", "n_attempts", "n_failed", "n_solutions", "shortfall"
    )


def decode_result_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each page's current response into variable bindings and write invalid responses to ``quarantine``.

    Returns one row per solution and bound variable, so the schema is independent of the query's variables.
    """
    validated = _read_validated_responses(spark, data_dir)
    responses.quarantine(
        validated, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )
    return responses.bindings(responses.get_current_responses(validated), VOCABULARY)


def solutions_to_triples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the resolved triples from all current responses to ``triples`` to avoid refetching.

    Returns one row per solution that yields a triple, with ``fetch_id`` and ``row_no`` for lineage.
    """
    triples = responses.extract_resolved_triples(
        responses.get_current_responses(_read_validated_responses(spark, data_dir)),
        VOCABULARY,
    )
    output_df = triples.select("fetch_id", "row_no", "source_id", *TRIPLE)
    return publish_table(output_df, f"{resolve_output_dir(spark, output_dir)}/triples")


def harvest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, count the solutions converted to triples and those dropped, by reason.

    A dropped solution is counted under the first matching reason: unbound variable, blank-node object,
    no-value marker or excluded predicate.
    """
    pages = responses.get_current_responses(_read_validated_responses(spark, data_dir))
    counts_df, metrics = materialize_with_metrics(
        compute_filter_funnel(
            table(spark, data_dir, "harvest_sources"), pages, VOCABULARY
        ),
        **{
            group: expr(f"coalesce(sum(if(source_group = '{group}', n_kept, 0)), 0)")
            for group in SOURCE_GROUPS
        },
    )
    log.info(
        "Kept %(entities)d entity triples and %(enrichments)d enrichment triples",
        metrics,
    )
    return counts_df


def page_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect solutions duplicated across a source's pages, which suggests that others were missed.

    This happens when an endpoint paginates without a stable order. Returns one row per source with a valid response.
    """
    return count_page_overlaps(
        responses.get_current_responses(_read_validated_responses(spark, data_dir)),
        VOCABULARY,
    )
