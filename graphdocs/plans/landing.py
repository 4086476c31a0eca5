"""Resumable harvest that checkpoints by page, so an interrupted run loses little work.

Pages are landed in versions, each holding the triples and a manifest of its pages. A version is committed only
after both are written, so each page lands atomically. A run requests only the pages missing from every manifest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, isnull, lit, when

from graphdocs.model import BAG_SCHEMA, PAGE, RESPONSE_SCHEMA, SOURCE_SCHEMA, TRIPLE
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.ordering import UNLIMITED, with_offset
from graphdocs.operators.patterns import match_triples
from graphdocs.operators.triples import filter_resolved, without_predicates
from graphdocs.plans.harvest import (
    DELIVERY_ORDER,
    POOL_SCHEMA,
    read_graphs,
    create_sources_table,
)
from graphdocs.plans.spec import JobSpec
from graphdocs.sinks.editions import (
    complete_edition,
    list_versions,
    get_next_version,
    publish_table,
    read_table,
)
from graphdocs.sources import responses
from graphdocs.sources.endpoints import HTTP_URL_PATTERN, is_remote
from graphdocs.sources.paged import report_failures
from graphdocs.sources.paging import find_unresolved_failures, plan_pages
from graphdocs.workspace import materialize, materialize_with_metrics, small_table

_PAGE_SCHEMA = "source_id bigint, page_offset bigint"
_SOLUTION_SCHEMA = f"{_PAGE_SCHEMA}, page_no bigint, {BAG_SCHEMA}"
_LANDED_SCHEMA = f"{_PAGE_SCHEMA}, page_no bigint, n_solutions bigint, first_s string, last_s string, n_triples bigint, run_no int"


class PagedHarvest:
    """Resumable harvest of one job spec, stored under ``root``. Use a new root to harvest the spec from scratch."""

    def __init__(
        self, spark: SparkSession, spec: JobSpec, data_dir: str | None, root: str
    ):
        self.spark = spark
        self.spec = spec
        self.data_dir = data_dir
        self.folder = f"{root}/{spec.fingerprint(data_dir)}"
        self._remote_ids = [
            source_id
            for source_id, source in enumerate(spec.sources)
            if is_remote(source.endpoint)
        ]

    def pages(self) -> DataFrame:
        """Return the landed pages with their raw solution count, triple count and the run that landed them."""
        source_names = lit([source.name for source in self.spec.sources]).cast(
            "array<string>"
        )
        return self._landed("pages", _LANDED_SCHEMA).withColumn(
            "source_name", source_names[col("source_id")]
        )

    def triples(self) -> DataFrame:
        """Return the triples landed so far, each with its page key."""
        return self._landed("triples", f"{_PAGE_SCHEMA}, {POOL_SCHEMA}")

    def run(self, max_pages: int | None = None, pages_per_edition: int = 1_000) -> None:
        """Land all pending pages, or only the first ``max_pages``.

        An interruption loses at most ``pages_per_edition`` pages per source. Failed or truncated pages are not
        landed. They are recorded in ``failed_requests`` and, unless the spec skips them, fail the run at the end.
        """
        table_solutions = self._table_solutions()
        sources = self._counted_sources(table_solutions)
        run_no = len(list_versions(self.spark, f"{self.folder}/sources"))
        pending_pages = plan_pages(sources).join(self.pages(), list(PAGE), "anti")
        if max_pages is not None:
            pending_pages = pending_pages.orderBy("page_no", "source_id").limit(
                max_pages
            )
        batch_no_col = expr(f"page_no DIV {pages_per_edition}")
        pending_pages, metrics = materialize_with_metrics(
            pending_pages, editions=collect_set(batch_no_col)
        )

        incomplete_attempts = []
        for batch_no in sorted(metrics["editions"]):
            in_batch = col("page_no").between(
                batch_no * pages_per_edition, (batch_no + 1) * pages_per_edition - 1
            )
            pages = pending_pages.filter(in_batch)
            solutions = table_solutions.filter(in_batch).drop("page_no")
            if self._remote_ids:
                is_remote_page = col("source_id").isin(self._remote_ids)
                attempts = self.spec.client.fetch(sources, pages.filter(is_remote_page))
                fetched_pages = pages.join(
                    attempts.select(*PAGE, "n_solutions"), list(PAGE)
                )
                complete_pages = fetched_pages.filter("n_solutions >= expected_rows")
                incomplete_attempts.append(
                    attempts.join(complete_pages, list(PAGE), "anti")
                )
                pages = union_all([pages.filter(~is_remote_page), complete_pages])
                solutions = union_all([solutions, self._decoded(attempts)])
            self._land(pages, solutions, sources, run_no)
        if self._remote_ids:
            self._settle(incomplete_attempts, pending_pages, sources, run_no)

    def _settle(
        self,
        incomplete_attempts: Sequence[DataFrame],
        plan: DataFrame,
        sources: DataFrame,
        run_no: int,
    ) -> None:
        """Land the short pages that end a limited source, and report the remaining failures.

        The end of a source can only be distinguished from a truncated page once all pages have been fetched.
        """
        attempts = union_all(
            [
                responses.validate_responses(
                    small_table(self.spark, [], RESPONSE_SCHEMA)
                ),
                *incomplete_attempts,
            ]
        )
        known_pages = union_all(
            [attempts, self.pages().selectExpr(*PAGE, "n_solutions")]
        )
        failures_path = f"{self.folder}/failed_requests"
        failures = publish_table(
            find_unresolved_failures(sources, known_pages), failures_path
        )
        final_pages = materialize(
            plan.join(attempts, list(PAGE), "semi").join(failures, list(PAGE), "anti")
        )
        if not final_pages.isEmpty():
            self._land(final_pages, self._decoded(attempts), sources, run_no)
        report_failures(failures, self.spec.on_error, failures_path)

    def _decoded(self, attempts: DataFrame) -> DataFrame:
        triples = responses.extract_solution_triples(
            responses.get_current_responses(attempts), self.spec.rules.vocabulary
        )
        return triples.selectExpr(*PAGE, *TRIPLE, "1L AS copies")

    def _land(
        self, pages: DataFrame, solutions: DataFrame, sources: DataFrame, run_no: int
    ) -> None:
        version = get_next_version(self.spark, f"{self.folder}/landed", "pages")
        solutions = skew_join(solutions, pages.select(*PAGE), PAGE, "semi")
        source_settings = sources.select(
            "source_id", "source_group", "exclude_patterns"
        )
        cleaned = skew_join(
            filter_resolved(solutions.filter(responses.is_bound())),
            source_settings,
            "source_id",
        )
        triples = without_predicates(cleaned, col("exclude_patterns")).drop(
            "exclude_patterns"
        )
        triples.write.parquet(f"{version.path}/triples")

        written_triples = self.spark.read.schema(triples.schema).parquet(
            f"{version.path}/triples"
        )
        stats_inputs = [
            pages.select(*PAGE, "page_no"),
            solutions,
            written_triples.selectExpr(*PAGE, "copies AS n_triples"),
        ]
        (
            union_all(stats_inputs)
            .groupBy(*PAGE)
            .agg(
                F.max("page_no").alias("page_no"),
                expr("coalesce(sum(copies), 0) AS n_solutions"),
                F.min("s").alias("first_s"),
                F.max("s").alias("last_s"),
                expr("coalesce(sum(n_triples), 0) AS n_triples"),
                lit(run_no).alias("run_no"),
            )
            .write.parquet(f"{version.path}/pages")
        )
        complete_edition(self.spark, version)

    def _landed(self, table_name: str, schema: str) -> DataFrame:
        paths = [
            f"{version.path}/{table_name}"
            for version in list_versions(self.spark, f"{self.folder}/landed")
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else small_table(self.spark, [], schema)
        )

    def _table_solutions(self) -> DataFrame:
        """Return the paginated solutions of the table sources. They are matched once to keep page boundaries stable."""
        location = f"{self.folder}/solutions"
        if list_versions(self.spark, location):
            return read_table(self.spark, location, _SOLUTION_SCHEMA)
        table_sources = {
            source_id: source
            for source_id, source in enumerate(self.spec.sources)
            if source.row_limit != 0 and source_id not in self._remote_ids
        }
        if not table_sources:
            return small_table(self.spark, [], _SOLUTION_SCHEMA)
        graphs = read_graphs(
            self.spark,
            list(table_sources.values()),
            self.data_dir,
            self.spec.rules.vocabulary,
        )
        solutions = union_all(
            match_triples(graphs[source.endpoint], source.pattern).selectExpr(
                "*",
                f"{source_id}L AS source_id",
                f"{source.page_size}L AS page_size",
                f"{source.row_limit or UNLIMITED}L AS budget",
            )
            for source_id, source in table_sources.items()
        )
        paginated = (
            with_offset(solutions, "source_id", DELIVERY_ORDER, col("budget"))
            .withColumn("stop", expr("least(offset + copies, budget)"))
            .withColumn(
                "page_no",
                expr(
                    "explode(sequence(offset DIV page_size, (stop - 1) DIV page_size))"
                ),
            )
            .withColumn("page_offset", expr("page_no * page_size"))
            .withColumn(
                "copies",
                expr(
                    "least(stop, page_offset + page_size) - greatest(offset, page_offset)"
                ),
            )
        )
        return publish_table(
            paginated.select(*PAGE, "page_no", *TRIPLE, "copies"), location
        )

    def _counted_sources(self, table_solutions: DataFrame) -> DataFrame:
        """Publish this run's sources table, reusing the previous run's counts and requesting any missing ones."""
        location = f"{self.folder}/sources"
        if list_versions(self.spark, location):
            sources = read_table(
                self.spark, location, f"{SOURCE_SCHEMA}, prologue string"
            )
        else:
            totals = table_solutions.groupBy("source_id").agg(
                F.sum("copies").alias("total")
            )
            count = when(
                ~col("endpoint").rlike(HTTP_URL_PATTERN), coalesce("total", lit(0))
            )
            column_updates = {
                "reported_count": count,
                "row_limit": when(count.isNull(), col("row_limit")),
            }
            sources = create_sources_table(self.spark, self.spec.sources).join(
                totals, "source_id", "left"
            )
            sources = sources.withColumns(column_updates).drop("total")
        if self._remote_ids:
            needs_count = isnull("reported_count")
            sources = union_all(
                [
                    sources.filter(~needs_count),
                    self.spec.client.count(sources.filter(needs_count)),
                ]
            )
        return publish_table(sources, location)
