"""Paginated reads from a single source, either a remote endpoint or a table."""

import logging
import textwrap
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphdocs.model import RAW_TRIPLE
from graphdocs.operators.ordering import with_key_position
from graphdocs.sources import responses
from graphdocs.sources.endpoints import EndpointClient, is_remote
from graphdocs.sources.paging import (
    FAILURE_SCHEMA,
    find_unresolved_failures,
    plan_pages,
)
from graphdocs.sources.tables import resolve_location, read_export
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize, small_table

log = logging.getLogger(__name__)

PROPERTY_PREFIX = "spark.graphdocs.source."
FAILURE_POLICIES = ("fail", "skip")


class HarvestError(RuntimeError):
    """Raised when a source cannot be read completely."""


def report_failures(
    failures_df: DataFrame, on_error: str, report_path: str | None = None
) -> None:
    """Raise on any rows from ``find_unresolved_failures``, or log a warning if ``on_error`` is ``skip``."""
    if not (first := failures_df.first()):
        return
    message = (
        f"{failures_df.count()} requests failed{f', as listed in {report_path}' if report_path else ''}. One is {first.cause} "
        f"at {first.endpoint} for '{first.query_text}': {textwrap.shorten(first.error or '', 300)}"
    )
    if on_error != "skip":
        raise HarvestError(message)
    log.warning("Going on although %s", message)


class PagedRead(NamedTuple):
    """A source's rows, each with its ``page_no``, and its failures as returned by ``find_unresolved_failures``."""

    rows: DataFrame
    failures: DataFrame


class PagedSource(Protocol):
    """A source that supports row counts and page requests."""

    def read(self, page_size: int | None, row_limit: int | None) -> PagedRead:
        """Read all pages in parallel. No page size means a single page, and no row limit means all rows."""


@dataclass(frozen=True)
class TableSource:
    """A table paginated by a unique integer ``key``.

    Each task reads a key range, and page numbers are derived from exact per-range row counts. Querying
    each offset separately would sort the table once per page.
    """

    table: DataFrame
    key: str

    def read(self, page_size: int | None, row_limit: int | None) -> PagedRead:
        df = with_key_position(self.table, self.key)
        if row_limit is not None:
            df = df.filter(col("position") < row_limit)
        page_no = f"position DIV {page_size}" if page_size else "0L"
        empty_failures_df = small_table(self.table.sparkSession, [], FAILURE_SCHEMA)
        return PagedRead(
            df.selectExpr(f"{page_no} AS page_no", *self.table.columns),
            empty_failures_df,
        )


@dataclass(frozen=True)
class EndpointSource:
    """A remote source of triples, read with a query that binds ``?subject``, ``?predicate`` and ``?object``."""

    spark: SparkSession
    endpoint: str
    query_text: str
    prologue: str = ""
    vocabulary: Vocabulary = Vocabulary()
    client: EndpointClient = EndpointClient()

    def read(self, page_size: int | None, row_limit: int | None) -> PagedRead:
        schema = "source_id bigint, endpoint string, query_text string, prologue string, row_limit bigint, page_size bigint"
        source_row = (
            0,
            self.endpoint,
            self.query_text,
            self.prologue,
            row_limit,
            page_size,
        )
        source_df = materialize(
            self.client.count(small_table(self.spark, [source_row], schema))
        )
        attempts_df = self.client.fetch(source_df, plan_pages(source_df))
        triples_df = responses.extract_solution_triples(
            responses.get_current_responses(attempts_df), self.vocabulary
        )
        page_no = f"page_offset DIV {page_size or 1} AS page_no"
        df = triples_df.filter(responses.is_bound()).selectExpr(
            page_no, "page_offset + row_no AS triple_id", *RAW_TRIPLE
        )
        return PagedRead(
            df, materialize(find_unresolved_failures(source_df, attempts_df))
        )


def read_paged(
    source: PagedSource,
    page_size: int | None = None,
    row_limit: int | None = None,
    on_error: str = "fail",
) -> PagedRead:
    """Read up to ``row_limit`` rows, or the source's reported count if unset, in pages of ``page_size``.

    A failed count, or a failed or incomplete page, raises ``HarvestError``. With ``on_error="skip"``,
    failures are recorded in the result and the missing rows are omitted.
    """
    if on_error not in FAILURE_POLICIES:
        raise ValueError(
            f"on_error must be one of {FAILURE_POLICIES}, not {on_error!r}"
        )
    if (page_size is not None and page_size < 1) or (
        row_limit is not None and row_limit < 0
    ):
        raise ValueError(
            "The page size must be at least 1 and the row limit at least 0"
        )
    result = source.read(page_size, row_limit)
    report_failures(result.failures, on_error)
    return result


def read_configured(
    spark: SparkSession,
    base_path: str | None = None,
    defaults: Mapping[str, str] | None = None,
    vocabulary: Vocabulary = Vocabulary(),
    client: EndpointClient = EndpointClient(),
) -> PagedRead:
    """Read the source that the session's ``spark.graphdocs.source.*`` properties describe.

    ``endpoint`` is a web address, which needs a ``query`` and may have a ``prologue`` of PREFIX
    declarations, or a table under ``base``, which is paged by its ``triple_id``. ``pageSize``,
    ``limit`` and ``onError`` are optional. ``defaults`` stand in for properties that are not set.
    """

    def get_setting(name: str, required: bool = False) -> str | None:
        value = spark.conf.get(PROPERTY_PREFIX + name, (defaults or {}).get(name))
        if required and not value:
            raise ValueError(f"The session property {PROPERTY_PREFIX}{name} is not set")
        return value

    endpoint = get_setting("endpoint", required=True)
    if is_remote(endpoint):
        query = get_setting("query", required=True)
        prologue = get_setting("prologue") or ""
        source = EndpointSource(spark, endpoint, query, prologue, vocabulary, client)
    else:
        source = TableSource(
            read_export(spark, resolve_location(endpoint, base_path)), "triple_id"
        )
    page_size, row_limit = (
        int(text) if text else None for text in map(get_setting, ("pageSize", "limit"))
    )
    return read_paged(source, page_size, row_limit, get_setting("onError") or "fail")
