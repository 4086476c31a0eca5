"""Fetch counts and pages from remote SPARQL endpoints concurrently.

Requests are modeled as rows, so planning, retrying and auditing them are ordinary DataFrame operations.
Sources are rows of ``model.SOURCE_SCHEMA`` with an additional ``prologue`` of PREFIX declarations.
Their ``query_text`` is sent to the endpoint verbatim and may use any SPARQL feature.
"""

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_set,
    concat_ws,
    desc,
    expr,
    format_string,
    get,
    get_json_object,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    size,
    when,
)

from graphdocs.operators.grouping import top_n_per_group
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.sources import http
from graphdocs.sources.responses import validate_responses
from graphdocs.workspace import (
    drop_materialized,
    materialize_and_count,
    materialize_sequentially,
    materialize_with_metrics,
)

cloudpickle.register_pickle_by_value(http)

HTTP_URL_PATTERN = "(?i)^https?://"

_REQUEST_COLUMNS = ("source_id", "page_offset", "page_limit", "endpoint", "query")
_REQUEST_RESULT_SCHEMA = (
    "source_id bigint, page_offset bigint, page_limit bigint, endpoint string, query string, "
    "fetched_at timestamp_ntz, http_status int, response_body string"
)

# Rejected requests would be rejected again, so they are retried only after a request timeout (HTTP 408).
_RETRY_CONDITION = "fault IS NOT NULL AND (fault <> 'rejected' OR http_status = 408)"


def is_remote(endpoint: str) -> bool:
    """Return whether ``endpoint`` is an HTTP(S) URL rather than a table location."""
    return bool(re.match(HTTP_URL_PATTERN, endpoint))


def prologue(prefixes: Mapping[str, str]) -> str:
    """Build the SPARQL PREFIX declarations for ``prefixes``."""
    return "\n".join(
        f"PREFIX {prefix}: <{namespace}>"
        for prefix, namespace in sorted(prefixes.items())
    )


@dataclass(frozen=True)
class EndpointClient:
    """A SPARQL endpoint client with concurrency limits and retries.

    At most ``connections`` requests are in flight per endpoint. Each task sends at most
    ``pages_per_task`` requests, which bounds the work repeated if the task is lost. Transient failures
    are retried with exponential backoff, for up to ``attempts`` attempts in total. Results are
    sorted by all variables so that pages have no overlaps or gaps; disable ``ordered`` for
    endpoints that refuse to sort large results.
    """

    transport: http.Transport = http.HttpTransport()
    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 5
    ordered: bool = True
    pages_per_task: int = 4

    def count(self, sources_df: DataFrame) -> DataFrame:
        """Refresh ``reported_count``. It is null if a row limit makes it unnecessary or ``count_error`` is set."""
        query = format_string(
            "%s\nSELECT (COUNT(*) AS ?count) WHERE {\n%s\n}", "prologue", "query_text"
        )
        requests_df = sources_df.filter("row_limit IS NULL").withColumns(
            {"page_offset": expr("0L"), "page_limit": expr("1L"), "query": query}
        )
        count = get_json_object(get("solutions", 0), "$.count.value").try_cast("bigint")
        error = when(
            count.isNull(), concat_ws(": ", "fault", "http_status", "response_body")
        )
        latest_df = top_n_per_group(
            self._send(requests_df),
            ["source_id"],
            [isnotnull("fault"), desc("fetched_at")],
            top=1,
        )
        counts_df = latest_df.select(
            "source_id", count.alias("reported_count"), error.alias("count_error")
        )
        return sources_df.drop("reported_count", "count_error").join(
            counts_df, "source_id", "left"
        )

    def fetch(self, sources_df: DataFrame, plan_df: DataFrame) -> DataFrame:
        """Fetch the planned pages and return the validated response for every attempt.

        The last page requests only the remaining rows, so the row limit is never exceeded.
        """
        variables = array_distinct(regexp_extract_all("query_text", lit(r"[?$]\w+"), 0))
        should_sort = lit(self.ordered) & (size(variables) > 0)
        order_clause = when(
            should_sort, concat_ws(" ", lit(" ORDER BY"), variables)
        ).otherwise("")
        query = format_string(
            "%s\nSELECT * WHERE {\n%s\n}%s OFFSET %s LIMIT %s",
            "prologue",
            "query_text",
            order_clause,
            "page_offset",
            "expected_rows",
        )
        return self._send(
            skew_join(plan_df, sources_df, "source_id").withColumn("query", query)
        )

    def _send(self, requests_df: DataFrame) -> DataFrame:
        """Send requests with retries. Parsing is a separate step so its parallelism scales with response size."""
        attempt_dfs = []
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            raw_df = self._answer_in_waves(requests_df)
            numbered_df = raw_df.withColumn(
                "fetch_id", monotonically_increasing_id() * self.attempts + attempt
            )
            responses_df, n_retryable = materialize_and_count(
                validate_responses(numbered_df), where=expr(_RETRY_CONDITION)
            )
            drop_materialized(raw_df)
            attempt_dfs.append(responses_df)
            if not n_retryable:
                break
            requests_df = responses_df.filter(_RETRY_CONDITION)
        return union_all(attempt_dfs).drop("endpoint", "query")

    def _answer_in_waves(self, requests_df: DataFrame) -> DataFrame:
        """Send requests in batches of one task per endpoint connection, materializing each batch before the next."""
        queue_position = (
            row_number().over(
                Window.partitionBy("endpoint").orderBy("source_id", "page_offset")
            )
            - 1
        )
        queued_df, metrics = materialize_with_metrics(
            requests_df.select(*_REQUEST_COLUMNS, queue_position.alias("turn")),
            endpoints=collect_set("endpoint"),
            n_turns=expr("coalesce(max(turn), 0) + 1"),
        )
        endpoint_index = (
            array_position(
                lit(metrics["endpoints"]).cast("array<string>"), col("endpoint")
            )
            - 1
        )
        partition_id = (
            endpoint_index * self.connections + col("turn") % self.connections
        ).cast("int")
        batch_size = self.connections * self.pages_per_task
        responses_df = materialize_sequentially(
            queued_df.filter(
                col("turn").between(batch_start, batch_start + batch_size - 1)
            )
            .repartitionById(
                max(1, len(metrics["endpoints"]) * self.connections), partition_id
            )
            .sortWithinPartitions("turn")
            .drop("turn")
            .mapInArrow(
                partial(http.send_requests, self.transport), _REQUEST_RESULT_SCHEMA
            )
            for batch_start in range(0, metrics["n_turns"], batch_size)
        )
        drop_materialized(queued_df)
        return responses_df
