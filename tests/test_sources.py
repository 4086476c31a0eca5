"""Tests for paginated reads from tables and endpoints. No test opens a network connection."""

import gzip
import io
from collections import Counter
from urllib.error import HTTPError
from urllib.parse import parse_qs

import pytest

from graphdocs.jobs import audits, harvests
from graphdocs.sources import http, responses
from graphdocs.sources.endpoints import EndpointClient
from graphdocs.sources.paged import (
    EndpointSource,
    HarvestError,
    read_configured,
    read_paged,
)
from graphdocs.workspace import small_table
from tests.endpoint import FakeEndpoint
from tests.support import (
    link,
    literal,
    read_published,
    raw_graph,
    rows,
    select,
    solution,
    write_dataset,
)

ENDPOINT_URL = "https://kb.example/sparql"
QUERY = "?subject ?predicate ?object"
TRIPLES = [link(f"s{n:02}", "p", "o") for n in range(25)]
EXPECTED_PAGED_ROWS = [(n // 10, f"s{n:02}") for n in range(25)]


def remote(spark, tmp_path, **faults) -> tuple[EndpointSource, FakeEndpoint]:
    endpoint = FakeEndpoint(
        [solution(triple) for triple in TRIPLES], tmp_path / "log", **faults
    )
    client = EndpointClient(endpoint, connections=2, attempts=2, pause_seconds=0)
    return (
        EndpointSource(spark, ENDPOINT_URL, QUERY, "PREFIX x: <x/>", client=client),
        endpoint,
    )


def test_retries_only_failed_requests(spark, tmp_path):
    source, endpoint = remote(spark, tmp_path, flaky=("count", 10))
    assert (
        rows(read_paged(source, page_size=10).rows, "page_no", "s")
        == EXPECTED_PAGED_ROWS
    )
    assert len(endpoint.queries) == 2 + 4
    assert (
        endpoint.queries[-1]
        == f"PREFIX x: <x/>\nSELECT * WHERE {{\n{QUERY}\n}} ORDER BY {QUERY} OFFSET 10 LIMIT 10"
    )


def test_row_limit_is_enforced_and_skips_count_query(spark, tmp_path, configure):
    source, endpoint = remote(spark, tmp_path)
    settings = {
        "endpoint": ENDPOINT_URL,
        "query": QUERY,
        "pageSize": "10",
        "limit": "13",
    }
    configure(
        {f"spark.graphdocs.source.{name}": value for name, value in settings.items()}
    )
    assert (
        rows(read_configured(spark, client=source.client).rows, "page_no", "s")
        == EXPECTED_PAGED_ROWS[:13]
    )
    assert not any("COUNT" in query for query in endpoint.queries)


@pytest.mark.parametrize(
    "faults, kept, listed, complaint",
    [
        (
            {"broken": (10,)},
            EXPECTED_PAGED_ROWS[:10] + EXPECTED_PAGED_ROWS[20:],
            [(10, "bad_status")],
            "bad_status at https://kb.example.*Busy",
        ),
        (
            {"rejected": ("count",)},
            [],
            [(None, "count_failed")],
            "rejected: 400: Syntax error",
        ),
        (
            {"cap": 5},
            [row for row in EXPECTED_PAGED_ROWS if row[1][-1] < "5"],
            [(0, "short"), (10, "short")],
            "2 requests.*too few",
        ),
    ],
)
def test_failed_request_raises_unless_on_error_is_skip(
    spark, tmp_path, configure, faults, kept, listed, complaint
):
    source, _ = remote(spark, tmp_path, **faults)
    with pytest.raises(HarvestError, match=complaint):
        read_paged(source, page_size=10)
    settings = {
        "endpoint": ENDPOINT_URL,
        "query": QUERY,
        "pageSize": "10",
        "onError": "skip",
    }
    configure(
        {f"spark.graphdocs.source.{name}": value for name, value in settings.items()}
    )
    assert (
        rows(
            harvests.paged_source_read(spark, "unused", str(tmp_path), source.client),
            "page_no",
            "s",
        )
        == kept
    )
    assert (
        rows(read_published(spark, tmp_path / "skipped_pages"), "page_offset", "cause")
        == listed
    )


def test_row_limit_allows_only_last_non_empty_page_to_be_partial(spark, tmp_path):
    assert (
        rows(
            read_paged(remote(spark, tmp_path)[0], page_size=10, row_limit=50).rows,
            "page_no",
            "s",
        )
        == EXPECTED_PAGED_ROWS
    )
    capped = read_paged(
        remote(spark, tmp_path, cap=4)[0], page_size=10, row_limit=50, on_error="skip"
    )
    assert rows(capped.failures, "page_offset", "cause") == [
        (0, "short"),
        (10, "short"),
    ]


def test_rejected_request_is_not_retried(spark, tmp_path):
    source, endpoint = remote(spark, tmp_path, rejected=(0,), flaky=(10,))
    result = read_paged(source, page_size=10, row_limit=20, on_error="skip")
    assert endpoint.offsets == [0, 10, 10]
    assert rows(result.failures) == [
        (0, 0, ENDPOINT_URL, QUERY, "rejected", 400, "Syntax error")
    ]


def test_harvest_reads_remote_and_local_sources_within_connection_limits(
    spark, tmp_path
):
    other_url = "HTTP://other.example/sparql"
    sources = [
        (0, "entities", ENDPOINT_URL, QUERY, None, 2, 999, None),
        (1, "enrichments", other_url, QUERY, None, 4, None, None),
        (2, "entities", "entity_triples", QUERY, None, 2, None, ["SECRET"]),
        *((n, "entities", "entity_triples", QUERY, 1, 2, None, None) for n in (3, 4)),
        (5, "entities", "nowhere", QUERY, None, 2, None, None),
        (6, "entities", ENDPOINT_URL, QUERY, None, 0, None, None),
    ]
    triples = [
        literal("a", "name", "A"),
        literal("b", "name", "B"),
        literal("b", "secret", "x"),
    ]
    data_dir = write_dataset(
        spark,
        tmp_path,
        harvest_sources=sources,
        entity_triples=triples,
        linked_triples=[],
        uri_prefixes=[],
    )
    endpoint = FakeEndpoint(
        [solution(triple) for triple in TRIPLES], tmp_path / "log", cap=3
    )
    client = EndpointClient(endpoint, connections=2, attempts=1, pages_per_task=3)

    outcomes = harvests.harvest_live_endpoints(spark, data_dir, str(tmp_path), client)
    assert rows(outcomes, "source_id", "status", "n_solutions") == [
        (0, "complete", 25),
        (1, "incomplete", 19),
        (2, "complete", 3),
        (3, "complete", 1),
        (4, "complete", 1),
        (5, "rejected", 0),
        (6, "rejected", 0),
    ]
    harvested = read_published(spark, tmp_path / "triples")
    assert rows(harvested.filter("p <> 'p'"), "s", "p", "copies") == [
        ("a", "name", 3),
        ("b", "name", 1),
    ]
    assert rows(harvested.filter("p = 'p'").groupBy("source_group").sum("copies")) == [
        ("enrichments", 19),
        ("entities", 25),
    ]

    requests_per_task = Counter(
        (request["stage"], request["endpoint"], request["task"])
        for request in endpoint.requests
    )
    assert max(requests_per_task.values()) == 3
    assert max(Counter(task[:2] for task in requests_per_task).values()) == 2


def test_validate_responses_classifies_faults(spark):
    valid_body = '{"results": {"bindings": []}}'
    cases = [
        (200, f" {valid_body}\r\n", None),
        (None, valid_body, "no_response"),
        (429, "", "throttled"),
        (404, valid_body, "rejected"),
        (302, valid_body, "bad_status"),
        *(
            (200, body, "bad_body")
            for body in (
                None,
                "",
                "null",
                "7",
                f"[{valid_body}]",
                valid_body[:-1],
                f"{valid_body} junk",
            )
        ),
        (200, valid_body + ', {"end_of_body": true}] junk', "bad_body"),
        *(
            (200, body, "no_results")
            for body in ("{}", '{"results": 5}', '{"results": {"bindings": {}}}')
        ),
    ]
    responses_df = small_table(
        spark, cases, "http_status int, response_body string, expected string"
    )
    assert (
        rows(
            responses.validate_responses(responses_df).filter("NOT fault <=> expected"),
            "response_body",
            "fault",
        )
        == []
    )


@pytest.mark.parametrize(
    "settings, expected",
    [
        ({"pageSize": "10"}, EXPECTED_PAGED_ROWS),
        ({"pageSize": "10", "limit": "13"}, EXPECTED_PAGED_ROWS[:13]),
        ({"limit": "99"}, [(0, s) for _, s in EXPECTED_PAGED_ROWS]),
        ({"limit": "0"}, []),
    ],
)
def test_reads_table_source_from_session_config(
    spark, tmp_path, configure, settings, expected
):
    raw_graph(spark, TRIPLES).repartition(3).write.parquet(f"{tmp_path}/graph")
    configure(
        {
            f"spark.graphdocs.source.{name}": value
            for name, value in {"endpoint": "graph", **settings}.items()
        }
    )
    assert rows(read_configured(spark, str(tmp_path)).rows, "page_no", "s") == expected


def test_source_endpoint_is_required(spark):
    with pytest.raises(ValueError, match="spark.graphdocs.source.endpoint"):
        read_configured(spark)


@pytest.mark.parametrize(
    "settings", [{"page_size": 0}, {"row_limit": -1}, {"on_error": "ignore"}]
)
def test_invalid_settings_are_rejected(spark, tmp_path, settings):
    with pytest.raises(ValueError):
        read_paged(remote(spark, tmp_path)[0], **settings)


def test_http_posts_query_and_decompresses_response(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.get_method(), timeout) == (
            ENDPOINT_URL,
            "POST",
            7,
        )
        assert parse_qs(request.data.decode()) == {"query": ["?é & ?b"]}
        assert request.get_header("Accept") == "application/sparql-results+json"
        response = io.BytesIO(gzip.compress("é".encode()))
        response.status, response.headers = 200, {"Content-Encoding": "gzip"}
        return response

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http.HttpTransport(7)(ENDPOINT_URL, "?é & ?b") == (200, "é")


def test_non_utf8_body_is_reported_as_error(monkeypatch):
    response = io.BytesIO(b'{"results": {"bindings": ["\xe9"]}}')
    response.status, response.headers = 200, {}
    monkeypatch.setattr(http, "urlopen", lambda request, timeout: response)
    assert http.HttpTransport()(ENDPOINT_URL, QUERY)[1].startswith(
        "The body is not UTF-8"
    )


@pytest.mark.parametrize(
    "error, expected",
    [
        (HTTPError(ENDPOINT_URL, 503, "Busy", {}, None), (503, "Busy")),
        (
            HTTPError(
                ENDPOINT_URL, 400, "Bad Request", {}, io.BytesIO(b"No such prefix")
            ),
            (400, "No such prefix"),
        ),
        (TimeoutError("timed out"), (None, "TimeoutError: timed out")),
    ],
)
def test_http_errors_are_returned_as_responses(monkeypatch, error, expected):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(http, "urlopen", failing_urlopen)
    assert http.HttpTransport()(ENDPOINT_URL, QUERY) == expected


@pytest.mark.parametrize(
    "job, listing, columns, view, condition",
    [
        (
            harvests.decode_result_pages,
            "quarantine",
            "fetch_id",
            "attempts",
            "solutions IS NULL",
        ),
        (
            harvests.page_fault_audit,
            "pages_to_fetch",
            "source_id, page_offset",
            "page_fault_audit",
            "status <> 'ok'",
        ),
        (
            audits.literal_validation,
            "invalid_literals",
            "triple_id",
            "literal_validation",
            "NOT is_valid",
        ),
    ],
)
def test_jobs_quarantine_invalid_records(
    spark, odd_data, tmp_path, job, listing, columns, view, condition
):
    job(spark, odd_data, str(tmp_path))
    expected = select(
        odd_data, view, f"SELECT {columns} FROM {view} WHERE {condition} ORDER BY ALL"
    )
    assert expected
    assert (
        rows(read_published(spark, tmp_path / listing), *columns.split(", "))
        == expected
    )


def test_rejected_sources_are_reported_with_reason(spark, odd_data, tmp_path):
    planned = set(rows(harvests.page_plan(spark, odd_data, str(tmp_path)), "source_id"))
    rejected = read_published(spark, tmp_path / "rejected_sources")
    assert set(rows(rejected, "reason")) == {
        ("negative total",),
        ("page size below 1",),
    }
    assert planned.isdisjoint(rows(rejected, "source_id"))
