"""Harvest code that runs in Python workers to send queries over HTTP.

This module has no other imports from the library. It is shipped with the tasks that use it, so the
library does not need to be installed on executors.
"""

import gzip
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa

# Takes an endpoint and a query. Returns (HTTP status, body), or (None, error message) if no response was received.
Transport = Callable[[str, str], tuple[int | None, str | None]]

_MAX_ERROR_BODY_BYTES = 1 << 16


@dataclass(frozen=True)
class HttpTransport:
    """A transport that POSTs queries using the SPARQL 1.1 protocol and requests JSON results."""

    timeout_seconds: float = 120
    headers: tuple[tuple[str, str], ...] = (("User-Agent", "graphdocs"),)

    def __call__(self, endpoint: str, query: str) -> tuple[int | None, str | None]:
        headers = {
            "Accept": "application/sparql-results+json",
            "Accept-Encoding": "gzip",
        }
        try:
            request = Request(
                endpoint,
                urlencode({"query": query}).encode(),
                headers | dict(self.headers),
            )
            with urlopen(request, timeout=self.timeout_seconds) as response:
                body = response.read()
                if response.headers.get("Content-Encoding") == "gzip":
                    body = gzip.decompress(body)
                return response.status, _decoded(body)
        except HTTPError as http_error:
            return http_error.code, _read_error_body(http_error)
        except (OSError, EOFError, HTTPException, ValueError, zlib.error) as error:
            return None, f"{type(error).__name__}: {error}"


def _decoded(body: bytes) -> str:
    """Decode the body as strict UTF-8, or return an error message if it is invalid.

    Lossy decoding would alter values. The error message is not valid JSON, so the request fails validation.
    """
    try:
        return body.decode()
    except UnicodeDecodeError as error:
        return f"The body is not UTF-8: {error}"


def _read_error_body(http_error: HTTPError) -> str:
    """Return the endpoint's error message (e.g. a syntax error location), falling back to the HTTP reason."""
    try:
        return http_error.read(_MAX_ERROR_BODY_BYTES).decode(errors="replace") or str(
            http_error.reason
        )
    except (OSError, HTTPException):
        return str(http_error.reason)


def send_requests(
    transport: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each row's ``query`` to its ``endpoint``, holding one response in memory at a time."""
    for batch in batches:
        for index, request in enumerate(
            batch.select(["endpoint", "query"]).to_pylist()
        ):
            status, body = transport(request["endpoint"], request["query"])
            now = datetime.now(UTC).replace(tzinfo=None)
            yield (
                batch.take([index])
                .append_column("fetched_at", pa.array([now], pa.timestamp("us")))
                .append_column("http_status", pa.array([status], pa.int32()))
                .append_column(
                    "response_body", pa.array([body], batch.field("query").type)
                )
            )
