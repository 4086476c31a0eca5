"""Secret detection and redaction using regex patterns and a compression-based novelty test.

Identifiers reuse words from the surrounding code or common programming vocabulary, whereas credentials are random.
Each candidate in a sensitive context is therefore appended to its surrounding text and compressed with zstandard,
using a dictionary of identifiers. It is reported if the compressed size grows by nearly its full length.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from graphdocs.llm.texts import map_texts

# Kinds of findings, in tie-break order for findings with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "novel")

# Patterns reported regardless of compressibility: (regex, capture group of the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

# Patterns that mark a sensitive context: (regex, maximum characters between the match and the start of a candidate).
CONTEXT_PATTERNS = (
    # Credential keywords.
    (
        r"(?i:secret|token|passw|passphrase|pwd|credential|bearer|auth|signature|session|cookie|key)",
        40,
    ),
    # The password in a URL.
    (r"://[A-Za-z0-9_.%-]{1,64}:", 0),
    # The body of a private key.
    (r"PRIVATE KEY-----[A-Za-z0-9+/=\\ \t\r\n]*", 0),
    # Provider-specific token prefixes.
    (
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[rs]k_live_|sk-|AIza|hf_|npm_|eyJ)",
        0,
    ),
)

# Common words in source code and configuration identifiers.
IDENTIFIER_WORDS = tuple("""
    access account address admin algorithm api application argument attribute authentication authorization
    buffer builder cache callback certificate change class client config configuration connection content
    context controller cookie count create credentials current data database default delete description
    development directory encoded encryption endpoint environment error event example exception expiration
    factory field file filter format from function generate get handler hash header here identifier index
    information instance interface invalid key length list load local login manager message method name
    number object option parameter password path placeholder prefix private production property provider public
    random refresh replace repository request required resource response result secret security server service
    session settings signature source state storage store string system test timeout token type update user
    username validate validation value variable version with your
    """.split())

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}")
_CAPITALISED = re.compile(r"[A-Z][a-z]{2}")
_COMPRESSION_LEVEL = 15
_SPANS = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("secret_start", pa.int32()),
        ]
    )
)

Span = tuple[str, int, int, int]


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings that determine when a candidate counts as incompressible.

    A candidate must add at least ``min_bytes_per_char`` to the compressed size of the ``context_chars`` on either side.
    ``identifiers`` are the words in the compression dictionary; extend them with words from your own code base.
    """

    min_bytes_per_char: float = 0.75
    context_chars: int = 1_000
    identifiers: Sequence[str] = IDENTIFIER_WORDS


def find_secrets(
    docs: DataFrame, novelty: NoveltyConfig = NoveltyConfig(), text: str = "text"
) -> DataFrame:
    """Add ``secrets``, with each finding's ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start.

    The secret itself begins at ``secret_start``: an assignment's span includes its name, but only the value is
    secret. Findings of the same kind never overlap, and a ``novel`` finding is omitted if another secret covers it.
    Null and empty texts have no findings.
    """
    schema = "array<struct<kind: string, start: int, end: int, secret_start: int>>"
    return docs.withColumn(
        "secrets", map_texts(partial(_scan_texts, novelty), schema, text)
    )


def redact_secrets(
    docs: DataFrame,
    novelty: NoveltyConfig = NoveltyConfig(),
    marker: str = "<REDACTED>",
    text: str = "text",
) -> DataFrame:
    """Replace each contiguous span of secrets with one ``marker``. Nulls and texts without secrets are unchanged."""
    redacted = map_texts(partial(_redact_texts, novelty, marker), "string", text)
    return docs.withColumn(text, coalesce(redacted, text))


class _SecretScanner:
    def __init__(self, novelty: NoveltyConfig) -> None:
        self._novelty = novelty
        words = novelty.identifiers
        case_styles = [
            "_".join(words),
            "".join(map(str.capitalize, words)),
            "_".join(words).upper(),
            "-".join(words),
        ]
        dictionary = zstandard.ZstdCompressionDict(
            "\n".join(case_styles).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_content_size=False
        )
        # A raw dictionary gives matches but no letter frequencies. Reversed words supply those without adding matches.
        self._letters = " ".join(IDENTIFIER_WORDS)[::-1].encode()

    def scan(self, texts: pa.Array) -> Iterator[list[Span]]:
        """Yield the findings for each text, using a single regex prefilter to skip texts that match no pattern."""
        prefilter = "|".join(
            pattern for pattern, *_ in (*SECRET_PATTERNS.values(), *CONTEXT_PATTERNS)
        )
        for text, has_match in zip(
            texts, pc.match_substring_regex(texts, prefilter).to_pylist(), strict=True
        ):
            yield self._spans(text.as_py()) if has_match else []

    def _spans(self, text: str) -> list[Span]:
        spans = [
            (kind, *match.span(), match.start(group))
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        secret_intervals = _Intervals(_get_secret_intervals(spans))
        sensitive_intervals = _Intervals(
            [
                (match.start(), match.end() + max_distance)
                for pattern, max_distance in CONTEXT_PATTERNS
                for match in re.finditer(pattern, text, re.ASCII)
            ]
        )
        for start, end in (match.span() for match in _CANDIDATE.finditer(text)):
            if sensitive_intervals.cover(start, start) and not secret_intervals.cover(
                start, end
            ):
                if self.marginal_bytes(
                    text, start, end
                ) >= self._novelty.min_bytes_per_char * (end - start):
                    spans.append(("novel", start, end, start))
        return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    def marginal_bytes(self, text: str, start: int, end: int) -> int:
        """Return the bytes a candidate adds to its compressed context, with its own repeats removed from the context."""
        candidate = text[start:end]
        radius = self._novelty.context_chars
        context_text = f"{text[max(0, start - radius) : start]} {text[end : end + radius]}".replace(
            candidate, " "
        )
        context = self._letters + context_text.encode()
        # Capitalisation that only follows a naming convention carries no information.
        normalized = (
            candidate.lower()
            if candidate.isupper()
            else _CAPITALISED.sub(lambda m: m[0].lower(), candidate)
        )
        compress = self._compressor.compress
        return min(
            len(compress(context + variant.encode()))
            for variant in {candidate, normalized}
        ) - len(compress(context))


class _Intervals:
    """Possibly overlapping text intervals that support containment queries."""

    def __init__(self, intervals: list[tuple[int, int]]) -> None:
        intervals = sorted(intervals)
        self._starts = [start for start, _ in intervals]
        self._reach = list(accumulate((end for _, end in intervals), max, initial=-1))

    def cover(self, start: int, end: int) -> bool:
        return self._reach[bisect_right(self._starts, start)] >= end


def _get_secret_intervals(spans: list[Span]) -> list[tuple[int, int]]:
    return sorted((secret_start, end) for _, _, end, secret_start in spans)


def _scan_texts(novelty: NoveltyConfig, texts: pa.Array) -> pa.Array:
    return pa.array(list(_SecretScanner(novelty).scan(texts)), _SPANS)


def _redact_texts(novelty: NoveltyConfig, marker: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with nulls for unchanged ones to avoid serialising them back to the JVM."""
    findings = zip(texts, _SecretScanner(novelty).scan(texts), strict=True)
    return pa.array(
        [
            _redact(text.as_py(), spans, marker) if spans else None
            for text, spans in findings
        ],
        pa.string(),
    )


def _redact(text: str, spans: list[Span], marker: str) -> str:
    intervals = _get_secret_intervals(spans)
    clean_segments = [text[: intervals[0][0]]]
    redacted_end = intervals[0][1]
    for start, end in intervals:
        if start > redacted_end:
            clean_segments.append(text[redacted_end:start])
        redacted_end = max(redacted_end, end)
    return marker.join([*clean_segments, text[redacted_end:]])
