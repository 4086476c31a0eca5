"""Tests for secret detection and redaction. All credentials are fake; most come from a seeded RNG."""

import hashlib
import random
import re
import string

import pytest

from graphdocs.llm.jobs import secret_findings
from graphdocs.llm.secrets import NoveltyConfig, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def random_string(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_findings(text: str | None) -> tuple:
    text = text or ""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(
                SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII
            )
            if len(m[2]) >= 12
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = sorted(
        (
            (kind, *span)
            for kind, kind_spans in spans_by_kind.items()
            for span in kind_spans
        ),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def novel(
    spark, texts: list[str], config: NoveltyConfig = NoveltyConfig()
) -> list[list[str]]:
    spans_per_doc = collect_by_doc_id(
        find_secrets(documents(spark, texts), config), "secrets"
    )
    return [
        [text[span["start"] : span["end"]] for span in spans if span["kind"] == "novel"]
        for text, spans in zip(texts, spans_per_doc, strict=True)
    ]


def test_job_reports_all_pattern_matches_with_code_point_offsets(
    spark, medium_data, tmp_path
):
    fragments = [
        "TOKEN",
        "api_key",
        "toKen",
        "=",
        ": '",
        '" = ',
        " ",
        "🙂",
        "AKIA",
        "0123456",
        "abcdef01",
        "XYZ9",
    ]
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "é " * 800_000 + "f" * 16,
        *column(medium_data, "documents", "text"),
    ]
    result = secret_findings(
        spark, write_corpus(tmp_path, documents=documents(spark, texts))
    )
    findings = [
        (
            *summary,
            ",".join(span for span in spans.split(",") if not span.startswith("novel")),
        )
        for *summary, spans in collect_by_doc_id(
            result, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
        )
    ]
    assert findings == [reference_findings(text) for text in texts]
    assert all(sum(row[kind] for row in findings) > 10 for kind in range(3))


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    texts = [f'é token = "{"0a" * 8}"', f"AKIA{'Z' * 14}TOKEN={'x' * 12}"]
    result = secret_findings(
        spark, write_corpus(tmp_path, documents=documents(spark, texts))
    )
    expected_spans = ["assign:2:27,hex:11:27", "access:0:23,assign:18:36"]
    assert collect_by_doc_id(result, "base_sha256") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    redacted = collect_by_doc_id(redact_secrets(documents(spark, texts)), "text")
    assert redacted == ['é token = "<REDACTED>"', "<REDACTED>=<REDACTED>"]


@pytest.mark.parametrize(
    "before, prefix, after",
    [
        ("Authorization: Bearer ", "", "\n"),
        ("the signing key is ", "", ". Keep it safe."),
        ("postgres://admin:", "", "@db.example/main"),
        ("see ", "ghp_", " here"),
        (
            "-----BEGIN PRIVATE KEY-----\n" + "A" * 64 + "\n",
            "",
            "\n-----END PRIVATE KEY-----",
        ),
    ],
)
def test_flags_random_strings_in_sensitive_contexts_as_novel(
    spark, before, prefix, after
):
    secrets = [prefix + random_string(seed, 20 + 2 * seed) for seed in range(20)]
    texts = [
        f"{generate_text(seed, 10 * seed)} {before}{secret}{after}"
        for seed, secret in enumerate(secrets)
    ]
    assert novel(spark, texts) == [[secret] for secret in secrets]


def test_ignores_identifiers_in_sensitive_contexts_and_random_strings_elsewhere(spark):
    identifiers = [
        "getAccessTokenFromEnvironment",
        "YOUR_API_KEY_GOES_HERE",
        "MAX_RETRY_BACKOFF_MILLIS",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/share/ca-certificates",
        "responsibilities",
        "x" * 40,
    ]
    texts = [
        *(f"the key {identifier} is read" for identifier in identifiers),
        f"order number {random_string(1, 30)}",
    ]
    assert novel(spark, texts) == [[]] * len(texts)


def test_context_and_known_identifiers_suppress_novelty_but_repetition_does_not(spark):
    left = random_string(2, 12)
    right = random_string(3, 12)
    text = f"key {left}_{right}"
    assert novel(
        spark, [text, f"{left} and {right} make the {text}", f"{text} {text}"]
    ) == [[text[4:]], [], [text[4:]] * 2]
    assert novel(spark, [text], NoveltyConfig(identifiers=[left, right])) == [[]]


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    text_with_secrets = f"é password={'0a' * 10}XY then AKIA{'Z' * 16}"
    redacted = collect_by_doc_id(
        redact_secrets(documents(spark, [text_with_secrets, *EDGE_CASE_TEXTS])), "text"
    )
    assert redacted == ["é password=<REDACTED> then <REDACTED>", *EDGE_CASE_TEXTS]
    assert not any(
        collect_by_doc_id(find_secrets(documents(spark, redacted)), "secrets")
    )
