"""Tests for license detection against brute force and on notices reworded for testing."""

import random
import re

import pytest

from graphdocs.llm.jobs import license_findings
from graphdocs.llm.license_templates import NOTICES, Template
from graphdocs.llm.licenses import find_licenses, inverse_document_frequencies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)
from tests.support import executed_plan

FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT = re.sub(r"[\[\]]", "", NOTICES[0].wording)


def brute_force_findings(text: str | None) -> tuple:
    words = [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]
    matches = [
        (start, label)
        for phrase, label in FAMILIES.items()
        for phrase_words in [phrase.split()]
        for start, word in enumerate(words)
        if word == phrase_words[0]
        and words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_matches(spark, texts, templates=NOTICES) -> list[list[tuple]]:
    matches_per_doc = collect_by_doc_id(
        find_licenses(documents(spark, texts), templates), "licenses"
    )
    return [
        [(match["label"], match["start"], match["score"]) for match in matches]
        for matches in matches_per_doc
    ]


def test_job_finds_all_license_family_mentions_without_python_udf_or_shuffle(
    spark, small_data, tmp_path
):
    fragments = [
        "GNU General",
        "public",
        "License",
        "Apache",
        "cc",
        "CC-BY",
        "by",
        "MIT",
        "mİt",
        "licenseé",
        "\n",
        "_",
    ]
    rng = random.Random(1)
    random_texts = [
        " ".join(rng.choices(fragments, k=rng.choice([1, 2, 4, 60])))
        for _ in range(300)
    ]
    long_texts = ["word " * 100_000 + "MIT License", "cc by " * 3_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_texts,
        *column(small_data, "documents", "text"),
    ]
    result = license_findings(
        spark, write_corpus(tmp_path, documents=documents(spark, texts))
    )
    findings = collect_by_doc_id(
        result,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    assert [row[:5] for row in findings] == [
        brute_force_findings(text) for text in texts
    ]
    for *_, base_labels, labels, score in findings:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert score == bool(labels)
    assert not re.search("Exchange|Python|from_json", executed_plan(result))


def test_each_notice_matches_only_its_own_template(spark):
    texts = [
        f"{generate_text(1, 7)} /* {notice.wording.upper()} */" for notice in NOTICES
    ]
    assert collect_matches(spark, texts) == [
        [(notice.label, 7, 1)] for notice in NOTICES
    ]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark):
    reworded = MIT.replace(
        "associated documentation files", "all the papers that come with it"
    )
    truncated = MIT.partition(", including")[0]
    texts = [
        reworded,
        MIT.replace("free of charge", "for a fee"),
        f"{MIT} {generate_text(2, 20)} {MIT}",
        truncated[:50],
    ]
    reworded_matches, missing_phrase_matches, repeated_matches, truncated_matches = (
        collect_matches(spark, texts)
    )
    assert [label for label, *_ in reworded_matches] == [
        "mit"
    ] and 0.8 < reworded_matches[0][2] < 1
    assert missing_phrase_matches == truncated_matches == []
    assert [start for _, start, _ in repeated_matches] == [
        0,
        len(re.findall(r"\w+", MIT)) + 20,
    ]


def test_custom_templates_support_single_and_repeated_words(spark):
    templates = [Template("single", "Copyleft"), Template("double", "very very free")]
    assert collect_matches(spark, ["copyleft, very very very free"], templates) == [
        [("single", 0, 1), ("double", 2, 1)]
    ]
    with pytest.raises(ValueError, match="needs a word"):
        find_licenses(documents(spark, []), [Template("blank", "...")])


def test_idf_is_computed_over_all_documents(spark):
    idf = inverse_document_frequencies(
        documents(spark, ["by by cc", "By", None]), ["by", "cc", "gnu"]
    )
    assert 1 < idf["by"] < idf["cc"] < idf["gnu"]
