"""Tests for contamination search against brute force, and for the job against its reference SQL."""

import random
import re

import pytest

from graphdocs.llm.decontamination import find_contamination
from graphdocs.llm.jobs import benchmark_overlap
from graphdocs.llm.sql import BENCHMARK_OVERLAP
from graphdocs.workspace import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)
from tests.support import connect, executed_plan, rows

RESULT_COLUMNS = ("n_words", "hit_words", "item_ids")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return small_table(spark, items, "item_id bigint, text string")


def test_job_matches_reference_sql_without_shuffle(spark, medium_data):
    result = benchmark_overlap(spark, medium_data)
    expected = connect(medium_data).sql(BENCHMARK_OVERLAP)
    assert result.columns == expected.columns
    assert rows(result) == sorted(expected.fetchall())
    assert 0 < result.filter("contaminated").count() < 100
    assert "Exchange" not in executed_plan(result)


@pytest.mark.parametrize(
    "length, slice_bytes", [(10, 10**6), (10, 500), (4, 10**6), (1, 10**6)]
)
def test_matches_brute_force_on_small_vocabulary(spark, length, slice_bytes):
    rng = random.Random(4)
    items = [(n, generate_text(n, rng.randint(7, 25), "ab", 1)) for n in range(20)]
    items += [
        (100, "two, words!"),
        (100, "ONE"),
        (None, "12 345"),
        (9, None),
        (10, " . "),
        (21, "kelvin"),
        *items[:2],
    ]
    texts = EDGE_CASE_TEXTS + [
        generate_text(100 + n, rng.choice([3, 9, 10, 11, 40, 400]), "aAb", 1)
        for n in range(60)
    ]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), length, slice_bytes
    )
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == [
        brute_force_search(text, items, length) for text in texts
    ]


def test_ngrams_do_not_cross_document_boundaries(spark):
    words = generate_text(5, 10).split()
    docs = documents(spark, [" ".join(words[:6]), " ".join(words[6:])]).coalesce(1)
    assert collect_by_doc_id(
        find_contamination(docs, benchmark(spark, [(1, " ".join(words))])), "hit_words"
    ) == [[], []]


def test_finds_passage_at_end_of_very_long_text(spark):
    passage = generate_text(6, 12)
    result = find_contamination(
        documents(spark, ["xy " * 700_000 + passage]), benchmark(spark, [(3, passage)])
    )
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == [
        (700_012, list(range(700_000, 700_012)), ["3"])
    ]


def test_empty_benchmark_yields_no_matches(spark):
    result = find_contamination(documents(spark, ["a b", None]), benchmark(spark, []))
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == [(2, [], []), (0, [], [])]
