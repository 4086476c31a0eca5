"""Tests for nested records, documents and enrichment hooks."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from graphdocs.jobs.dataset import RULES, VOCABULARY
from graphdocs.operators.documents import (
    Documents,
    compute_document_sizes,
    flatten,
    summarize_documents,
)
from graphdocs.operators.enrichment import (
    AdditiveHook,
    HookError,
    get_triples_added_by_hooks,
    apply_hooks,
    make_inverse_links_hook,
    union_source_groups,
)
from graphdocs.operators.records import (
    describe_properties,
    nest_records,
    extract_record_literals,
)
from graphdocs.operators.triples import count_copies
from tests.support import TYPE, XSD, graph, link, literal, rows


@pytest.fixture(scope="module")
def with_register(spark):
    """A graph with two small subjects and one large enough to split into many parts of a few kilobytes."""
    register_triples = [
        literal("register", f"http://a.b/p{n % 3}", f"entry {n}") for n in range(900)
    ]
    small_subject_triples = [
        literal("firm", "http://a.b/name", "Acme", lang="en"),
        literal("firm", "https://a.b/name", "Acme"),
        literal("firm", "https://a.b/name", "Acme", "string"),
        literal("firm", "http://a.b/code", "7"),
        link("firm", TYPE, "B"),
        link("firm", TYPE, "A"),
        link("bare", "http://a.b/near", "firm"),
    ]
    return graph(
        spark,
        [
            *register_triples,
            *register_triples[:10],
            link("register", TYPE, "Register"),
            *small_subject_triples,
        ],
    )


def test_documents_merge_duplicate_feature_keys_and_keep_subjects_without_values(
    with_register,
):
    nested = Documents.of_graph(with_register.filter("s <> 'register'"), RULES).nested()
    assert rows(nested) == [
        ("bare", "none", 0, 1, []),
        ("firm", "A", 0, 1, [("a_b:code", ["7"], [1]), ("a_b:name", ["Acme"], [2])]),
    ]


def test_large_document_is_split_without_data_loss(with_register):
    documents = Documents.of_graph(with_register, replace(RULES, part_bytes=4_000))
    nested = documents.nested()

    parts = [row for row in nested.collect() if row.n_parts > 1]
    assert len(parts) > 10
    assert sorted((row.part, row.n_parts) for row in parts) == [
        (part, len(parts)) for part in range(len(parts))
    ]
    assert {(row.doc_uri, row.doc_type) for row in parts} == {("register", "Register")}
    assert max(sum(len(feature.vals) for feature in row.features) for row in parts) < 90
    assert rows(flatten(nested)) == rows(documents.flat())
    assert rows(summarize_documents(flatten(nested))) == rows(
        summarize_documents(documents.flat())
    )
    assert rows(compute_document_sizes(nested)) == rows(
        summarize_documents(documents.flat()).drop("content")
    )


def test_empty_parts_are_kept_but_produce_no_feature_rows(spark):
    triples = graph(spark, [literal("essay", "text", "long " * 100)])
    nested = Documents.of_graph(triples, replace(RULES, part_bytes=200)).nested()
    assert rows(nested, "part", "n_parts") == [(0, 3), (1, 3), (2, 3)]
    assert rows(flatten(nested)) == [("essay", "none", "text", "long " * 100, 1)]


def test_duplicate_values_are_stored_as_counts(with_register):
    counted_triples = count_copies(with_register).withColumn(
        "copies", expr("if(s = 'firm', 1000000000000, 1)")
    )
    nested = Documents.of_bag(counted_triples, RULES).nested()
    assert rows(flatten(nested).filter("doc_uri = 'firm'"), "copies") == [
        (10**12,),
        (2 * 10**12,),
    ]


def test_large_record_is_split_without_data_loss(with_register):
    split_records = nest_records(with_register, VOCABULARY, part_bytes=4_000)
    assert split_records.count() > 10
    property_stats = rows(describe_properties(split_records))
    assert property_stats == rows(
        describe_properties(nest_records(with_register, VOCABULARY))
    )
    assert sum(row[3] for row in property_stats) == with_register.count()


def test_extract_record_literals_preserves_predicates(with_register):
    records = extract_record_literals(
        nest_records(with_register.filter("s = 'firm'"), VOCABULARY)
    )
    properties = records.first().properties
    assert properties[TYPE] == []
    assert properties["https://a.b/name"] == [(None, ("Acme", f"{XSD}string", None), 2)]


def test_each_hook_receives_output_of_previous_hook(spark):
    def rename_predicate(triples):
        return triples.withColumn("p", F.replace("p", lit("child"), lit("owns")))

    triples = graph(
        spark,
        [link("a", "parent", "b"), link("b", "owns", "a"), link("c", "parent", "b")],
    )
    hooks = [
        make_inverse_links_hook("parent", "child"),
        rename_predicate,
        make_inverse_links_hook("owns", "ownedBy"),
    ]
    expected_added = [("a", "ownedBy", "b"), ("b", "owns", "c"), ("c", "ownedBy", "b")]
    assert (
        rows(get_triples_added_by_hooks(triples, hooks), "s", "p", "o")
        == expected_added
    )
    assert set(rows(apply_hooks(triples, hooks), "s", "p", "o")) == {
        *expected_added,
        *rows(triples, "s", "p", "o"),
    }
    assert get_triples_added_by_hooks(triples, []).isEmpty()


@pytest.mark.parametrize(
    "hook",
    [
        lambda triples: triples.drop("o_lang"),
        lambda triples: triples.withColumn("o", lit(1)),
        lambda triples: None,
        AdditiveHook(lambda triples: triples.withColumn("extra", lit(""))),
    ],
)
def test_hook_output_must_match_triple_schema(with_register, hook):
    with pytest.raises(HookError):
        apply_hooks(with_register, [hook])
    with pytest.raises(HookError):
        get_triples_added_by_hooks(with_register, [hook])


def test_missing_enrichments_leave_entities_unchanged(with_register):
    entities = count_copies(with_register)
    assert rows(union_source_groups(entities, None).drop("source_group")) == rows(
        entities
    )
