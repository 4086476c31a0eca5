"""Small test cases with hand-computed expected results, independent of the reference SQL."""

import math
from datetime import datetime

import pytest

from graphdocs.jobs import audits, harvests, reasoning, schemas, search, upkeep
from graphdocs.jobs.dataset import CLASS, DIRECT, ENTITY, VOCABULARY
from tests.support import (
    SAME_AS,
    TYPE,
    XSD,
    link,
    literal,
    sparql_results_json,
    rows,
    write_dataset,
)

RDFS, OWL = VOCABULARY.rdfs, VOCABULARY.owl
NULL_SENTINEL = "+0000-00-00t00:00:00z"


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month)


def test_inference_chains_subproperties_domains_ranges_and_subclass_cycles(
    spark, tmp_path
):
    axioms = [
        ("chief", f"{RDFS}subPropertyOf", "employs"),
        ("employs", f"{RDFS}domain", "Employer"),
        ("employs", f"{RDFS}range", "Person"),
        ("Employer", f"{RDFS}subClassOf", "Agent"),
        ("Agent", f"{RDFS}subClassOf", "Employer"),
    ]
    triples = [
        link("acme", "chief", "_:kim"),
        link("acme", TYPE, "Agent"),
        literal("bolt", "chief", "Noor"),
        literal("void", "chief", NULL_SENTINEL),
        literal("text", TYPE, "Employer"),
    ]
    data_dir = write_dataset(
        spark, tmp_path, entity_triples=triples * 2, ontology_triples=axioms * 2
    )
    assert set(
        rows(
            reasoning.rdfs_inference(spark, data_dir),
            "s",
            "p",
            "o",
            "o_kind",
            "o_datatype",
        )
    ) == {
        ("acme", "employs", "_:kim", "bnode", None),
        ("acme", TYPE, "Employer", "uri", None),
        ("_:kim", TYPE, "Person", "uri", None),
        ("bolt", "employs", "Noor", "literal", f"{XSD}string"),
        ("bolt", TYPE, "Employer", "uri", None),
        ("bolt", TYPE, "Agent", "uri", None),
    }


def test_history_ignores_noop_edits_and_keeps_zero_length_periods(spark, tmp_path):
    old, new, never_added = (
        literal("acme", "name", text) for text in ("old", "new", "never")
    )
    edits = [
        (1, 2, "add", old),
        (2, 3, "delete", literal("acme", "name", "old", "string")),
        (3, 4, "delete", old),
        (0, 6, "add", old),
        (5, 5, "delete", new),
        (4, 5, "add", new),
        (6, 7, "ADD", new),
        (7, 1, "delete", never_added),
    ]
    changes = [
        (change_id, day(event_day), day(9), op, None, *triple)
        for change_id, event_day, op, triple in edits
    ]
    snapshot = [old, literal("bolt", "name", "x")]
    data_dir = write_dataset(
        spark, tmp_path, entity_triples=snapshot, triple_changes=changes * 2
    )
    assert rows(
        upkeep.triple_history(spark, data_dir),
        "o",
        "period_no",
        "valid_from",
        "valid_to",
    ) == [
        ("new", 1, day(5), day(5)),
        ("old", 1, None, day(3)),
        ("old", 2, day(6), None),
    ]


def test_search_requires_all_tokens_and_ranks_short_names_higher(spark, tmp_path):
    names = {
        "a": ("Firm", ["Acme", "Acme"]),
        "b": ("Firm", ["Acme Bolt Works"]),
        "c": ("Town", ["acme", "ACME"]),
    }
    documents = [
        (uri, doc_type, 0, 1, [("x:name", values, None)], None, None, None)
        for uri, (doc_type, values) in names.items()
    ]
    documents.append(
        ("d", "Firm", 0, 1, [("x:motto", ["Acme"], None)], None, None, None)
    )
    lookups = [
        (1, "acme", None),
        (2, "Acme", "Firm"),
        (3, "works, ACME", None),
        (4, "acme ltd", None),
        (5, " ", None),
    ]
    data_dir = write_dataset(
        spark, tmp_path, stored_documents=documents, name_lookups=lookups
    )

    # Three documents have names, with 1, 3 and 2 tokens respectively. All contain "acme"; one contains "works".
    idf_acme = math.log(1 + 0.5 / 3.5)
    idf_works = math.log(1 + 2.5 / 1.5)
    tf_a = 2.2 / (1 + 0.75)
    tf_b = 2.2 / (1 + 1.65)
    tf_c = 4.4 / (2 + 1.2)
    expected = [
        (1, 1, "c", idf_acme * tf_c),
        (1, 2, "a", idf_acme * tf_a),
        (1, 3, "b", idf_acme * tf_b),
    ]
    expected += [
        (2, 1, "a", idf_acme * tf_a),
        (2, 2, "b", idf_acme * tf_b),
        (3, 1, "b", (idf_acme + idf_works) * tf_b),
    ]
    assert rows(search.ranked_name_search(spark, data_dir)) == [
        (*hit, pytest.approx(score)) for *hit, score in expected
    ]


def test_violations_count_distinct_values_without_inference(spark, tmp_path):
    axioms = [
        ("staff", TYPE, f"{OWL}FunctionalProperty"),
        ("seat", f"{RDFS}range", f"{CLASS}Place"),
        ("staff", f"{RDFS}range", f"{XSD}integer"),
        ("Firm", f"{OWL}disjointWith", "Person"),
        ("Firm", f"{OWL}disjointWith", "Place"),
        ("Town", f"{RDFS}subClassOf", "Place"),
    ]
    triples = [
        *(literal("acme", "staff", text, "integer") for text in ("7", "07")),
        literal("acme", "seat", "Oslo"),
        link("acme", "seat", "oslo"),
        link("acme", TYPE, "Firm"),
        link("acme", TYPE, "Town"),
        link("acme", f"{DIRECT}instanceOf", "Person"),
        literal("bolt", "staff", "7"),
        literal("bolt", "staff", "7", "string"),
        literal("bolt", "staff", NULL_SENTINEL),
    ]
    data_dir = write_dataset(
        spark, tmp_path, entity_triples=triples * 2, ontology_triples=axioms * 2
    )
    assert rows(audits.ontology_violations(spark, data_dir)) == [
        ("acme", "disjoint", "Firm", 1),
        ("acme", "functional", "staff", 2),
        ("acme", "literal_object", "seat", 1),
    ]


def test_schema_drift_detects_key_and_document_type_changes(spark, tmp_path):
    xsd_string = f"{XSD}string"
    xsd_integer = f"{XSD}integer"
    triples = [
        link("acme", TYPE, "Firm"),
        literal("acme", "name", "Acme"),
        literal("acme", "staff", "seven"),
        literal("acme", "motto", "Go"),
        link("kim", TYPE, "Person"),
    ]
    firm_schema = [
        ("name", xsd_string),
        ("staff", xsd_string),
        ("staff", xsd_integer),
        ("fax", xsd_string),
        ("motto", None),
    ]
    data_dir = write_dataset(
        spark,
        tmp_path,
        entity_triples=triples,
        stored_schemas=[("Firm", firm_schema), ("Guild", None)],
    )
    assert rows(schemas.schema_drift(spark, data_dir)) == [
        ("Firm", "fax", "removed", "known", xsd_string, None),
        ("Firm", "motto", "added", "known", None, xsd_string),
        ("Firm", "staff", "retyped", "known", xsd_integer, xsd_string),
        ("Guild", None, "removed", "gone", None, None),
        ("Person", None, "added", "new", None, None),
    ]


@pytest.fixture
def two_graphs(spark, tmp_path) -> str:
    """Write five entities with values in the main and/or linked graph, and a sixth whose sameAs link is a literal."""
    values_by_entity = {
        "agree": ("12", "21"),
        "overlap": ("12", "23"),
        "conflict": ("1", "2"),
    }
    values_by_entity |= {"main": ("1", ""), "linked": ("", "1")}
    main = [
        literal(ENTITY + name, "staff", value, "integer")
        for name, (values, _) in values_by_entity.items()
        for value in values
    ]
    main += [
        literal(f"{ENTITY}unlinked", "staff", "1"),
        literal(f"{ENTITY}conflict", "floors", "2"),
    ]
    linked = [
        literal("lone", SAME_AS, f"{ENTITY}unlinked"),
        literal("lone", "crew", "1"),
    ]
    for name, (_, values) in values_by_entity.items():
        for index, value in enumerate([*values, NULL_SENTINEL]):
            resource = f"{name}{index}"
            linked += [
                link(resource, SAME_AS, ENTITY + name),
                literal(resource, "crew", value, lang="en"),
            ]
    axioms = [("crew", f"{OWL}equivalentProperty", "staff")] * 2
    return write_dataset(
        spark,
        tmp_path,
        entity_triples=main * 2,
        linked_triples=linked * 2,
        ontology_triples=axioms,
    )


def test_agreement_compares_sets_of_lexical_values(spark, two_graphs):
    result = audits.cross_graph_agreement(spark, two_graphs)
    assert rows(result, "entity_uri", "n_main", "n_linked", "n_shared", "verdict") == [
        (f"{ENTITY}agree", 2, 2, 2, "agree"),
        (f"{ENTITY}conflict", 1, 1, 0, "conflict"),
        (f"{ENTITY}linked", 0, 1, 0, "only_linked"),
        (f"{ENTITY}main", 1, 0, 0, "only_main"),
        (f"{ENTITY}overlap", 2, 2, 1, "overlap"),
    ]


def test_alignment_counts_entities_and_not_values(spark, two_graphs):
    assert rows(audits.align_properties(spark, two_graphs)) == [
        ("crew", "floors", 1, 1, 1, 2, False),
        ("crew", "staff", 3, 2, 2 / 3, 1, True),
    ]


def test_short_page_detection_uses_row_count_page_plan_and_later_pages(spark, tmp_path):
    sources = [
        (1, "entities", "counted", "q", None, 2, 3, None),
        (2, "entities", "limited", "q", 6, 2, None, None),
        (3, "entities", "uncounted", "q", None, 2, None, None),
    ]
    attempts = [
        (1, 0, 1),
        (1, 0, 2),
        (1, 1, 0),
        (1, 2, 0),
        (1, 4, 0),
        (2, 0, 1),
        (2, 2, 1),
        (2, 4, 0),
        (9, 0, None),
    ]
    pages = [
        (
            fetch_id,
            source_id,
            offset,
            2,
            day(1),
            429 if n is None else 200,
            sparql_results_json([{}] * (n or 0)),
        )
        for fetch_id, (source_id, offset, n) in enumerate(attempts)
    ]
    data_dir = write_dataset(
        spark, tmp_path, harvest_sources=sources, result_pages=pages * 2
    )
    result = harvests.failed_request_causes(spark, data_dir)
    assert rows(result, "fetch_id", "endpoint", "cause", "recovered") == [
        (0, "counted", "short", True),
        (3, "counted", "short", False),
        (5, "limited", "short", False),
        (8, None, "throttled", False),
        (None, "uncounted", "count_failed", False),
    ]
