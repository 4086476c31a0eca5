"""Tests for column functions, using hand-written cases."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from graphdocs.functions.keys import feature_key, lacks_scheme, search_group
from graphdocs.functions.literals import float_text
from graphdocs.functions.text import name_key, trigrams
from graphdocs.jobs.dataset import VOCABULARY
from graphdocs.operators.quality import check_literals
from graphdocs.operators.triples import split_objects, without_predicates
from graphdocs.workspace import small_table
from tests.support import XSD, graph, link, literal, rows


def evaluate(spark, column_fn, inputs, data_type="string") -> list:
    return [
        row[0]
        for row in small_table(spark, zip(inputs), f"x {data_type}")
        .select(column_fn(col("x")))
        .collect()
    ]


def test_feature_keys(spark):
    cases = {
        "http://kb.example/v1.0": "kb_example:v1_0",
        "https://kb.example/v1_0": "kb_example:v1_0",
        "http://a.b/c?u=http://z": "a_b:c?u=http",
        "http://std.example/rdf#Type": "std_example:rdf#Type",
        "urn:x.y/z": "urn:x_y:z",
        "http://": "http:::",
    }
    assert evaluate(spark, feature_key, cases) == list(cases.values())
    assert evaluate(spark, lacks_scheme, cases) == [False] * 4 + [True] * 2


def test_search_group_matches_exact_suffix(spark):
    cases = {
        "a#label": "labelsGroup",
        "a:name": "namesGroup",
        "a:altLabel": None,
        "a:nickname": None,
    }
    assert evaluate(spark, search_group, cases) == list(cases.values())


def test_name_key_normalizes_case_and_punctuation_but_preserves_accents(spark):
    cases = {
        " ACME,  Works! ": "acme works",
        "Cafe\u0301 №7": "cafe\u0301 7",
        "工場-2": "工場 2",
        "--": "",
    }
    assert evaluate(spark, name_key, cases) == list(cases.values())


def test_trigrams_count_code_points(spark):
    assert evaluate(spark, trigrams, ["ab", "aaaa", "a𐐀bc"]) == [
        [],
        ["aaa"],
        ["a𐐀b", "𐐀bc"],
    ]


def test_float_text_rounds_from_shortest_decimal_representation(spark):
    cases = {
        2.675: "2.68",
        -1.005: "-1.01",
        -0.004: "0.00",
        1e7: "10000000.00",
        -2e23: f"-2{'0' * 23}.00",
    }
    cases |= dict.fromkeys([float("nan"), float("inf"), None])
    assert evaluate(spark, lambda x: float_text(x, 2), cases, "double") == list(
        cases.values()
    )


def test_literal_validation_requires_full_match(spark):
    valid = {
        ("integer", "+012"): (12.0, None),
        ("decimal", "5."): (5.0, None),
        ("decimal", "-.5"): (-0.5, None),
        ("boolean", "1"): (None, None),
        ("gYear", "0001"): (1.0, None),
        ("date", "1582-10-10"): (None, date(1582, 10, 10)),
        ("dateTime", "2024-02-29T23:59:59.5-14:00"): (None, date(2024, 2, 29)),
    }
    invalid = {
        "integer": ["", " 1", "1\n", "١", "1.0"],
        "decimal": [".", "1e3", "1.2.3"],
        "boolean": ["TRUE"],
        "gYear": ["0000", "99"],
        "date": ["2023-02-29", "1900-02-29", "2024-1-1", "2024-01-01Z"],
        "dateTime": [
            "2024-01-01T24:00:00",
            "2024-01-01T00:00:00+14:01",
            "+0000-00-00T00:00:00Z",
        ],
    }
    cases = [
        *valid,
        *((datatype, text) for datatype, texts in invalid.items() for text in texts),
    ]
    checked_df = check_literals(
        graph(
            spark, [literal(datatype, "p", text, datatype) for datatype, text in cases]
        ),
        VOCABULARY,
    )
    assert {
        (row.s, row.o): (row.is_valid, row.number_value, row.date_value)
        for row in checked_df.collect()
    } == {case: (case in valid, *valid.get(case, (None, None))) for case in cases}


def test_split_objects_drops_only_blank_node_objects_and_sentinel_literals(spark):
    sentinel = "+0000-00-00t00:00:00Z"
    triples = [
        link("blank", "p", "_:b"),
        literal("marker", "p", sentinel, "string"),
        link("uri", "p", sentinel),
        literal("_:subject", "p", ""),
        literal("padded", "p", f"{sentinel} ", lang="en"),
    ]
    assert rows(
        split_objects(graph(spark, triples)),
        "s",
        "object_uri",
        "literal_value",
        "datatype",
    ) == [
        ("_:subject", None, "", f"{XSD}string"),
        ("padded", None, f"{sentinel} ", VOCABULARY.lang_string),
        ("uri", sentinel, None, None),
    ]


@pytest.mark.parametrize(
    "patterns, kept",
    [
        (None, ["A.B", "axb"]),
        ([], ["A.B", "axb"]),
        ([None], ["A.B", "axb"]),
        (["a.b"], ["axb"]),
        ([""], []),
    ],
)
def test_exclusion_patterns_match_as_case_insensitive_substrings(spark, patterns, kept):
    triples_df = graph(spark, [link("a.b", p, "a.b") for p in ("A.B", "axb")])
    assert [p for (p,) in rows(without_predicates(triples_df, patterns), "p")] == kept
