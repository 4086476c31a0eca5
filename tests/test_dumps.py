"""Tests for reading and writing N-Triples."""

import gzip
import random
from collections import Counter

from graphdocs.jobs.builds import build_from_dumps
from graphdocs.jobs.dataset import RULES, VOCABULARY
from graphdocs.jobs.exchange import dump_ingest
from graphdocs.model import RAW_TRIPLE
from graphdocs.sinks.dumps import write_dump
from graphdocs.sources.dumps import parse_lines, read_dump_files
from graphdocs.workspace import small_table
from tests import brute_force
from tests.support import XSD, connect, graph, link, literal, read_published, rows


def parse_with_reference(data_dir: str) -> list[tuple]:
    lines = (
        connect(data_dir)
        .sql("SELECT line_id, line_text FROM dump_lines ORDER BY 1")
        .fetchall()
    )
    return [(line_id, *brute_force.parse_line(text)) for line_id, text in lines]


def test_parse_lines_follows_ntriples_grammar(spark):
    # The malformed lines are synthetic test data.
    expected_objects = {
        "<s><p><o>.": "o",
        "\t_:a.b <p> _:c.  # note\r": "_:c",
        r"<s> <p> <a\u0020b> .": "a b",
        r'<s> <p> "\t\"\\n\u00E9\U0001F3ED\uFEFF\'" .': "\t\"\\né🏭\ufeff'",
        '<s> <p> "# <o> ."@en-GB .': "# <o> .",
        '<s> <p> ""^^<t> .': "",
        '<s> <p> "' + r"x\n" * 30_000 + '" .': "x\n" * 30_000,
    }
    skipped = [None, "", " \t\r", " # <s> <p> <o> ."]
    rejected = [
        "<s> <p> <o>",
        "<s> <p> <o> . <s> <p> <o> .",
        "<s> <p> <o> <g> .",
        '"s" <p> <o> .',
        "<s> _:p <o> .",
        "<s> <p> <a b> .",
        r"<s> <p> <a\nb> .",
        r'<s> <p> "\x41" .',
        r'<s> <p> "\uD83C\uDFED" .',
        r'<s> <p> "\U00110000" .',
        '<s> <p> "x"@en^^<t> .',
        '<s> <p> "x"@1 .',
        "<s> <p> 7 .",
    ]
    lines_df = small_table(
        spark, zip([*expected_objects, *skipped, *rejected]), "line_text string"
    )
    assert {
        row.line_text: (row.status, row.o)
        for row in parse_lines(lines_df, VOCABULARY).collect()
    } == {
        **{line: ("triple", text) for line, text in expected_objects.items()},
        **dict.fromkeys(skipped, ("skipped", None)),
        **dict.fromkeys(rejected, ("rejected", None)),
    }


def test_dump_round_trip_preserves_graph(spark, tmp_path):
    rng = random.Random(1)

    def random_text() -> str:
        return "".join(
            rng.choices('au0 \t\r\n\x00"\\<>{}|^`#.$é\u2028\x85🏭', k=rng.randint(0, 8))
        )

    triples = [
        link(
            rng.choice([random_text(), "_:b1"]),
            random_text(),
            rng.choice([random_text(), "_:b2"]),
        )
        for _ in range(100)
    ]
    for annotation in (
        {},
        {"lang": "pt-BR"},
        {"datatype": "string"},
        {"datatype": "odd type"},
    ):
        triples += [
            literal(random_text(), random_text(), random_text(), **annotation)
            for _ in range(50)
        ]
    original_df = graph(spark, triples * 2)

    write_dump(original_df, str(tmp_path), VOCABULARY)

    parsed_df = parse_lines(read_dump_files(spark, str(tmp_path)), VOCABULARY)
    assert rows(parsed_df, *RAW_TRIPLE) == rows(
        original_df.select(*RAW_TRIPLE).distinct()
    )


def test_ingest_reads_plain_and_gzipped_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.nt").write_bytes(b"<a> <p> <o> .\r\n<a> <p>\n")
    (tmp_path / "in/b.nt.gz").write_bytes(
        gzip.compress('# header\n<b> <p> "é" .'.encode())
    )

    lines_df = dump_ingest(
        spark, "unused", f"{tmp_path}/out", dump_folder=f"{tmp_path}/in"
    )

    assert len(set(rows(lines_df, "line_id"))) == 4
    triples_df = read_published(spark, tmp_path / "out/triples")
    assert rows(triples_df, "s", "o", "o_datatype") == [
        ("a", "o", None),
        ("b", "é", f"{XSD}string"),
    ]
    assert rows(
        read_published(spark, tmp_path / "out/rejected_lines"), "file_name", "line_text"
    ) == [("a.nt", "<a> <p>")]


def test_ingest_matches_reference_parser(spark, medium_data):
    assert rows(dump_ingest(spark, medium_data)) == parse_with_reference(medium_data)


def test_build_from_dumps_deduplicates_values(spark, small_data):
    expected_triples = {
        (s, p, o, kind, *annotation)
        for _, status, s, _, p, o, kind, *annotation in parse_with_reference(small_data)
        if status == "triple"
        and kind != "bnode"
        and "wdt-" not in p
        and o.upper() != "+0000-00-00T00:00:00Z"
    }
    stored_rows = build_from_dumps(spark, small_data).collect()
    assert {row.doc_uri for row in stored_rows} == {s for s, *_ in expected_triples}
    assert Counter(
        (row.doc_uri, row.feature_value)
        for row in stored_rows
        for _ in range(row.copies)
    ) == Counter(
        (s, o)
        for s, p, o, kind, *_ in expected_triples
        if kind == "literal" and p not in RULES.excluded_features
    )
