"""Tests for published tables, keyed tables, bulk files and the jobs that update a store."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from graphdocs.jobs import upkeep
from graphdocs.jobs.dataset import RULES, table
from graphdocs.jobs.exchange import export_bulk_files
from graphdocs.operators.documents import Documents, flatten
from graphdocs.sinks.bulk import get_batch_size, read_bulk_files, write_bulk_files
from graphdocs.sinks.editions import list_versions, publish_table
from graphdocs.sinks.keyed_table import KeyedTable
from graphdocs.sinks.store import ConnectorStore, FileStore
from graphdocs.workspace import small_table
from tests.support import graph, link, literal, read_published, rows

SCHEMA = "key string, value int"


def stored_values(documents) -> dict[tuple, Counter]:
    return {
        (row.doc_uri, row.doc_type): Counter(
            (entry.feature_key, value)
            for entry in row.features or []
            if entry and entry.feature_key is not None
            for value in entry.vals or []
            if value is not None
        )
        for row in documents.collect()
    }


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        publish_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            str(tmp_path),
        )
    assert rows(read_published(spark, tmp_path)) == [(0,), (1,)]

    publish_table(read_published(spark, tmp_path).filter("id > 0"), str(tmp_path))
    assert rows(read_published(spark, tmp_path)) == [(1,)]


@pytest.mark.parametrize(
    "file_format, n_bystanders, labels",
    [("parquet", 0, ["full", "changes"]), ("json", 500, ["full", "merged", "changes"])],
)
def test_keyed_table_upsert_replaces_all_rows_for_key(
    spark, tmp_path, file_format, n_bystanders, labels
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], file_format, max_changes=4
    )
    assert keyed_table.read().isEmpty()
    writes = [
        (
            [
                ("a", 1),
                ("a", 2),
                ("b", 1),
                (None, 1),
                *((str(n), n) for n in range(n_bystanders)),
            ],
            [],
        ),
        ([("a", 3), ("c", 1), ("c", 2)], []),
        ([("c", 3), (None, 2)], ["c", "b", "unknown"]),
        ([("b", 2)], ["a"]),
        ([("b", 2)], ["a"]),
        ([], [None]),
    ]
    expected = set()
    for upserted, deleted in writes:
        keyed_table.upsert(
            small_table(spark, upserted, SCHEMA),
            delete=small_table(spark, zip(deleted), "key string"),
        )
        expected = {
            row for row in expected if row[0] not in {*deleted, *dict(upserted)}
        } | set(upserted)
        assert Counter(rows(keyed_table.read())) == Counter(expected)
    assert [version.label for version in list_versions(spark, str(tmp_path))] == labels


def test_reads_scan_at_most_two_versions_after_repeated_full_upserts(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for value in range(6):
        keyed_table.upsert(
            spark.range(1_000).selectExpr("string(id) AS key", f"{value} AS value")
        )
        assert len({Path(name).parent for name in keyed_table.read().inputFiles()}) <= 2
        assert len(list(tmp_path.iterdir())) <= 4
    assert rows(keyed_table.read().groupBy("value").count()) == [(5, 1_000)]


def read_bulk_documents(export_dir: Path) -> list[dict]:
    """Read documents from all part files recursively, as a naive loader would, and sort every list."""
    documents = []
    for path in export_dir.rglob("part-*"):
        assert (content := path.read_bytes()).endswith(b"\n") or not content
        lines = [json.loads(line) for line in content.splitlines()]
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            assert action["index"]["_id"] == document["id"]
            for values in (*document.values(), *document["features"].values()):
                if isinstance(values, list):
                    values.sort()
            documents.append(document)
    return sorted(documents, key=lambda document: document["id"])


@pytest.mark.parametrize("group_fields", [False, True])
def test_split_and_unsplit_exports_match_and_preserve_duplicates(
    spark, tmp_path, group_fields
):
    hub_triples = [
        literal("hub", f"http://a.b/{('label', 'name', 'x')[n % 3]}", f'"é\n{n}')
        for n in range(300)
    ]
    other_triples = [
        literal("class", "http://a.b/label", "Firm"),
        literal("firm", "code", "7"),
        link("bare", "near", "firm"),
    ]
    bag = graph(spark, hub_triples + other_triples).withColumn(
        "copies", expr("if(s = 'class', 400000L, 2L)")
    )
    unsplit, split = (
        Documents.of_bag(bag, replace(RULES, part_bytes=size)).nested()
        for size in (10**9, 500)
    )

    write_bulk_files(unsplit, f"{tmp_path}/whole", {}, group_fields, row_bytes=10**9)
    split_dir = Path(
        write_bulk_files(split, f"{tmp_path}/in parts", {}, group_fields, row_bytes=500)
    )
    assert len(list(split_dir.glob(f"part-{'?' * 64}.txt"))) == 2
    assert (exported := read_bulk_documents(split_dir)) == read_bulk_documents(
        tmp_path / "whole"
    )

    groups = (
        {"labelsGroup": ["Firm"] * 400_000, "namesGroup": []} if group_fields else {}
    )
    assert exported[1] == {
        "id": "class",
        "type": "none",
        "features": {"a_b:label": ["Firm"] * 400_000},
        **groups,
    }
    assert exported[3]["features"]["a_b:name"] == sorted(
        [f'"é\n{n}' for n in range(1, 300, 3)] * 2
    )


def test_connector_store_merges_document_parts_and_propagates_errors(spark, tmp_path):
    values = [f"entry {n:03}" for n in range(200)]
    triples = graph(spark, [literal("hub", "entry", value) for value in values])
    split = Documents.of_graph(triples, replace(RULES, part_bytes=500)).nested()
    ConnectorStore({"path": f"{tmp_path}/index"}, "parquet").upsert_documents(split)
    assert rows(
        spark.read.parquet(f"{tmp_path}/index").selectExpr(
            "id", "sort_array(features.entry)"
        )
    ) == [("hub", values)]
    with pytest.raises(PySparkException, match="CSV datasource doesn't support"):
        ConnectorStore({"path": f"{tmp_path}/flat"}, "csv").upsert_documents(split)


def test_export_preserves_existing_files_and_logs_superseded_version(
    spark, odd_data, tmp_path, caplog
):
    existing_files = [tmp_path / "notes.txt", tmp_path / "00000001-full/_SUCCESS"]
    for path in existing_files:
        path.parent.mkdir(exist_ok=True)
        path.touch()
    write_bulk_files(table(spark, odd_data, "stored_documents"), str(tmp_path), {})
    assert all(path.exists() for path in existing_files)
    assert f"It supersedes {tmp_path}/00000001-full" in caplog.text


def test_bulk_files_contain_complete_documents_within_batch_size(
    spark, odd_data, tmp_path
):
    documents = table(spark, odd_data, "stored_documents").drop("part", "n_parts")
    options = {"es.resource": "firms/all", "es.batch.size.entries": "7"}

    exported = {}
    for path in Path(write_bulk_files(documents, str(tmp_path), options)).glob(
        "part-*"
    ):
        lines = [json.loads(line) for line in path.read_bytes().splitlines()]
        assert len(lines) <= 2 * 7
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            assert action == {
                "index": {"_index": "firms", "_type": "all", "_id": document["id"]}
            }
            features = document["features"].items()
            exported[document["id"], document["type"]] = Counter(
                (key, v) for key, vals in features for v in vals
            )
    assert exported == stored_values(documents)

    write_bulk_files(documents.limit(1), str(tmp_path), options)
    assert (
        read_bulk_files(spark, str(tmp_path)).count()
        == len(read_bulk_documents(tmp_path))
        == 1
    )


def test_bulk_export_round_trip(spark, medium_data):
    expected = stored_values(table(spark, medium_data, "stored_documents"))
    assert Counter(
        rows(export_bulk_files(spark, medium_data).drop("file_name"))
    ) == Counter(
        (*document, *feature, copies)
        for document, values in expected.items()
        for feature, copies in (values or {(None, None): 0}).items()
    )


@pytest.mark.parametrize("size", ["0", "-1", "many"])
def test_batch_size_must_be_positive(size):
    with pytest.raises(ValueError, match="batch size"):
        get_batch_size({"es.batch.size.entries": size})


def test_upsert_timestamps_only_changed_documents_and_is_idempotent(
    spark, small_data, tmp_path
):
    outcomes = dict(
        rows(
            upkeep.upsert_documents(spark, small_data, str(tmp_path)),
            "doc_uri",
            "outcome",
        )
    )
    before = dict(
        rows(table(spark, small_data, "stored_documents"), "doc_uri", "stored_at")
    )
    after = dict(
        rows(
            FileStore(spark, f"{tmp_path}/store").documents.read(),
            "doc_uri",
            "stored_at",
        )
    )
    assert {
        (outcome, after[uri] == before.get(uri)) for uri, outcome in outcomes.items()
    } == {("kept", True), ("unchanged", True), ("replaced", False), ("inserted", False)}

    files = set(tmp_path.rglob("*"))
    rerun_outcomes = upkeep.upsert_documents(spark, small_data, str(tmp_path))
    assert set(rows(rerun_outcomes, "outcome")) == {("kept",), ("unchanged",)}
    assert set(tmp_path.rglob("*")) == files


def test_purge_leaves_exactly_the_retained_documents(spark, odd_data, tmp_path):
    first_run, second_run = (
        dict(
            rows(
                upkeep.purge_stale_documents(spark, odd_data, str(tmp_path)),
                "doc_uri",
                "outcome",
            )
        )
        for _ in range(2)
    )
    assert "purged" in first_run.values()
    assert second_run == {
        uri: outcome for uri, outcome in first_run.items() if outcome != "purged"
    }
    retained_rows = [
        row
        for row in rows(table(spark, odd_data, "stored_documents"))
        if row[0] in second_run
    ]
    assert rows(FileStore(spark, f"{tmp_path}/store").documents.read()) == retained_rows
