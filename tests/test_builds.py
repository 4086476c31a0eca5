"""Tests for job specs, end-to-end builds and the CLI."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest
import yaml
from pyspark.sql import DataFrameWriter

from graphdocs.cli import main
from graphdocs.config import ConfigError
from graphdocs.operators.documents import flatten
from graphdocs.operators.enrichment import HookError, make_linked_labels_hook
from graphdocs.operators.schemas import flatten_schemas
from graphdocs.plans.build import run_build
from graphdocs.plans.spec import load_spec
from graphdocs.sinks.editions import list_versions
from graphdocs.sinks.store import FileStore
from graphdocs.sources.endpoints import EndpointClient
from graphdocs.sources.paged import HarvestError
from graphdocs.vocabulary import Vocabulary
from tests.endpoint import FakeEndpoint
from tests.support import link, literal, read_published, raw_graph, rows, solution

W3C = Vocabulary()
SOURCE_TRIPLES = [
    link("x/acme", W3C.type, "x/Firm"),
    link("x/acme", "x/seat", "x/town"),
    literal("x/acme", "http://a.b/name", "Acme"),
    literal("x/acme", "http://a.b/Secret", "dropped by its pattern"),
    literal("x/acme", "http://a.b/since", "left out of documents"),
    link("x/bolt", W3C.type, "x/Firm"),
    link("x/bolt", "x/seat", "x/town"),
    literal("x/town", W3C.label, "Town", lang="en"),
]
MEMBERS_QUERY = "?subject rdf:type x:Firm . ?subject ?predicate ?object"
NEIGHBOURS_QUERY = """
    ?firm rdf:type x:Firm .
    ?firm ?via ?subject .
    ?subject ?predicate ?object .
"""
LABEL_KEY = "www_w3_org:2000:01:rdf-schema#label"
EXPECTED_DOCUMENTS = [
    ("x/acme", "x/Firm", "a_b:name", "Acme", 1),
    ("x/bolt", "x/Firm", None, None, 0),
    ("x/town", "none", LABEL_KEY, "Town", 2),
]
EXPECTED_SCHEMAS = [
    ("none", LABEL_KEY, W3C.lang_string),
    ("x/Firm", "a_b:name", W3C.string),
]


def write_spec(
    base_dir: Path, source: dict | None = None, store: dict | None = None, **sections
) -> Path:
    default_source = {
        "endpoint": str(base_dir / "graph"),
        "prefixes": {"rdf": W3C.rdf, "x": "x/"},
        "queries": [{"q": MEMBERS_QUERY}, {"q": NEIGHBOURS_QUERY}],
        "exclude.predicate.patterns": ["SECRET"],
    }
    default_store = {
        "path": str(base_dir / "store"),
        "exclude.features": ["http://a.b/since"],
    }
    spec = {
        "entities": [default_source | (source or {})],
        "store": default_store | (store or {}),
        **sections,
    }
    (base_dir / "spec.yaml").write_text(yaml.safe_dump(spec))
    return base_dir / "spec.yaml"


@pytest.fixture
def folder(spark, tmp_path) -> Path:
    raw_graph(spark, SOURCE_TRIPLES * 2).write.parquet(str(tmp_path / "graph"))
    return tmp_path


def read_store_contents(store: FileStore) -> tuple[list, list]:
    return rows(flatten(store.documents.read())), rows(
        flatten_schemas(store.schemas.read())
    )


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"source": {"partitionSize": 0}}, "'partitionSize' must be at least 1"),
        ({"source": {"partitionSize": True}}, "must be a whole number"),
        (
            {"source": {"queries": [{"q": MEMBERS_QUERY, "limit": -1}]}},
            r"queries\[0\]: 'limit' must be at least 0",
        ),
        ({"source": {"queries": []}}, "at least one query"),
        (
            {"source": {"queries": [{"q": "?subject ?predicate ?thing"}]}},
            r"does not bind \?object",
        ),
        (
            {"source": {"queries": [{"q": "?subject ?predicate ?object . ?a ?b ?c"}]}},
            "share no variable",
        ),
        ({"source": {"prefixes": {"x": "x/"}}}, "unknown prefix 'rdf'"),
        ({"source": {"endpoint": None}}, "'endpoint' is required"),
        ({"source": {"exclude.predicate.patterns": "secret"}}, "must be a list"),
        ({"store": {"exclude.feature": []}}, "'exclude.feature' is unknown"),
        (
            {"store": {"elasticsearch.hadoop": {"es.nodes": ["a"]}}},
            "'es.nodes' must be a text",
        ),
        ({"requests": {"onError": "ignore"}}, "must be one of fail, skip"),
        (
            {"hooks": [{"use": "no.such:hook"}]},
            "must be inverseLinks, linkedLabels or a module:function",
        ),
        (
            {"hooks": [{"use": "inverseLinks", "predicate": "x/seat"}]},
            r"hooks\[0\]: 'inverse' is required",
        ),
        ({"extends": "spec.yaml"}, "'extends' is unknown"),
    ],
)
def test_invalid_spec_is_rejected_with_error_location(tmp_path, change, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load_spec(write_spec(tmp_path, **change))


def test_spec_loads_from_url_and_applies_defaults(tmp_path):
    spec = load_spec(write_spec(tmp_path).as_uri())
    assert [(source.page_size, source.row_limit) for source in spec.sources] == [
        (1_000, None)
    ] * 2
    assert (spec.on_error, spec.rules.vocabulary) == ("fail", W3C)


def test_build_requires_readable_spec(spark, tmp_path, capsys):
    with pytest.raises(ConfigError, match="job spec is required"):
        run_build(spark, None)
    with pytest.raises(SystemExit):
        main(["build"])
    assert main(["build", str(tmp_path / "absent.yaml")]) == 1
    assert "Cannot read the job spec" in capsys.readouterr().err


def test_cli_build_is_idempotent(spark, folder, caplog):
    spec = write_spec(folder, store={"elasticsearch.hadoop": {"compression": "gzip"}})
    for _ in range(2):
        assert main(["build", str(spec)]) == 0
        assert read_store_contents(FileStore(spark, str(folder / "store"))) == (
            EXPECTED_DOCUMENTS,
            EXPECTED_SCHEMAS,
        )
    expected_log = (
        "graphdocs.plans.build",
        logging.INFO,
        "Harvested 8 entity triples and 0 enrichment triples",
    )
    assert expected_log in caplog.record_tuples
    for resource in ("kg/subjects", "schemas/kg%3Asubjects"):
        assert list((folder / "store" / resource).glob("*/*.gz.parquet"))


def test_cli_lists_and_runs_jobs(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "page_plan " in capsys.readouterr().out
    assert main(["run", "page_plan", small_data, "--output-dir", str(tmp_path)]) == 0
    assert {path.name for path in tmp_path.iterdir()} == {"rejected_sources", "result"}


def test_cli_passes_parameters_to_job(spark, small_data, tmp_path, capsys):
    command = [
        "run",
        "exclude_predicates",
        small_data,
        "--output-dir",
        str(tmp_path),
        "--set",
    ]
    assert main([*command, "patterns=[x, '']"]) == 0
    assert read_published(spark, tmp_path / "result").isEmpty()
    assert main([*command, "pattern=x"]) == 1
    assert "no parameter pattern; it has patterns" in capsys.readouterr().err


def test_build_resumes_after_document_write_failure_without_rereading_sources(
    spark, folder, monkeypatch
):
    initial_store = run_build(
        spark, write_spec(folder, {"queries": [{"q": NEIGHBOURS_QUERY, "limit": 1}]})
    ).store
    initial_documents = [("x/town", "none", LABEL_KEY, "Town", 1)]
    spec = write_spec(folder)

    def failing_upsert(store, documents):
        store.documents.upsert(
            documents.filter("if(size(features) = 0, raise_error('stopped'), true)")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(FileStore, "upsert_documents", failing_upsert)
        run_build(spark, spec)
    assert read_store_contents(initial_store) == (initial_documents, EXPECTED_SCHEMAS)

    raw_graph(spark, []).write.mode("overwrite").parquet(str(folder / "graph"))
    report = run_build(spark, spec)
    assert report.resumed
    assert read_store_contents(report.store) == (EXPECTED_DOCUMENTS, EXPECTED_SCHEMAS)


def test_resume_false_ignores_harvest_of_interrupted_build(spark, tmp_path):
    spec = write_spec(tmp_path, entities=[])
    run_build(spark, spec, stop_after_schemas=True)
    assert not run_build(spark, spec, stop_after_schemas=True, resume=False).resumed


def test_source_with_zero_limit_is_not_read(spark, tmp_path):
    report = run_build(
        spark, write_spec(tmp_path, {"queries": [{"q": MEMBERS_QUERY, "limit": 0}]})
    )
    assert report.triple_counts == {"entities": 0, "enrichments": 0}
    assert read_store_contents(report.store) == ([], [])


def test_hooks_enrich_harvested_triples_before_write(spark, folder):
    report = run_build(
        spark,
        write_spec(folder),
        hooks=[make_linked_labels_hook(["x/seat"], "en", W3C)],
    )
    linked_labels = [
        (firm, "x/Firm", "x:seat_label", "Town", 1) for firm in ("x/acme", "x/bolt")
    ]
    assert read_store_contents(report.store)[0] == [
        EXPECTED_DOCUMENTS[0],
        *linked_labels,
        EXPECTED_DOCUMENTS[2],
    ]


def without_languages(triples):
    return triples.drop("o_lang")


def test_invalid_hook_in_spec_leaves_store_unchanged(spark, folder):
    with pytest.raises(HookError, match="without_languages"):
        run_build(
            spark, write_spec(folder, hooks=[{"use": f"{__name__}:without_languages"}])
        )
    assert [path.name for path in (folder / "store").iterdir()] == ["harvests"]


def test_rebuild_upserts_only_changed_documents_and_retains_one_pool_version(
    spark, folder
):
    spec = write_spec(folder)
    documents = run_build(spark, spec).store.documents
    initial_timestamps = dict(rows(documents.read(), "doc_uri", "stored_at"))
    run_build(spark, spec)
    assert len(list_versions(spark, documents.folder)) == 1

    raw_graph(spark, [literal("x/bolt", "http://a.b/name", "Bolt")]).write.mode(
        "append"
    ).parquet(str(folder / "graph"))
    run_build(spark, spec)
    assert [
        uri
        for uri, ts in rows(documents.read(), "doc_uri", "stored_at")
        if ts > initial_timestamps[uri]
    ] == ["x/bolt"]
    assert len(list(folder.glob("store/harvests/*/pool/*"))) == 1

    run_build(spark, write_spec(folder, store={"groupFields": True}))
    assert rows(documents.read(), "doc_uri", "labelsGroup", "namesGroup") == [
        ("x/acme", ([], []), (["Acme"], [1])),
        ("x/bolt", ([], []), (["Bolt"], [1])),
        ("x/town", (["Town"], [2]), ([], [])),
    ]


@pytest.mark.parametrize("group_fields", [False, True])
def test_connector_receives_schemas_before_documents(
    spark, folder, monkeypatch, group_fields
):
    writes = []
    original_options = DataFrameWriter.options

    def capture_write(writer, **options):
        if "es.resource" in options:
            writes.append(
                (
                    options,
                    sorted(map(json.loads, writer._df.toJSON().collect()), key=str),
                )
            )
        return original_options(writer, **options)

    monkeypatch.setattr(DataFrameWriter, "options", capture_write)
    store = {
        "path": None,
        "format": "noop",
        "elasticsearch.hadoop": {"es.resource": "a/b", "es.nodes.wan.only": True},
    }
    run_build(spark, write_spec(folder, store=store | {"groupFields": group_fields}))

    (schema_options, schemas), (document_options, documents) = writes
    assert schema_options == {
        "es.resource": "schemas/a:b",
        "es.mapping.id": "name",
        "es.nodes.wan.only": "true",
    }
    assert document_options == {
        "es.resource": "a/b",
        "es.mapping.id": "id",
        "es.nodes.wan.only": "true",
    }
    assert schemas[1] == {
        "name": "x/Firm",
        "propertiesDefinition": {"a_b:name": W3C.string},
    }
    if group_fields:
        groups = [
            (document.pop("labelsGroup"), document.pop("namesGroup"))
            for document in documents
        ]
        assert groups == [([], ["Acme"]), ([], []), (["Town", "Town"], [])]
    assert documents[1:] == [
        {"id": "x/bolt", "type": "x/Firm", "features": {}},
        {"id": "x/town", "type": "none", "features": {LABEL_KEY: ["Town", "Town"]}},
    ]


@pytest.fixture
def stopped_remote_build(spark, tmp_path):
    """Fail a build on page 2 of 3, then provide a function that reruns it and returns the store and requested offsets."""
    remote_source = {
        "endpoint": "https://kb.example/sparql",
        "queries": [{"q": MEMBERS_QUERY}],
        "partitionSize": 4,
    }
    spec = load_spec(write_spec(tmp_path, remote_source))

    def run_remote_build(triples: list, log_name: str = "second", **faults):
        endpoint = FakeEndpoint(
            [solution(triple) for triple in triples], tmp_path / log_name, **faults
        )
        report = run_build(
            spark,
            replace(spec, client=EndpointClient(endpoint, connections=1, attempts=1)),
        )
        return report.store, [
            query.split()[-3] for query in endpoint.queries if "OFFSET" in query
        ]

    with pytest.raises(HarvestError, match="1 requests failed"):
        run_remote_build(SOURCE_TRIPLES + SOURCE_TRIPLES[-1:], "first", broken=(4,))
    assert not (tmp_path / "store/kg").exists()
    return run_remote_build


def test_truncated_page_fails_build_and_is_refetched(stopped_remote_build):
    with pytest.raises(HarvestError, match="short"):
        stopped_remote_build(SOURCE_TRIPLES + SOURCE_TRIPLES[-1:], cap=3)
    store, offsets = stopped_remote_build(SOURCE_TRIPLES + SOURCE_TRIPLES[-1:], "third")
    assert offsets == ["4"]
    assert read_store_contents(store) == (EXPECTED_DOCUMENTS, EXPECTED_SCHEMAS)


def test_all_pages_are_refetched_when_source_changes(stopped_remote_build):
    store, offsets = stopped_remote_build(
        SOURCE_TRIPLES[-1:] * 2 + SOURCE_TRIPLES[:3] + SOURCE_TRIPLES[5:7]
    )
    assert offsets == ["0", "4"]
    assert read_store_contents(store) == (EXPECTED_DOCUMENTS, EXPECTED_SCHEMAS)


def test_remote_build_resumes_by_page_and_can_be_replayed_offline(
    spark, tmp_path, stopped_remote_build
):
    store, offsets = stopped_remote_build(SOURCE_TRIPLES + SOURCE_TRIPLES[-1:])
    assert offsets == ["4"]
    assert read_store_contents(store) == (EXPECTED_DOCUMENTS, EXPECTED_SCHEMAS)

    (harvest_dir,) = (tmp_path / "store/harvests").iterdir()
    assert (
        len(set(rows(read_published(spark, harvest_dir / "responses"), "fetch_id")))
        == 3
    )
    saved_pages = {name: str(harvest_dir / name) for name in ("sources", "responses")}
    replay_spec = write_spec(
        tmp_path,
        store={"path": str(tmp_path / "again")},
        entities=[],
        savedPages=saved_pages,
    )
    assert read_store_contents(run_build(spark, replay_spec).store) == (
        EXPECTED_DOCUMENTS,
        EXPECTED_SCHEMAS,
    )
