"""Test that lookups on large key sets use hash joins instead of sorting the triples. All triples are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from graphdocs.cli import discover_jobs
from graphdocs.jobs.dataset import CLASS, DIRECT, ENTITY, LINKED_ONTOLOGY
from graphdocs.operators import joins
from tests.support import (
    SAME_AS,
    TYPE,
    executed_plan,
    link,
    literal,
    rows,
    write_dataset,
)

FIRM = f"{ENTITY}firm"
TOWN = f"{ENTITY}town"
SEAT = f"{DIRECT}seat"
NAME = f"{DIRECT}name"

MAIN_GRAPH = 2 * [
    link(FIRM, f"{DIRECT}instanceOf", f"{CLASS}Company"),
    link(FIRM, SEAT, TOWN),
    literal(FIRM, NAME, "Firm"),
    link(TOWN, TYPE, "Town"),
    link(TOWN, TYPE, "Place"),
    literal(TOWN, NAME, "Town"),
]
LINKED_GRAPH = [
    link("org", TYPE, f"{LINKED_ONTOLOGY}Organisation"),
    link("org", SAME_AS, FIRM),
    literal("org", NAME, "Firm"),
]

# Captures the strategy of each inner join keyed on a single bare column, which is how nodes are joined to their triples.
NODE_JOIN_PATTERN = re.compile(r"(\w+)Join \[\w+#\d+\], \[\w+#\d+\], Inner")


@pytest.fixture
def run(spark, tmp_path, like_a_cluster, monkeypatch):
    """Return a job runner that disables key broadcasting to simulate a large key set.

    The runner returns the result and the physical plans of the result and every DataFrame written.
    """
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def spy_writer_init(writer, df) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    def run_job(job: str, **tables: list):
        graphs = {"entity_triples": MAIN_GRAPH, "linked_triples": LINKED_GRAPH}
        result_df = discover_jobs()[job](
            spark, write_dataset(spark, tmp_path, **graphs | tables)
        )
        return result_df, "\n".join(
            df._jdf.queryExecution().sparkPlan().toString()
            for df in [*written_dfs, result_df]
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_writer_init)
    return run_job


@pytest.mark.parametrize(
    "n_keys, method", [(5, "BroadcastHashJoin"), (6, "ShuffledHashJoin")]
)
def test_lookup_uses_broadcast_or_shuffled_hash_join_by_key_count(
    spark, monkeypatch, n_keys, method
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 5)
    joined_df = joins.skew_join(
        spark.range(100), joins.prepare_lookup(spark.range(n_keys)), "id"
    )
    assert rows(joined_df) == list(zip(range(n_keys)))
    assert method in executed_plan(joined_df)


def test_enrichment_union_uses_shuffled_hash_joins(run):
    result_df, plans = run("enrichment_union")
    assert rows(result_df) == [(FIRM, "both", 3, 3, 2, 2)]
    assert set(NODE_JOIN_PATTERN.findall(plans)) == {"ShuffledHash"}


def test_incremental_refresh_uses_shuffled_hash_semi_joins(run):
    timestamp = datetime(2024, 3, 1)
    edits = [
        ("add", literal(FIRM, NAME, "Firm")),
        ("delete", literal(TOWN, NAME, "Town")),
    ]
    changes = [
        (change_id, timestamp, timestamp, op, None, *triple)
        for change_id, (op, triple) in enumerate(edits)
    ]
    outcomes_df, plans = run("incremental_document_refresh", triple_changes=changes)
    assert rows(outcomes_df) == [
        (FIRM, "unchanged", "none", 1, 1),
        (TOWN, "updated", "Place", 0, 0),
    ]
    assert set(re.findall(r"(\w+)Join .*LeftSemi", plans)) == {"ShuffledHash"}


def test_build_neighbour_graph_uses_shuffled_hash_joins(run):
    features_df, plans = run("build_neighbour_graph")
    assert rows(features_df, "doc_uri", "doc_type", "feature_value", "copies") == [
        (TOWN, "Place", "Town", 1)
    ]
    assert set(NODE_JOIN_PATTERN.findall(plans)) == {"ShuffledHash"}


def test_type_link_schema_uses_shuffled_hash_joins(run):
    relations_df, plans = run("type_link_schema")
    assert rows(relations_df) == [
        ("none", f"{DIRECT}instanceOf", "external", 1, 1, 1),
        ("none", SEAT, "Place", 1, 1, 1),
    ]
    assert re.findall(r"(\w+)Join ", plans) == ["ShuffledHash", "ShuffledHash"]


def test_budget_losses_uses_shuffled_hash_joins(run):
    seat_links = [link(FIRM, f"{SEAT}{n}", TOWN) for n in range(249)]
    names = [literal(TOWN, NAME, str(n)) for n in range(198)]
    losses_df, plans = run(
        "budget_losses", entity_triples=MAIN_GRAPH + seat_links + names
    )
    assert rows(losses_df) == [("class_neighbours", TOWN, "cut", 250 * 201, 50_000)]
    assert set(NODE_JOIN_PATTERN.findall(plans)) == {"ShuffledHash"}
