"""Partitions stay small in a SparkSession created outside this library."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from graphdocs import session
from graphdocs.cli import discover_jobs
from graphdocs.jobs.dataset import read_linked_graph
from graphdocs.jobs.selections import class_members
from graphdocs.operators.joins import fan_out_join
from tests.support import executed_plan

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

JOBS = [
    "class_members",
    "class_neighbours",
    "enrichment_union",
    "incremental_document_refresh",
    "build_neighbour_graph",
    "type_link_schema",
    "harvest_resume_by_page",
    "build_budgeted_graph",
    "build_property_graph",
    "graph_as_of",
    "apply_changes",
    "source_counts",
    "budget_losses",
    "subject_shapes",
]


@pytest.fixture
def plain(spark):
    return spark.newSession()


@pytest.mark.parametrize("job", JOBS)
def test_partition_sizes_are_set_before_job_reads_graph(
    plain, small_data, monkeypatch, job
):
    read_parquet = type(plain.read).parquet

    def fail_on_graph_read(reader, path):
        if path.endswith("_triples.parquet"):
            raise RuntimeError("stopped")
        return read_parquet(reader, path)

    monkeypatch.setattr(type(plain.read), "parquet", fail_on_graph_read)
    assert [plain.conf.get(name, None) for name in PARTITION_SIZE_KEYS] == [None, None]
    with pytest.raises(RuntimeError, match="stopped"):
        discover_jobs()[job](plain, small_data)
    assert [plain.conf.get(name) for name in PARTITION_SIZE_KEYS] == ["16m", "16m"]


def test_shuffle_partitions_scale_with_graph_size(
    plain, small_data, medium_data, monkeypatch
):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 4_000)
    for data_dir in (small_data, medium_data):
        n_partitions = Path(data_dir, "entity_triples.parquet").stat().st_size // 4_000
        assert f", {n_partitions}), ENSURE_REQUIREMENTS" in executed_plan(
            class_members(plain, data_dir)
        )


def test_fan_out_join_partitions_scale_with_graph_size(plain, medium_data, monkeypatch):
    file_bytes = Path(medium_data, "linked_triples.parquet").stat().st_size
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", file_bytes // 20)
    triples = read_linked_graph(plain, medium_data)
    subject, n_triples = triples.groupBy("s").count().first()
    targets = plain.range(17).withColumn("s", lit(subject))
    joined = fan_out_join(triples, targets, ["s"])
    assert joined.count() == 17 * n_triples
    assert ", 20), REPARTITION_BY_NUM" in executed_plan(joined)


def test_user_partition_settings_are_preserved(plain, small_data, monkeypatch):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 1_000)
    user_settings = {
        INITIAL_PARTITIONS_KEY: "3",
        **dict.fromkeys(PARTITION_SIZE_KEYS, "1g"),
    }
    for name, value in user_settings.items():
        plain.conf.set(name, value)
    class_members(plain, small_data)
    assert {name: plain.conf.get(name) for name in user_settings} == user_settings
