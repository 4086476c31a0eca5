"""Streaming jobs must reach the same final state regardless of micro-batch boundaries or restarts."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from graphdocs.jobs import dataset
from graphdocs.jobs.dataset import RULES
from graphdocs.operators.documents import flatten
from graphdocs.streaming.changes import DocumentSync
from tests.support import graph, literal, rows, write_dataset


def test_small_batch_reads_only_affected_snapshot_buckets(spark, tmp_path):
    snapshot = graph(spark, [literal(f"s{n}", "name", "old") for n in range(200)])
    sync = DocumentSync(spark, str(tmp_path), snapshot, RULES, bucket_rows=10)
    files = list(tmp_path.glob("export/*/bucket=*/*.parquet"))
    unaffected_files = [
        path for path in files if "s7" not in pq.read_table(path)["s"].to_pylist()
    ]
    assert len(unaffected_files) == len(files) - 1 > 15
    # Corrupt the files that should be pruned, so reading any of them fails the batch.
    for path in unaffected_files:
        path.write_bytes(bytes(path.stat().st_size))

    sync.commit(
        graph(spark, [literal("s7", "name", "new")]).selectExpr(
            "*", "true AS is_present", "1L AS change_id"
        )
    )
    assert rows(flatten(sync.result()).filter("doc_uri = 's7'"), "feature_value") == [
        ("new",),
        ("old",),
    ]


def test_streamed_edits_are_written_as_one_file_per_bucket(spark, tmp_path):
    now = datetime(2024, 3, 1)
    changes = [
        (n, now, now, "add", None, *literal(f"s{n}", "name", "new", "string"))
        for n in range(100)
    ]
    data_dir = write_dataset(spark, tmp_path, triple_changes=changes)
    snapshot = graph(spark, [literal(f"s{n}", "name", "old") for n in range(100)])
    sync = DocumentSync(
        spark, str(tmp_path / "output"), snapshot, RULES, bucket_rows=20
    )
    documents = sync.catch_up(
        dataset.read_table_stream(spark, data_dir, "triple_changes")
    )
    assert rows(flatten(documents).groupBy("feature_value").count()) == [
        ("new", 100),
        ("old", 100),
    ]
    assert len(list(tmp_path.glob("output/triple_states/*/bucket=*/*.parquet"))) == 6
