"""Tests that shards are balanced, have contiguous slots and do not depend on partitioning."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from graphdocs.llm.jobs import balanced_shards
from graphdocs.llm.sharding import assign_shards, write_shards
from graphdocs.workspace import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    collect_by_doc_id,
    write_corpus,
)
from tests.support import executed_plan, rows


def assert_balanced_and_gapless(
    sharded_df, n_shards: int, tolerance: float = 0.001
) -> None:
    assignments = rows(sharded_df, "shard", "slot", "size")
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for shard, slot, size in assignments:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    mean_size = shard_sizes.total() / n_shards
    max_deviation = max(
        tolerance * mean_size, max(size for *_, size in assignments) / 2
    )
    for shard, end_offset in enumerate(
        accumulate(shard_sizes[shard] for shard in range(n_shards)), 1
    ):
        assert abs(end_offset - shard * mean_size) <= max_deviation


def test_job_assigns_size_and_shard_to_every_document(spark, medium_data, tmp_path):
    texts = EDGE_CASE_TEXTS + column(medium_data, "documents", "text")
    result = balanced_shards(
        spark, write_corpus(tmp_path, documents=documents(spark, texts))
    )
    encoded = [(text or "").encode() for text in texts]
    assert collect_by_doc_id(result, "size", "text_crc32", "law", "grown_shard") == [
        (len(data) + 8, zlib.crc32(data), "bytes", None) for data in encoded
    ]
    assert_balanced_and_gapless(result, 24)
    plan = executed_plan(result)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_heavily_duplicated_text_does_not_skew_shards_or_tasks(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    text_expr = "if(id % 3 = 0, 'a much copied text', string(id * id)) AS text"
    docs = spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    sharded_df = assign_shards(docs, 2)
    assert_balanced_and_gapless(sharded_df, 2)
    partition_counts_df = sharded_df.groupBy(spark_partition_id()).agg(
        count_if(col("slot") >= 0).alias("n")
    )
    assert partition_counts_df.agg(F.max("n")).first()[0] < 4_500


def test_layout_is_independent_of_partitioning_and_colocates_small_duplicate_groups(
    spark, configure
):
    docs = documents(spark, ["x" * 400, *(f"text {n % 150}" for n in range(450))])
    baseline = rows(assign_shards(docs, 7), "doc_id", "text", "shard", "slot")
    configure({"spark.sql.shuffle.partitions": "1"})
    assert (
        rows(assign_shards(docs.repartition(5), 7), "doc_id", "text", "shard", "slot")
        == baseline
    )
    assert len({(text, shard) for _, text, shard, _ in baseline}) == 151


def test_shards_follow_sort_keys_with_nulls_first(spark):
    ids = [None, -(2**63) + 1, -5, 0, 1, 2, 3, 10**15, 2**63 - 1]
    docs = small_table(
        spark,
        [(doc_id, "same") for doc_id in reversed(ids)],
        "doc_id bigint, text string",
    )
    sharded_df = assign_shards(docs, 3, keys=[col("doc_id")])
    assert rows(sharded_df, "shard", "slot", "doc_id") == [
        (*divmod(position, 3), doc_id) for position, doc_id in enumerate(ids)
    ]


def test_duplicate_rows_share_shard_and_oversized_text_leaves_empty_shards(spark):
    doc_rows = [(1, "a")] * 4 + [(None, None)] * 2 + [(2, "b" * 3_000_000)]
    docs = small_table(spark, doc_rows, "doc_id bigint, text string")
    assignments = rows(assign_shards(docs, 24), "doc_id", "shard", "slot")
    assert len({row[1:] for row in assignments}) == 7
    assert len({row[:2] for row in assignments}) == 3


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, map(str, range(100))), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == rows(sharded_df)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)
