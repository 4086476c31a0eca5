"""Test that operators keep partitions balanced under data skew and minimize the data scanned."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from graphdocs.graph.paths import reachable_from_any, transitive_closure
from graphdocs.jobs.dataset import (
    DIRECT,
    ENTITY,
    LINKED_ONTOLOGY,
    LINKED_PROPERTY,
    VOCABULARY,
    main_graph,
)
from graphdocs.jobs.selections import (
    class_members,
    pattern_value_join,
    resolve_triples,
    sameas_rekey,
)
from graphdocs.operators import patterns
from graphdocs.operators.grouping import top_n_per_group, with_group_totals
from graphdocs.operators.joins import (
    join_common_items,
    fan_out_join,
    grid_join,
    skew_join,
)
from graphdocs.operators.ordering import (
    explode_range,
    with_key_position,
    with_position,
    limit_copies_per_group,
)
from graphdocs.operators.patterns import GraphPattern, match_triples
from graphdocs.operators.records import nest_records
from graphdocs.workspace import get_shared_folder, small_table
from tests.support import (
    SAME_AS,
    TYPE,
    edge_list,
    executed_plan,
    link,
    literal,
    rows,
    write_dataset,
)

N_ROWS = 60_000


@pytest.fixture
def lopsided(spark, configure):
    """Build skewed triples where one subject has a third of the rows, and scale Spark's size thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hub', string(id DIV 9)) AS s",
        "'p' || id % 9 AS p",
        "md5(string(id)) AS o",
        "'uri' AS o_kind",
        "string(null) AS o_datatype",
        "string(null) AS o_lang",
    )


@pytest.fixture
def without_broadcasts(configure):
    """Disable auto-broadcast so joins shuffle as they would at scale. Spark can still coalesce small partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def largest_task_share(df) -> float:
    rows_per_partition = Counter(
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .to_numpy()
        .tolist()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


def test_group_totals_split_hot_key_unlike_plain_join(lopsided):
    group_size = count("*").alias("size")
    assert (
        largest_task_share(lopsided.join(lopsided.groupBy("s").agg(group_size), "s"))
        > 0.33
    )
    totals_df = with_group_totals(lopsided, ["s"], group_size)
    assert largest_task_share(totals_df) < 0.1
    assert rows(totals_df.filter("s = 'hub'").groupBy("size").count()) == [
        (N_ROWS // 3, N_ROWS // 3)
    ]


def test_describe_pattern_uses_skew_join_for_hot_key(lopsided):
    pattern = GraphPattern(
        (("?subject", "p3", "?any"), ("?subject", "?predicate", "?object"))
    )
    assert "skew=true" in executed_plan(
        match_triples(lopsided, pattern).agg(F.sum("copies"))
    )


def test_top_n_per_group_applies_limit_before_shuffle(lopsided):
    top_df = top_n_per_group(lopsided, ["p"], ["o"], top=2)
    pre_shuffle_plan = executed_plan(top_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert rows(top_df.filter("hit_rank = 1"), "p", "o") == rows(
        lopsided.groupBy("p").agg(F.min("o"))
    )


def test_grid_join_distributes_key_skewed_on_both_sides(spark, without_broadcasts):
    left_df = spark.range(300).selectExpr("if(id < 200, NULL, id) AS k", "id AS a")
    right_df = spark.range(250).selectExpr("if(id < 100, NULL, id) AS k", "id AS b")
    joined_df = grid_join(left_df, right_df, ["k"], cell_rows=20)
    assert rows(joined_df, "k", "a", "b") == rows(skew_join(left_df, right_df, "k"))
    assert largest_task_share(skew_join(left_df, right_df, "k")) == 1
    assert largest_task_share(joined_df) < 0.3


def test_pattern_value_join_distributes_hot_key_across_partitions(
    spark, tmp_path, without_broadcasts
):
    main_triples, linked_triples = (
        [literal(f"s{n}", f"{namespace}registryCode", "n/a") for n in range(1_100)]
        for namespace in (DIRECT, LINKED_PROPERTY)
    )
    pairs_df = pattern_value_join(
        spark,
        write_dataset(
            spark, tmp_path, entity_triples=main_triples, linked_triples=linked_triples
        ),
    )
    assert pairs_df.count() == 1_100**2
    assert largest_task_share(pairs_df) < 0.3


def test_sameas_rekey_distributes_fan_out_across_partitions(
    spark, tmp_path, without_broadcasts, monkeypatch
):
    joined_dfs = []

    def spy_fan_out_join(*args):
        joined_dfs.append(fan_out_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(patterns, "fan_out_join", spy_fan_out_join)
    hub_triples = [link("hub", SAME_AS, f"{ENTITY}{n}") for n in range(800)]
    hub_triples.append(link("hub", TYPE, f"{LINKED_ONTOLOGY}Organisation"))
    rekeyed_df = sameas_rekey(
        spark, write_dataset(spark, tmp_path, linked_triples=hub_triples)
    )
    assert rows(rekeyed_df.groupBy("n_solutions").count()) == [(1, 800 * 801)]
    assert largest_task_share(*joined_dfs) < 0.3


def test_join_common_items_matches_set_intersection(spark):
    rng = random.Random(2)
    item_sets = {
        key: set(rng.sample(range(30), rng.choice([0, 2, 10, 30]))) for key in range(12)
    }
    pairs = {(rng.randrange(12), rng.randrange(12)) for _ in range(60)}
    items_df = small_table(
        spark,
        [(key, item) for key in item_sets for item in item_sets[key]],
        "a int, item int",
    )
    result_df = join_common_items(
        small_table(spark, pairs, "a int, b int"),
        items_df,
        items_df.toDF("b", "item"),
        ["item"],
    )
    assert rows(result_df) == sorted(
        (a, b, item) for a, b in pairs for item in item_sets[a] & item_sets[b]
    )


def test_positions_are_contiguous_across_blocks(spark, like_a_cluster):
    keys = random.Random(4).sample(range(10**12), 500)
    keys_df = small_table(spark, zip(keys), "key bigint")
    for numbered_df in (
        with_position(keys_df, ["key"]),
        with_key_position(keys_df, "key"),
    ):
        assert rows(numbered_df, "position", "key") == list(enumerate(sorted(keys)))


def test_limit_copies_per_group_truncates_copies_at_budget_boundary(
    spark, like_a_cluster
):
    budgets = {"none": 0, "some": 101, "all": 10**10}
    bag_rows = [
        (group, budget, key, 1 + key % 4)
        for group, budget in budgets.items()
        for key in range(90)
    ]
    bag_df = small_table(
        spark, bag_rows, "source string, budget bigint, key int, copies bigint"
    )
    expanded_keys = [key for key in range(90) for _ in range(1 + key % 4)]
    assert rows(
        limit_copies_per_group(bag_df, "source", ["key"]), "source", "key", "copies"
    ) == sorted(
        (group, *key_count)
        for group, budget in budgets.items()
        for key_count in Counter(expanded_keys[:budget]).items()
    )


def test_explode_range_distributes_long_range_across_partitions(spark):
    bounds_df = small_table(spark, [(2**40, 2**40 + 9_999)], "a bigint, b bigint")
    exploded_df = explode_range(bounds_df, "a", "b", "n", stretch=70)
    assert rows(exploded_df, "n") == list(zip(range(2**40, 2**40 + 10_000)))
    assert largest_task_share(exploded_df) < 0.3


def test_pattern_constants_are_pushed_down_to_scan(spark, small_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = executed_plan(class_members(spark, small_data))
    assert "EqualTo(o,http://kb.example/class/Company)" in plan
    assert "triple_id" not in plan


def test_resolve_triples_does_not_shuffle(spark, small_data):
    assert "Exchange" not in executed_plan(resolve_triples(spark, small_data))


def test_nest_records_shuffles_triples_once(spark, small_data):
    plan = executed_plan(
        nest_records(main_graph(spark, small_data), VOCABULARY, part_bytes=10_000)
    )
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "search, n_rows",
    [
        (transitive_closure, 6 * 5 // 2),
        (lambda edges: reachable_from_any(edges, edges.selectExpr("min(src)")), 6),
    ],
)
def test_iterative_search_cleans_up_intermediate_results(spark, search, n_rows):
    existing_paths = set(Path(get_shared_folder(spark)).iterdir())
    assert (
        search(edge_list(spark, [(f"n{n}", f"n{n + 1}") for n in range(5)])).count()
        == n_rows
    )
    assert len(set(Path(get_shared_folder(spark)).iterdir()) - existing_paths) == 1
