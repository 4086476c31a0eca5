"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphdocs.operators.grouping import aggregate_by
from graphdocs.operators.joins import skew_join
from graphdocs.workspace import drop_materialized, materialize, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node. Edge direction is ignored.

    Each iteration merges every node into the neighbour with the smallest hash, and the merged groups
    become the nodes of the next iteration. The graph shrinks by a constant factor each time, so even a
    long chain takes O(log n) iterations, and a high-degree node costs only a partial aggregation.
    """
    leader_mappings: list[DataFrame] = []
    tables_to_drop: list[DataFrame] = []
    n_edges = None
    while n_edges != 0:
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges, n_edges = materialize_and_count(_contract_edges(edges, leaders))
        drop_materialized(*tables_to_drop)
        tables_to_drop = [edges]

    # Fully contracted components drop out, so the later mappings are small and are composed first.
    first, *rest = leader_mappings
    labels = _follow_leaders(first, reduce(_follow_leaders, rest)) if rest else first
    components = materialize(labels.toDF("node", "component"))
    drop_materialized(*tables_to_drop, *leader_mappings)
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidate_sql = f"least(struct(xxhash64({seed}, src), src AS node), struct(xxhash64({seed}, dst), dst AS node))"
    endpoints = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"{candidate_sql} AS favourite"
    )
    leaders = aggregate_by(endpoints, ["node"], expr("min(favourite).node AS leader"))
    # Pointer jumping to the leader's own leader merges more nodes per iteration.
    return _follow_leaders(leaders, leaders)


def _follow_leaders(leaders: DataFrame, onward: DataFrame) -> DataFrame:
    joined = skew_join(leaders, onward.toDF("leader", "next"), "leader", "left")
    return joined.selectExpr("node", "coalesce(next, leader) AS leader")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabeled = skew_join(
        skew_join(edges, leaders.toDF("src", "a"), "src"),
        leaders.toDF("dst", "b"),
        "dst",
    )
    return (
        relabeled.filter("a <> b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        .distinct()
    )
