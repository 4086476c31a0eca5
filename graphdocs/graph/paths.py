"""Directed graph traversal to arbitrary depth. All functions support cycles.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor costs one iteration.
Intermediate tables are dropped once they are no longer needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    nullif,
    xxhash64,
)

from graphdocs.operators.grouping import aggregate_by, with_group_totals
from graphdocs.operators.joins import grid_join, skew_join, union_all
from graphdocs.workspace import drop_materialized, materialize, materialize_and_count

# A BFS still running after this many iterations is traversing long chains, so it tries path doubling.
_STEPS_BEFORE_DOUBLING = 8

# BFS doubles its stride only if the join output fits this row limit or the edge count, whichever is larger.
_AFFORDABLE_ROWS = 1_000_000

# BFS compacts its per-level tables once there are more than this many, to keep query plans small.
_MAX_LEVELS = 16


def _replace_materialized(
    tables_to_drop: Sequence[DataFrame], df: DataFrame
) -> DataFrame:
    table = materialize(df)
    drop_materialized(*tables_to_drop)
    return table


def _direct_paths(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .select("src", "dst")
        .distinct()
        .selectExpr("*", "1 AS distance")
    )


def _double_paths(paths: DataFrame, max_distance: int) -> DataFrame:
    """Extend shortest paths of up to ``max_distance`` edges to cover twice that distance.

    Each new path is a prefix of exactly ``max_distance`` edges followed by an existing path.
    """
    prefixes = paths.filter(f"distance = {max_distance}").selectExpr(
        "src", "dst AS via"
    )
    suffixes = paths.selectExpr(
        "src AS via", "dst", f"distance + {max_distance} AS distance"
    )
    extended = grid_join(prefixes, suffixes, ["via"]).filter("src <> dst").drop("via")
    return (
        union_all([paths, extended])
        .groupBy("src", "dst")
        .agg(F.min("distance").alias("distance"))
    )


def _estimate_doubling_cost(paths: DataFrame, max_distance: int) -> float:
    """Return the number of rows the join in ``_double_paths`` would produce."""
    endpoints = paths.selectExpr(
        f"stack(2, dst, int(distance = {max_distance}), 0, src, 0, 1) AS (via, arrives, leaves)"
    )
    path_counts = endpoints.groupBy("via").agg(
        expr("double(sum(arrives)) * sum(leaves) AS n_paths")
    )
    return path_counts.agg(F.sum("n_paths")).first()[0] or 0


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs of distinct nodes connected by a path, with the shortest ``distance``.

    The number of iterations is logarithmic in the longest distance.
    """
    paths, n_frontier = materialize_and_count(_direct_paths(edges))
    max_distance = 1
    while n_frontier:
        previous = paths
        paths, n_frontier = materialize_and_count(
            _double_paths(previous, max_distance),
            where=expr(f"distance = {2 * max_distance}"),
        )
        drop_materialized(previous)
        max_distance *= 2
    return paths


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Find each node's ``root`` by pointer doubling. Each node has at most one outgoing edge; roots have none.

    Adds ``root``, ``depth`` (distance to the root) and ``group_size`` (number of nodes leading to that
    root). All three are null if the chain leads into a cycle.
    """
    non_roots = edges.selectExpr("src AS dst", "false AS at_root")
    chains = materialize(
        skew_join(edges, non_roots, "dst", "left").selectExpr(
            "src", "dst", "dst AS root", "1L AS depth", "at_root IS NULL AS at_root"
        )
    )
    # Any chain longer than max_depth has a node that reaches its root in the next iteration. If none
    # does, only cycles and the nodes leading into them remain.
    max_depth, n_resolved = 1, None
    while n_resolved != 0:
        successors = chains.selectExpr(
            "src AS root", "root AS next", "depth AS rest", "at_root AS arrives"
        )
        extended = skew_join(
            chains.filter("NOT at_root"), successors, "root"
        ).selectExpr(
            "src", "dst", "next AS root", "depth + rest AS depth", "arrives AS at_root"
        )
        previous = chains
        chains, n_resolved = materialize_and_count(
            union_all([previous.filter("at_root"), extended]),
            where=expr(f"at_root AND depth > {max_depth}"),
        )
        drop_materialized(previous)
        max_depth *= 2

    roots = chains.selectExpr(
        "src",
        "dst",
        "if(at_root, root, NULL) AS root",
        "if(at_root, int(depth), NULL) AS depth",
    )
    return with_group_totals(
        roots, ["root"], nullif(count("root"), lit(0)).alias("group_size")
    )


def reachable_from_any(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` (the smallest on ties) and minimum ``hops``."""
    return _breadth_first_search(edges, origins, visits=["node"])


def reachable_from_each(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, including itself, with the minimum ``hops``."""
    return _breadth_first_search(edges, origins, visits=["node", "origin"])


def _breadth_first_search(
    edges: DataFrame, origins: DataFrame, visits: Sequence[str]
) -> DataFrame:
    """Run a breadth-first search (BFS), deduplicating visited rows on the key columns in ``visits``.

    Each iteration writes only newly visited rows.

    A long chain would take one Spark job per edge, so a deep search advances ``stride`` hops at a time
    using precomputed shortest paths, and doubles the stride whenever the join is small enough.
    """
    paths, n_edges = materialize_and_count(_direct_paths(edges))
    initial_level = (
        origins.toDF("origin")
        .distinct()
        .selectExpr("origin AS node", "origin", "0 AS hops")
    )
    current_level, n_frontier = materialize_and_count(initial_level)
    levels, hops, stride = [current_level], 0, 1
    iteration = 0
    next_doubling = _STEPS_BEFORE_DOUBLING
    while n_frontier:
        if len(levels) > _MAX_LEVELS:
            levels = [
                _replace_materialized(levels[:-1], union_all(levels[:-1])),
                current_level,
            ]
        visited = union_all(levels).select(*visits)
        if iteration >= next_doubling:
            if "origin" not in visits:
                paths = _replace_materialized(
                    [paths], skew_join(paths, visited.toDF("dst"), "dst", "anti")
                )
            if _estimate_doubling_cost(paths, stride) <= max(n_edges, _AFFORDABLE_ROWS):
                paths = _replace_materialized([paths], _double_paths(paths, stride))
                stride = 2 * stride
            else:
                next_doubling = 2 * iteration

        frontier = current_level.filter(f"hops = {hops}").withColumnRenamed(
            "node", "src"
        )
        join = grid_join if "origin" in visits else skew_join
        candidates = join(paths, frontier, ["src"]).selectExpr(
            "dst AS node", "origin", "hops + distance AS hops"
        )
        shortest = aggregate_by(
            candidates, visits, expr("min(struct(hops, origin)) AS first")
        )
        unvisited = skew_join(
            shortest.select("node", "first.origin", "first.hops"),
            visited,
            visits,
            "anti",
        )
        iteration, hops = iteration + 1, hops + stride
        current_level, n_frontier = materialize_and_count(
            unvisited, where=expr(f"hops = {hops}")
        )
        levels.append(current_level)
    return _replace_materialized([paths, *levels], union_all(levels))


def estimate_reach(
    edges: DataFrame, origins: DataFrame, max_hops: int, precision: int = 12
) -> DataFrame:
    """Estimate how many nodes each origin reaches within 1 to ``max_hops`` hops, including itself.

    HyperLogLog sketches are propagated backwards along edges (Boldi, Rosa and Vigna, WWW 2011), so a
    high-degree node's neighbourhood costs a few kilobytes per predecessor and is never enumerated.
    """
    origins = materialize(origins.toDF("src").distinct())
    edges = materialize(edges.filter("src <> dst"))
    neighbours = union_all(
        [
            edges,
            edges.selectExpr("src", "src AS dst"),
            origins.selectExpr("src", "src AS dst"),
        ]
    )
    sketches = aggregate_by(
        neighbours, ["src"], hll_sketch_agg(xxhash64("dst"), precision).alias("sketch")
    )

    estimates = []
    for hops in range(1, max_hops + 1):
        if hops > 1:
            # The last hop is needed only for the origins.
            active_edges = (
                edges if hops < max_hops else skew_join(edges, origins, "src", "semi")
            )
            current = (
                sketches
                if hops < max_hops
                else skew_join(sketches, origins, "src", "semi")
            )
            received = skew_join(
                active_edges, sketches.toDF("dst", "sketch"), "dst"
            ).drop("dst")
            sketches = aggregate_by(
                union_all([current, received]),
                ["src"],
                hll_union_agg("sketch").alias("sketch"),
            )
        if hops < max_hops:
            sketches = materialize(sketches)
        origin_sketches = skew_join(sketches, origins, "src", "semi")
        estimates.append(
            origin_sketches.selectExpr(
                "src AS origin", f"{hops} AS hops", "hll_sketch_estimate(sketch) AS n"
            )
        )
    # Exact counts never decrease with more hops, so take a running maximum to keep the estimates monotonic.
    return union_all(estimates).selectExpr(
        "origin",
        "hops",
        "max(n) OVER (PARTITION BY origin ORDER BY hops) AS approx_nodes",
    )
