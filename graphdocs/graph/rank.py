"""PageRank with a proven error bound for every score."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from graphdocs.operators.joins import skew_join, union_all
from graphdocs.workspace import (
    drop_materialized,
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

# Number of iterations chained into one Spark job between materializations.
_ITERATIONS_PER_JOB = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` and degrees ``n_in`` and ``n_out``. Edges must be distinct.

    Scores are normalized to a mean of 1, and each has a relative error of at most ``tolerance``.

    Dangling nodes (no outgoing edges) distribute their score uniformly, which only scales the result.
    The iteration is therefore x = 1 + Mx, where M is the damped transition matrix, and no global
    aggregation is needed until the end.
    """
    degrees = (
        edges.selectExpr("stack(2, src, 0, 1, dst, 1, 0) AS (node, is_in, is_out)")
        .groupBy("node")
        .agg(F.sum("is_in").alias("n_in"), F.sum("is_out").alias("n_out"))
    )
    # Using numeric ids instead of URIs makes every shuffle several times smaller.
    nodes, n_nodes = materialize_and_count(
        degrees.withColumn("id", monotonically_increasing_id())
    )
    src_nodes = nodes.select(
        col("node").alias("src"), "id", try_divide(lit(damping), "n_out").alias("share")
    )
    dst_nodes = nodes.selectExpr("node AS dst", "id AS target")
    transitions = materialize(
        skew_join(skew_join(edges, src_nodes, "src"), dst_nodes, "dst").select(
            "id", "target", "share"
        )
    )

    # If the last delta c satisfies c <= a + b * x at every node, the remaining error is at most
    # (a + b * L) times the exact solution, where L bounds the mean length of the walks contributing to
    # a score. The second term is a relative tolerance that lets hubs converge despite their large deltas.
    walk_length = (1 + math.log(max(n_nodes, 1) / (1 - damping))) / (1 - damping)
    max_delta = 0.75 * tolerance + 0.25 * tolerance / walk_length * col("x")

    scores = nodes.selectExpr("id", "1D AS x")
    metrics = {"unsettled": n_nodes, "mean": 1.0}
    tables_to_drop: list[DataFrame] = []
    while metrics["unsettled"]:
        for _ in range(_ITERATIONS_PER_JOB - 1):
            scores = _iterate(scores, transitions, nodes.selectExpr("id", "0D AS x"))
        previous = materialize(scores.select("id", "x"))
        scores, metrics = materialize_with_metrics(
            _iterate(previous, transitions, previous),
            unsettled=count_if(col("x") - col("previous") > max_delta),
            mean=avg("x"),
        )
        drop_materialized(previous, *tables_to_drop)
        tables_to_drop = [scores]
    drop_materialized(transitions)
    return nodes.join(scores, "id").select(
        "node", (col("x") / metrics["mean"]).alias("score"), "n_in", "n_out"
    )


def _iterate(
    scores: DataFrame, transitions: DataFrame, previous: DataFrame
) -> DataFrame:
    contributions = skew_join(transitions, scores.select("id", "x"), "id").selectExpr(
        "target AS id", "x * share AS inflow"
    )
    return (
        union_all(
            [contributions, previous.selectExpr("id", "1D AS inflow", "x AS previous")]
        )
        .groupBy("id")
        .agg(F.sum("inflow").alias("x"), F.max("previous").alias("previous"))
    )
