"""Cluster untyped subjects by their predicates to suggest types for them.

Implements k-means on sparse binary vectors. It runs on weighted shapes (distinct predicate sets) and
stores centroids in a DataFrame, so neither the subjects nor the vocabulary must fit on one machine.
"""

import logging
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    some,
    when,
)

from graphdocs.functions.terms import is_link_by
from graphdocs.learning.shapes import shape_predicates, with_shapes
from graphdocs.operators.grouping import top_n_per_group
from graphdocs.operators.joins import skew_join
from graphdocs.operators.triples import filter_resolved
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize_and_count, materialize_with_metrics

log = logging.getLogger(__name__)


class Clustering(NamedTuple):
    """Each subject's ``cluster_no``, and each cluster's ``size`` and most frequent predicates (``commonest``)."""

    members: DataFrame
    summary: DataFrame


class _ClusterStats(NamedTuple):
    """A cluster's subject count, predicate occurrence count, and the squared norm of its vector sum."""

    size: int
    n_uses: int
    square: float

    @property
    def cost(self) -> float:
        return self.n_uses - self.square / self.size


def cluster_untyped(
    triples: DataFrame,
    vocabulary: Vocabulary,
    splits: int = 3,
    max_iterations: int = 100,
    tolerance: float = 0.01,
) -> Clustering:
    """Group subjects without an rdf:type link into at most 2 ** ``splits`` clusters.

    Clusters are initialized from the predicates that split the subjects most evenly. Empty clusters
    are reseeded by splitting high-cost ones. The cost never increases, and iteration stops when its
    relative improvement falls below ``tolerance``. The result does not depend on a random seed.
    """
    subjects = with_shapes(
        filter_resolved(triples),
        col("p"),
        some(is_link_by(vocabulary.type)).alias("is_typed"),
    )
    untyped, n_untyped = materialize_and_count(subjects.filter("NOT is_typed"))
    shape_features = shape_predicates(untyped)

    imbalance = F.abs(2 * F.sum("weight") - n_untyped).alias("unevenness")
    split_predicates = (
        shape_features.groupBy("p")
        .agg(imbalance)
        .orderBy("unevenness", "p")
        .head(splits)
    )
    bits = sum(
        (
            when(col("p") == row.p, 2**bit).otherwise(0)
            for bit, row in enumerate(split_predicates)
        ),
        lit(0),
    )
    cluster_ids = range(2**splits)
    assignments = _assign_clusters(shape_features, F.sum(bits).cast("int"))
    totals, clusters = _compute_cluster_totals(assignments, cluster_ids)

    previous_cost = math.inf
    for _ in range(max_iterations):
        cost = sum(cluster.cost for cluster in clusters.values())
        if cost <= 0 or cost > previous_cost * (1 - tolerance):
            break
        previous_cost = cost
        assignments = _reassign_clusters(
            shape_features,
            totals,
            clusters,
            vacant=[k for k in cluster_ids if k not in clusters],
        )
        totals, clusters = _compute_cluster_totals(assignments, cluster_ids)
    else:
        log.warning(
            "The clusters had not converged after %d iterations", max_iterations
        )

    predicate_counts = untyped.selectExpr(
        "s", "shape", "bigint(size(predicates)) AS n_predicates"
    )
    members = skew_join(predicate_counts, assignments, "shape").select(
        "s", "n_predicates", "cluster_no"
    )
    return Clustering(members, _summarize_clusters(totals, cluster_ids))


def _assign_clusters(shape_features: DataFrame, cluster_no: Column) -> DataFrame:
    """Assign each shape a cluster using the ``cluster_no`` aggregate expression, and collect its ``predicates``."""
    return shape_features.groupBy("shape", "weight").agg(
        cluster_no.alias("cluster_no"), collect_list("p").alias("predicates")
    )


def _compute_cluster_totals(
    assignments: DataFrame, cluster_ids: range
) -> tuple[DataFrame, dict[int, _ClusterStats]]:
    """Return subject counts per predicate and cluster, and statistics for the non-empty clusters."""
    # Append a null predicate to every shape as a sentinel; its totals are the cluster sizes.
    exploded = assignments.selectExpr(
        "cluster_no", "weight", "explode(array_append(predicates, NULL)) AS p"
    )
    totals, metrics = materialize_with_metrics(
        exploded.groupBy("p").agg(
            *(
                expr(f"sum(if(cluster_no = {k}, weight, 0)) AS n{k}")
                for k in cluster_ids
            )
        ),
        **{f"size{k}": expr(f"sum(if(p IS NULL, n{k}, 0))") for k in cluster_ids},
        **{f"n_uses{k}": expr(f"sum(if(p IS NULL, 0, n{k}))") for k in cluster_ids},
        **{
            f"square{k}": expr(f"sum(if(p IS NULL, 0, pow(n{k}, 2)))")
            for k in cluster_ids
        },
    )
    clusters = {
        k: _ClusterStats(*(metrics[f"{name}{k}"] for name in _ClusterStats._fields))
        for k in cluster_ids
    }
    return totals, {k: cluster for k, cluster in clusters.items() if cluster.size}


def _reassign_clusters(
    shape_features: DataFrame,
    totals: DataFrame,
    clusters: dict[int, _ClusterStats],
    vacant: list[int],
) -> DataFrame:
    """Assign each shape to its nearest centroid, and split the highest-cost clusters to fill the empty ones."""
    distances = [
        f"struct({squared_norm / size**2}D - 2 * sum(n{k}) / {size} AS distance, {k} AS cluster_no)"
        for k, (size, _, squared_norm) in clusters.items()
    ]
    nearest = cluster_no = expr(f"array_min(array({', '.join(distances)})).cluster_no")
    if clusters_to_split := sorted(clusters, key=lambda k: -clusters[k].cost)[
        : len(vacant)
    ]:
        split_predicates = totals.filter("p IS NOT NULL").selectExpr(
            *(
                f"min(struct(abs(2 * n{k} - {clusters[k].size}), p)).p"
                for k in clusters_to_split
            )
        )
        for k, split_predicate, new_cluster_id in zip(
            clusters_to_split, split_predicates.first(), vacant
        ):
            cluster_no = when(
                (nearest == k) & some(col("p") == split_predicate), new_cluster_id
            ).otherwise(cluster_no)
    return _assign_clusters(skew_join(shape_features, totals, "p"), cluster_no)


def _summarize_clusters(
    totals: DataFrame, cluster_ids: range, top: int = 5
) -> DataFrame:
    counts = totals.select(
        "p", posexplode(array(*(f"n{k}" for k in cluster_ids))).alias("cluster_no", "n")
    )
    return (
        top_n_per_group(
            counts.filter("n > 0"), ["cluster_no"], [desc("n"), "p"], top + 1
        )
        .groupBy("cluster_no")
        .agg(
            F.max("n").alias("size"),
            expr(
                "array_compact(sort_array(collect_list(struct(hit_rank, p))).p) AS commonest"
            ),
        )
    )
