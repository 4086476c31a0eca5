"""Link prediction for symmetric relations, such as partnership.

Nodes belong to *groups*: the neighbours of a node, the nodes sharing an attribute, and a global group
of all nodes. For each group kind and size bucket, an ``affinity`` is estimated from the known links:
the link rate between members, normalized by their popularity. A candidate's score is its popularity
times the highest affinity among the groups it shares with the node.

Within a group, the candidate ranking is the same for every member. A node's best suggestions are
therefore among the top-ranked members of its groups, and can be found exactly without an all-pairs join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, expr, least, log2, sqrt

from graphdocs.operators.grouping import top_n_per_group
from graphdocs.operators.joins import join_common_items, skew_join, union_all
from graphdocs.operators.ordering import explode_range, with_position
from graphdocs.workspace import materialize

_GROUP_KEYS = ["kind", "centre"]


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) AS (s, candidate)")


def suggest_links(pairs: DataFrame, attributes: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` candidates for each node in ``pairs``, excluding existing links.

    ``pairs`` holds each known link once, as ``a`` and ``b``. ``attributes`` are triples; subjects
    with the same predicate and object form a group.
    """
    pairs = pairs.select("a", "b")
    edges = _symmetrize_pairs(pairs)
    degrees = edges.groupBy("s").agg(count("*").alias("degree"))
    memberships = union_all(
        [
            edges.selectExpr("s", "'partner' AS kind", "candidate AS centre"),
            attributes.selectExpr("s", "p AS kind", "o AS centre").distinct(),
            degrees.selectExpr("s", "'everyone' AS kind", "'' AS centre"),
        ]
    )
    member_degrees = skew_join(memberships, degrees, "s").selectExpr(
        "*", "-degree AS rarity"
    )
    members = with_position(member_degrees, [*_GROUP_KEYS, "rarity", "s"])
    members = materialize(members.withColumn("popularity", sqrt("degree")))

    # Fetch degree + 1 extra candidates, since the node itself and its neighbours are filtered out later.
    search_depth = least("size", col("degree") + top + 1)
    search_ranges = skew_join(
        members.select("s", "degree", *_GROUP_KEYS),
        _compute_group_affinities(members, pairs),
        _GROUP_KEYS,
    )
    search_ranges = search_ranges.select(
        "s", "affinity", "first", (col("first") + search_depth - 1).alias("last")
    )
    candidates = skew_join(
        explode_range(search_ranges, "first", "last", "position"),
        members.selectExpr("position", "s AS candidate", "popularity"),
        "position",
    )
    scored = (
        candidates.filter("s <> candidate")
        .groupBy("s", "candidate")
        .agg(F.max(col("affinity") * col("popularity")).alias("score"))
    )
    unlinked = scored.join(edges, ["s", "candidate"], "anti")
    suggestions = top_n_per_group(unlinked, ["s"], [desc("score"), "candidate"], top)
    return suggestions.select("s", "hit_rank", "candidate", "score")


def _compute_group_affinities(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``size``, ``first`` position and estimated ``affinity`` of each group with two or more members."""
    groups = materialize(
        members.groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("size"),
            F.min("position").alias("first"),
            # Sum of popularity products over all pairs of members.
            expr(
                "bigint(round((pow(sum(popularity), 2) - sum(degree)) / 2)) AS exposure"
            ),
        )
        .filter("size > 1")
        .withColumn("band", ceil(log2("size")))
    )
    a_groups, b_groups = (
        members.select(col("s").alias(node_col), *_GROUP_KEYS) for node_col in "ab"
    )
    link_counts = (
        join_common_items(pairs, a_groups, b_groups, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(count("*").alias("n_links"))
    )
    affinities = (
        groups.join(link_counts, _GROUP_KEYS, "left")
        .groupBy("kind", "band")
        .agg(
            expr(
                "(coalesce(sum(n_links), 0) + 0.1D) / (sum(exposure) + 10) AS affinity"
            )
        )
    )
    return materialize(
        skew_join(groups, affinities, ["kind", "band"]).select(
            *_GROUP_KEYS, "size", "first", "affinity"
        )
    )


def held_out_recall(suggestions: DataFrame, held_out_pairs: DataFrame) -> float | None:
    """Return the fraction of ``held_out_pairs`` suggested in either direction, or None if there are no pairs."""
    suggested_pairs = suggestions.selectExpr(
        "least(s, candidate) AS a", "greatest(s, candidate) AS b", "1D AS found"
    )
    joined = held_out_pairs.join(suggested_pairs.distinct(), ["a", "b"], "left")
    return joined.selectExpr("avg(coalesce(found, 0))").first()[0]
