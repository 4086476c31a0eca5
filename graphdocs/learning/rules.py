"""Mine association rules between predicates and use them to suggest missing properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from graphdocs.learning.shapes import shape_predicates, with_shapes
from graphdocs.operators.grouping import top_n_per_group, with_group_totals
from graphdocs.operators.joins import grid_join, skew_join
from graphdocs.operators.triples import filter_resolved
from graphdocs.workspace import materialize


def mine_predicate_rules(
    shape_features: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine rules ``p`` -> ``suggested_p`` and their ``confidence`` from the output of ``shape_predicates``.

    Co-occurrences are computed once per shape rather than per subject. Pairs are pruned before
    aggregation if their individual frequencies cannot meet the thresholds.
    """
    frequent = with_group_totals(
        shape_features, ["p"], F.sum("weight").alias("n")
    ).filter(col("n") >= min_support)
    frequent = materialize(frequent)
    consequents = frequent.selectExpr("shape", "p AS suggested_p", "n AS n_suggested")
    return (
        grid_join(frequent, consequents, ["shape"])
        .filter(
            (col("p") != col("suggested_p"))
            & (col("n_suggested") / col("n") >= min_confidence)
        )
        .groupBy("p", "n", "suggested_p")
        .agg(F.sum("weight").alias("n_both"))
        .withColumn("confidence", col("n_both") / col("n"))
        .filter((col("n_both") >= min_support) & (col("confidence") >= min_confidence))
        .select("p", "suggested_p", "confidence")
    )


def suggest_properties(
    triples: DataFrame, top: int, min_support: int, min_confidence: float
) -> DataFrame:
    """Return the ``top`` missing predicates per subject, each with its highest-confidence rule."""
    subjects = materialize(with_shapes(filter_resolved(triples), col("p")))
    shape_features = shape_predicates(subjects)
    rules = materialize(
        mine_predicate_rules(shape_features, min_support, min_confidence)
    )
    existing_predicates = shape_features.selectExpr("shape", "p AS suggested_p")
    candidates = (
        skew_join(
            grid_join(shape_features, rules, ["p"]),
            existing_predicates,
            ["shape", "suggested_p"],
            "anti",
        )
        .groupBy("shape", "suggested_p")
        .agg(
            expr("min(struct(-confidence, p)).p AS because_of"),
            F.max("confidence").alias("confidence"),
        )
    )
    suggestions = top_n_per_group(
        candidates, ["shape"], [desc("confidence"), "suggested_p"], top
    )
    return skew_join(subjects, suggestions, "shape").select(
        "s", "hit_rank", "suggested_p", "because_of", "confidence"
    )
