"""Predict the types of untyped subjects from their predicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from graphdocs.learning.shapes import with_shapes
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.triples import filter_resolved, min_subject_type
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize

# Naive Bayes smoothing: the likelihood of a predicate never seen with a type in the training data.
_UNSEEN_RATE = 1e-4


def predict_types(
    triples: DataFrame,
    class_predicates: Sequence[str],
    is_held_out: Column,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Predict a type for untyped subjects, and for typed subjects whose ``s`` satisfies ``is_held_out``.

    Training subjects with the same shape vote for their types. Naive Bayes over individual predicates
    adds one more vote, split by posterior probability, to break ties and handle unseen shapes.
    ``confidence`` is the predicted type's share of the votes. ``class_predicates`` are excluded from
    the features. The result includes ``subject_type`` for evaluating the held-out predictions.
    """
    feature_predicate = when(~col("p").isin(*class_predicates), col("p"))
    subjects = with_shapes(
        filter_resolved(triples),
        feature_predicate,
        min_subject_type(vocabulary).alias("subject_type"),
    )
    subjects = materialize(
        subjects.withColumn("held_out", isnotnull("subject_type") & is_held_out)
    )
    shape_type_counts = materialize(
        subjects.groupBy(
            "shape", "predicates", expr("if(held_out, NULL, subject_type) AS type")
        ).agg(count("*").cast("double").alias("votes"))
    )
    training = shape_type_counts.filter("type IS NOT NULL")
    type_sizes = training.groupBy("type").agg(F.sum("votes").alias("size"))
    majority_type, majority_prior = type_sizes.selectExpr(
        "min(struct(-size, type)).type", "max(size) / sum(size)"
    ).first()

    votes = union_all(
        [
            training,
            _compute_type_posteriors(
                shape_type_counts.filter("type IS NULL"), training, type_sizes
            ),
        ]
    )
    shape_predictions = (
        votes.groupBy("shape", "type")
        .agg(F.round(F.sum("votes"), 9).alias("votes"))
        .groupBy("shape")
        .agg(
            expr("min(struct(-votes, type)).type AS type"),
            expr("max(votes) / sum(votes) AS share"),
        )
    )
    return skew_join(
        subjects.filter("held_out OR subject_type IS NULL"),
        shape_predictions,
        "shape",
        "left",
    ).select(
        "s",
        "held_out",
        coalesce("type", lit(majority_type)).alias("predicted_type"),
        F.round(coalesce("share", lit(majority_prior)), 6).alias("confidence"),
        "subject_type",
    )


def _compute_type_posteriors(
    shapes: DataFrame, training: DataFrame, type_sizes: DataFrame
) -> DataFrame:
    """Compute each shape's naive Bayes posterior over the types that share a predicate with it."""
    exploded_predicate = explode("predicates").alias("p")
    predicate_counts = (
        training.select("type", "votes", exploded_predicate)
        .groupBy("type", "p")
        .agg(F.sum("votes").alias("uses"))
    )
    lifts = skew_join(predicate_counts, type_sizes, "type").withColumn(
        "lift", log1p(col("uses") / col("size") / _UNSEEN_RATE)
    )
    shape_window = Window.partitionBy("shape")
    return (
        skew_join(shapes.select("shape", exploded_predicate), lifts, "p")
        .groupBy("shape", "type")
        .agg((log(F.max("size")) + F.sum("lift")).alias("score"))
        .withColumn("odds", exp(col("score") - F.max("score").over(shape_window)))
        .select(
            "shape",
            "type",
            (col("odds") / F.sum("odds").over(shape_window)).alias("votes"),
        )
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on held-out subjects, or None if there are none."""
    return (
        predictions.filter("held_out")
        .selectExpr("avg(double(predicted_type <=> subject_type))")
        .first()[0]
    )
