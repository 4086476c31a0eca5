"""Entity resolution model that learns from curator labels whether a resource matches an entity.

Each side is described by *evidence*: distinct rows of ``s``, a ``field`` such as "year", and an
``item`` such as "1967". A pair's features measure the similarity of its two sides for each field.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    sort_array,
    when,
)

from graphdocs.functions.terms import is_value, is_link_by, is_value_of
from graphdocs.functions.text import normalize_alphanumeric, tokens, trigrams
from graphdocs.operators.joins import join_common_items, skew_join, union_all
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize, small_table

log = logging.getLogger(__name__)

# Training stops with a warning if it has not converged after this many iterations.
MAX_ITERATIONS = 200

FIELDS = ("name", "spelling", "year", "code", "amount", "country")

_PAIR_KEYS = ["linked_uri", "entity_uri"]


def _extract_field_items(field: Column, text: Column) -> Column:
    """Extract an array of normalized items for ``field`` from a literal's text."""
    return (
        when(field == "name", array(concat_ws(" ", sort_array(tokens(text)))))
        .when(field == "spelling", trigrams(normalize_alphanumeric(text)))
        .when(field == "year", array(regexp_extract(text, r"^\s*\+?([0-9]{4})", 1)))
        .when(field == "code", array(normalize_alphanumeric(text)))
        .when(field == "amount", array(text.try_cast("double").cast("string")))
    )


def gather_evidence(
    graph: DataFrame,
    subjects: DataFrame,
    predicates_by_field: Mapping[str, Sequence[str]],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Extract evidence rows for ``subjects``, reading each field from its source predicates.

    Country URIs differ between graphs, so countries are compared by label.
    """
    is_field_predicate = col("p").isin(
        *sorted({p for predicates in predicates_by_field.values() for p in predicates})
    )
    fields = array(
        *(
            when(col("p").isin(*predicates), field)
            for field, predicates in predicates_by_field.items()
        )
    )
    subject_triples = skew_join(
        graph.filter(is_field_predicate), subjects.toDF("s").distinct(), "s", "semi"
    )
    literal_evidence = (
        subject_triples.filter(is_value())
        .select("s", "o", explode(fields).alias("field"))
        .select(
            "s",
            "field",
            explode(_extract_field_items(col("field"), col("o"))).alias("item"),
        )
    )
    countries = (
        subject_triples.filter(is_link_by(*predicates_by_field["country"]))
        .selectExpr("s", "o AS country")
        .distinct()
    )
    labels = graph.filter(is_value_of(vocabulary.label)).selectExpr(
        "s AS country", "lower(o) AS item"
    )
    country_evidence = skew_join(countries, labels, "country").selectExpr(
        "s", "'country' AS field", "item"
    )
    return materialize(
        union_all([literal_evidence, country_evidence]).filter("item <> ''").distinct()
    )


def build_pair_features(
    pairs: DataFrame, linked: DataFrame, main: DataFrame
) -> DataFrame:
    """Build ``features`` for each distinct pair from the ``linked`` and ``main`` evidence.

    Each field contributes two features: whether both sides have it, and the overlap coefficient
    (shared items divided by the smaller side's item count), rounded to one decimal place.
    """
    pairs = pairs.select(*_PAIR_KEYS).distinct()
    linked = linked.withColumnRenamed("s", "linked_uri")
    main = main.withColumnRenamed("s", "entity_uri")
    shared = join_common_items(pairs, linked, main, ["field", "item"])
    for evidence, join_keys, prefix in (
        (linked, _PAIR_KEYS[:1], "linked"),
        (main, _PAIR_KEYS[1:], "main"),
        (shared, _PAIR_KEYS, "shared"),
    ):
        counts = (
            expr(f"count_if(field = '{field}') AS {prefix}_{field}") for field in FIELDS
        )
        pairs = skew_join(
            pairs, evidence.groupBy(*join_keys).agg(*counts), join_keys, "left"
        )
    features = []
    for field in FIELDS:
        min_count = f"least(linked_{field}, main_{field})"
        features += [
            f"double({min_count} > 0)",
            f"round(shared_{field} / greatest({min_count}, 1), 1)",
        ]
    return pairs.fillna(0).selectExpr(
        *_PAIR_KEYS, f"array({', '.join(features)}) AS features"
    )


def score_reviews(
    reviews: DataFrame, features: DataFrame, is_training: Column
) -> DataFrame:
    """Fit a logistic regression on the labelled reviews that satisfy ``is_training``, and score the rest."""
    split_reviews = reviews.withColumn("trains", is_training & isnotnull("is_same"))
    review_features = skew_join(split_reviews, materialize(features), _PAIR_KEYS)
    examples = (
        review_features.filter("trains")
        .groupBy("features", "is_same")
        .agg(count("*").alias("weight"))
    )
    # Add one all-zero example per class so the fit stays well defined with few labels.
    pseudo_examples = [([0.0] * 2 * len(FIELDS), label, 1) for label in (False, True)]
    examples = examples.unionByName(
        small_table(
            reviews.sparkSession,
            pseudo_examples,
            "features array<double>, is_same boolean, weight bigint",
        )
    )
    # Rounded features have low cardinality, so the aggregated training set stays small and each
    # iteration stays fast regardless of the number of reviews.
    examples = materialize(examples.hint("rebalance")).select(
        array_to_vector("features").alias("features"),
        col("is_same").cast("double").alias("label"),
        "weight",
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.003, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(examples)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning("The matcher had not converged after %d iterations", MAX_ITERATIONS)

    terms = (
        col("features")[index] * float(coefficient)
        for index, coefficient in enumerate(model.coefficients)
    )
    probability = F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)
    return (
        review_features.filter("NOT trains")
        .withColumn("probability", probability)
        .selectExpr(
            "review_id",
            "probability",
            "probability >= 0.5 AS predicted_same",
            "is_same",
        )
    )


def verdict_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on labelled reviews, or None if there are none."""
    return predictions.selectExpr("avg(double(predicted_same = is_same))").first()[0]
