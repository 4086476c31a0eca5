"""Data quality checks for graphs and document stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    when,
)

from graphdocs.functions import literals
from graphdocs.functions.terms import is_link, is_literal, is_link_by, is_value_of
from graphdocs.functions.text import name_key
from graphdocs.model import UNTYPED
from graphdocs.operators.grouping import aggregate_by, with_group_totals
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.schemas import flatten_schemas
from graphdocs.operators.triples import min_subject_type, distinct_subjects
from graphdocs.vocabulary import Vocabulary


def check_literals(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the literal rows with a supported datatype, adding ``is_valid``, ``number_value`` and ``date_value``."""
    literal_args = (col("o"), col("o_datatype"), vocabulary)
    is_valid = col("is_valid")
    return (
        triples.filter(
            is_literal() & literals.is_validated_datatype(col("o_datatype"), vocabulary)
        )
        .withColumn("is_valid", literals.is_valid(*literal_args))
        .withColumn(
            "number_value", when(is_valid, literals.number_value(*literal_args))
        )
        .withColumn("date_value", when(is_valid, literals.date_value(*literal_args)))
    )


def find_nonconforming_documents(
    feature_rows: DataFrame, schemas: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count the feature values that have an unknown document type or key, or are invalid for their datatype."""
    known_types = schemas.selectExpr("type_name AS doc_type", "true AS type_known")
    definitions = flatten_schemas(schemas).withColumnRenamed("type_name", "doc_type")
    problem = (
        when(isnull("type_known"), "unknown_type")
        .when(isnull("feature_key"), None)
        .when(isnull("datatype"), "unknown_key")
        .when(
            ~literals.is_valid(col("feature_value"), col("datatype"), vocabulary),
            "bad_value",
        )
    )
    flagged_rows = skew_join(feature_rows, known_types, "doc_type", "left")
    return (
        skew_join(flagged_rows, definitions, ["doc_type", "feature_key"], "left")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .groupBy(
            "doc_uri",
            expr("if(type_known, feature_key, NULL) AS feature_key"),
            "problem",
        )
        .agg(F.sum("copies").alias("n_values"))
    )


def find_dangling_references(
    main_graph: DataFrame, linked_graph: DataFrame, namespace: str
) -> DataFrame:
    """Find the URIs in ``namespace`` that either graph references but that are not subjects in ``main_graph``."""
    links = union_all(
        graph.filter(is_link() & col("o").startswith(namespace)).select(
            "s", "p", col("o").alias("target_uri"), lit(in_main).alias("in_main")
        )
        for graph, in_main in ((main_graph, True), (linked_graph, False))
    )
    return (
        skew_join(
            links, distinct_subjects(main_graph, "target_uri"), "target_uri", "anti"
        )
        .distinct()
        .groupBy("target_uri")
        .agg(
            count_if("in_main").alias("n_main_links"),
            count_if(~col("in_main")).alias("n_linked_links"),
            count_distinct("p").alias("n_predicates"),
            F.min("s").alias("first_referrer"),
        )
    )


def find_duplicate_entities(
    triples: DataFrame, lang: str, country_predicate: str, vocabulary: Vocabulary
) -> DataFrame:
    """Find subjects with the same name, type and country, and pick a ``survivor`` for each group.

    Members are mapped to the group's minimum subject rather than compared pairwise, so the cost is
    linear in the group size.
    """
    names = (
        triples.filter(
            is_value_of(vocabulary.label) & (lower("o_lang") == lang.lower())
        )
        .select(name_key(col("o")).alias("name_key"), "s")
        .filter("name_key <> ''")
    )
    attributes = aggregate_by(
        triples.filter(is_link_by(vocabulary.type, country_predicate)),
        ["s"],
        min_subject_type(vocabulary).alias("type_name"),
        F.min(when(is_link_by(country_predicate), col("o"))).alias("country"),
    )
    candidates = (
        skew_join(names, attributes, "s", "left")
        .fillna({"type_name": UNTYPED, "country": "none"})
        .distinct()
    )
    aggregates = count("*").alias("group_size"), F.min("s").alias("survivor")
    return with_group_totals(
        candidates, ["name_key", "type_name", "country"], *aggregates
    ).filter("group_size > 1")
