"""Infer and compare type schemas, which list the literal properties of each type and their datatypes.

Schemas are stored nested (``model.TYPE_SCHEMA``) and analysed as *definition rows*: ``type_name``,
``feature_key`` and ``datatype``. A type without definitions has one row with a null key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    inline_outer,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from graphdocs.functions.keys import feature_key
from graphdocs.functions.terms import is_link, is_literal, is_value, is_link_by
from graphdocs.model import UNTYPED
from graphdocs.operators.documents import DocumentRules
from graphdocs.operators.grouping import aggregate_by, deduplicate_rows
from graphdocs.operators.joins import prepare_lookup, skew_join, union_all
from graphdocs.operators.triples import (
    distinct_triples,
    filter_resolved,
    min_subject_type,
    distinct_subjects,
    with_subject_type,
    with_type_name,
)
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize


def infer_property_types(triples: DataFrame, rules: DocumentRules) -> DataFrame:
    """Infer the datatype for each subject and feature predicate, taking the minimum if there are several."""
    datatypes = (
        triples.filter(rules.is_feature())
        .groupBy("s", "p")
        .agg(F.min("o_datatype").alias("datatype"))
    )
    typed_properties = with_subject_type(datatypes, triples, rules.vocabulary)
    return typed_properties.select("s", "p", "subject_type", "datatype")


def own_definitions(rules: DocumentRules) -> Column:
    """Return an aggregate that collects the distinct (predicate, datatype) pairs of a subject's features."""
    return collect_set(when(rules.is_feature(), struct("p", "o_datatype"))).alias(
        "own_definitions"
    )


def infer_schemas(triples: DataFrame, rules: DocumentRules) -> DataFrame:
    """Infer a schema for each type in a graph. Subjects are reduced to their definitions before the shuffle."""
    subject_type = min_subject_type(rules.vocabulary).alias("subject_type")
    return merge_definitions(
        aggregate_by(
            filter_resolved(triples), ["s"], subject_type, own_definitions(rules)
        )
    )


def merge_definitions(subjects: DataFrame) -> DataFrame:
    """Merge the subjects' ``own_definitions`` into one nested schema per ``subject_type``.

    Datatype conflicts are resolved by taking the minimum. A schema holds one entry per key, so its size
    scales with the vocabulary rather than the data volume.
    """
    definition = struct(
        feature_key(col("p")).alias("feature_key"), col("o_datatype").alias("datatype")
    )
    return _normalize_schemas(
        subjects.selectExpr(
            f"coalesce(subject_type, '{UNTYPED}') AS type_name",
            "inline_outer(own_definitions)",
        )
        .distinct()
        .groupBy("type_name")
        .agg(collect_list(definition).alias("definitions"))
    )


def _normalize_schemas(schemas: DataFrame) -> DataFrame:
    """Drop definitions with a null field as uninformative, and deduplicate by key, keeping the minimum datatype."""
    non_null_expr = (
        "filter(definitions, d -> d.feature_key IS NOT NULL AND d.datatype IS NOT NULL)"
    )
    dedup_expr = "filter(entries, (d, i) -> NOT d.feature_key <=> get(entries, i - 1).feature_key)"
    return schemas.selectExpr(
        "type_name", f"sort_array({non_null_expr}) AS entries"
    ).selectExpr("type_name", f"{dedup_expr} AS definitions")


def flatten_schemas(schemas: DataFrame) -> DataFrame:
    """Flatten schemas to definition rows, normalizing first because older runs may have left nulls or duplicates."""
    return _normalize_schemas(schemas).select("type_name", inline_outer("definitions"))


def compare_schemas(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Detect schema drift: definitions ``added``, ``removed`` or ``retyped`` between two sets of schemas."""
    definitions = union_all(
        flatten_schemas(schemas).selectExpr(
            "type_name",
            "feature_key",
            f"datatype AS {side}_datatype",
            f"true AS in_{side}",
        )
        for side, schemas in (("stored", stored), ("fresh", fresh))
    )
    comparison = definitions.groupBy("type_name", "feature_key").agg(
        *(F.max(name).alias(name) for name in definitions.columns[2:])
    )
    type_window = Window.partitionBy("type_name")
    type_state = (
        when(F.max("in_stored").over(type_window).isNull(), "new")
        .when(F.max("in_fresh").over(type_window).isNull(), "gone")
        .otherwise("known")
    )
    drift = (
        when(isnull("in_stored"), "added")
        .when(isnull("in_fresh"), "removed")
        .when(col("stored_datatype") != col("fresh_datatype"), "retyped")
    )
    return comparison.select(
        "type_name",
        "feature_key",
        drift.alias("drift"),
        type_state.alias("type_state"),
        "stored_datatype",
        "fresh_datatype",
    ).filter("drift IS NOT NULL AND (feature_key IS NOT NULL OR type_state <> 'known')")


def find_datatype_conflicts(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Find properties with multiple datatypes within a type, and report each datatype's share of the values."""
    value_counts = (
        distinct_triples(triples.filter(is_value()))
        .groupBy("s", "p", "o_datatype")
        .count()
    )
    datatype_counts = (
        with_type_name(value_counts, triples, vocabulary)
        .groupBy("type_name", "p", col("o_datatype").alias("datatype"))
        .agg(F.sum("count").alias("n_values"), count("*").alias("n_subjects"))
    )
    property_window = Window.partitionBy("type_name", "p")
    frequency_window = property_window.orderBy(desc("n_values"), "datatype")
    return (
        datatype_counts.withColumns(
            {
                "n_datatypes": count("*").over(property_window),
                "share": col("n_values") / F.sum("n_values").over(property_window),
                "is_chosen": col("datatype") == F.min("datatype").over(property_window),
                "is_commonest": row_number().over(frequency_window) == 1,
            }
        )
        .filter("n_datatypes > 1")
        .drop("n_datatypes")
    )


def compute_property_coverage(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute each predicate's coverage and cardinality per type. Subjects are counted under all their types."""
    resolved = filter_resolved(triples)
    subject_types = (
        triples.filter(is_link_by(vocabulary.type))
        .selectExpr("s", "o AS type_name")
        .distinct()
    )

    def join_subject_types(df: DataFrame) -> DataFrame:
        untyped = skew_join(
            df, distinct_subjects(subject_types), "s", "anti"
        ).withColumn("type_name", lit(UNTYPED))
        return union_all([skew_join(df, subject_types, "s"), untyped])

    object_counts = (
        distinct_triples(resolved)
        .groupBy("s", "p")
        .agg(count("*").alias("n_objects"), count_if(is_literal()).alias("n_literals"))
    )
    object_kind = (
        when(F.sum("n_literals") == 0, "uri")
        .when(F.sum("n_literals") == F.sum("n_objects"), "literal")
        .otherwise("mixed")
    )
    property_stats = (
        join_subject_types(object_counts)
        .groupBy("type_name", "p")
        .agg(
            count("*").alias("n_subjects"),
            F.min("n_objects").alias("min_objects"),
            F.max("n_objects").alias("max_objects"),
            object_kind.alias("object_kind"),
        )
    )
    subject_counts = (
        join_subject_types(distinct_subjects(resolved)).groupBy("type_name").count()
    )
    return skew_join(property_stats, subject_counts, "type_name").selectExpr(
        "type_name",
        "p",
        "n_subjects",
        "n_subjects / count AS coverage",
        "min_objects",
        "max_objects",
        "object_kind",
    )


def summarize_type_links(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count links by subject type, predicate and object type. Objects that are never subjects are ``external``.

    ``min`` over strings uses a sort-based aggregate, so a subject's type is computed from its type links
    rather than all its triples.
    """
    links = deduplicate_rows(
        triples.filter(is_link() & (col("p") != vocabulary.type)).select("s", "p", "o")
    )
    declared_types = triples.filter(is_link_by(vocabulary.type)).selectExpr(
        "s", "o AS type_name"
    )
    min_type = coalesce(F.min("type_name"), lit(UNTYPED)).alias("type_name")
    type_lookup = prepare_lookup(
        materialize(
            aggregate_by(
                union_all([declared_types, distinct_subjects(triples)]), ["s"], min_type
            )
        )
    )
    typed_links = skew_join(links, type_lookup.toDF("s", "subject_type"), "s", "left")
    return (
        skew_join(typed_links, type_lookup.toDF("o", "object_type"), "o", "left")
        .fillna("external", ["object_type"])
        .groupBy("subject_type", "p", "object_type")
        .agg(
            count("*").alias("n_links"),
            count_distinct("s").alias("n_subjects"),
            count_distinct("o").alias("n_objects"),
        )
    )
