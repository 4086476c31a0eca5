"""Exact and approximate graph statistics, for planning harvests and sizing the store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    octet_length,
    percentile_approx,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from graphdocs.functions.keys import feature_key, lacks_scheme
from graphdocs.functions.terms import is_value, is_value_of
from graphdocs.functions.text import has_content
from graphdocs.model import OBJECT, TRIPLE, UNTYPED
from graphdocs.operators.grouping import aggregate_by, with_group_totals
from graphdocs.operators.joins import get_shuffle_partitions, skew_join, union_all
from graphdocs.operators.triples import (
    distinct_triples,
    filter_resolved,
    min_subject_type,
)
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize, materialize_with_metrics

# HyperLogLog sketches with 2^13 registers have a standard error of 1.2%.
_CARDINALITY_PRECISION = 13


def profile_predicates(graphs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts of rows, triples, subjects, objects and languages per graph and predicate."""
    group_cols = ["graph_name", "p"]
    triples = (
        union_all(
            graph.select(lit(name).alias("graph_name"), *TRIPLE)
            for name, graph in graphs.items()
        )
        .groupBy("graph_name", *TRIPLE)
        .agg(count("*").alias("copies"))
    )
    count_exprs = {
        "n_rows": F.sum("copies"),
        "n_triples": count("*"),
        **{
            f"n_{kind}": count_if(col("o_kind") == kind)
            for kind in ("uri", "bnode", "literal")
        },
    }
    subject_stats = (
        triples.groupBy(*group_cols, "s")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            count("*").alias("n_subjects"),
            F.max("n_triples").alias("max_per_subject"),
        )
    )
    object_stats = (
        triples.select(*group_cols, *OBJECT)
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_objects"), count_distinct("o_lang").alias("n_languages")
        )
    )
    return subject_stats.join(object_stats, group_cols).select(
        *group_cols,
        *count_exprs,
        "n_subjects",
        "n_objects",
        "n_languages",
        "max_per_subject",
    )


def collect_predicate_sets(
    triples: DataFrame, predicate: Column, *aggregates: Column
) -> DataFrame:
    """Collect each subject's sorted distinct ``predicates``, plus any ``aggregates`` over its triples.

    Null ``predicate`` values are left out of the set. The set is partially aggregated before the shuffle
    and is bounded by the vocabulary size, regardless of how many triples the subject has.
    """
    return aggregate_by(
        triples,
        ["s"],
        sort_array(collect_set(predicate)).alias("predicates"),
        *aggregates,
    )


def summarize_shapes(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Group subjects by ``shape`` (their set of predicates), regardless of type."""
    resolved = filter_resolved(triples)
    type_name = coalesce(min_subject_type(vocabulary), lit(UNTYPED)).alias("type_name")
    triple_counts = (
        distinct_triples(resolved).groupBy("s").agg(count("*").alias("n_triples"))
    )
    return (
        collect_predicate_sets(resolved, col("p"), type_name)
        .join(triple_counts, "s")
        .groupBy(concat_ws(" ", "predicates").alias("shape"), "type_name")
        .agg(
            count("*").alias("n"),
            F.sum("n_triples").alias("n_triples"),
            F.min("s").alias("s"),
        )
        .groupBy("shape")
        .agg(
            F.sum("n").alias("n_subjects"),
            F.sum("n_triples").alias("n_triples"),
            F.min("s").alias("example_subject"),
            F.expr("min(struct(-n, type_name)).type_name AS commonest_type"),
        )
    )


def compute_language_coverage(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the fraction of each type's subjects that have a label in each ``language``.

    Regional variants roll up to their primary language. Untagged labels are counted under a null language.
    """
    type_name = coalesce(min_subject_type(vocabulary), lit(UNTYPED)).alias("type_name")
    subject_types = materialize(
        aggregate_by(filter_resolved(triples), ["s"], type_name)
    )
    languages = (
        triples.filter(is_value_of(vocabulary.label) & has_content(col("o")))
        .selectExpr("s", "lower(substring_index(o_lang, '-', 1)) AS language")
        .distinct()
    )
    language_counts = (
        skew_join(languages, subject_types, "s")
        .groupBy("type_name", "language")
        .agg(count("*").alias("n_subjects"))
    )
    return skew_join(
        language_counts, subject_types.groupBy("type_name").count(), "type_name"
    ).selectExpr(
        "type_name", "language", "n_subjects", "n_subjects / count AS coverage"
    )


def audit_keys(triples: DataFrame) -> DataFrame:
    """Report each predicate's feature key, how many predicates share it, and how many subjects have a collision."""
    feature_keys = (
        triples.select("p").distinct().withColumn("feature_key", feature_key(col("p")))
    )
    predicates = materialize(
        with_group_totals(feature_keys, ["feature_key"], count("*").alias("n_sharing"))
    )
    values = triples.filter(is_value()).select("s", "p")
    subject_counts = values.groupBy("p").agg(count_distinct("s").alias("n_subjects"))
    shared_key_rows = skew_join(
        values, predicates.filter("n_sharing > 1").drop("n_sharing"), "p"
    ).distinct()
    collision_counts = (
        with_group_totals(
            shared_key_rows, ["s", "feature_key"], count("*").alias("n_used")
        )
        .filter("n_used > 1")
        .groupBy("p")
        .agg(count("*").alias("n_merged"))
    )
    return (
        predicates.select(
            "p", "feature_key", lacks_scheme(col("p")).alias("no_scheme"), "n_sharing"
        )
        .join(subject_counts, "p", "left")
        .join(collision_counts, "p", "left")
        .fillna(0)
    )


def estimate_cardinalities(triples: DataFrame) -> DataFrame:
    """Estimate distinct subjects and objects per predicate with HyperLogLog. Only the sketches are shuffled."""
    # xxhash64 skips nulls, so include an explicit flag for a missing language.
    object_hash = xxhash64(*OBJECT, isnull("o_lang"))
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(term_hash, _CARDINALITY_PRECISION)).alias(
            name
        )
        for name, term_hash in (
            ("approx_subjects", xxhash64("s")),
            ("approx_objects", object_hash),
        )
    ]
    return triples.groupBy("p").agg(count("*").alias("n_rows"), *estimates)


def estimate_record_sizes(
    triples: DataFrame,
    percentiles: Sequence[int],
    vocabulary: Vocabulary,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of bytes per subject for each type, with a rank error of 1 / ``accuracy``."""
    sizes = aggregate_by(
        filter_resolved(triples),
        ["s"],
        coalesce(min_subject_type(vocabulary), lit(UNTYPED)).alias("type_name"),
        F.sum(octet_length("p") + octet_length("o")).alias("size"),
    )
    return (
        sizes.groupBy("type_name")
        .agg(
            count("*").alias("n_subjects"),
            F.max("size").alias("max_bytes"),
            percentile_approx(
                "size", [pct / 100 for pct in percentiles], accuracy
            ).alias("approx_bytes"),
        )
        .withColumn("pct", array(*map(lit, percentiles)))
        .selectExpr(
            "type_name",
            "n_subjects",
            "max_bytes",
            "inline(arrays_zip(pct, approx_bytes))",
        )
        .select("type_name", "pct", "n_subjects", "max_bytes", "approx_bytes")
    )


def estimate_hubs(triples: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters: nodes that are the subject, or the object, of at least ``share`` of all rows.

    Frequent-item sketches find them in one scan without shuffling the nodes. The count error is less
    than ``share / 4`` of the rows, so no node below ``share / 2`` is reported. The per-partition
    sketches are merged in several groups, whose counts are then summed.
    """
    # A sketch that tracks k items overestimates or omits a count by at most 3.5 / k of its rows.
    max_items_tracked = int(16 / share)
    nodes = triples.select(
        (spark_partition_id() % get_shuffle_partitions(triples)).alias("merge_group"),
        F.expr(
            "stack(2, 'subject', s, 'object', if(o_kind = 'literal', NULL, o)) AS (side, node)"
        ),
    )
    sketches = (
        nodes.filter("node IS NOT NULL")
        .groupBy("side", "merge_group")
        .agg(
            F.expr(
                f"approx_top_k(node, {max_items_tracked}, {max_items_tracked}) AS items"
            ),
            count("*").alias("n_rows"),
        )
    )
    sketches, metrics = materialize_with_metrics(
        sketches, n_rows=F.expr("sum(if(side = 'subject', n_rows, 0))")
    )
    return (
        sketches.selectExpr("side", "inline(items) AS (node, estimate)")
        .groupBy("side", "node")
        .agg(F.sum("estimate").alias("approx_count"))
        .filter(col("approx_count") >= 0.75 * share * (metrics["n_rows"] or 0))
    )
