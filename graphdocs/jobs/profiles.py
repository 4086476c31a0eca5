"""Data profiling jobs for tuning queries, exclusions, row limits and batch sizes."""

from pyspark.sql import DataFrame, SparkSession

from graphdocs.functions.terms import is_link
from graphdocs.graph.paths import estimate_reach
from graphdocs.jobs.dataset import (
    VOCABULARY,
    read_combined_graph,
    read_graphs,
    is_company,
    main_graph,
)
from graphdocs.operators import profiles
from graphdocs.operators.triples import edges, distinct_subjects


def predicate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-predicate statistics for both graphs.

    Returns one row per graph and predicate, to help decide what to harvest and what to exclude.
    """
    return profiles.profile_predicates(read_graphs(spark, data_dir))


def subject_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the main graph's subjects by predicate set, to show its structure even where types are missing.

    Returns one row per predicate set, with its size and most frequent type.
    """
    return profiles.summarize_shapes(main_graph(spark, data_dir), VOCABULARY)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicates that collide on a document key or lack a URI scheme, and the affected subjects.

    Returns one row per predicate. ``n_merged`` counts the subjects whose documents merge its values with another's.
    """
    return profiles.audit_keys(read_combined_graph(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label coverage by type and language.

    Returns one row per type and language, to help decide which languages a search index should support.
    """
    return profiles.compute_language_coverage(main_graph(spark, data_dir), VOCABULARY)


def approx_predicate_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subject and object counts for each predicate in a single scan.

    The estimates have a standard error of about 1%, at a fraction of the cost of ``predicate_statistics``.
    """
    return profiles.estimate_cardinalities(main_graph(spark, data_dir))


def approx_record_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 record size for each type, to help set the store's batch sizes.

    Record size is the total size of a subject's predicates and objects, in bytes.
    """
    return profiles.estimate_record_sizes(
        main_graph(spark, data_dir), [50, 90, 99], VOCABULARY
    )


def approx_hub_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects and objects that appear in at least 0.2% of rows and will cause join skew.

    Returns one row per hub and ``side``. Nodes at half that frequency may be included as false positives.
    """
    return profiles.estimate_hubs(main_graph(spark, data_dir), share=0.002)


def approx_neighbourhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many entities a harvest would reach within one, two and three hops of each company.

    Returns one row per company and hop count. Estimates include the company itself.
    """
    graph = main_graph(spark, data_dir)
    sizes = estimate_reach(
        edges(graph.filter(is_link())),
        distinct_subjects(graph.filter(is_company())),
        max_hops=3,
    )
    return sizes.withColumnRenamed("origin", "s")
