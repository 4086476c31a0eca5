"""Schema inference jobs for the main graph, at several levels of granularity."""

from pyspark.sql import DataFrame, SparkSession

from graphdocs.jobs.dataset import RULES, VOCABULARY, main_graph, table
from graphdocs.operators import schemas


def subject_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the datatypes of each subject's literal-valued predicates.

    These per-subject definitions are merged to build the type schemas.
    """
    return schemas.infer_property_types(main_graph(spark, data_dir), RULES)


def infer_type_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each type's literal properties and their datatypes.

    Returns one row per type and document key. A type with no literals has a single row with a null key.
    """
    return schemas.flatten_schemas(
        schemas.infer_schemas(main_graph(spark, data_dir), RULES)
    )


def datatype_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties with conflicting datatypes within a type, where the schema keeps only one.

    Returns one row per datatype, flagging whether the schema selected it and whether it is the most frequent.
    """
    return schemas.find_datatype_conflicts(main_graph(spark, data_dir), VOCABULARY)


def multi_type_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute property coverage and cardinality, counting each subject under all of its types.

    Returns one row per type and predicate, including links, to identify optional and multi-valued properties.
    """
    return schemas.compute_property_coverage(main_graph(spark, data_dir), VOCABULARY)


def type_link_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the relationships between types, by predicate.

    Complements the stored schemas, which cover only literals. Targets not in the graph are marked ``external``.
    """
    return schemas.summarize_type_links(main_graph(spark, data_dir), VOCABULARY)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the inferred and stored schemas before the stored ones are overwritten.

    Returns one row per ``added``, ``removed`` or ``retyped`` definition, or no rows if the schemas match.
    """
    inferred_schemas = schemas.infer_schemas(main_graph(spark, data_dir), RULES)
    return schemas.compare_schemas(
        table(spark, data_dir, "stored_schemas"), inferred_schemas
    )
