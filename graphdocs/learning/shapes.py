"""Group subjects by *shape*, the set of predicates they have.

A graph has far fewer shapes than subjects. Models that depend only on predicate presence are
therefore trained on shapes, weighted by subject count, and applied once per shape.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, sha2, to_json, unhex

from graphdocs.operators.profiles import collect_predicate_sets
from graphdocs.workspace import materialize


def with_shapes(
    triples: DataFrame, predicate: Column, *aggregates: Column
) -> DataFrame:
    """Return the output of ``collect_predicate_sets`` with a hash of each predicate set as ``shape``."""
    subjects = collect_predicate_sets(triples, predicate, *aggregates)
    return subjects.withColumn("shape", unhex(sha2(to_json("predicates"), 224)))


def shape_predicates(subjects: DataFrame) -> DataFrame:
    """Return one row per ``shape`` and predicate ``p``, with the shape's subject count as ``weight``."""
    shapes = subjects.groupBy("shape", "predicates").agg(count("*").alias("weight"))
    return materialize(
        shapes.select("shape", "weight", explode("predicates").alias("p"))
    )
