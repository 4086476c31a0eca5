"""Read graphs stored as Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from graphdocs.model import EXPORT_SCHEMA
from graphdocs.operators.triples import normalize
from graphdocs.session import tune_shuffle_partitions
from graphdocs.sinks.editions import get_current_path, read_table
from graphdocs.vocabulary import Vocabulary


def resolve_location(location: str, base: str | None) -> str:
    """Resolve a relative location against ``base``."""
    if base is None or location.startswith("/") or ":/" in location:
        return location
    return f"{base.rstrip('/')}/{location}"


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read raw triples from plain Parquet or a published table."""
    tune_shuffle_partitions(spark, get_current_path(spark, location))
    return read_table(spark, location, EXPORT_SCHEMA)


def read_graph(spark: SparkSession, location: str, vocabulary: Vocabulary) -> DataFrame:
    """Read a triples table and fill in implied datatypes."""
    return normalize(read_export(spark, location), vocabulary)
