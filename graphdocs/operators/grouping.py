"""Grouped aggregation and ranking that avoid sending an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, xxhash64

from graphdocs.operators.joins import skew_join


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Group by ``keys`` for sort-based aggregates, such as a list or the minimum of a string column.

    Spark's sort first compares an eight-byte key prefix, which is identical for nearly all
    URIs. Prepending a hash to the keys lets the prefix distinguish the groups.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate data that has few duplicates, such as whole triples.

    A plain ``distinct`` would load all scanned rows into a hash table and remove almost none. Repartitioning
    first limits memory use to one shuffle partition, regardless of the files' row group size.
    """
    return df.repartition(*df.columns).distinct()


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group-level aggregates to each row. Unlike a window, this lets a large group be split across tasks."""
    return skew_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top: int
) -> DataFrame:
    """Return the first ``top`` rows per group, ordered by ``order_by``, with a 1-based ``hit_rank``.

    For a ``top`` of up to 1,000, Spark applies the limit in every task before the shuffle. A group's
    task therefore receives only a few rows from each upstream task, regardless of the group's size.
    """
    ranked = df.withColumn(
        "hit_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"hit_rank <= {top}")
