"""Row positions and running totals over a global ordering, without a single-partition window on the data.

Rows are range-partitioned into blocks. Only one summary row per block is processed sequentially, and
the number of blocks scales with the number of shuffle partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
)

from graphdocs.functions.arrays import nested_literal, find_range_index
from graphdocs.operators.joins import get_shuffle_partitions
from graphdocs.workspace import materialize, materialize_with_metrics

# The maximum bigint value, used as the budget when there is no limit.
UNLIMITED = 2**63 - 1

# Hash partitioning only balances the load if each task receives several blocks.
_HASHED_BLOCKS_PER_TASK = 4


def in_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``order``, adding the partition ID ``block`` and the row ID ``place``.

    Blocks are similar in size. ``place`` increases monotonically and is consecutive within a block. The
    result is materialized because block boundaries are sampled and would differ between evaluations.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_rows.withColumns(
            {"block": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )


def exclusive_running_sum(amount: Column | str, window: WindowSpec) -> Column:
    """Return the running sum of ``amount`` over an ordered window, excluding the current row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(amount).over(preceding_rows), lit(0))


def with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's zero-based ``position`` when sorted by ``order``."""
    blocks = in_blocks(rows, order)
    block_shifts = (
        blocks.groupBy("block")
        .agg(count("*").alias("size"), F.min("place").alias("first_place"))
        .withColumn(
            "shift",
            exclusive_running_sum("size", Window.orderBy("block")) - col("first_place"),
        )
    )
    return blocks.join(
        broadcast(block_shifts.select("block", "shift")), "block"
    ).select(*rows.columns, (col("place") + col("shift")).alias("position"))


def with_key_position(rows: DataFrame, key: str) -> DataFrame:
    """Add a zero-based ``position`` ordered by a unique integer ``key``.

    Use this instead of ``with_position`` for wide rows that are cheap to rescan. Block boundaries and
    sizes are computed from the key alone, so the rows are shuffled once and never materialized.
    """
    n_blocks = _HASHED_BLOCKS_PER_TASK * get_shuffle_partitions(rows)
    quantiles = nested_literal(
        [block / n_blocks for block in range(n_blocks)], "array<double>"
    )
    lower_bounds = sorted(
        set(
            rows.agg(percentile_approx(key, quantiles, 10 * n_blocks)).first()[0] or [0]
        )
    )
    blocks = rows.withColumn(
        "block", find_range_index(col(key), lower_bounds, "bigint")
    )
    sizes = dict(blocks.groupBy("block").count().collect())
    offsets = nested_literal(
        [0, *accumulate(sizes.get(block, 0) for block in range(len(lower_bounds)))],
        "array<bigint>",
    )
    index_in_block = row_number().over(Window.partitionBy("block").orderBy(key)) - 1
    return blocks.select(
        *rows.columns, (offsets[col("block")] + index_in_block).alias("position")
    )


def with_offset(
    bag: DataFrame, group: str, order: Sequence[str], budget: Column | None = None
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``copies`` within each ``group``, sorted by ``order``.

    If given, ``budget`` must be constant within a group, and only rows with an offset below it are kept.
    Blocks past the budget are pruned before the second sort. Each remaining block gets its own partition,
    because hash partitioning would assign several blocks to the same task.
    """
    budget = lit(UNLIMITED) if budget is None else budget
    blocks = in_blocks(bag, [group, *order])
    block_offsets = (
        blocks.groupBy(group, "block")
        .agg(F.sum("copies").alias("size"), F.max(budget).alias("end"))
        .withColumn(
            "start",
            exclusive_running_sum("size", Window.partitionBy(group).orderBy("block")),
        )
        .filter("start < end")
    )
    block_offsets, metrics = materialize_with_metrics(
        block_offsets, n_blocks=expr("coalesce(max(block), 0) + 1")
    )
    offset = col("start") + exclusive_running_sum(
        "copies", Window.partitionBy(group, "block").orderBy("place")
    )
    partitioned = blocks.join(block_offsets, [group, "block"]).repartitionById(
        metrics["n_blocks"], "block"
    )
    return partitioned.select(*bag.columns, offset.alias("offset")).filter(
        col("offset") < budget
    )


def limit_copies_per_group(
    bag: DataFrame, group: str, order: Sequence[str]
) -> DataFrame:
    """Keep the first ``budget`` copies of each group, sorted by ``order``.

    ``bag`` must have a ``copies`` column and a ``budget`` column that is constant within a group. The row
    that crosses the limit has its ``copies`` capped at the remaining budget.
    """
    capped_copies = expr("least(copies, budget - offset)")
    return (
        with_offset(bag, group, order, col("budget"))
        .withColumn("copies", capped_copies)
        .drop("offset")
    )


def explode_range(
    rows: DataFrame, first: str, last: str, name: str, stretch: int = 10_000
) -> DataFrame:
    """Explode each row into one row per integer from column ``first`` to column ``last``, inclusive.

    Ranges are split into chunks of ``stretch`` values and repartitioned, so a very large range causes
    neither an oversized array nor a skewed task.
    """
    return (
        rows.selectExpr("*", f"explode(sequence({first}, {last}, {stretch}L)) AS _from")
        .repartition(get_shuffle_partitions(rows), *rows.columns, "_from")
        .selectExpr(
            "*",
            f"explode(sequence(_from, _from + least({last} - _from, {stretch - 1}))) AS {name}",
        )
        .drop("_from")
    )
