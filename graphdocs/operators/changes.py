"""Operators for the change feed of triples added to and deleted from a graph.

An *edit* is a change whose operation is exactly ``add`` or ``delete``. Edits are applied in
``changed_at``, ``change_id`` order, regardless of arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
)

from graphdocs.model import TRIPLE
from graphdocs.operators.grouping import with_group_totals
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.ordering import in_blocks, exclusive_running_sum
from graphdocs.operators.triples import distinct_triples
from graphdocs.workspace import materialize


def filter_edits(changes: DataFrame) -> DataFrame:
    """Filter ``changes`` to add and delete operations, and add an ``is_add`` flag."""
    return changes.filter("change_op IN ('add', 'delete')").selectExpr(
        "*", "change_op = 'add' AS is_add"
    )


def get_latest_edits(changes: DataFrame) -> DataFrame:
    """Return the latest edit for each edited triple, with ``is_present`` indicating its resulting state.

    This is a plain aggregation, so it supports both batch and streaming input.
    """
    latest_edit = F.max(
        expr("struct(changed_at, change_id, is_add AS is_present)")
    ).alias("last")
    return (
        filter_edits(changes)
        .groupBy(*TRIPLE)
        .agg(latest_edit)
        .select(*TRIPLE, "last.is_present", "last.change_id", "last.changed_at")
    )


def apply_edits(graph: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply the output of ``get_latest_edits`` and return distinct triples with the ``change_id`` that added each.

    A single shuffle both deduplicates the graph and merges in the edits. It runs before any
    aggregation, so no task has to hold all the triples it scans.
    """
    return (
        union_all(
            [
                graph.select(*TRIPLE),
                latest_edits.select(*TRIPLE, "is_present", "change_id"),
            ]
        )
        .repartition(*TRIPLE)
        .groupBy(*TRIPLE)
        .agg(
            F.max("change_id").alias("change_id"),
            F.max("is_present").alias("is_present"),
        )
        .filter("is_present IS NOT FALSE")
        .drop("is_present")
    )


def get_effective_edits(graph: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the edits that changed a triple's presence, with a per-triple sequence number in ``turn``.

    Adds and deletes alternate, starting with an add at ``turn`` 0. For an edited triple already in ``graph``,
    that add has a null ``change_id`` and ``changed_at``. A triple's edit history is unbounded, so it is
    processed in blocks whose results are then combined.
    """
    edits = filter_edits(changes).select(*TRIPLE, "changed_at", "change_id", "is_add")
    initial_triples = skew_join(
        graph.select(*TRIPLE), distinct_triples(edits), TRIPLE, "semi"
    )
    timeline = union_all(
        [edits, initial_triples.withColumn("is_add", lit(True))]
    ).distinct()

    block_window = Window.partitionBy(*TRIPLE, "block").orderBy("place")
    transitions = (
        in_blocks(timeline, [*TRIPLE, "changed_at", "change_id"])
        .withColumn("before", lag("is_add").over(block_window))
        .filter("NOT before <=> is_add")
        .withColumn("turn", row_number().over(block_window) - 1)
    )

    # A block's first edit is a no-op if it matches the final state of the previous block.
    triple_window = Window.partitionBy(*TRIPLE).orderBy("block")
    starts_with_noop = col("opens_with_add") == lag("ends_with_add", 1, False).over(
        triple_window
    )
    block_offsets = (
        transitions.groupBy(*TRIPLE, "block")
        .agg(
            min_by("is_add", "turn").alias("opens_with_add"),
            max_by("is_add", "turn").alias("ends_with_add"),
            count("*").alias("n_turns"),
        )
        .withColumn("n_void", starts_with_noop.cast("int"))
        .withColumn(
            "earlier_turns",
            exclusive_running_sum(col("n_turns") - col("n_void"), triple_window),
        )
    )
    return (
        skew_join(transitions, block_offsets, [*TRIPLE, "block"])
        .filter("turn >= n_void")
        .selectExpr(
            *TRIPLE,
            "change_id",
            "changed_at",
            "is_add",
            "earlier_turns + turn - n_void AS turn"
        )
    )


def compute_validity_periods(graph: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the numbered validity periods of each edited triple.

    ``valid_from`` is null if the triple was already in ``graph``, and ``valid_to`` is null if it is still present.
    """
    return (
        get_effective_edits(graph, changes)
        .groupBy(*TRIPLE, expr("int(turn DIV 2 + 1)").alias("period_no"))
        .agg(
            expr("max(if(is_add, changed_at, NULL)) AS valid_from"),
            expr("max(if(is_add, NULL, changed_at)) AS valid_to"),
        )
    )


def compute_editor_stats(graph: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each editor's total edits, no-op edits, and edits that were later reverted."""
    transitions = materialize(
        get_effective_edits(graph, changes).filter("change_id IS NOT NULL")
    )
    effective_edits = with_group_totals(
        transitions, TRIPLE, F.max("turn").alias("last_turn")
    )
    return (
        filter_edits(changes)
        .select("change_id", "editor")
        .distinct()
        .join(
            effective_edits.selectExpr("change_id", "turn < last_turn AS is_undone"),
            "change_id",
            "left",
        )
        .groupBy("editor")
        .agg(
            count("*").alias("n_edits"),
            count_if(isnull("is_undone")).alias("n_idle"),
            count_if("is_undone").alias("n_undone"),
        )
    )
