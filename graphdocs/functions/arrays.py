"""Column expressions for grouping and searching arrays within a row."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    from_json,
    get,
    lit,
    transform,
    when,
)


def runs(array_col: str, key: str) -> Column:
    """Split the sorted struct array ``array_col`` into subarrays that share the same value of field ``key``."""

    def build_boundaries_sql(neighbour_index: str) -> str:
        key_differs = (
            f"NOT {array_col}[i].{key} <=> get({array_col}, {neighbour_index}).{key}"
        )
        return f"filter(transform({array_col}, (entry, i) -> i), i -> {key_differs})"

    run_sql = f"transform(sequence(run_start, run_end), i -> {array_col}[i])"
    return expr(
        f"zip_with({build_boundaries_sql('i - 1')}, {build_boundaries_sql('i + 1')}, (run_start, run_end) -> {run_sql})"
    )


def nested_literal(value: Any, schema: str) -> Column:
    """Convert a nested list or dict to a single literal, which Spark parses once during query planning."""
    return from_json(lit(json.dumps(value)), schema)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark otherwise re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda x: func(x))[0]


def find_range_index(key: Column, lower_bounds: Sequence, key_type: str) -> Column:
    """Binary-search the sorted ``lower_bounds`` for the index of the last bound <= ``key``, defaulting to 0."""
    bounds = nested_literal(lower_bounds, f"array<{key_type}>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))],
        "array<int>",
    )

    def binary_search(target: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda idx, step: when(
                get(bounds, idx + step) <= target, idx + step
            ).otherwise(idx),
        )

    return bind(key, binary_search)
