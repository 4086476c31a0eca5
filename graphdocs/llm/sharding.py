"""Size-balanced sharding by histogram sort (Kale and Krishnan, ICPP 1993), using only built-in Spark functions.

Candidate boundaries (probes) divide the key range into bins, and a single aggregation computes the exact
byte size of each bin. A bin that contains a target shard boundary is refined until a probe is close enough
to serve as a splitter. These passes read only keys and sizes; the documents themselves are shuffled once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from graphdocs.functions.arrays import nested_literal, find_range_index
from graphdocs.llm.columns import unique_column_name
from graphdocs.operators.joins import get_shuffle_partitions
from graphdocs.workspace import materialize, temporary_steps

# Bytes added to each record in a shard for its length prefix.
RECORD_OVERHEAD = 8

# Number of sub-bins a refinement pass creates for each unresolved splitter in a bin.
FAN_OUT = 32

# Tasks are assigned contiguous ranges of whole bins, so each needs several bins to balance the load.
BINS_PER_TASK = 8

Key = tuple[int, ...]


@dataclass(frozen=True)
class _Bin:
    """Statistics for the rows between probe ``start`` and the next, with the min and max of each key component."""

    start: Key
    n_rows: int
    size: int
    largest_row: int
    lows: Key
    highs: Key

    def probes(self, n_splits: int) -> set[Key]:
        """Return evenly spaced probes on the first key component that varies, or an empty set if none does."""
        for depth, (low, high) in enumerate(zip(self.lows, self.highs, strict=True)):
            if low < high:
                return {
                    (*self.lows[:depth], low + 1 + (high - low) * i // n_splits)
                    for i in range(1, n_splits)
                }
        return set()


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    keys: Sequence[Column] | None = None,
    tolerance: float = 0.001,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``size`` in bytes, a zero-based ``shard``, and ``slot``, the zero-based row number within the shard.

    Shards and slots are ordered by the integer columns ``keys``, nulls first. The default is the text hash
    followed by the id hash, which mixes sources and lets a large group of duplicates span shards.

    Each shard boundary deviates from its target by at most ``tolerance`` times the mean shard size, or half
    the largest row if that is greater. Rows that share the first key are split only to meet this bound.
    Rows that tie on all keys, such as duplicates, get adjacent slots in one shard, in arbitrary order.
    Null text counts as zero bytes. Some shards may be empty if rows are too few or too large.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    keys = keys or [xxhash64(text), xxhash64(doc_id)]
    key = array(*(coalesce(key_col.cast("bigint"), lit(-(2**63))) for key_col in keys))
    size = coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD
    n_tasks = get_shuffle_partitions(docs)

    with temporary_steps(docs.sparkSession):
        histogram_fn = partial(
            _compute_histogram,
            materialize(docs.select(key.alias("key"), size.alias("size"))),
            len(keys),
        )
        bins = _refine_bins(
            histogram_fn,
            histogram_fn([()]),
            partial(_split_counts_for_shards, n_shards, tolerance),
        )
        splitters = _choose_splitters(bins, n_shards)
        bins = _refine_bins(
            histogram_fn,
            bins,
            partial(_split_counts_for_tasks, BINS_PER_TASK * n_tasks),
        )

    # A shard can be far larger than a task, so tasks get their own size-balanced key ranges. Exact row counts
    # give the offsets that convert a row's index within its task to its slot.
    shards, shard_starts = _assign_bins_to_ranges(bins, splitters)
    tasks, task_starts = _assign_bins_to_ranges(bins, _choose_splitters(bins, n_tasks))
    slot_offsets = [
        task_start - shard_start
        for task_start, shard_start in zip(task_starts, shard_starts, strict=True)
    ]
    bin_col = unique_column_name(docs, "bin")
    task_col = unique_column_name(docs, "task")
    index_in_task = row_number().over(Window.partitionBy(task_col).orderBy(*keys)) - 1
    shard_columns = {
        "size": size,
        "shard": nested_literal(shards, "array<int>")[col(bin_col)],
        "slot": nested_literal(slot_offsets, "array<bigint>")[col(bin_col)]
        + index_in_task,
    }
    return (
        docs.withColumn(bin_col, _find_bin_index(key, [bin_.start for bin_ in bins]))
        .withColumn(task_col, nested_literal(tasks, "array<int>")[col(bin_col)])
        .repartitionById(n_tasks, task_col)
        .withColumns(shard_columns)
        .drop(bin_col, task_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard, without another shuffle.

    A shard consists of several Parquet files, each sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_bin_index(key: Column, probes: Sequence[Key]) -> Column:
    return find_range_index(key, probes, "array<bigint>")


def _compute_histogram(
    weights: DataFrame, key_length: int, probes: Sequence[Key]
) -> list[_Bin]:
    """Return the non-empty bins in key order. The bin count scales with shards and tasks, not with rows."""
    key_cols = [col("key")[depth] for depth in range(key_length)]
    bin_stats = weights.groupBy(_find_bin_index(col("key"), probes).alias("bin")).agg(
        count("*"),
        F.sum("size"),
        F.max("size"),
        array(*map(F.min, key_cols)),
        array(*map(F.max, key_cols)),
    )
    return [
        _Bin(probes[bin_idx], n_rows, size, largest_row, tuple(lows), tuple(highs))
        for bin_idx, n_rows, size, largest_row, lows, highs in sorted(
            bin_stats.collect()
        )
    ]


def _refine_bins(
    histogram_fn: Callable[[Sequence[Key]], list[_Bin]],
    bins: list[_Bin],
    split_counts_fn: Callable[[list[_Bin]], list[int]],
) -> list[_Bin]:
    """Split bins according to ``split_counts_fn`` until no further splits are requested or possible."""
    while bins:
        new_probes = {
            probe
            for bin_, n in zip(bins, split_counts_fn(bins), strict=True)
            for probe in bin_.probes(n)
        }
        if not new_probes:
            break
        bins = histogram_fn(sorted(new_probes | {bin_.start for bin_ in bins}))
    return bins


def _split_counts_for_shards(
    n_shards: int, tolerance: float, bins: list[_Bin]
) -> list[int]:
    edges = [0, *accumulate(bin_.size for bin_ in bins)]
    max_error = tolerance * edges[-1] / n_shards
    max_group_error = max(max_error, max(bin_.largest_row for bin_ in bins) / 2)
    split_counts = [0] * len(bins)
    for shard in range(1, n_shards):
        target = edges[-1] * shard / n_shards
        bin_idx = bisect_right(edges, target) - 1
        is_single_group = bins[bin_idx].lows[0] == bins[bin_idx].highs[0]
        if min(target - edges[bin_idx], edges[bin_idx + 1] - target) > (
            max_group_error if is_single_group else max_error
        ):
            split_counts[bin_idx] += FAN_OUT
    return split_counts


def _split_counts_for_tasks(n_bins: int, bins: list[_Bin]) -> list[int]:
    target_size = max(
        sum(bin_.size for bin_ in bins) // n_bins, *(bin_.largest_row for bin_ in bins)
    )
    return [
        2 * bin_.size // target_size if bin_.size > 2 * target_size else 0
        for bin_ in bins
    ]


def _choose_splitters(bins: list[_Bin], n_ranges: int) -> list[Key]:
    """Return the start key of each size-balanced range after the first. Bins are assigned by their midpoint."""
    total_bytes = sum(bin_.size for bin_ in bins)
    byte_offset = 0
    splitters = []
    for bin_ in bins:
        range_id = (2 * byte_offset + bin_.size) * n_ranges // (2 * total_bytes)
        splitters += [bin_.start] * (range_id - len(splitters))
        byte_offset += bin_.size
    return splitters


def _assign_bins_to_ranges(
    bins: list[_Bin], splitters: list[Key]
) -> tuple[list[int], list[int]]:
    """Return each bin's range id and the row offset at which that range starts."""
    range_ids = [bisect_right(splitters, bin_.start) for bin_ in bins]
    row_offsets = [0, *accumulate(bin_.n_rows for bin_ in bins)]
    return range_ids, [
        row_offsets[bisect_left(range_ids, range_id)] for range_id in range_ids
    ]
