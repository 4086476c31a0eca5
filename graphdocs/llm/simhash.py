"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and pigeonhole blocking (Manku et al., WWW 2007).

Two fingerprints within Hamming distance d match on at least one of any d + 1 blocks, so only fingerprints
that share a block are compared. Oversized buckets, which occur in large corpora or large clusters of near
duplicates, are split recursively on the remaining bits. No pair within the distance is missed, and every
bucket that a task processes has a bounded size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from graphdocs.functions.arrays import nested_literal
from graphdocs.graph.components import connected_components
from graphdocs.llm.arrays import split_by_size, ragged_indices
from graphdocs.llm.columns import unique_column_name
from graphdocs.llm.texts import WHITE_SPACE, map_texts, split_words
from graphdocs.operators.joins import get_shuffle_partitions, skew_join, union_all
from graphdocs.workspace import drop_materialized, materialize, materialize_with_metrics

HASH_SEED = 42

# Maximum number of fingerprints compared pairwise. Larger buckets are split on additional blocks.
BUCKET_SIZE = 512

# Broadcast the exclusion list up to this many rows to avoid shuffling the texts. Larger lists use a shuffle join.
BROADCAST_ROWS = 500_000

# Target number of fingerprints in each batch of buckets that a task verifies.
_VERIFY_BATCH_SIZE = 1 << 14

_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, counting duplicates. Text shorter than a shingle is treated as a single
    shingle. Text that is null or has no words gets a fingerprint of zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts without words get no special handling.
    Rows with a null id still connect their neighbours, but ``component_id`` is null only if all its ids are.
    """
    fingerprints = docs.select(
        col(doc_id).alias("doc_id"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    return _with_component_min(
        materialize(fingerprints), "doc_id", "component_id", max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the row with the smallest id and all its columns.

    Null ids sort last. Ties on id are broken arbitrarily but deterministically.
    """
    row_key = struct(
        isnull(doc_id).alias("lacks_id"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text_hash"),
    )
    key_col = unique_column_name(docs, "identity")
    fingerprints = materialize(
        docs.select(
            row_key.alias(key_col),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    # Most rows are usually retained, so list only the keys to drop, plus retained keys that occur more than once.
    exclusions, metrics = materialize_with_metrics(
        _with_component_min(fingerprints, key_col, "keeper", max_distance)
        .groupBy(key_col, (col(key_col) == col("keeper")).alias("is_kept"))
        .count()
        .filter("NOT is_kept OR count > 1"),
        listed=count("*"),
        repeated=count_if("is_kept"),
    )
    drop_materialized(fingerprints)
    if metrics["listed"] <= BROADCAST_ROWS:
        exclusions = broadcast(exclusions)
    keyed_docs = docs.withColumn(key_col, row_key)
    result = skew_join(keyed_docs, exclusions.select(key_col), key_col, "anti")
    if metrics["repeated"]:
        duplicates = skew_join(
            keyed_docs, exclusions.filter("is_kept").select(key_col), key_col, "semi"
        )
        row_structs = duplicates.select(key_col, struct("*").alias("row"))
        deduplicated = row_structs.groupBy(key_col).agg(
            min_by("row", to_json("row")).alias("row")
        )
        result = result.union(deduplicated.select("row.*"))
    return result.drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (``src``, ``dst``) edges with the same components as all near-duplicate pairs of distinct fingerprints.

    Each bucket emits fewer edges than it has fingerprints, regardless of how many of its pairs match.
    """
    # This bound ensures an oversized bucket has enough unmasked bits for each new block to cover at least one.
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must be between 0 and the binary logarithm of bucket_size"
        )
    bucket_keys = ["mask", "block"]
    bounded_buckets, masks = [], [0]
    pending = fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask"))
    while masks:
        refined_masks = nested_literal(
            {mask: _refine_masks(mask, max_distance + 1) for mask in masks},
            "map<string, array<bigint>>",
        )
        bucketed = pending.select(
            "fingerprint",
            explode(refined_masks[col("mask").cast("string")]).alias("mask"),
        )
        bucketed = bucketed.withColumn("block", expr("fingerprint & mask"))
        oversized_buckets, metrics = materialize_with_metrics(
            bucketed.groupBy(*bucket_keys)
            .count()
            .filter(col("count") > bucket_size)
            .drop("count"),
            masks=collect_set("mask"),
        )
        masks = metrics["masks"]
        bounded_buckets.append(
            skew_join(bucketed, oversized_buckets, bucket_keys, "anti")
            if masks
            else bucketed
        )
        pending = skew_join(bucketed, oversized_buckets, bucket_keys, "semi")
    return (
        union_all(bounded_buckets)
        .repartition(get_shuffle_partitions(fingerprints), *bucket_keys)
        .groupBy(*bucket_keys)
        .agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("members")
        .mapInArrow(partial(_verify_buckets, max_distance), "src bigint, dst bigint")
    )


def _with_component_min(
    df: DataFrame, input_col: str, output_col: str, max_distance: int
) -> DataFrame:
    """Add the minimum ``input_col`` of each row's component. Identical fingerprints share one graph node."""
    nodes = materialize(df.groupBy("fingerprint").agg(F.min(input_col).alias("least")))
    components = connected_components(
        materialize(find_near_duplicate_edges(nodes, max_distance))
    )
    members = components.toDF("fingerprint", "component").join(nodes, "fingerprint")
    component_mins = members.groupBy("component").agg(F.min("least").alias(output_col))
    connected_labels = skew_join(members, component_mins, "component").select(
        "fingerprint", output_col
    )
    labels = union_all([connected_labels, nodes.withColumnRenamed("least", output_col)])
    return skew_join(
        df,
        labels.groupBy("fingerprint").agg(F.min(output_col).alias(output_col)),
        "fingerprint",
    )


def _refine_masks(mask: int, n_blocks: int) -> list[int]:
    """Split the unmasked bits into ``n_blocks`` blocks and return ``mask`` ORed with each, as signed integers."""
    unmasked_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask | sum(unmasked_bits[block::n_blocks]) for block in range(n_blocks)]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITE_SPACE)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx, shingle_idx = ragged_indices(n_shingles)
    first_word = words.first[text_idx] + shingle_idx
    ends = (
        words.starts[np.minimum(first_word + shingle_words, words.first[text_idx + 1])]
        - 1
    )
    shingles = map(
        words.data.tobytes().__getitem__,
        map(slice, words.starts[first_word].data, ends.data),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(first_word)
    )

    # Building a histogram per byte takes an eighth of the work of counting each bit.
    bin_offsets = text_idx * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        for buckets in split_by_size(
            members, members.value_lengths().to_numpy(), _VERIFY_BATCH_SIZE
        ):
            fingerprints = buckets.flatten().to_numpy()
            nodes, node_idx = np.unique(fingerprints, return_inverse=True)
            left, right = _find_close_pairs(
                fingerprints.view(np.uint64),
                buckets.value_lengths().to_numpy(),
                max_distance,
            )
            roots = nodes[
                _find_component_roots(len(nodes), node_idx[left], node_idx[right])
            ]
            is_non_root = roots != nodes
            yield pa.record_batch(
                {"src": roots[is_non_root], "dst": nodes[is_non_root]}
            )


def _find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of near-duplicate index pairs within each contiguous bucket, vectorized per lag."""
    bucket_idx, position = ragged_indices(bucket_sizes)
    n_remaining = bucket_sizes[bucket_idx] - 1 - position
    left, pairs = np.arange(len(fingerprints)), []
    for lag in range(1, bucket_sizes.max()):
        left = left[n_remaining[left] >= lag]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + lag])
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + lag]))
    return np.hstack(pairs)


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent
