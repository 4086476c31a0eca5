"""Detect benchmark contamination in training texts with word-level multi-pattern search (Wu and Manber, 1994).

The patterns are all word n-grams of the benchmark items. A shift table, keyed on the last few words of the search
window, gives how far the window can advance without skipping a match. When the shift is zero, the suffix hash
selects a bucket of candidate patterns, the prefix hash filters them, and direct comparison verifies the match.
Hashes are only used for pruning, so results are exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from graphdocs.llm.arrays import to_list_array, combine_hashes, ragged_indices
from graphdocs.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from graphdocs.llm.texts import NOT_ALPHANUMERIC, map_texts, split_words
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.workspace import materialize

# Maximum benchmark text to compile and send to executors at once. The lookup tables are about 10x larger.
SLICE_BYTES = 8 << 20

# Number of trailing words used as the shift table key.
BLOCK_WORDS = 3

# Texts are split into lanes of this many words, so all lanes' search windows advance in one vectorized step.
_LANE_WORDS = 128

# Item sizes are aggregated into this many hash buckets, which are then packed into slices.
_ITEM_BUCKETS = 1 << 14

_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slice_bytes: int = SLICE_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted zero-based positions) and matching ``item_ids`` (sorted as strings).

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is split into words on ASCII punctuation, whitespace
    and control characters, and only A-Z is lowercased. A pattern is ``ngram_size`` consecutive words of an item,
    or the entire item if it is shorter. A word is a hit if it is part of a pattern match. Null and empty texts
    have no words or patterns. Item ids are deduplicated; items with a null id only contribute to ``hit_words``.

    The corpus is not shuffled if the benchmark fits in ``slice_bytes``. Otherwise, each additional slice
    requires another corpus scan, and its matches are joined back to the documents.
    """
    if ngram_size < 1:
        raise ValueError("A window has at least one word")
    searches = (
        _search_slice(items, ngram_size, text_col)
        for items in _iter_benchmark_slices(benchmark, slice_bytes)
    )
    first_hits = with_struct_fields(
        docs, next(searches), "n_words", "hit_words", "item_ids"
    )

    key = unique_column_name(docs, "digest")
    extra_col = unique_column_name(docs, "more")
    digest = sha2(text_col, 256)
    extra_hits = [
        materialize(
            docs.select(digest.alias(key), inline(array(search)))
            .filter("size(hit_words) > 0")
            .distinct()
        )
        for search in searches
    ]
    if not extra_hits:
        return first_hits
    array_cols = ("hit_words", "item_ids")
    hits_agg = struct(*(flatten(collect_list(name)).alias(name) for name in array_cols))
    hits_by_digest = union_all(extra_hits).groupBy(key).agg(hits_agg.alias(extra_col))
    joined = skew_join(first_hits.withColumn(key, digest), hits_by_digest, key, "left")
    merged = {
        name: coalesce(sort_array(array_union(name, col(extra_col)[name])), name)
        for name in array_cols
    }
    return joined.withColumns(merged).drop(key, extra_col)


def _iter_benchmark_slices(
    benchmark: DataFrame, slice_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items in one or more slices, sizing each slice before collecting it to the driver."""
    items = (
        benchmark.select(
            col("item_id").cast("string"), text_or_empty("text").alias("text")
        )
        .distinct()
        .withColumn("bucket", pmod(xxhash64("item_id", "text"), lit(_ITEM_BUCKETS)))
    )
    bucket_sizes = items.groupBy("bucket").agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    )
    starts, current_bytes = [0], 0
    for bucket, size in sorted(bucket_sizes.collect()):
        if current_bytes and current_bytes + size > slice_bytes:
            starts.append(bucket)
            current_bytes = 0
        current_bytes += size
    for start, stop in zip(starts, [*starts[1:], _ITEM_BUCKETS], strict=True):
        yield items.filter(col("bucket").between(start, stop - 1)).toArrow()


def _search_slice(items: pa.Table, ngram_size: int, text_col: str) -> Column:
    return map_texts(
        partial(_BenchmarkMatcher.search, _BenchmarkMatcher(items, ngram_size)),
        _HITS_SCHEMA,
        text_col,
    )


def _hash(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = combine_hashes(hashes, words[starts + offset])
    return hashes


class _PatternTables:
    """Wu-Manber lookup tables for distinct patterns of the same length, given as rows of word ids.

    The shortest pattern limits the maximum shift, so shorter items use separate tables.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.windows = patterns
        self.length = patterns.shape[1]
        self.block = min(BLOCK_WORDS, self.length)
        words = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        self.shifts = np.full(
            32 * len(patterns) + 1, min(self.length - self.block + 1, 255), np.uint8
        )
        for shift in reversed(range(int(self.shifts[0]))):
            self.shifts[self._slot(words, starts - shift)] = shift
        keys = self._bucket_key(words, starts)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def _slot(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the last block of each window to a shift table index."""
        return _hash(words, starts + self.length - self.block, self.block) % np.uint64(
            len(self.shifts)
        )

    def _bucket_key(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build a sort key with the suffix hash (the bucket) in the high bits and the prefix hash in the low bits."""
        prefix_hash = _hash(words, starts, self.length - self.block)
        return self._slot(words, starts) << np.uint64(32) | prefix_hash >> np.uint64(32)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match in ``words``."""
        n_starts = len(words) - self.length + 1
        cursors = np.arange(0, n_starts, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slot(words, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < lane_ends
            cursors = cursors[active]
            lane_ends = lane_ends[active]

        starts = np.concatenate(candidates)
        keys = self._bucket_key(words, starts)
        low = np.searchsorted(self.keys, keys)
        candidate_idx, offsets = ragged_indices(
            np.searchsorted(self.keys, keys, side="right") - low
        )
        starts = starts[candidate_idx]
        pattern_idx = self.by_key[low[candidate_idx] + offsets]
        is_match = (
            words[starts[:, None] + np.arange(self.length)] == self.windows[pattern_idx]
        ).all(axis=1)
        return starts[is_match], pattern_idx[is_match]


class _BenchmarkMatcher:
    """Compiled matcher for one benchmark slice. Word ids start at 1; out-of-vocabulary words map to 0."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        words = split_words(items.column("text").combine_chunks(), NOT_ALPHANUMERIC)
        vocabulary, indices = words.vocabulary()
        self.numbers = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
        word_ids = indices.astype(np.uint32) + 1

        ids = items.column("item_id").to_pylist()
        self.item_ids = sorted(set(ids) - {None})
        rank_by_id = {item_id: rank for rank, item_id in enumerate(self.item_ids)}
        item_ranks = np.array(
            [rank_by_id.get(item_id, -1) for item_id in ids], np.int64
        )

        # One entry per pattern length: the lookup tables and an inverted index from pattern to item id ranks.
        self.tables: list[tuple[_PatternTables, pa.ListArray]] = []
        lengths = np.minimum(words.counts, ngram_size)
        for length in np.unique(lengths[lengths > 0]):
            rows, offsets = ragged_indices(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                words.first[rows] + offsets
            ]
            patterns, inverse = np.unique(ngrams, axis=0, return_inverse=True)
            has_id = item_ranks[rows] >= 0
            inverse, rank = np.divmod(
                np.unique(inverse[has_id] * len(ids) + item_ranks[rows[has_id]]),
                len(ids),
            )
            postings = to_list_array(
                rank.astype(np.int32), np.bincount(inverse, minlength=len(patterns))
            )
            self.tables.append((_PatternTables(patterns), postings))

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC)
        vocabulary, indices = words.vocabulary()
        word_ids = np.fromiter(
            map(self.numbers.get, vocabulary, repeat(0)), np.uint32, len(vocabulary)
        )[indices]
        is_hit = np.zeros(len(word_ids), bool)
        matches: list[set[int]] = [set() for _ in range(len(texts))]
        for table, postings in self.tables:
            starts, patterns = table.occurrences(word_ids)
            rows = np.searchsorted(words.first, starts, side="right") - 1
            in_bounds = starts + table.length <= words.first[rows + 1]
            for offset in range(table.length):
                is_hit[starts[in_bounds] + offset] = True
            rows, patterns = np.divmod(
                np.unique(rows[in_bounds] * len(postings) + patterns[in_bounds]),
                len(postings),
            )
            rows, row_starts = np.unique(rows, return_index=True)
            for row, row_patterns in zip(
                rows, np.split(patterns, row_starts)[1:], strict=True
            ):
                matches[row].update(
                    postings.take(row_patterns).flatten().unique().to_pylist()
                )

        hits = np.flatnonzero(is_hit)
        n_hits = np.diff(np.searchsorted(hits, words.first))
        hit_words = to_list_array(
            (hits - np.repeat(words.first[:-1], n_hits)).astype(np.int32), n_hits
        )
        item_ids = pa.array(
            [[self.item_ids[i] for i in sorted(ranks)] for ranks in matches],
            pa.list_(pa.string()),
        )
        return pa.StructArray.from_arrays(
            [words.counts, hit_words, item_ids], ["n_words", "hit_words", "item_ids"]
        )
