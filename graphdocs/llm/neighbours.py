"""Approximate nearest neighbour search by cosine similarity over learned partitions.

The router assigns each vector to its most probable partition. A query probes several of its own most
probable partitions, and the candidates found there are reranked exactly. The number of probes needed
depends on how clustered the data are, so it is calibrated against a brute-force search.

Vector tables have an integer ``vec_id`` and an array ``embedding``. A row is ignored if its id or vector is
null, or if the vector is all zeros, contains a null or non-finite value, or is not of the most common length.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from graphdocs.functions.arrays import nested_literal
from graphdocs.llm.arrays import to_list_array, ragged_indices
from graphdocs.llm.routing import Router, fit_router, normalize_rows
from graphdocs.operators.grouping import top_n_per_group
from graphdocs.operators.joins import get_shuffle_partitions
from graphdocs.workspace import materialize

log = logging.getLogger(__name__)

# Maximum vector elements on each side (indexed rows and queries) of a cogroup cell. Larger partitions are salted.
CELL_NUMBERS = 1 << 20

# Minimum number of sampled vectors per learned partition.
MIN_SAMPLE_PER_PARTITION = 32

_MAX_SCORES_PER_BATCH = 1 << 21
_RUN_ROWS = 32
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, probe int"


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``rows`` with their ``partition``, the row count of each partition, and the router."""

    rows: DataFrame
    sizes: list[int]
    router: Router


def build_index(
    vectors: DataFrame, sample_size: int = 8_192, n_partitions: int | None = None
) -> VectorIndex:
    """Learn partitions from at most ``sample_size`` vectors, then assign every vector to a partition.

    ``n_partitions`` defaults to the square root of the row count, capped by what the sample size can support.
    """
    length_counts_df = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("length")).count()
    )
    dimensions, n_rows = length_counts_df.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = _filter_valid_vectors(vectors).filter(F.size("vector") == dimensions)
    sample_table = (
        valid_df.orderBy(xxhash64("id", "vector")).limit(sample_size).toArrow()
    )
    sample = np.unique(
        _to_matrix(sample_table.column("vector").combine_chunks(), dimensions), axis=0
    )
    router = fit_router(
        sample,
        n_partitions
        or min(math.isqrt(n_rows), len(sample) // MIN_SAMPLE_PER_PARTITION),
    )
    routed_df = _route_to_partitions(valid_df, router, 1)
    return VectorIndex(routed_df, _partition_sizes(routed_df, router), router)


def search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Return up to ``k`` nearest neighbours from each query's ``probes`` most probable partitions.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the cosine similarity as ``score``. Ties
    go to the smaller id. A query never matches its own id. Duplicate indexed rows are returned separately,
    while queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    return _find_nearest(index, _deduplicate_queries(index, queries), k, probes).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int = 200
) -> list[float]:
    """Return the search recall for each probe count, from 1 up to the number of partitions.

    The ground truth comes from a brute-force search for at most ``sample_size`` of the queries.
    """
    sample_df = (
        _deduplicate_queries(index, queries)
        .orderBy(xxhash64("id"), "id")
        .limit(sample_size)
    )
    hits_by_probe = dict(
        _find_nearest(index, sample_df, k, len(index.sizes))
        .groupBy("probe")
        .count()
        .collect()
    )
    cumulative_hits = np.cumsum(
        [hits_by_probe.get(probe, 0) for probe in range(len(index.sizes))]
    )
    return (
        (cumulative_hits / cumulative_hits[-1]).tolist()
        if cumulative_hits[-1]
        else [1.0] * len(cumulative_hits)
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Index ``vectors`` and ``search`` them with the fewest probes whose measured recall reaches ``recall``."""
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    index = build_index(vectors)
    recalls = measure_recall(index, queries, k)
    probes = 1 + sum(measured_recall < recall for measured_recall in recalls)
    log.info(
        "Probing %d of %d partitions, for an estimated recall of %.3f",
        probes,
        len(recalls),
        recalls[probes - 1],
    )
    return search(index, queries, k, probes)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    # Spark sorts NaN above infinity, so one comparison rules out both.
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return df.filter(isnotnull("id") & is_finite & exists("vector", lambda x: x != 0))


def _deduplicate_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    valid_df = _filter_valid_vectors(queries).filter(
        F.size("vector") == len(index.router.weights)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def _route_to_partitions(df: DataFrame, router: Router, probes: int) -> DataFrame:
    """Emit each row once per probed partition. ``salt`` is materialized so it stays stable across task retries."""

    @arrow_udf("array<int>")
    def predict_partitions(vectors: pa.Array) -> pa.Array:
        partitions = router.likeliest(_to_matrix(vectors, len(router.weights)), probes)
        return to_list_array(
            partitions.astype(np.int32).ravel(),
            np.full(len(vectors), partitions.shape[1]),
        )

    salt = xxhash64(monotonically_increasing_id())
    routed_df = materialize(
        df.withColumns({"route": predict_partitions("vector"), "salt": salt})
    )
    return routed_df.select(
        "id", "vector", "salt", posexplode("route").alias("probe", "partition")
    )


def _partition_sizes(routed_df: DataFrame, router: Router) -> list[int]:
    counts = dict(routed_df.groupBy("partition").count().collect())
    return [counts.get(partition, 0) for partition in range(len(router.biases))]


def _find_nearest(
    index: VectorIndex, queries: DataFrame, k: int, probes: int
) -> DataFrame:
    """Find the top ``k`` hits per query, salting both sides of large partitions into bands, one cell per band pair."""
    routed_queries_df = _route_to_partitions(queries, index.router, probes)
    cell_rows = max(1, CELL_NUMBERS // len(index.router.weights))
    cell_keys = ["partition", "row_band", "query_band"]

    def count_bands(sizes: list[int]) -> Column:
        return nested_literal(
            [max(1, -(-size // cell_rows)) for size in sizes], "array<bigint>"
        )[col("partition")]

    n_bands = {
        "row_band": count_bands(index.sizes),
        "query_band": count_bands(_partition_sizes(routed_queries_df, index.router)),
    }

    def replicate_to_cells(df: DataFrame, band_col: str, other_col: str) -> DataFrame:
        other_bands = explode(sequence(lit(0).cast("bigint"), n_bands[other_col] - 1))
        salted_df = df.select(
            "*",
            pmod("salt", n_bands[band_col]).alias(band_col),
            other_bands.alias(other_col),
        )
        return salted_df.drop("salt").repartition(
            get_shuffle_partitions(df), *cell_keys
        )

    hits_df = (
        replicate_to_cells(routed_queries_df, "query_band", "row_band")
        .groupBy(*cell_keys)
        .cogroup(
            replicate_to_cells(index.rows, "row_band", "query_band").groupBy(*cell_keys)
        )
        .applyInArrow(
            lambda query_table, candidate_table: _rerank(
                k, query_table, candidate_table
            ),
            _HITS_SCHEMA,
        )
    )
    return top_n_per_group(
        hits_df, ["query_id"], [desc("score"), "vec_id"], k
    ).withColumnRenamed("hit_rank", "rank")


def _rerank(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Return the top ``k`` rows by exact cosine similarity for each query in a cell."""
    rows = rows.sort_by("id")
    query_idx = np.zeros(0, np.int64)
    row_idx = np.zeros(0, np.int64)
    scores = np.zeros(0)
    if len(queries) and len(rows):
        to_matrix = partial(_to_matrix, dimensions=len(rows.column("vector")[0]))
        query_vecs, row_vecs = (
            normalize_rows(to_matrix(table.column("vector").combine_chunks()))
            for table in (queries, rows)
        )
        query_idx, row_idx = _top_k_pairs(
            k,
            queries.column("id").to_numpy(),
            query_vecs,
            rows.column("id").to_numpy(),
            row_vecs,
        )
        # Matrix product rounding depends on position. Rescore each pair so equal vectors score the same in every cell.
        scores = np.clip((query_vecs[query_idx] * row_vecs[row_idx]).sum(axis=1), -1, 1)
    hit_queries = queries.select(["id", "probe"]).take(query_idx)
    return pa.table(
        {
            "query_id": hit_queries["id"],
            "vec_id": rows["id"].take(row_idx),
            "score": scores,
            "probe": hit_queries["probe"],
        }
    )


def _top_k_pairs(
    k: int,
    query_ids: np.ndarray,
    query_vecs: np.ndarray,
    ids: np.ndarray,
    row_vecs: np.ndarray,
) -> np.ndarray:
    """Return a 2 x N array of query indices and their top ``k`` row indices. Duplicate vectors are taken in row order.

    A single pass finds the maximum score in each run of ``_RUN_ROWS`` consecutive rows, so selecting a row
    only rescans that run. ``ids`` must be sorted in ascending order.
    """
    n_runs = -(-len(row_vecs) // _RUN_ROWS)
    # Interleave the runs so their n-th rows are contiguous, which allows one vectorised reduction over all runs.
    row_to_col = np.arange(_RUN_ROWS * n_runs).reshape(_RUN_ROWS, n_runs).T.ravel()
    row_to_col, padding_cols = np.split(row_to_col, [len(row_vecs)])
    interleaved = np.zeros((row_vecs.shape[1], _RUN_ROWS * n_runs))
    interleaved[:, row_to_col] = row_vecs.T
    _, first_idx, inverse_idx = np.unique(
        row_vecs.view(f"V{row_vecs[0].nbytes}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    row_to_first_col = row_to_col[first_idx[inverse_idx]]
    duplicate_cols, first_cols = (
        cols[row_to_first_col != row_to_col] for cols in (row_to_col, row_to_first_col)
    )
    self_match_start, self_match_end = (
        np.searchsorted(ids, query_ids, side) for side in ("left", "right")
    )

    batch_size = max(1, _MAX_SCORES_PER_BATCH // interleaved.shape[1])
    pairs = []
    buffer = np.empty_like(
        query_vecs,
        shape=(min(batch_size, len(query_vecs)), interleaved.shape[1]),
        order="C",
    )
    for batch_start in range(0, len(query_vecs), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        local_idx = np.arange(len(query_vecs[batch]))
        scores = np.matmul(query_vecs[batch], interleaved, out=buffer[: len(local_idx)])
        scores[:, duplicate_cols] = scores[:, first_cols]
        scores[:, padding_cols] = -np.inf
        query_idx, offset = ragged_indices(
            self_match_end[batch] - self_match_start[batch]
        )
        scores[query_idx, row_to_col[self_match_start[batch][query_idx] + offset]] = (
            -np.inf
        )
        runs = scores.reshape(len(local_idx), _RUN_ROWS, n_runs)
        run_maxima = runs.max(axis=1)
        for _ in range(min(k, len(row_vecs))):
            best_run = run_maxima.argmax(axis=1)
            run_scores = runs[local_idx, :, best_run]
            best_pos = run_scores.argmax(axis=1)
            pairs.append(
                np.stack([batch_start + local_idx, best_run * _RUN_ROWS + best_pos])[
                    :, run_scores[local_idx, best_pos] > -np.inf
                ]
            )
            runs[local_idx, best_pos, best_run] = run_scores[local_idx, best_pos] = (
                -np.inf
            )
            run_maxima[local_idx, best_run] = run_scores.max(axis=1)
    return np.hstack(pairs)
