"""Similarity join for fuzzy name matching, without a cross join.

Similarity is the Jaccard index of two names' trigram sets. With trigrams sorted by ascending frequency,
two sets that overlap enough must share two trigrams in their prefixes (the extended prefix filter
of Wang, Li and Feng, SIGMOD 2012). Only names that share such a pair are compared, and the filter
has no false negatives.

Most candidate pairs are still false positives. Each name has a sketch in which every trigram flips one of
64 bits. The Hamming distance between two sketches is at most the size of their sets' symmetric difference
(the bitmap filter of Sandes, Teodoro and Melo, 2020), so such pairs are pruned in the join and never shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    xxhash64,
)

from graphdocs.functions.text import trigrams
from graphdocs.operators.joins import grid_join, skew_join, union_all
from graphdocs.workspace import materialize

# The number of trigram pairs is quadratic in name length, so longer names are matched on single trigrams.
_MAX_TRIGRAMS_FOR_PAIRS = 60

# Tolerance so that floating-point rounding does not exclude values exactly on a bound.
_EPSILON = 1e-9

# The sketch filter is cheap and highly selective, so grid join cells can be large.
_NAMES_PER_CELL = 4_000


def similar_names(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Join two tables where their ``name`` columns have a ``similarity`` of at least ``threshold``.

    Each distinct name is matched once. Names shorter than three code points never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    left = materialize(left)
    right = materialize(right)
    candidates = _generate_candidate_pairs(
        _sort_trigrams_by_frequency(left, right), threshold
    )
    overlap = F.size(
        array_intersect(trigrams(col("left_name")), trigrams(col("right_name")))
    )
    # The explode blocks predicate pushdown, so sets are compared once per distinct pair, not once per signature.
    similar_pairs = (
        candidates.withColumn("shared", explode(array(overlap)))
        .selectExpr(
            "left_name",
            "right_name",
            "shared / (left_size + right_size - shared) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )
    left_matches = materialize(
        skew_join(
            left.withColumnRenamed("name", "left_name"), similar_pairs, "left_name"
        )
    )
    matched = grid_join(
        left_matches, right.withColumnRenamed("name", "right_name"), ["right_name"]
    )
    return matched.drop("left_name", "right_name")


def _generate_candidate_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct name pairs that pass the prefix, size and bitmap filters, with their set sizes."""
    size = col("size")

    # The left name determines the signature type. A right name emits every type a compatible left name may use.
    min_overlap = ceil(size * threshold - _EPSILON)
    left_uses_pairs = (min_overlap >= 2) & (size <= _MAX_TRIGRAMS_FOR_PAIRS)
    right_uses_pairs = (size >= 2) & (
        size * threshold - _EPSILON <= _MAX_TRIGRAMS_FOR_PAIRS
    )
    right_uses_singles = (size * threshold**2 - _EPSILON <= 1) | (
        size + _EPSILON >= _MAX_TRIGRAMS_FOR_PAIRS * threshold
    )
    left_keys = _build_prefix_signatures(
        names.filter("on_left"), min_overlap, left_uses_pairs, ~left_uses_pairs
    )
    right_keys = _build_prefix_signatures(
        names.filter("on_right"), min_overlap, right_uses_pairs, right_uses_singles
    )

    # Sizes whose ratio meets the threshold fall in the same or adjacent bands.
    band = floor(log(size) / (_EPSILON - math.log(threshold)))
    left_keys = left_keys.withColumn("band", explode(sequence(band - 1, band + 1)))
    max_hamming_distance = (col("left_size") + col("right_size")) * (
        (1 - threshold) / (1 + threshold)
    ) + _EPSILON
    return (
        grid_join(
            left_keys.toDF(
                "left_name", "left_size", "left_sketch", "signature", "band"
            ),
            right_keys.withColumn("band", band).toDF(
                "right_name", "right_size", "right_sketch", "signature", "band"
            ),
            ["signature", "band"],
            _NAMES_PER_CELL,
        )
        .filter(expr("bit_count(left_sketch ^ right_sketch)") <= max_hamming_distance)
        .filter(
            least("left_size", "right_size") + _EPSILON
            >= threshold * greatest("left_size", "right_size")
        )
        .select("left_name", "left_size", "right_name", "right_size")
        .distinct()
    )


def _sort_trigrams_by_frequency(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct name with its join side flags, its sketch and its trigrams by ascending frequency."""
    tagged_inputs = [
        left.selectExpr("name", "true AS is_left"),
        right.selectExpr("name", "false AS is_left"),
    ]
    name_trigrams = (
        union_all(tagged_inputs)
        .groupBy("name")
        .agg(expr("some(is_left) AS on_left"), expr("some(NOT is_left) AS on_right"))
        .withColumn("gram", explode(trigrams(col("name"))))
    )
    frequencies = materialize(
        name_trigrams.groupBy("gram").agg(count("*").alias("frequency"))
    )
    return materialize(
        skew_join(name_trigrams, frequencies, "gram", "left")
        .groupBy("name", "on_left", "on_right")
        .agg(
            expr("sort_array(collect_list(struct(frequency, gram))).gram AS grams"),
            count("*").alias("size"),
            expr("bit_xor(shiftleft(1L, int(pmod(xxhash64(gram), 64)))) AS sketch"),
        )
    )


def _build_prefix_signatures(
    names: DataFrame, min_overlap: Column, use_pairs: Column, use_singles: Column
) -> DataFrame:
    """Hash prefix trigrams in pairs where ``use_pairs`` is true, and individually where ``use_singles`` is true."""
    name_columns = ("name", "size", "sketch")

    def explode_prefixes(condition: Column, n_shared: int) -> DataFrame:
        prefix_length = (
            col("size") - greatest(min_overlap, lit(n_shared)) + n_shared
        ).cast("int")
        prefixes = names.filter(condition).select(
            *name_columns, F.slice("grams", 1, prefix_length).alias("prefix")
        )
        return prefixes.select("*", posexplode("prefix").alias("place", "first"))

    signature_trigrams = union_all(
        [
            explode_prefixes(use_pairs, 2).selectExpr(
                *name_columns, "first", "explode(slice(prefix, 1, place)) AS second"
            ),
            explode_prefixes(use_singles, 1).select(*name_columns, "first"),
        ]
    )
    return signature_trigrams.select(
        *name_columns, xxhash64("first", "second").alias("signature")
    )
