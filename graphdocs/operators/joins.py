"""Skew-tolerant joins for data where one key accounts for a large share of the rows.

Such hot keys are common in graphs: a registry that lists every entity, a class, a country.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from graphdocs.session import get_initial_partitions
from graphdocs.workspace import materialize

# Rows per side in one cell of a many-to-many join; a cell outputs roughly the square of this.
CELL_ROWS = 250

# Maximum salt buckets per shuffle partition for each side. More would only replicate the other side.
_SALT_BUCKETS_PER_TASK = 4

# A join whose fan-out per key is at most this is about as balanced as its input.
_FAN_OUT_THRESHOLD = 16

# A key with more rows than this is a hub (hot key) and is spread across multiple tasks.
HUB_ROWS = 10_000

# A lookup table with more keys than this is not worth broadcasting.
BROADCAST_KEYS = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` prevents Spark from coalescing partitions that are small
    in bytes but expensive to process downstream.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns so that Spark can split a hot key across many tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a
    shuffle and no later step relies on the join's partitioning. A plain join next to a ``groupBy`` on
    the same key meets neither condition, and sends the whole key to one task. A null-safe join
    partitions by derived keys that no aggregation shares, so it always meets both. It also lets
    null datatypes and languages match. Small inputs are still broadcast based on their runtime size.

    Only an inner join can be split on its right side, so for ``left``, ``semi`` and ``anti`` joins
    ``right`` must have few rows per key. Two such consecutive joins on the same keys share one shuffle,
    in which case neither is split.
    """
    aliases = {key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key as the build side of a join, so the other side is streamed.

    Counts the keys eagerly and leaves small tables for Spark to broadcast. Large tables get a shuffle hash hint.
    In a sort-merge join a task would hold all the rows it reads; in a hash join it holds only its share of the
    lookup keys, which is unaffected by skew.
    """
    return lookup.hint("shuffle_hash") if lookup.count() > BROADCAST_KEYS else lookup


def _deduplicate_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows partitioned by ``keys``, with no extra shuffle if they are already partitioned that way.

    ``distinct`` would hold every row in two hash tables, the first in the task that scans or joins it. This
    uses a single sort, with a hash as the leading key, to make duplicates adjacent.
    """
    duplicate_window = Window.partitionBy("_hash", *df.columns).orderBy("_hash")
    return (
        df.repartition(*keys)
        .withColumn("_hash", xxhash64(*df.columns))
        .withColumn("_is_first", lag("_hash").over(duplicate_window).isNull())
        .filter("_is_first")
        .select(*df.columns)
    )


def _to_literal_table(keys: DataFrame) -> DataFrame:
    """Inline a small set of keys into the query plan, so Spark can recognize equal key sets as the same relation."""
    sorted_keys = keys.toArrow().sort_by([(name, "ascending") for name in keys.columns])
    return keys.sparkSession.createDataFrame(sorted_keys, keys.schema)


def distinct_join(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join the distinct rows of ``df`` with ``lookup``, which has one row per key. The join is null-safe.

    Regular keys are deduplicated in the task that joins them, which avoids a second shuffle. Hot keys are detected
    by row count, since their rows compress too well for byte size to reveal the skew, and are repartitioned by all
    columns before deduplication. Both sides are read more than once.

    Joins of the same ``df`` in one plan reuse its shuffle, because they exclude the same list of hot keys. That list
    has at most one key for every ``HUB_ROWS`` rows.
    """
    is_hot_key = " OR ".join(
        [f"count > {HUB_ROWS}", *(f"`{key}` IS NULL" for key in on)]
    )
    hot_keys = df.groupBy(*on).count().filter(is_hot_key).drop("count")
    hot_lookup = materialize(
        skew_join(hot_keys, lookup.withColumn("_is_target", lit(True)), on, "left")
    )
    hot_rows = skew_join(df, broadcast(hot_lookup.select(*on)), on, "semi")
    regular_rows = skew_join(
        df, broadcast(_to_literal_table(hot_lookup.select(*on).dropna())), on, "anti"
    )
    hot_joined = skew_join(
        hot_rows, hot_lookup.filter("_is_target").drop("_is_target"), on
    ).repartition(*df.columns)
    regular_joined = regular_rows.join(prepare_lookup(lookup), list(on))
    return union_all(
        [hot_joined.distinct(), _deduplicate_within_partitions(regular_joined, on)]
    )


def grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides.

    Such a key has a small input but a large output, so AQE does not detect the skew. Both sides are
    salted into buckets of about ``cell_rows`` rows, and each pair of buckets is joined in its own
    grid cell. Regular keys have one cell and are not replicated. The join is null-safe.

    Both sides are partitioned by exactly the join columns. Otherwise Spark would shuffle them
    again and coalesce the small cells back into one task. Spark cannot split these partitions either, so
    their number scales with the graph, as it does for other shuffles.
    """
    num_partitions = max(
        get_shuffle_partitions(left), get_initial_partitions(left.sparkSession)
    )
    tagged_keys = union_all(
        side.select(*on, lit(name).alias("_side"))
        for side, name in ((left, "left"), (right, "right"))
    )
    bucket_counts = (
        least(
            ceil(count_if(col("_side") == name) / cell_rows),
            lit(_SALT_BUCKETS_PER_TASK * num_partitions),
        )
        for name in ("left", "right")
    )
    hot_keys = (
        tagged_keys.groupBy(*on)
        .agg(*bucket_counts)
        .toDF(*on, "_left_bands", "_right_bands")
    )
    hot_keys = hot_keys.filter("_left_bands > 1 OR _right_bands > 1")
    cell_keys = ["_cell_hash", "_cell"]
    # Use the same type on both sides, including nullability, so the join needs no casts.
    cell_type = tagged_keys.selectExpr(
        *on, "0L AS _left_band", "0L AS _right_band"
    ).schema.simpleString()

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            coalesce(f"_{side}_bands", lit(1)) for side in (this_side, other_side)
        )
        payload_cols = [name for name in df.columns if name not in on]
        return (
            skew_join(df, hot_keys, on, "left")
            .filter(num_other_buckets > 0)
            .select(
                *df.columns,
                pmod(xxhash64(*df.columns), num_buckets).alias(f"_{this_side}_band"),
                explode(sequence(lit(0), num_other_buckets - 1)).alias(
                    f"_{other_side}_band"
                ),
            )
            .select(
                *payload_cols,
                struct(*on, "_left_band", "_right_band").cast(cell_type).alias("_cell"),
            )
            .withColumn("_cell_hash", xxhash64("_cell"))
            .repartition(num_partitions, *cell_keys)
        )

    joined = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left"), cell_keys
    )
    return joined.select("*", "_cell.*").select(
        *left.columns, *(name for name in right.columns if name not in on)
    )


def fan_out_join(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with a smaller table that usually, but not always, has few rows per key.

    Counts the rows per key in ``lookup``. ``df`` is counted too only if a high fan-out requires a grid join.
    """
    lookup = materialize(lookup)
    has_low_fan_out = (
        lookup.groupBy(*on).count().filter(col("count") > _FAN_OUT_THRESHOLD).isEmpty()
    )
    return skew_join(df, lookup, on) if has_low_fan_out else grid_join(df, lookup, on)


def join_common_items(
    pairs: DataFrame, left: DataFrame, right: DataFrame, item_cols: Sequence[str]
) -> DataFrame:
    """Join each pair to every item that its two endpoints have in common.

    ``left`` and ``right`` contain distinct rows made up of ``item_cols`` and the columns of
    ``pairs`` that identify one endpoint. Each pair is expanded by the items of its smaller endpoint,
    which are then looked up in the other, so a hub's items are not replicated for each of its pairs.
    """

    def get_join_keys(side: DataFrame) -> list[str]:
        return [name for name in side.columns if name not in item_cols]

    def with_item_count(df: DataFrame, side: DataFrame, count_col: str) -> DataFrame:
        item_counts = (
            side.groupBy(*get_join_keys(side))
            .count()
            .withColumnRenamed("count", count_col)
        )
        return skew_join(df, item_counts, get_join_keys(side))

    def match_items(
        this_side: DataFrame, other_side: DataFrame, is_smaller: str
    ) -> DataFrame:
        pairs_with_counts = with_item_count(
            with_item_count(pairs, this_side, "_own"), other_side, "_other"
        )
        candidates = skew_join(
            pairs_with_counts.filter(is_smaller).drop("_own", "_other"),
            this_side,
            get_join_keys(this_side),
        )
        return skew_join(
            candidates, other_side, [*get_join_keys(other_side), *item_cols]
        )

    return union_all(
        [
            match_items(left, right, "_own <= _other"),
            match_items(right, left, "_own < _other"),
        ]
    )
