"""Group triples by subject into nested rows of bounded size.

A subject's entries are hash-distributed across as many rows as its size requires, almost always one. Each
row has a zero-based ``part`` and the subject's ``n_parts``, and can be built by a separate task.
"""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    every,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    transform_values,
    when,
    xxhash64,
)

from graphdocs.functions.arrays import runs
from graphdocs.functions.terms import is_link, is_literal
from graphdocs.model import OBJECT, TRIPLE
from graphdocs.operators.grouping import aggregate_by
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.triples import count_copies, filter_resolved, min_subject_type
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize_and_count

PART_BYTES = 4 * 1024 * 1024

PART_HEADER = ("s", "part", "n_parts", "subject_type")

# Per-entry overhead in a nested row, excluding the entry's text.
_ENTRY_BYTES = 64

# Maximum number of split subjects to broadcast; above this, a shuffle join is used.
_BROADCAST_SUBJECTS = 50_000


class SubjectSizes:
    """Per-subject ``subject_type``, ``n_parts`` and any ``extra_aggs``, computed in one pass.

    Only triples that satisfy ``is_nested`` count towards a subject's size.
    """

    def __init__(
        self,
        triples: DataFrame,
        is_nested: Column,
        vocabulary: Vocabulary,
        part_bytes: int,
        *extra_aggs: Column,
    ):
        entry_size = when(
            is_nested, expr(f"octet_length(p) + octet_length(o) + {_ENTRY_BYTES}")
        ).otherwise(0)
        sizes = aggregate_by(
            triples,
            ["s"],
            min_subject_type(vocabulary).alias("subject_type"),
            greatest(ceil(F.sum(entry_size) / part_bytes), lit(1))
            .cast("int")
            .alias("n_parts"),
            *extra_aggs,
        )
        self.table, self._n_split = materialize_and_count(
            sizes, where=col("n_parts") > 1
        )
        self.carried: Sequence[str] = ()

    def carrying(self, table: DataFrame, *carried: str) -> "SubjectSizes":
        """Return a copy backed by ``table`` that passes the ``carried`` columns through to every part.

        ``table`` must have the same rows as the current table, with additional columns.
        """
        sizes = copy(self)
        sizes.table, sizes.carried = table, carried
        return sizes

    def in_parts(self, entries: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Assign each entry a ``part`` and repartition by subject and part, so grouping needs no further shuffle.

        A subject's entries with equal ``hash_cols`` go to the same part. Each part also gets a header row
        with only ``subject_type``, ``n_parts`` and the ``carried`` columns, so empty parts are preserved.
        """
        part_headers = self.table.selectExpr(
            "s",
            "subject_type",
            "n_parts",
            *self.carried,
            "explode(sequence(0, n_parts - 1)) AS part",
        )
        entries = entries.withColumn("part", lit(0))
        if self._n_split:
            split_subjects = self.table.filter("n_parts > 1").select("s", "n_parts")
            if self._n_split <= _BROADCAST_SUBJECTS:
                split_subjects = broadcast(split_subjects)
            part = when(isnull("n_parts"), 0).otherwise(
                pmod(xxhash64(*hash_cols), col("n_parts"))
            )
            entries = (
                skew_join(entries, split_subjects, "s", "left")
                .withColumn("part", part.cast("int"))
                .drop("n_parts")
            )
        return union_all([entries, part_headers]).repartition("s", "part")


def group_entries_by_part(
    entries: DataFrame, key: str, *fields: Column | str, carried: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of ``in_parts`` into one row per subject and part, with any ``carried`` columns.

    The ``runs`` column holds one sorted array of entries per ``key``. Sorting all of a row's entries
    once and splitting at key boundaries is much cheaper than collecting a list per key.
    """
    entry = when(isnotnull(key), struct(key, *fields))
    grouped = aggregate_by(
        entries,
        ["s", "part"],
        *(F.max(name).alias(name) for name in ("n_parts", "subject_type", *carried)),
        sort_array(collect_list(entry)).alias("entries"),
    )
    return grouped.select(*PART_HEADER, *carried, runs("entries", key).alias("runs"))


def nest_records(
    triples: DataFrame, vocabulary: Vocabulary, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Nest each subject's resolved triples into ``properties``, a map from predicate to objects.

    Each object has either a ``uri`` or a ``literal``, and its occurrence count in ``copies``.
    """
    resolved = filter_resolved(triples)
    sizes = SubjectSizes(resolved, lit(True), vocabulary, part_bytes)
    literal = expr("struct(o AS value, o_datatype AS datatype, o_lang AS lang)")
    obj = struct(
        when(is_link(), col("o")).alias("uri"),
        when(is_literal(), literal).alias("literal"),
        "copies",
    )
    entries = count_copies(
        sizes.in_parts(resolved.select(*TRIPLE), ["p", *OBJECT]), *PART_HEADER[1:]
    )
    properties_expr = "map_from_entries(transform(runs, run -> struct(run[0].p, run.object))) AS properties"
    return group_entries_by_part(entries, "p", obj.alias("object")).selectExpr(
        *PART_HEADER, properties_expr
    )


def extract_record_literals(records: DataFrame) -> DataFrame:
    """Keep only the literal objects in each record part.

    A predicate's literals are the union of its arrays across all ``n_parts``. If it has only URI
    objects, those arrays are empty.
    """
    literals = transform_values(
        "properties",
        lambda _, objects: F.filter(objects, lambda obj: obj.literal.isNotNull()),
    )
    return records.withColumn("properties", literals)


def describe_properties(records: DataFrame) -> DataFrame:
    """Compute object counts and the minimum and maximum object text per subject and predicate.

    Statistics are computed within each row, and only those of multi-part subjects are shuffled. Each
    object belongs to exactly one part, so the counts are additive.
    """
    part_stats = records.select(
        *PART_HEADER, explode("properties").alias("p", "objects")
    ).selectExpr(
        "s",
        "p",
        "subject_type",
        "aggregate(objects.copies, 0L, (n, copies) -> n + copies) AS n_objects",
        "aggregate(objects, 0L, (n, o) -> n + if(o.literal IS NULL, 0L, o.copies)) AS n_literals",
        "bigint(size(objects)) AS n_distinct",
        "least(array_min(objects.uri), array_min(objects.literal.value)) AS min_text",
        "greatest(array_max(objects.uri), array_max(objects.literal.value)) AS max_text",
        "n_parts",
    )
    merged_stats = aggregate_by(
        part_stats.filter("n_parts > 1"),
        ["s", "p", "subject_type"],
        *(
            F.sum(name).alias(name)
            for name in ("n_objects", "n_literals", "n_distinct")
        ),
        F.min("min_text").alias("min_text"),
        F.max("max_text").alias("max_text"),
    )
    return part_stats.filter("n_parts = 1").drop("n_parts").unionByName(merged_stats)


def list_literals(triples: DataFrame) -> DataFrame:
    """Return one row per distinct literal of each subject and predicate.

    This is the flat equivalent of ``extract_record_literals``. A predicate with only URI objects
    yields one row with a null literal and zero ``copies``.
    """
    resolved = filter_resolved(triples)
    literals = count_copies(resolved.filter(is_literal())).selectExpr(
        "s",
        "p",
        "o AS literal_value",
        "o_datatype AS datatype",
        "o_lang AS lang",
        "copies",
    )
    link_only_properties = (
        resolved.groupBy("s", "p")
        .agg(every(is_link()).alias("only_links"))
        .filter("only_links")
        .selectExpr("s", "p", "0L AS copies")
    )
    return union_all([literals, link_only_properties])
