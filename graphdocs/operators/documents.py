"""Search documents: a subject's id and type, and its values under normalized keys.

Documents have two representations. The nested form (``model.DOCUMENT_SCHEMA``) is used for storage.
The flat form, *feature rows*, is used for analysis: ``doc_uri``, ``doc_type``, ``feature_key``,
``feature_value`` and ``copies``. In the flat form, a row with a null key and zero copies is a
placeholder that only records that the document exists.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline_outer,
    isnull,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from graphdocs.functions.keys import SEARCH_GROUPS, feature_key
from graphdocs.functions.terms import is_value
from graphdocs.model import DOCUMENT_SCHEMA, UNTYPED
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.records import (
    PART_BYTES,
    PART_HEADER,
    SubjectSizes,
    group_entries_by_part,
)
from graphdocs.operators.triples import (
    distinct_triples,
    filter_resolved,
    distinct_subjects,
    with_type_name,
)
from graphdocs.vocabulary import Vocabulary

FEATURE = ("doc_uri", "feature_key", "feature_value")

# The entries of ``features`` with a non-null key and values, as ``key`` and ``items`` (``value``, ``copies``).
NON_EMPTY_ENTRIES_SQL = """
    filter(
        transform(coalesce(features, array()), entry -> struct(
            entry.feature_key AS key,
            filter(
                zip_with(entry.vals, coalesce(entry.copies, array()), (text, n) ->
                    struct(text AS value, coalesce(n, 1L) AS copies)),
                item -> item.value IS NOT NULL) AS items)),
        entry -> entry.key IS NOT NULL AND size(entry.items) > 0)
"""


@dataclass(frozen=True)
class DocumentRules:
    """Settings that control the contents of documents and their schemas."""

    vocabulary: Vocabulary = Vocabulary()
    excluded_features: tuple[str, ...] = ()
    part_bytes: int = PART_BYTES

    def is_feature(self) -> Column:
        """Match triples that hold a value and whose predicate is not excluded (by exact match)."""
        return is_value() & ~col("p").isin(*self.excluded_features)


@dataclass(frozen=True)
class Documents:
    """Builds documents from triples, in nested or flat form."""

    resolved: DataFrame
    features: DataFrame
    rules: DocumentRules

    @classmethod
    def of_graph(cls, triples: DataFrame, rules: DocumentRules) -> "Documents":
        """Build documents from a graph, deduplicating its triples."""
        features = distinct_triples(triples.filter(rules.is_feature())).selectExpr(
            "*", "1L AS copies"
        )
        return cls(filter_resolved(triples), features, rules)

    @classmethod
    def of_bag(cls, bag: DataFrame, rules: DocumentRules) -> "Documents":
        """Build documents from a bag, preserving each triple's copy count."""
        return cls(filter_resolved(bag), bag.filter(rules.is_feature()), rules)

    def _keyed_values(self) -> DataFrame:
        key = feature_key(col("p")).alias("feature_key")
        return self.features.select("s", key, col("o").alias("feature_value"), "copies")

    def values(self) -> DataFrame:
        """Return feature values without document types. Duplicate values are not aggregated."""
        return self._keyed_values().withColumnRenamed("s", "doc_uri")

    def flat(self) -> DataFrame:
        """Return one feature row per document, key and distinct value."""
        values = (
            self._keyed_values()
            .groupBy("s", "feature_key", "feature_value")
            .agg(F.sum("copies").alias("copies"))
        )
        empty_documents = (
            self.resolved.groupBy("s")
            .agg(count_if(self.rules.is_feature()).alias("copies"))
            .filter("copies = 0")
        )
        return with_type_name(
            union_all([values, empty_documents]), self.resolved, self.rules.vocabulary
        ).selectExpr(
            "s AS doc_uri",
            "type_name AS doc_type",
            "feature_key",
            "feature_value",
            "copies",
        )

    def measure(self, *extra_aggs: Column) -> SubjectSizes:
        """Compute document sizes. ``extra_aggs`` are additional aggregates over each subject's triples."""
        rules = self.rules
        return SubjectSizes(
            self.resolved,
            rules.is_feature(),
            rules.vocabulary,
            rules.part_bytes,
            *extra_aggs,
        )

    def nested(self, sizes: SubjectSizes | None = None) -> DataFrame:
        """Return documents in the store's nested form, with sorted keys and values, plus ``sizes.carried``."""
        sizes = sizes or self.measure()
        entries = (
            sizes.in_parts(self._keyed_values(), ["feature_key", "feature_value"])
            .groupBy(*PART_HEADER, *sizes.carried, "feature_key", "feature_value")
            .agg(F.sum("copies").alias("copies"))
        )
        feature_sql = "struct(run[0].feature_key AS feature_key, run.feature_value AS vals, run.copies AS copies)"
        return group_entries_by_part(
            entries, "feature_key", "feature_value", "copies", carried=sizes.carried
        ).selectExpr(
            "s AS doc_uri",
            f"coalesce(subject_type, '{UNTYPED}') AS doc_type",
            "part",
            "n_parts",
            f"transform(runs, run -> {feature_sql}) AS features",
            *sizes.carried,
        )


def to_store_schema(documents: DataFrame) -> DataFrame:
    """Conform nested documents to the store schema. Null part columns default to a single-part document."""
    part_columns = {
        "part": expr("coalesce(part, 0)"),
        "n_parts": expr("coalesce(n_parts, 1)"),
    }
    return documents.to(StructType.fromDDL(DOCUMENT_SCHEMA)).withColumns(part_columns)


def with_group_fields(documents: DataFrame) -> DataFrame:
    """Copy the labels and names in each part of nested documents to its group fields, without a shuffle."""

    def build_group_field(suffix: str) -> Column:
        items_sql = f"flatten(filter({NON_EMPTY_ENTRIES_SQL}, entry -> endswith(entry.key, '{suffix}')).items)"
        return expr(
            f"transform(array({items_sql}), items -> struct(items.value AS vals, items.copies AS copies))[0]"
        )

    return documents.withColumns(
        {name: build_group_field(suffix) for suffix, name in SEARCH_GROUPS.items()}
    )


def explode_fields(documents: DataFrame) -> DataFrame:
    """Return one row per document, index ``field_name`` and distinct ``field_value``, including group fields.

    A document without values produces one row with a null field and zero copies.
    """
    prefixed_entry_sql = "struct('features.' || entry.feature_key AS feature_key, entry.vals, entry.copies)"
    features_sql = (
        f"transform(coalesce(features, array()), entry -> {prefixed_entry_sql})"
    )
    groups_sql = ", ".join(
        f"struct('{name}' AS feature_key, {name}.vals, {name}.copies)"
        for name in SEARCH_GROUPS.values()
    )
    fields = expr(
        f"filter({features_sql} || array({groups_sql}), field -> size(field.vals) > 0)"
    )
    return (
        flatten(documents.withColumn("features", fields))
        .groupBy("doc_uri", "doc_type", "feature_key", "feature_value")
        .agg(F.sum("copies"))
        .toDF("doc_uri", "doc_type", "field_name", "field_value", "copies")
    )


def flatten(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode nested documents into feature rows without a shuffle, keeping any ``passthrough_cols``.

    Older stores contain null or empty lists, keys and values, which produce rows with zero copies. A
    value listed twice in such a store produces two rows. Empty parts of multipart documents are dropped.
    """
    if "n_parts" in documents.columns:
        documents = documents.filter("(n_parts > 1 AND size(features) = 0) IS NOT TRUE")
    entries = documents.select(
        "doc_uri", "doc_type", *passthrough_cols, inline_outer("features")
    )
    values = entries.selectExpr(
        "doc_uri",
        "doc_type",
        *passthrough_cols,
        "feature_key",
        "inline_outer(arrays_zip(vals, coalesce(copies, array()))) AS (feature_value, copies)",
    )
    is_present = expr("feature_key IS NOT NULL AND feature_value IS NOT NULL")
    return values.withColumns(
        {
            "feature_key": when(is_present, col("feature_key")),
            "feature_value": when(is_present, col("feature_value")),
            "copies": when(is_present, coalesce("copies", lit(1))).otherwise(0),
        }
    )


def summarize_documents(feature_rows: DataFrame) -> DataFrame:
    """Compute each document's ``n_keys`` (keys with values), ``n_values`` (including copies) and ``content``.

    ``content`` is a fingerprint made of the type and a sum of hashes. It matches for documents with the
    same type, keys, values and copy counts, regardless of how they are ordered or split across rows.
    """
    return (
        feature_rows.groupBy("doc_uri", "doc_type", "feature_key")
        .agg(
            F.sum("copies").alias("n_values"),
            expr(
                "sum(CAST(xxhash64(feature_key, feature_value) AS decimal(19)) * copies) AS digest"
            ),
        )
        .groupBy("doc_uri", "doc_type")
        .agg(
            count("feature_key").alias("n_keys"),
            F.sum("n_values").alias("n_values"),
            expr("struct(doc_type, sum(digest) AS digest) AS content"),
        )
    )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Compute ``n_keys`` and ``n_values`` for nested documents. Only multipart documents are shuffled."""
    n_values_sql = "aggregate(flatten(entries.items).copies, 0L, (n, copies) -> n + copies) AS n_values"
    single_part_sizes = (
        documents.filter("coalesce(n_parts, 1) = 1")
        .selectExpr("doc_uri", "doc_type", f"{NON_EMPTY_ENTRIES_SQL} AS entries")
        .selectExpr(
            "doc_uri",
            "doc_type",
            "bigint(size(array_distinct(entries.key))) AS n_keys",
            n_values_sql,
        )
    )
    return single_part_sizes.unionByName(
        summarize_documents(flatten(documents.filter("n_parts > 1"))).drop("content")
    )


def compare_documents(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the upsert ``outcome`` for each ``doc_uri``: ``inserted``, ``replaced``, ``unchanged`` or ``kept``.

    Hashes of stored values are subtracted from those of incoming values. Matching values cancel out regardless
    of how they are ordered or split into parts, and only one sum per row is shuffled.
    """

    def flatten_with_sign(documents: DataFrame, sign: int) -> DataFrame:
        structure_hash = xxhash64("doc_type", *map(isnull, SEARCH_GROUPS.values()))
        return flatten(documents.withColumn("form", structure_hash), "form").withColumn(
            "sign", lit(sign)
        )

    hash_diff_sql = "sum(CAST(xxhash64(feature_key, feature_value) AS decimal(19)) * (sign * copies))"
    outcome_sql = f"""
        CASE WHEN min(sign) = 1 THEN 'inserted'
             WHEN max(sign) = -1 THEN 'kept'
             WHEN min(form) = max(form) AND {hash_diff_sql} = 0 THEN 'unchanged'
             ELSE 'replaced' END AS outcome
    """
    return (
        union_all([flatten_with_sign(stored, -1), flatten_with_sign(incoming, 1)])
        .groupBy("doc_uri")
        .agg(expr(outcome_sql))
    )


def find_largest_documents(feature_rows: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` documents by the UTF-8 size of their values, with totals including and excluding copies."""
    value_bytes = coalesce(octet_length("feature_value"), lit(0))
    order_by = [desc("n_bytes"), "doc_uri"]
    largest = (
        feature_rows.groupBy("doc_uri", "doc_type")
        .agg(
            F.sum("copies").alias("n_values"),
            F.sum(value_bytes * col("copies")).alias("n_bytes"),
            count("feature_value").alias("n_distinct_values"),
            F.sum(value_bytes).alias("n_distinct_bytes"),
        )
        .orderBy(*order_by)
        .limit(top)
    )
    size_rank = row_number().over(Window.orderBy(*order_by)).alias("size_rank")
    return largest.select("doc_uri", size_rank, *largest.columns[1:])


def diff_values(
    stored: DataFrame, triples: DataFrame, rules: DocumentRules
) -> DataFrame:
    """Return the values whose copy counts differ, for documents present in both the store and the graph."""
    stored_values = flatten(
        skew_join(
            stored,
            distinct_subjects(filter_resolved(triples), "doc_uri"),
            "doc_uri",
            "semi",
        )
    ).filter("copies > 0")
    incoming_values = Documents.of_graph(
        skew_join(triples, stored.selectExpr("doc_uri AS s"), "s", "semi"), rules
    ).values()
    change_type = (
        when(col("stored_copies") == 0, "added")
        .when(col("fresh_copies") == 0, "removed")
        .otherwise("recounted")
    )
    sides = [
        stored_values.selectExpr(
            *FEATURE, "copies AS stored_copies", "0L AS fresh_copies"
        ),
        incoming_values.selectExpr(
            *FEATURE, "0L AS stored_copies", "copies AS fresh_copies"
        ),
    ]
    return (
        union_all(sides)
        .groupBy(*FEATURE)
        .agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("stored_copies", "fresh_copies")
            )
        )
        .filter("stored_copies <> fresh_copies")
        .withColumn("difference", change_type)
    )
