"""Triple cleaning and the basic graph views that most other operators build on."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, lit, when

from graphdocs.functions.terms import (
    implied_datatype,
    is_link,
    is_literal,
    is_resolved,
    is_link_by,
    predicate_contains,
    is_value_of,
)
from graphdocs.model import TRIPLE, UNTYPED
from graphdocs.operators.grouping import aggregate_by, deduplicate_rows
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.vocabulary import Vocabulary


def normalize(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fill in implied datatypes, so that equivalent objects have identical column values.

    Operators expect triples in this form. Only literals keep a datatype or a language.
    """
    datatype = implied_datatype(col("o_datatype"), col("o_lang"), vocabulary)
    return triples.withColumns(
        {
            "o_datatype": when(is_literal(), datatype),
            "o_lang": when(is_literal(), col("o_lang")),
        }
    )


def filter_resolved(triples: DataFrame) -> DataFrame:
    """Drop the triples whose object is a blank node or the no-value marker."""
    return triples.filter(is_resolved())


def split_objects(triples: DataFrame) -> DataFrame:
    """Filter to resolved triples and split each object into either an ``object_uri`` or a typed literal."""
    return (
        filter_resolved(triples)
        .withColumns(
            {
                "is_literal": is_literal(),
                "object_uri": when(is_link(), col("o")),
                "literal_value": when(is_literal(), col("o")),
                "datatype": col("o_datatype"),
                "lang": col("o_lang"),
            }
        )
        .drop("o", "o_kind", "o_datatype", "o_lang")
    )


def without_predicates(
    triples: DataFrame, patterns: Iterable[str] | Column | None
) -> DataFrame:
    """Drop the triples whose predicate contains one of ``patterns``, ignoring case."""
    return triples.filter(~predicate_contains(patterns))


def distinct_triples(triples: DataFrame) -> DataFrame:
    """Select the triple columns and deduplicate the rows."""
    return deduplicate_rows(triples.select(*TRIPLE))


def find_new_triples(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``candidates`` not in ``existing``, deduplicating both inputs in the same shuffle."""
    tagged_inputs = [
        candidates.selectExpr(*TRIPLE, "true AS is_new"),
        existing.selectExpr(*TRIPLE, "false AS is_new"),
    ]
    return (
        union_all(tagged_inputs)
        .groupBy(*TRIPLE)
        .agg(every("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def count_copies(triples: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate duplicates into a bag (multiset), counting ``copies`` per triple and ``extra_keys``."""
    return triples.groupBy(*extra_keys, *TRIPLE).agg(count("*").alias("copies"))


def distinct_subjects(triples: DataFrame, output_col: str = "s") -> DataFrame:
    """Return the distinct subjects in a column named ``output_col``."""
    return triples.select(col("s").alias(output_col)).distinct()


def edges(triples: DataFrame) -> DataFrame:
    """Return the distinct pairs of subject and object text as ``src`` and ``dst``."""
    return triples.selectExpr("s AS src", "o AS dst").distinct()


def min_object_per_subject(
    triples: DataFrame, condition: Column, output_col: str
) -> DataFrame:
    """Return each subject's minimum object text among the triples that satisfy ``condition``.

    Taking the minimum makes the choice among multiple values deterministic.
    """
    return aggregate_by(triples.filter(condition), ["s"], F.min("o").alias(output_col))


def labels(triples: DataFrame, vocabulary: Vocabulary, lang: str) -> DataFrame:
    """Return each subject's minimum ``label`` whose language tag is exactly ``lang``."""
    return min_object_per_subject(
        triples, is_value_of(vocabulary.label) & (col("o_lang") == lang), "label"
    )


def with_subject_type(
    df: DataFrame, triples: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add the ``subject_type`` of each row's ``s``: its minimum rdf:type URI, or null."""
    subject_types = min_object_per_subject(
        triples, is_link_by(vocabulary.type), "subject_type"
    )
    return skew_join(df, subject_types, "s", "left")


def with_type_name(
    df: DataFrame, triples: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add a ``type_name`` column with the type of each row's ``s``, or ``none`` if it is untyped."""
    return (
        with_subject_type(df, triples, vocabulary)
        .withColumn("type_name", coalesce("subject_type", lit(UNTYPED)))
        .drop("subject_type")
    )


def min_subject_type(vocabulary: Vocabulary) -> Column:
    """Return an aggregate expression for a subject's minimum rdf:type URI, which is null if it has none."""
    return F.min(when(is_link_by(vocabulary.type), col("o")))
