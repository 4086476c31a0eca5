"""Filter conditions on the object and predicate of a triple row."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exists, expr, lit, lower, when

from graphdocs.vocabulary import Vocabulary

# All case variants of the sentinel that sources use for an unknown date. Comparing against constants
# is cheaper than case-folding every literal, and allows Parquet predicate pushdown.
NO_VALUE_MARKERS = (
    "+0000-00-00T00:00:00Z",
    "+0000-00-00T00:00:00z",
    "+0000-00-00t00:00:00Z",
    "+0000-00-00t00:00:00z",
)


def is_literal() -> Column:
    """Check whether the object is a literal."""
    return expr("o_kind = 'literal'")


def is_link() -> Column:
    """Check whether the object is a URI."""
    return expr("o_kind = 'uri'")


def is_blank_node() -> Column:
    """Check whether the object is a blank node."""
    return expr("o_kind = 'bnode'")


def is_node() -> Column:
    """Check whether the object can reference a subject. A literal never can, regardless of its text."""
    return expr("o_kind <> 'literal'")


def is_no_value() -> Column:
    """Check whether the object is the unknown-date sentinel, regardless of datatype."""
    return is_literal() & col("o").isin(*NO_VALUE_MARKERS)


def is_value() -> Column:
    """Check whether the object is a literal other than the unknown-date sentinel. Empty literals count as values."""
    return is_literal() & ~col("o").isin(*NO_VALUE_MARKERS)


def is_resolved() -> Column:
    """Check whether the object is a URI or a literal value, and so is meaningful outside its graph."""
    return is_link() | is_value()


def is_link_by(*predicates: str) -> Column:
    """Check whether the triple links to a URI via one of ``predicates``."""
    return col("p").isin(*predicates) & is_link()


def is_link_to(predicate: str, target: str) -> Column:
    """Check whether the triple links to the URI ``target`` via ``predicate``."""
    return is_link_by(predicate) & (col("o") == target)


def is_value_of(*predicates: str) -> Column:
    """Check whether the triple has a literal value for one of ``predicates``."""
    return col("p").isin(*predicates) & is_value()


def implied_datatype(datatype: Column, lang: Column, vocabulary: Vocabulary) -> Column:
    """Return a literal's datatype, defaulting to rdf:langString if it has a language tag, else xsd:string."""
    default_datatype = when(lang.isNull(), vocabulary.string).otherwise(
        vocabulary.lang_string
    )
    return coalesce(datatype, default_datatype)


def predicate_contains(patterns: Iterable[str | None] | Column | None) -> Column:
    """Check whether the predicate contains any of ``patterns`` as a case-insensitive substring.

    ``patterns`` is a static list or an array column. An empty pattern matches every predicate; a null
    pattern or list matches none.
    """
    predicate = lower("p")
    if isinstance(patterns, Column):
        has_match = exists(patterns, lambda pattern: predicate.contains(lower(pattern)))
        return coalesce(has_match, lit(False))
    if isinstance(patterns, str):
        raise TypeError(
            f"Expected a list of patterns, not the single text {patterns!r}"
        )
    conditions = [
        predicate.contains(pattern.lower())
        for pattern in patterns or ()
        if pattern is not None
    ]
    return reduce(or_, conditions, lit(False))
