"""Map predicates to search index field names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, replace, split_part, when

# Maps a key suffix to the index group field that the values of matching keys are copied to.
SEARCH_GROUPS = {"label": "labelsGroup", ":name": "namesGroup"}


def _strip_scheme(predicate: Column) -> Column:
    return split_part(predicate, lit("://"), lit(2))


def lacks_scheme(predicate: Column) -> Column:
    """Check whether the predicate has no ``://`` (e.g. ``urn:kb:code``) or nothing after it."""
    return _strip_scheme(predicate) == ""


def feature_key(predicate: Column) -> Column:
    """The field name of a predicate: ``http://kb.example/name`` gives ``kb_example:name``.

    The text between the first and a second ``://`` is used, or the whole predicate if there is
    none. Dots and slashes are replaced because an index reads them as paths.
    """
    stem = coalesce(nullif(_strip_scheme(predicate), lit("")), predicate)
    return replace(replace(stem, lit("."), lit("_")), lit("/"), lit(":"))


def search_group(key: Column) -> Column:
    """Return the group field that a key's values are copied to, or null if there is none."""
    return coalesce(
        *(when(key.endswith(suffix), group) for suffix, group in SEARCH_GROUPS.items())
    )
