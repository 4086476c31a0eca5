"""Map relational tables to triples so they can be used as graph sources.

URIs are defined by templates in which ``{column}`` is replaced with the row's value for that column.
"""

from dataclasses import dataclass
from os import PathLike
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, struct

from graphdocs.config import Section
from graphdocs.functions.literals import decimal_text, float_text
from graphdocs.operators.patterns import PatternError, expand_prefixed_name


@dataclass(frozen=True)
class Link:
    """A predicate whose object is a URI rendered from ``template``."""

    predicate: str
    template: str


@dataclass(frozen=True)
class Literal:
    """A predicate whose object is a column value, rounded to ``places`` decimal places if set."""

    predicate: str
    column: str
    datatype: str
    places: int | None = None


@dataclass(frozen=True)
class TableMapping:
    """Rules for mapping each row of ``table`` to triples about its ``subject``."""

    table: str
    subject: str
    properties: tuple[Link | Literal, ...]


def load_mappings(location: str | PathLike) -> list[TableMapping]:
    """Load table mappings from YAML. See ``jobs/specs/trade_mapping.yaml`` for the format."""
    config = Section.load(location, "table mapping").only(
        "vocabulary", "prefixes", "tables"
    )
    vocabulary = config.vocabulary()
    prefixes = config.text_map("prefixes")

    def parse_uri(section: Section, key: str) -> str:
        try:
            return expand_prefixed_name(section.get(key, str), prefixes)
        except PatternError as error:
            section.fail(key, f"has an {error}")

    def parse_rule(section: Section) -> Link | Literal:
        if "link" in section.entries:
            return Link(
                parse_uri(section.only("predicate", "link"), "predicate"),
                parse_uri(section, "link"),
            )
        section.only("predicate", "column", "datatype", "places")
        datatype = (
            parse_uri(section, "datatype")
            if "datatype" in section.entries
            else vocabulary.string
        )
        places = section.number("places", least=0, default=None)
        return Literal(
            parse_uri(section, "predicate"),
            section.get("column", str),
            datatype,
            places,
        )

    mappings = []
    for table in config.sections("tables"):
        table.only("table", "subject", "class", "properties")
        rules = (
            [Link(vocabulary.type, parse_uri(table, "class"))]
            if "class" in table.entries
            else []
        )
        rules += map(parse_rule, table.sections("properties"))
        mappings.append(
            TableMapping(
                table.get("table", str), parse_uri(table, "subject"), tuple(rules)
            )
        )
    return mappings


def _render_template(template: str) -> Column:
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if column:
            parts.append(col(column).cast("string"))
    return concat(*parts)


def _build_object_column(df: DataFrame, rule: Link | Literal) -> Column:
    if isinstance(rule, Link):
        return _render_template(rule.template)
    value = col(rule.column)
    if rule.places is None:
        return value.cast("string")
    is_float = dict(df.dtypes)[rule.column] in ("float", "double")
    return (float_text if is_float else decimal_text)(value, rule.places)


def triplify(df: DataFrame, mapping: TableMapping) -> DataFrame:
    """Convert a table to triples in a single scan. Null and non-finite values produce no triple."""
    triples = [
        struct(
            lit(rule.predicate).alias("p"),
            _build_object_column(df, rule).alias("o"),
            lit("uri" if isinstance(rule, Link) else "literal").alias("o_kind"),
            lit(None if isinstance(rule, Link) else rule.datatype)
            .cast("string")
            .alias("o_datatype"),
        )
        for rule in mapping.properties
    ]
    return (
        df.withColumn("_subject", _render_template(mapping.subject))
        .select(col("_subject").alias("s"), inline(array(*triples)))
        .filter("s IS NOT NULL AND o IS NOT NULL")
    )
