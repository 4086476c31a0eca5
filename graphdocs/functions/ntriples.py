"""Parse and serialize individual RDF 1.1 N-Triples lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from graphdocs.functions.terms import is_blank_node, is_link
from graphdocs.vocabulary import Vocabulary

# Terminals of the W3C grammar. Possessive quantifiers keep the regex engine from overflowing the stack
# on long literals. Numeric escapes must be Unicode scalar values, so surrogates are rejected.
_CODE_UNIT = r"(?![Dd][89A-Fa-f])\p{XDigit}{4}"
_NUMERIC_ESCAPE = (
    rf"\\(?:(?:u|U0000){_CODE_UNIT}|U00(?:0[1-9A-Fa-f]|10)\p{{XDigit}}{{4}})"
)
_URI_FORBIDDEN_CHARS = r'\x00-\x20<>"{}|^`\\'
_URI = rf"<(?:[^{_URI_FORBIDDEN_CHARS}]++|{_NUMERIC_ESCAPE})*+>"
_STRING = rf""""(?:[^"\\\n\r]++|\\[tbnrf"'\\]|{_NUMERIC_ESCAPE})*+\""""
_LANGUAGE = r"[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"
_LABEL_START = (
    r"A-Za-z0-9_:\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D"
    r"\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
_LABEL_REST = rf"{_LABEL_START}\-\u00B7\u0300-\u036F\u203F-\u2040"
_BLANK_NODE = rf"_:[{_LABEL_START}](?:[{_LABEL_REST}.]*[{_LABEL_REST}])?"
_OPTIONAL_WHITESPACE = r"[ \t]*+"

_STATEMENT = (
    rf"\A{_OPTIONAL_WHITESPACE}({_URI}|{_BLANK_NODE}){_OPTIONAL_WHITESPACE}({_URI}){_OPTIONAL_WHITESPACE}"
    rf"(?:({_URI}|{_BLANK_NODE})|({_STRING})(?:{_OPTIONAL_WHITESPACE}\^\^{_OPTIONAL_WHITESPACE}({_URI})|{_OPTIONAL_WHITESPACE}@({_LANGUAGE}))?)"
    rf"{_OPTIONAL_WHITESPACE}\.{_OPTIONAL_WHITESPACE}(?:#[^\r\n]*+)?[\r\n]*+\z"
)
_BLANK_OR_COMMENT = r"\A[ \t\r\n]*+(?:#[^\r\n]*+[ \t\r\n]*+)?\z"

# Backslash escape letters and the characters they decode to.
_ESCAPE_LETTERS = "tbnrf"
_ESCAPED_CHARACTERS = "\t\b\n\r\f"

# Escapes applied when serializing a literal. The backslash must come first to avoid double escaping.
_LITERAL_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}


def is_blank_or_comment(line: Column) -> Column:
    """Check whether the line is null, blank or a comment."""
    return line.isNull() | line.rlike(_BLANK_OR_COMMENT)


def extract_statement_terms(line: Column) -> Column:
    """Extract the raw subject, predicate, object, datatype and language of a statement.

    Missing terms are empty strings; all five are empty if the line is not a valid statement. A single
    regex match captures them all, using newline as the delimiter because no term can contain one.
    """
    terms = regexp_replace(line, rf"{_STATEMENT}|\A(?s:.*+)", "$1\n$2\n$3$4\n$5\n$6")
    return split(terms, "\n")


def term_kind(term: Column) -> Column:
    """Classify a raw term as ``uri``, ``bnode`` or ``literal``."""
    return (
        when(term.startswith("<"), "uri")
        .when(term.startswith("_"), "bnode")
        .otherwise("literal")
    )


def term_text(term: Column) -> Column:
    """Strip the brackets or quotes from a raw term and decode its escape sequences."""
    inner = substring(term, lit(2), length(term) - 2)
    return (
        when(term.startswith("_"), term)
        .when(term.contains("\\"), _unescape(inner))
        .otherwise(inner)
    )


def _unescape(text: Column) -> Column:
    def decode(segment: Column) -> Column:
        # Prepend a byte order mark (BOM) so that an escaped U+FEFF is not consumed as the BOM.
        utf32 = concat(lit("0000FEFF"), lpad(substring(segment, 3, 8), 8, "0"))
        escape_char = substring(segment, 2, 1)
        return (
            when(~segment.startswith("\\"), segment)
            .when(escape_char.isin("u", "U"), F.decode(unhex(utf32), "UTF-32"))
            .otherwise(translate(escape_char, _ESCAPE_LETTERS, _ESCAPED_CHARACTERS))
        )

    segments = regexp_extract_all(text, lit(r"[^\\]++|\\u.{4}|\\U.{8}|\\."), 0)
    return array_join(transform(segments, decode), "")


def _format_uri(uri: Column) -> Column:
    forbidden = f"[{_URI_FORBIDDEN_CHARS}]"

    def encode(segment: Column) -> Column:
        escape = format_string("\\u%04X", F.ascii(segment))
        return when(segment.rlike(forbidden), escape).otherwise(segment)

    segments = regexp_extract_all(
        uri, lit(f"[^{_URI_FORBIDDEN_CHARS}]++|{forbidden}"), 0
    )
    escaped = when(uri.rlike(forbidden), array_join(transform(segments, encode), ""))
    return concat(lit("<"), escaped.otherwise(uri), lit(">"))


def _format_literal(vocabulary: Vocabulary) -> Column:
    text = col("o")
    datatype = col("o_datatype")
    lang = col("o_lang")
    for character, escape in _LITERAL_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    annotation = (
        when(lang.isNotNull(), concat(lit("@"), lang))
        .when(datatype != vocabulary.string, concat(lit("^^"), _format_uri(datatype)))
        .otherwise("")
    )
    return concat(lit('"'), text, lit('"'), annotation)


def format_statement(vocabulary: Vocabulary) -> Column:
    """Serialize a triple row as an N-Triples line. Requires an ``s_kind`` column."""
    s, o = col("s"), col("o")
    subject = when(col("s_kind") == "bnode", s).otherwise(_format_uri(s))
    obj = (
        when(is_blank_node(), o)
        .when(is_link(), _format_uri(o))
        .otherwise(_format_literal(vocabulary))
    )
    return concat_ws(" ", subject, _format_uri(col("p")), obj, lit("."))
