"""Parse endpoint responses in the SPARQL 1.1 JSON results format.

A response is *valid* if its status is 200 and its body is a single complete JSON object with a
``results.bindings`` array. The *current* response of a page is its latest valid response.
"""

import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    map_filter,
    posexplode,
    size,
    struct,
    transform_values,
    when,
)

from graphdocs.functions.arrays import bind
from graphdocs.functions.terms import implied_datatype, is_resolved
from graphdocs.model import PAGE
from graphdocs.operators.grouping import top_n_per_group
from graphdocs.sinks.editions import publish_and_count
from graphdocs.vocabulary import Vocabulary

log = logging.getLogger(__name__)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TERM_SCHEMA = "struct<type string, value string, datatype string, `xml:lang` string>"


def _parse_strict_json_object(text: Column, *fields: str) -> Column:
    """Parse ``fields`` from ``text``, returning null unless it is exactly one JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the text is wrapped in an
    array and followed by a sentinel object. The sentinel's key is random so the input cannot spoof it.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = concat(lit("["), text, lit(f', {{"{sentinel}": true}}]'))
    parsed = from_json(
        wrapped,
        f"array<struct<{', '.join([*fields, f'{sentinel} boolean'])}>>",
        _STRICT_JSON_OPTIONS,
    )
    return bind(
        parsed, lambda arr: when((size(arr) == 2) & get(arr, 1)[sentinel], get(arr, 0))
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``fault`` for invalid responses, and ``solutions`` (JSON strings) and ``n_solutions`` for valid ones."""
    raw_body = col("response_body")
    body = _parse_strict_json_object(raw_body, "results struct<bindings array<string>>")
    status = col("http_status")
    fault = (
        when(status.isNull(), "no_response")
        .when(status == 429, "throttled")
        .when(status.between(400, 499), "rejected")
        .when(status != 200, "bad_status")
        .when(
            isnull("solutions"),
            when(_parse_strict_json_object(raw_body).isNull(), "bad_body").otherwise(
                "no_results"
            ),
        )
    )
    # Wrapping in explode() stops Spark from re-parsing the body for every reference or filter.
    solutions = explode(array(when(status == 200, body["results"]["bindings"])))
    return responses.withColumn("solutions", solutions).select(
        *responses.columns,
        fault.alias("fault"),
        "solutions",
        expr("bigint(array_size(solutions)) AS n_solutions"),
    )


def get_invalid_responses(validated: DataFrame) -> DataFrame:
    """Return the distinct invalid responses with their ``fault``."""
    return (
        validated.filter("fault IS NOT NULL")
        .drop("solutions", "n_solutions")
        .distinct()
    )


def quarantine(validated: DataFrame, folder: str) -> None:
    """Publish invalid responses to ``folder`` and log a warning if there are any."""
    if count := publish_and_count(get_invalid_responses(validated), folder):
        log.warning("%d responses are not good; see %s", count, folder)


def get_current_responses(validated: DataFrame) -> DataFrame:
    """Return the latest valid response for each page that has one."""
    valid = validated.filter("fault IS NULL").select(
        *PAGE, "fetch_id", "fetched_at", "solutions", "n_solutions"
    )
    return top_n_per_group(
        valid, PAGE, [desc("fetched_at"), desc("fetch_id")], top=1
    ).drop("hit_rank")


def _decoded(term: Column, vocabulary: Vocabulary) -> Column:
    """Decode a JSON term into ``kind``, ``text``, ``datatype`` and ``lang``, or null if unbound or invalid."""
    is_literal = term["type"].isin("literal", "typed-literal")
    lang = term["xml:lang"]
    return when(
        term["value"].isNotNull() & (is_literal | term["type"].isin("uri", "bnode")),
        struct(
            when(is_literal, "literal").otherwise(term["type"]).alias("kind"),
            term["value"].alias("text"),
            when(
                is_literal, implied_datatype(term["datatype"], lang, vocabulary)
            ).alias("datatype"),
            when(is_literal, lang).alias("lang"),
        ),
    )


def parse_bindings(solution: Column, vocabulary: Vocabulary) -> Column:
    """Parse a solution's JSON string into a map from each bound variable to its decoded term."""
    # A single non-object value fails the typed parse; only then fall back to parsing each value separately.
    terms = coalesce(
        from_json(solution, f"map<string, {_TERM_SCHEMA}>"),
        transform_values(
            from_json(solution, "map<string, string>"),
            lambda _, term: from_json(term, _TERM_SCHEMA),
        ),
    )
    decoded = transform_values(terms, lambda _, term: _decoded(term, vocabulary))
    return map_filter(decoded, lambda _, term: term.isNotNull())


def _explode_solutions(pages: DataFrame) -> DataFrame:
    return pages.select("*", posexplode("solutions").alias("row_no", "solution")).drop(
        "solutions"
    )


def bindings(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per solution and bound variable, for any set of query variables."""
    variables = explode(parse_bindings(col("solution"), vocabulary)).alias(
        "var_name", "term"
    )
    return (
        _explode_solutions(pages)
        .select("fetch_id", "row_no", "source_id", variables)
        .selectExpr(
            "fetch_id",
            "row_no",
            "var_name",
            "source_id",
            "term.kind AS term_kind",
            "term.text AS term_text",
            "term.datatype",
            "term.lang",
        )
    )


def extract_solution_triples(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per solution with the page columns, ``row_no`` and the triple columns (null if unbound)."""
    terms = from_json(
        "solution",
        f"subject {_TERM_SCHEMA}, predicate {_TERM_SCHEMA}, object {_TERM_SCHEMA}",
        _STRICT_JSON_OPTIONS,
    )
    subject, predicate, obj = (
        _decoded(col(f"terms.{name}"), vocabulary)
        for name in ("subject", "predicate", "object")
    )
    triple_columns = {
        "s": subject["text"],
        "s_kind": subject["kind"],
        "p": predicate["text"],
        "o": obj["text"],
        "o_kind": obj["kind"],
        "o_datatype": obj["datatype"],
        "o_lang": obj["lang"],
    }
    parsed = _explode_solutions(pages).select("*", explode(array(terms)).alias("terms"))
    return parsed.withColumns(triple_columns).drop("solution", "terms")


def is_bound() -> Column:
    """Return whether the solution binds subject, predicate and object."""
    return expr("s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL")


def extract_resolved_triples(pages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the fully bound rows of ``extract_solution_triples`` whose object is a URI or a literal value."""
    return extract_solution_triples(pages, vocabulary).filter(
        is_bound() & is_resolved()
    )
