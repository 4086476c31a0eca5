"""Count and match many configured sources against graphs stored as tables.

Each distinct query becomes one Spark plan, however many sources share it. Queries are planned in batches,
and each batch's results are materialized immediately.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from graphdocs.model import BAG_SCHEMA
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.patterns import (
    TRIPLE_VARIABLES,
    GraphPattern,
    PatternError,
    match,
    match_triples,
)
from graphdocs.workspace import materialize_sequentially, small_table

# Number of distinct queries per Spark job. Queries in the same job reuse their common subplans.
_QUERIES_PER_JOB = 32

_QUERY_SCHEMA = "query_no bigint, endpoint string, query_text string, problem string"


class _Query(NamedTuple):
    query_no: int
    endpoint: str
    query_text: str
    problem: str | None
    pattern: GraphPattern | None


def count_sources(
    sources: DataFrame, graphs: Mapping[str, DataFrame], prefixes: Mapping[str, str]
) -> DataFrame:
    """Add ``n_solutions`` to each source, or an error message in ``problem`` if it cannot be counted.

    Counts are aggregated through the joins without enumerating solutions, so a count may far exceed the size
    of its graph. Counts of pattern components that share no variable are multiplied to avoid a cross join.
    """
    spark = sources.sparkSession

    def count_batch(batch: Sequence[_Query]) -> DataFrame:
        component_counts = [
            match(graphs[query.endpoint], component, []).select(
                lit(query.query_no).alias("query_no"), "copies"
            )
            for query in batch
            for component in (query.pattern.components() if query.pattern else ())
        ]
        totals: dict[int, int] = {}
        for query_no, count in (
            union_all(component_counts).collect() if component_counts else []
        ):
            totals[query_no] = totals.get(query_no, 1) * count
        rows = [
            (
                (*query[:-1], total)
                if (total or 0) < 2**63
                else (*query[:-2], "too many solutions", None)
            )
            for query in batch
            for total in [totals.get(query.query_no)]
        ]
        return small_table(spark, rows, f"{_QUERY_SCHEMA}, n_solutions bigint")

    join_keys = ["endpoint", "query_text"]
    counts = materialize_sequentially(
        map(count_batch, _iter_query_batches(sources, graphs, prefixes, must_bind=()))
    )
    return skew_join(
        sources, counts.select(*join_keys, "n_solutions", "problem"), join_keys
    )


def match_sources(
    sources: DataFrame, graphs: Mapping[str, DataFrame], prefixes: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the sources with their ``query_no`` and any ``problem``, and the bag of triples per ``query_no``."""
    spark = sources.sparkSession
    empty_triples = small_table(spark, [], f"query_no bigint, {BAG_SCHEMA}")

    def match_batch(batch: Sequence[_Query]) -> DataFrame:
        matches = (
            match_triples(graphs[query.endpoint], query.pattern).withColumn(
                "query_no", lit(query.query_no)
            )
            for query in batch
            if query.pattern
        )
        return union_all([empty_triples, _create_query_table(spark, batch), *matches])

    results = materialize_sequentially(
        map(
            match_batch,
            _iter_query_batches(sources, graphs, prefixes, TRIPLE_VARIABLES),
        )
    )
    queries = results.filter("copies IS NULL").select(*_Query._fields[:-1])
    return skew_join(sources, queries, ["endpoint", "query_text"]), results.filter(
        "copies > 0"
    ).select(*empty_triples.columns)


def _create_query_table(spark: SparkSession, batch: Sequence[_Query]) -> DataFrame:
    return small_table(spark, [query[:-1] for query in batch], _QUERY_SCHEMA)


def _iter_query_batches(
    sources: DataFrame,
    graphs: Mapping[str, DataFrame],
    prefixes: Mapping[str, str],
    must_bind: Sequence[str],
) -> Iterator[Sequence[_Query]]:
    """Parse the distinct queries in batches. There is always at least one batch, which may be empty."""

    def parse_query(query_no: int, endpoint: str, query_text: str) -> _Query:
        try:
            if endpoint not in graphs:
                raise PatternError(f"unknown endpoint '{endpoint}'")
            pattern = GraphPattern.from_text(query_text, prefixes)
            _check_regexes(sources.sparkSession, pattern)
            return _Query(
                query_no,
                endpoint,
                query_text,
                None,
                pattern.connected(must_bind) if must_bind else pattern,
            )
        except PatternError as error:
            return _Query(query_no, endpoint, query_text, str(error), None)

    distinct_queries = (
        sources.select("endpoint", "query_text").distinct().toLocalIterator()
    )
    batches = batched(
        (parse_query(query_no, *row) for query_no, row in enumerate(distinct_queries)),
        _QUERIES_PER_JOB,
    )
    return chain([next(batches, ())], batches)


def _check_regexes(spark: SparkSession, pattern: GraphPattern) -> None:
    """Compile filter regexes up front, so that one invalid expression does not fail the other sources."""
    for _, regex in pattern.filters:
        try:
            spark._jvm.java.util.regex.Pattern.compile(regex)
        except IllegalArgumentException as error:
            raise PatternError(f"invalid regular expression '{regex}'") from error
