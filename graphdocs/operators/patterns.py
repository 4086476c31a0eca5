"""Graph pattern matching, implemented as joins over a triples table.

Solutions form a bag (multiset). Variables that are no longer needed are aggregated out after each
join, so a class referenced by a million members becomes one row with a million ``copies``, and its
properties are joined only once.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from graphdocs.functions.terms import is_link, is_node
from graphdocs.model import OBJECT, TRIPLE
from graphdocs.operators.grouping import deduplicate_rows
from graphdocs.operators.joins import (
    join_common_items,
    distinct_join,
    fan_out_join,
    grid_join,
    skew_join,
    union_all,
)
from graphdocs.workspace import materialize

TriplePattern = tuple[str, str, str]

# The variables that form the output triple in each solution of a source pattern.
TRIPLE_VARIABLES = ("subject", "predicate", "object")

_TERM = r"(\?\w+|[^\s?:()<]*:\S*)"
_CLAUSE = re.compile(
    rf"(?:FILTER\(regex\(str\((\?\w+)\),'(.*?)'\)\)|{_TERM} {_TERM} {_TERM})(?: \. (?!\Z)|\Z)"
)


class PatternError(ValueError):
    """Raised when a graph pattern is invalid or unsupported."""


def _get_variables(triples: Iterable[TriplePattern]) -> list[str]:
    return list(
        dict.fromkeys(
            term for triple in triples for term in triple if term.startswith("?")
        )
    )


def expand_prefixed_name(term: str, prefixes: Mapping[str, str]) -> str:
    """Expand a ``prefix:local`` term to a full URI. Variables are returned unchanged."""
    if term.startswith("?"):
        return term
    prefix, _, local_name = term.partition(":")
    if prefix not in prefixes:
        raise PatternError(f"unknown prefix '{prefix}'")
    return prefixes[prefix] + local_name


@dataclass(frozen=True)
class GraphPattern:
    """A conjunction of triple patterns over ``?variables`` and full URIs, with regex filters on variables."""

    triples: tuple[TriplePattern, ...]
    filters: tuple[tuple[str, str], ...] = ()

    @classmethod
    def from_text(cls, text: str, prefixes: Mapping[str, str]) -> "GraphPattern":
        """Parse a pattern in job spec syntax, e.g. ``?a ex:knows ?b . FILTER(regex(str(?b),'x'))``."""
        triples, filters, position = [], [], 0
        while position < len(text):
            clause = _CLAUSE.match(text, position)
            if clause is None:
                raise PatternError(f"unsupported clause at '{text[position:]}'")
            variable, regex, *terms = clause.groups()
            if variable:
                filters.append((variable, regex))
            else:
                triples.append(
                    tuple(expand_prefixed_name(term, prefixes) for term in terms)
                )
            position = clause.end()
        if not triples:
            raise PatternError("no triple pattern")
        return cls(tuple(triples), tuple(filters))

    @property
    def variables(self) -> list[str]:
        return _get_variables(self.triples)

    def components(self) -> list["GraphPattern"]:
        """The parts that share no variable, each in an order in which its triples connect."""
        components, remaining = [], list(self.triples)
        while remaining:
            component = [remaining.pop(0)]
            while adjacent := [
                t for t in remaining if set(t) & set(_get_variables(component))
            ]:
                component.append(adjacent[0])
                remaining.remove(adjacent[0])
            other_variables = set(self.variables) - set(_get_variables(component))
            filters = tuple(
                regex_filter
                for regex_filter in self.filters
                if regex_filter[0] not in other_variables
            )
            components.append(GraphPattern(tuple(component), filters))
        return components

    def connected(self, select: Sequence[str]) -> "GraphPattern":
        """Return the pattern in join order, validating that it binds ``select`` and needs no cross join."""
        if unbound := [
            f"?{name}" for name in select if f"?{name}" not in self.variables
        ]:
            raise PatternError(f"the pattern does not bind {', '.join(unbound)}")
        component, *disconnected = self.components()
        if disconnected:
            raise PatternError("parts of the pattern share no variable")
        return component

    @property
    def description(self) -> TriplePattern | None:
        """The ``?x ?predicate ?object`` clause, if it fetches all triples of the nodes the other clauses select."""
        terms = [term for clause in (*self.triples, *self.filters) for term in clause]
        if (
            len(self.triples) == 1
            or terms.count("?predicate") > 1
            or terms.count("?object") > 1
        ):
            return None
        return next(
            (
                triple
                for triple in self.triples
                if triple[1:] == ("?predicate", "?object")
            ),
            None,
        )

    def column(self, variable: str) -> str:
        """Return the internal column name for ``?x`` or ``?x.kind``.

        Variable names cannot be used directly because Spark column names are case-insensitive.
        """
        name, *attribute = variable.split(".")
        return "_".join([f"v{self.variables.index(name)}", *attribute])


def match(graph: DataFrame, pattern: GraphPattern, select: Sequence[str]) -> DataFrame:
    """Return the distinct bindings of the ``select`` variables, with their multiplicity in ``copies``.

    ``x`` selects the text of the variable ``?x``. ``x.kind``, ``x.datatype`` and ``x.lang`` select its
    term attributes, as ``x_kind`` and so on. If ``select`` is empty, return one row counting all solutions.
    """
    pattern = pattern.connected([name.partition(".")[0] for name in select])
    aliases = {pattern.column(f"?{name}"): name.replace(".", "_") for name in select}
    solutions = _join_patterns(graph, pattern, pattern.triples, set(aliases))
    columns = (
        f"{name if name in solutions.columns else _node_attribute_expr(name)} AS `{alias}`"
        for name, alias in aliases.items()
    )
    return solutions.selectExpr(
        *columns, f"coalesce({_copies_expr(solutions)}, 0) AS copies"
    )


def match_triples(graph: DataFrame, *patterns: GraphPattern) -> DataFrame:
    """Return the bag of triples bound to ``?subject``, ``?predicate`` and ``?object`` across all ``patterns``.

    Most patterns select a set of nodes and then fetch all their triples. That final join is by far the
    largest, so it runs once for all such patterns.
    """
    patterns = [pattern.connected(TRIPLE_VARIABLES) for pattern in patterns]
    select = [*TRIPLE_VARIABLES, "object.kind", "object.datatype", "object.lang"]
    matches = [
        match(graph, pattern, select).toDF(*TRIPLE, "copies")
        for pattern in patterns
        if not pattern.description
    ]
    if describe_patterns := [pattern for pattern in patterns if pattern.description]:
        matches.append(_describe_nodes(graph, describe_patterns))
    return union_all(matches)


def _describe_nodes(graph: DataFrame, patterns: Sequence[GraphPattern]) -> DataFrame:
    """Return all triples of the nodes the patterns select, using the ``?subject`` binding as their subject."""

    def select_nodes(pattern: GraphPattern) -> DataFrame:
        node_col = pattern.column(pattern.description[0])
        subject_col = pattern.column("?subject")
        selector_triples = [
            triple for triple in pattern.triples if triple != pattern.description
        ]
        solutions = _join_patterns(
            graph, pattern, selector_triples, {node_col, subject_col}
        )
        return solutions.selectExpr(
            f"{node_col} AS s",
            f"{subject_col} AS subject",
            f"{_copies_expr(solutions)} AS copies",
        )

    total_copies = F.sum("copies").alias("copies")
    nodes = union_all(map(select_nodes, patterns))
    if len(patterns) > 1:
        nodes = nodes.groupBy("s", "subject").agg(total_copies)
    if all(pattern.description[0] == "?subject" for pattern in patterns):
        nodes = nodes.drop("subject")
        has_joins = any(len(pattern.triples) > 2 for pattern in patterns)
        return distinct_join(
            graph.select(*TRIPLE), materialize(nodes) if has_joins else nodes, ["s"]
        )
    node_triples = fan_out_join(graph.select(*TRIPLE), nodes, ["s"])
    return (
        node_triples.distinct()
        .groupBy(col("subject").alias("s"), "p", *OBJECT)
        .agg(total_copies)
    )


def _join_patterns(
    graph: DataFrame,
    pattern: GraphPattern,
    triples: Sequence[TriplePattern],
    output_cols: set[str],
) -> DataFrame:
    """Join ``triples`` in order, keeping the internal columns in ``output_cols``.

    The solutions gain a ``copies`` column once a variable has been aggregated out.
    """
    pending, solutions = list(triples), None
    while pending:
        matches = _scan_pattern(graph, pending.pop(0), pattern)
        closing_triple = _find_closing_triple(solutions, matches, pending, pattern)
        if closing_triple:
            pending.remove(closing_triple)
        required_cols = output_cols.union(
            *(_get_bindings(triple, pattern) for triple in pending)
        )
        if solutions is None:
            solutions = matches.distinct()
        elif closing_triple:
            new_cols = [
                name for name in matches.columns if name not in solutions.columns
            ]
            solutions = join_common_items(
                solutions,
                matches.distinct(),
                _scan_pattern(graph, closing_triple, pattern).distinct(),
                new_cols,
            )
        else:
            solutions = _extend_solutions(solutions, matches, required_cols)
        solutions = _sum_copies_by(solutions, required_cols)
    return solutions


def _is_subject_or_predicate(term: str, pattern: GraphPattern) -> bool:
    return any(term in triple[:2] for triple in pattern.triples)


def _get_bindings(triple: TriplePattern, pattern: GraphPattern) -> dict[str, str]:
    """Map each internal column bound by a triple pattern to its source column in the triples table."""
    bindings = {
        pattern.column(term): source_col
        for source_col, term in zip("spo", triple)
        if term.startswith("?")
    }
    obj = triple[2]
    if obj.startswith("?"):
        attributes = (
            ["kind"]
            if _is_subject_or_predicate(obj, pattern)
            else ["kind", "datatype", "lang"]
        )
        bindings.update(
            {
                pattern.column(f"{obj}.{attribute}"): f"o_{attribute}"
                for attribute in attributes
            }
        )
    return bindings


def _scan_pattern(
    graph: DataFrame, triple: TriplePattern, pattern: GraphPattern
) -> DataFrame:
    """Return the rows that match one triple pattern, including duplicates."""
    variable_cols: dict[str, str] = {}
    for source_col, term in zip("spo", triple):
        if not term.startswith("?"):
            graph = graph.filter(col(source_col) == term)
        elif variable_cols.setdefault(term, source_col) != source_col:
            graph = graph.filter(col(source_col) == col(variable_cols[term]))
    if not triple[2].startswith("?"):
        graph = graph.filter(is_link())
    elif _is_subject_or_predicate(triple[2], pattern):
        graph = graph.filter(is_node())
    for variable, regex in pattern.filters:
        if variable in variable_cols:
            graph = graph.filter(col(variable_cols[variable]).rlike(regex))
        elif variable not in pattern.variables:
            graph = graph.filter(lit(False))
    columns = [
        f"{source_col} AS {name}"
        for name, source_col in _get_bindings(triple, pattern).items()
    ]
    return graph.selectExpr(*columns or ["true AS holds"])


def _find_closing_triple(
    solutions: DataFrame | None,
    matches: DataFrame,
    pending: list[TriplePattern],
    pattern: GraphPattern,
) -> TriplePattern | None:
    """Find a pending triple that closes a cycle in the pattern.

    It binds the same new variables as ``matches`` but joins to the solutions on different keys.
    """
    if solutions is None:
        return None
    bound = set(solutions.columns)
    current = set(matches.columns)
    for triple in pending:
        candidate = set(_get_bindings(triple, pattern))
        if (
            current - bound
            and candidate - bound == current - bound
            and candidate & bound
            and candidate != current
        ):
            return triple
    return None


def _copies_expr(solutions: DataFrame) -> str:
    return "copies" if "copies" in solutions.columns else "1L"


def _extend_solutions(
    solutions: DataFrame, matches: DataFrame, required_cols: set[str]
) -> DataFrame:
    """Join the matches of the next triple pattern to the current solutions.

    Joining first leaves fewer rows to deduplicate. Matches are pre-aggregated instead when only their
    count matters, or when the join would fan out on variables that are then aggregated out.
    """
    join_keys = [name for name in matches.columns if name in solutions.columns]
    payload_cols = set(solutions.columns) - set(join_keys)
    new_variables = {name.partition("_")[0] for name in matches.columns} - set(
        join_keys
    )
    if not payload_cols and len(new_variables) > 1 and new_variables & required_cols:
        return distinct_join(matches, solutions, join_keys)
    # If both sides have non-key variables, the join can be many-to-many.
    join_fn = (
        grid_join
        if payload_cols - {"copies"} and new_variables & required_cols
        else skew_join
    )
    if new_variables <= required_cols or (
        payload_cols <= {"copies"} and new_variables & required_cols
    ):
        return (
            join_fn(matches, solutions, join_keys)
            if payload_cols
            else skew_join(matches, solutions, join_keys, "semi")
        ).distinct()
    match_counts = _sum_copies_by(
        deduplicate_rows(matches), required_cols | set(join_keys)
    ).withColumnRenamed("copies", "ways")
    joined = join_fn(match_counts, solutions, join_keys)
    return joined.withColumn("copies", expr(f"{_copies_expr(solutions)} * ways")).drop(
        "ways"
    )


def _sum_copies_by(solutions: DataFrame, required_cols: set[str]) -> DataFrame:
    group_cols = [name for name in solutions.columns if name in required_cols]
    if group_cols and set(solutions.columns) <= {*group_cols, "copies"}:
        return solutions
    return solutions.groupBy(*group_cols).agg(
        expr(f"sum({_copies_expr(solutions)}) AS copies")
    )


def _node_attribute_expr(column: str) -> str:
    """Return a SQL expression for the kind, datatype or language of a variable that is never an object."""
    text_col, _, attribute = column.partition("_")
    return (
        f"if(startswith({text_col}, '_:'), 'bnode', 'uri')"
        if attribute == "kind"
        else "string(null)"
    )
