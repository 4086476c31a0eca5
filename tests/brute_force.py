"""Brute-force reference implementations of logic that SQL cannot express. For small inputs only."""

import re
from collections import defaultdict

from graphdocs.jobs.dataset import VOCABULARY
from graphdocs.operators.patterns import GraphPattern


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def shortest_distances(adjacency: dict, source, max_hops: float = float("inf")) -> dict:
    """Return the shortest distance from ``source`` to each node within ``max_hops``, using BFS."""
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency.get(node, ()) if distances[node] < max_hops else ():
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def solutions(triples, pattern: GraphPattern) -> list[dict]:
    """Return all matches of ``pattern`` in normalized triples, as variable -> (text, kind, datatype, language)."""

    def to_term(text: str) -> tuple:
        return text, "bnode" if text.startswith("_:") else "uri", None, None

    facts = {(to_term(s), to_term(p), tuple(obj)) for s, p, *obj in triples}
    facts_by_subject = build_adjacency((fact[0], fact) for fact in facts)
    matches = [{}]
    for triple in pattern.triples:
        candidates = (
            (dict(partial), fact)
            for partial in matches
            for fact in (
                facts_by_subject[partial[triple[0]]] if triple[0] in partial else facts
            )
        )
        matches = [
            bindings
            for bindings, fact in candidates
            if all(
                term
                == (
                    bindings.setdefault(pattern_term, term)
                    if pattern_term[0] == "?"
                    else to_term(pattern_term)
                )
                for pattern_term, term in zip(triple, fact)
            )
        ]
    return [
        bindings
        for bindings in matches
        if all(
            variable in bindings and re.search(regex, bindings[variable][0])
            for variable, regex in pattern.filters
        )
    ]


_UNICODE_ESCAPE = r"\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}"
_URI = rf'<(?:[^\x00-\x20<>"{{}}|^`\\]|{_UNICODE_ESCAPE})*>'
_NODE = rf"{_URI}|_:[\w:](?:[\w:.-]*[\w:-])?"
_LITERAL = rf"""("(?:[^"\\\n\r]|\\[tbnrf"'\\]|{_UNICODE_ESCAPE})*")(?:\^\^({_URI})|@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*))?"""
_LINE = re.compile(
    rf"[ \t]*({_NODE})[ \t]*({_URI})[ \t]*(?:({_NODE})|{_LITERAL})[ \t]*\.[ \t]*(?:#.*)?\r?"
)


def parse_line(line: str | None) -> tuple:
    """Parse an N-Triples line into its status and raw triple fields."""

    def decode_term(term: str) -> str:
        if term[0] == "_":
            return term
        decoded = re.sub(
            rf"{_UNICODE_ESCAPE}|\\.",
            lambda escape: escape[0].encode().decode("unicode_escape"),
            term[1:-1],
        )
        return decoded.encode().decode()

    if line is None or line.lstrip(" \t\r\n")[:1] in ("", "#"):
        return "skipped", *[None] * 7
    if statement := _LINE.fullmatch(line):
        s, p, node, literal, datatype, lang = statement.groups()
        kinds = {"<": "uri", "_": "bnode", '"': "literal"}
        o = node or literal
        implied_datatype = literal and (
            VOCABULARY.lang_string if lang else VOCABULARY.string
        )
        try:
            datatype = decode_term(datatype) if datatype else implied_datatype
            return (
                "triple",
                decode_term(s),
                kinds[s[0]],
                decode_term(p),
                decode_term(o),
                kinds[o[0]],
                datatype,
                lang,
            )
        except UnicodeError:
            pass
    return "rejected", *[None] * 7
