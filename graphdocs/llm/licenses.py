"""Licence name and notice detection with a positional inverted index, using only built-in Spark functions.

Each template is indexed by its anchors, the words with the highest inverse document frequency (IDF) in the
corpus, along with their offsets. Each anchor found in a document votes for its template's start position.
Where two votes agree, the words around that position are checked for the template's key phrases and scored.

The index is about the size of the templates and is a literal in the query plan, so matching needs no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    contains,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    inline,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from graphdocs.functions.arrays import bind, nested_literal
from graphdocs.llm.license_templates import TEMPLATES, Template

# All non-alphanumeric ASCII characters. Listing them individually lets Java's regex engine use a lookup table.
SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Votes required for a candidate. Fuzzy-matched templates get more anchors, since some may be missing from the text.
MIN_VOTES = 2
NOTICE_ANCHORS = 8

# Maximum number of words by which a key phrase may fall outside a notice's expected span.
NOTICE_SLACK = 12

# Votes are packed into one integer so they sort by template, then by start. The bias allows for negative starts.
_TEMPLATE_STEP = 1 << 33
_START_BIAS = 1 << 32

# The only non-ASCII character that lower-cases to a single ASCII letter, and its replacement.
_KELVIN_SIGN, _STAND_IN = "\u212a", "\ufffd"

_ENTRY_SCHEMA = (
    "struct<label: string, length: int, slack: int, quorum: int, phrases: array<string>,"
    " weights: array<struct<word: string, share: double>>>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all matches ordered by template and then by position.

    Each match has ``template`` (an index into ``templates``), ``label``, ``start`` (the estimated zero-based
    word offset) and ``score`` (the IDF-weighted fraction of the template's words that are present).
    Exact matches score 1. Matches of different templates may overlap. Null and empty texts have no matches.
    """
    if not templates or not all(
        _tokenize_string(template.wording) for template in templates
    ):
        raise ValueError("There must be a template, and every template needs a word")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_string(template.wording)}
    )
    entries, postings = _index(
        templates, inverse_document_frequencies(docs, vocabulary, text)
    )

    def match_templates(words: Column) -> Column:
        matches = _verify_candidates(
            words, _find_candidates(words, entries, postings), entries, min_score
        )
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("licenses")
        )

    return docs.drop("n_words", "licenses").select(
        "*", inline(array(bind(_tokenize_column(text), match_templates)))
    )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str], text: str = "text"
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word. Only one count per word is collected to the driver."""
    matched_words = array_distinct(
        F.filter(_tokenize_column(text), lambda word: word.isin(vocabulary))
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    counts_df = (
        docs.select(explode(array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    counts = defaultdict(int, counts_df.collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


def _tokenize_column(text: str) -> Column:
    lowered = lower(replace(coalesce(text, lit("")), lit(_KELVIN_SIGN), lit(_STAND_IN)))
    return array_remove(split(lowered, SEPARATORS), "")


def _tokenize_string(text: str) -> list[str]:
    return [
        word
        for word in re.split(SEPARATORS, text.replace(_KELVIN_SIGN, _STAND_IN).lower())
        if word
    ]


def _index(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> tuple[Column, dict[str, list[int]]]:
    """Build a verification entry per template, and postings mapping each anchor to its votes relative to position 0."""
    entries, postings = [], defaultdict(list)
    for template_idx, template in enumerate(templates):
        words = _tokenize_string(template.wording)
        phrases = re.findall(r"\[(.*?)]", template.wording)
        words_by_idf = sorted(enumerate(words), key=lambda item: -idf[item[1]])
        for offset, word in words_by_idf[: NOTICE_ANCHORS if phrases else MIN_VOTES]:
            postings[word].append(template_idx * _TEMPLATE_STEP + _START_BIAS - offset)
        weights = {word: idf[word] for word in words}
        total_weight = sum(weights.values())
        entries.append(
            {
                "label": template.label,
                "length": len(words),
                "slack": NOTICE_SLACK if phrases else 0,
                "quorum": min(MIN_VOTES, len(words)),
                "phrases": [
                    f" {' '.join(_tokenize_string(phrase))} "
                    for phrase in phrases or [template.wording]
                ],
                "weights": [
                    {"word": f" {word} ", "share": weight / total_weight}
                    for word, weight in weights.items()
                ],
            }
        )
    return nested_literal(entries, f"array<{_ENTRY_SCHEMA}>"), postings


def _decode_template_index(vote: Column) -> Column:
    return floor(vote / _TEMPLATE_STEP).cast("int")


def _find_candidates(
    words: Column, entries: Column, postings: Mapping[str, list[int]]
) -> Column:
    """Return the sorted, distinct votes that occur at least ``quorum`` times for their template."""
    index = nested_literal(postings, "map<string, array<bigint>>")
    positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(list(postings)), pos))
    )
    votes = flatten(
        transform(
            positions, lambda pos: transform(index[words[pos]], lambda vote: vote + pos)
        )
    )

    def filter_by_quorum(sorted_votes: Column) -> Column:
        def is_first_with_quorum(vote: Column, i: Column) -> Column:
            last_idx = i + entries[_decode_template_index(vote)]["quorum"] - 1
            return (get(sorted_votes, last_idx) == vote) & ~get(
                sorted_votes, i - 1
            ).eqNullSafe(vote)

        return F.filter(sorted_votes, is_first_with_quorum)

    return bind(sort_array(votes), filter_by_quorum)


def _verify_candidates(
    words: Column, candidates: Column, entries: Column, min_score: float
) -> Column:
    def build_match(vote: Column) -> Column:
        entry = entries[_decode_template_index(vote)]
        start = (vote % _TEMPLATE_STEP - _START_BIAS).cast("int")
        window_start = greatest(start - entry["slack"], lit(0))
        window_words = F.slice(
            words,
            window_start + 1,
            start + entry["length"] + entry["slack"] - window_start,
        )

        def score_window(window_text: Column) -> Column:
            missing = F.filter(
                entry["weights"], lambda weight: ~contains(window_text, weight["word"])
            )
            coverage = aggregate(
                missing, lit(1.0), lambda acc, weight: acc - weight["share"]
            )
            return when(
                forall(entry["phrases"], lambda phrase: contains(window_text, phrase)),
                coverage,
            )

        return struct(
            _decode_template_index(vote).alias("template"),
            entry["label"].alias("label"),
            greatest(start, lit(0)).cast("bigint").alias("start"),
            bind(concat_ws(" ", lit(""), window_words, lit("")), score_window).alias(
                "score"
            ),
        )

    def deduplicate(matches: Column) -> Column:
        """Drop nearby matches of the same template, which occur when inserted words shift a notice's later anchors."""

        def is_distinct(match: Column, i: Column) -> Column:
            previous = get(matches, i - 1)
            exceeds_slack = (
                match["start"] - previous["start"] > entries[match["template"]]["slack"]
            )
            return (
                (i == 0) | (previous["template"] != match["template"]) | exceeds_slack
            )

        return F.filter(matches, is_distinct)

    return bind(
        F.filter(
            transform(candidates, build_match),
            lambda match: match["score"] >= min_score,
        ),
        deduplicate,
    )
