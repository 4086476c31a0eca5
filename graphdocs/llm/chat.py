"""Parse raw transcripts into role-labelled turns with a hidden Markov model, and render them as ChatML.

Each line's hidden state encodes the speaker's role and whether the line starts or continues a turn. The observed
features are the presence of a speaker marker, how that marker relates to the others, and the line's layout.
Viterbi decoding scores the whole sequence, so turn order resolves ambiguous names such as "Kim:", and a
"Note:" or quoted dialogue does not start a new turn.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_replace,
    transform,
)

from graphdocs.llm.columns import text_or_empty
from graphdocs.llm.texts import map_texts

ROLES = ("system", "user", "assistant")

# Speaker marker patterns. Each has a single capture group for the speaker's name.
_NAME = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,23})?)"
MARKER_SHAPES = (
    rf"<\|{_NAME}\|>",
    rf"<{_NAME}>",
    rf"\[{_NAME}]:?",
    rf"#{{1,4}} {_NAME}(?::|\s*$)",
    rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    rf"{_NAME} ?[:：](?!//)",
)
_MARKER = re.compile(rf"[ \t]{{0,3}}(?:{'|'.join(MARKER_SHAPES)})")

# Number of feature hashing buckets. Bounds the model size regardless of the number of distinct names.
N_OBSERVATIONS = 1 << 18

# Pseudocount added to each observation, distributed over states according to the coarser (backoff) estimate.
_SMOOTHING = 2.0

# Fraction of transitions treated as uniform noise, so that clear markers outweigh an unusual turn order.
_EMISSION_NOISE = 0.02

_WHITE_SPACE = " \t\r\n"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())]))


@dataclass(frozen=True)
class TranscriptModel:
    """HMM in which state ``2 * r`` starts a turn for role ``r`` and state ``2 * r + 1`` continues it.

    ``transitions`` holds log probabilities, with an extra final row for the initial distribution. ``counts``
    holds each observation's count per state, and ``prior`` holds the relative state frequencies.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    prior: np.ndarray
    counts: dict[int, np.ndarray]

    def emission(self, observations: list[int]) -> np.ndarray:
        """Return a line's log likelihood for each state, up to a constant.

        Each observation refines the coarser estimate, weighted by its counts, so unseen observations have no
        effect. A line with no observations is inside a code block and cannot start a turn.
        """
        if not observations:
            return np.tile([-np.inf, 0], len(self.roles))
        probs = self.prior
        for observation in observations:
            if (state_counts := self.counts.get(observation)) is not None:
                probs = (state_counts + _SMOOTHING * probs) / (
                    state_counts.sum() + _SMOOTHING
                )
        return np.log(probs / self.prior)


def fit_transcript_model(
    examples: DataFrame, roles: Sequence[str] = ROLES, text_col: str = "text"
) -> TranscriptModel:
    """Fit the HMM from transition and emission counts, pre-aggregated per partition before the shuffle.

    ``examples`` has a text column and ``turn_starts``, which lists each turn's zero-based ``line`` and ``role``.
    Lines before the first turn, or in a turn whose role is null or not in ``roles``, are excluded from training.
    """
    counts = (
        examples.select(text_or_empty(text_col).alias("text"), "turn_starts")
        .mapInArrow(
            partial(_count_events, tuple(roles)),
            "is_transition boolean, given int, state int, count bigint",
        )
        .groupBy("is_transition", "given", "state")
        .agg(F.sum("count"))
        .toArrow()
    )
    n_states = 2 * len(roles)
    trans_counts = np.zeros((n_states + 1, n_states))
    obs_counts = {}
    for is_transition, given, state, count in zip(
        *counts.to_pydict().values(), strict=True
    ):
        (
            trans_counts[given]
            if is_transition
            else obs_counts.setdefault(given, np.zeros(n_states))
        )[state] = count

    prior = (trans_counts.sum(axis=0) + 1) / (trans_counts.sum() + n_states)
    from_state, to_state = np.indices(trans_counts.shape)
    is_allowed = (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
    trans_counts += (
        _EMISSION_NOISE * trans_counts.sum(axis=1, keepdims=True) / n_states + 1
    )
    transitions = np.log(
        trans_counts / (trans_counts * is_allowed).sum(axis=1, keepdims=True)
    )
    return TranscriptModel(
        tuple(roles), np.where(is_allowed, transitions, -np.inf), prior, obs_counts
    )


def parse_transcripts(
    docs: DataFrame, model: TranscriptModel, text_col: str = "text"
) -> DataFrame:
    """Parse each transcript into a ``turns`` column of (``role``, ``content``) structs.

    Only the markers that start turns and the whitespace around the content are removed. Null or blank texts
    produce no turns. Ties between states are broken by the order of the model's roles.
    """
    schema = "array<struct<role: string, content: string>>"
    return docs.withColumn(
        "turns", map_texts(partial(_parse_texts, model), schema, text_col)
    )


def render_chat(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping ChatML delimiters in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(
            coalesce(turn["content"], lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>"
        )
        return concat(
            lit("<|im_start|>"), turn["role"], lit("\n"), content, lit("<|im_end|>\n")
        )

    return array_join(transform(turns, render_turn), "")


def _extract_observations(lines: list[str]) -> Iterator[list[int]]:
    """Yield each line's hashed features, ordered from coarsest to finest."""
    markers = [_MARKER.match(line) for line in lines]
    speakers = [
        marker and (marker.lastindex, marker[marker.lastindex].lower())
        for marker in markers
    ]
    code_mask = _code_fence_mask(lines)
    counts = Counter(
        speaker
        for speaker, is_code in zip(speakers, code_mask, strict=True)
        if speaker and not is_code
    )
    first_shape = next(iter(counts), (None,))[0]
    speaker_order = {speaker: i for i, speaker in enumerate(counts)}

    prev_ending = prev_speaker = None
    for line, speaker, is_code in zip(lines, speakers, code_mask, strict=True):
        if is_code:
            features = []
        elif speaker:
            shape, name = speaker
            is_main = counts[speaker] > 1 or speaker_order[speaker] < 2
            context = f"usual shape {shape == first_shape}, main speaker {is_main}, again {speaker == prev_speaker}"
            features = [
                "marker",
                context,
                prev_ending and f"{context}, after {prev_ending}",
                f"name {name}",
            ]
            prev_speaker = speaker
        else:
            features = [
                "plain",
                prev_ending
                and f"plain of length {len(line).bit_length()}, after {prev_ending}",
            ]
        yield [
            zlib.crc32(feature.encode()) % N_OBSERVATIONS
            for feature in features
            if feature
        ]
        last_char = line.rstrip()[-1:]
        prev_ending = (
            "blank" if not last_char else last_char if last_char in ":?" else "text"
        )


def _code_fence_mask(lines: list[str]) -> list[bool]:
    """Return a mask of the lines inside fenced code blocks. Unclosed fences are ignored."""
    fences = [line_no for line_no, line in enumerate(lines) if line.count("```") % 2]
    mask = [False] * len(lines)
    for opening, closing in zip(fences[::2], fences[1::2], strict=False):
        mask[opening + 1 : closing + 1] = [True] * (closing - opening)
    return mask


def _count_events(
    roles: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[bool, int, int]] = Counter()
    start_state_by_role = {role: 2 * i for i, role in enumerate(roles)}
    for batch in batches:
        for text, turn_starts in zip(*batch.to_pydict().values(), strict=True):
            state_by_line = {
                turn["line"]: start_state_by_role.get(turn["role"])
                for turn in turn_starts or ()
                if turn
            }
            prev_state = None
            for line_no, observations in enumerate(
                _extract_observations(text.split("\n"))
            ):
                state = state_by_line.get(
                    line_no, None if prev_state is None else prev_state | 1
                )
                if state is not None:
                    counts.update(
                        (False, observation, state) for observation in observations
                    )
                    if prev_state is not None or line_no == 0:
                        counts[
                            True, 2 * len(roles) if line_no == 0 else prev_state, state
                        ] += 1
                prev_state = state
    fields = [
        ("is_transition", pa.bool_()),
        ("given", pa.int32()),
        ("state", pa.int32()),
        ("count", pa.int64()),
    ]
    yield pa.RecordBatch.from_struct_array(
        pa.array([(*event, n) for event, n in counts.items()], pa.struct(fields))
    )


def viterbi(transitions: np.ndarray, emissions: np.ndarray) -> list[int]:
    """Return the most likely state sequence, given log probabilities.

    ``emissions`` has one row per step. The last row of ``transitions`` is the initial distribution.
    """
    scores = transitions[-1] + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int16)
    for step in range(1, len(emissions)):
        path_scores = scores[:, None] + transitions[:-1]
        backpointers[step] = path_scores.argmax(axis=0)
        scores = path_scores.max(axis=0) + emissions[step]
    states = [int(scores.argmax())]
    for prev_states in backpointers[:0:-1].tolist():
        states.append(prev_states[states[-1]])
    return states[::-1]


def _parse_transcript(model: TranscriptModel, text: str) -> list[tuple[str, str]]:
    if not (text := text.strip(_WHITE_SPACE)):
        return []
    lines = text.split("\n")
    emissions = np.array(
        [model.emission(observations) for observations in _extract_observations(lines)]
    )

    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, viterbi(model.transitions, emissions), strict=True):
        if state % 2:
            turns[-1][1].append(line)
        else:
            marker = _MARKER.match(line)
            turns.append(
                (model.roles[state // 2], [line[marker.end() :] if marker else line])
            )
    return [(role, "\n".join(content).strip(_WHITE_SPACE)) for role, content in turns]


def _parse_texts(model: TranscriptModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_transcript(model, text) for text in texts.to_pylist()], _TURNS
    )
