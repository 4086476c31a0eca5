"""Language identification using string kernels and kernel ridge regression (Ionescu et al., EMNLP 2014).

The kernel of two passages counts their shared character n-grams of length up to ``MAX_NGRAM``, normalised
to 1 for identical passages. Binary presence features ignore frequency, so in a long text one foreign line
would weigh as much as all the rest. The kernel of two texts is therefore averaged over their passages.
One regression per language is fitted using a Nystroem approximation with a small set of landmark texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from graphdocs.llm.arrays import to_list_array, counts_to_offsets, ragged_indices
from graphdocs.llm.columns import with_struct_fields
from graphdocs.llm.sampling import sample_by_label
from graphdocs.llm.texts import map_texts
from graphdocs.operators.grouping import top_n_per_group
from graphdocs.workspace import materialize, temporary_steps

UNDETERMINED = "und"

MAX_NGRAM = 4
PASSAGE_CHARS = 2_000

# N-grams are hashed to this many bits.
FEATURE_BITS = 14

# Additive smoothing, split evenly across languages before normalisation, so that weak outputs give a low score.
_SCORE_SMOOTHING = 0.05

_PASSAGE_BATCH_SIZE = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A linear model with sorted ``languages`` and one column of hashed n-gram ``weights`` per language.

    The weights are the landmark features multiplied by the regression coefficients, so a single matrix
    product is equivalent to evaluating the kernel against every landmark and then applying the regressions.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    examples: DataFrame,
    sample_texts: int = 4_000,
    sample_bytes: int = 64 << 20,
    n_landmarks: int = 256,
    ridge: float = 0.1,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``sample_texts`` distinct, untruncated texts, capped at roughly ``sample_bytes``.

    Both limits and the landmarks are split evenly across languages. Rows with no language or no letters
    are dropped. If no rows remain, the returned model has no languages.
    """
    valid_df = examples.select(
        col(text).alias("text"), col(lang).alias("label")
    ).filter(col("text").rlike(r"\p{L}"))
    sample_df, label_counts = sample_by_label(valid_df, sample_texts, sample_bytes)
    languages = tuple(sorted(label_counts))
    if not languages:
        return LanguageModel((), np.zeros((1 << FEATURE_BITS, 0), np.float32))

    with temporary_steps(examples.sparkSession):
        sample_df = materialize(sample_df)
        landmarks_df = top_n_per_group(
            sample_df, ["label"], ["draw"], max(1, n_landmarks // len(languages))
        )
        _, landmarks = _collect_projections(landmarks_df, None)
        labels, kernel = _collect_projections(
            sample_df, np.ascontiguousarray(landmarks.T)
        )

    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmarks @ landmarks.T).astype(np.float64)
    )
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernel @ whitening
    targets = np.array(
        [[label == language for language in languages] for label in labels], np.float64
    )
    coefficients = np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )
    return LanguageModel(
        languages, landmarks.T @ (whitening @ coefficients).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share of the positive regression outputs.

    Null texts and texts with no letters get ``und`` with a score of 0, as does every text if the model has no
    languages. Ties go to the language that sorts first. Predictions use only the text column.
    """
    prediction = map_texts(
        partial(_predict, model), "lang_pred string, score double", text
    )
    return with_struct_fields(docs, prediction, "lang_pred", "score")


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        code_points, lengths = _letters(texts)
        outputs = _project(code_points, lengths, model.weights)
        smoothed = np.maximum(outputs, 0) + _SCORE_SMOOTHING / len(model.languages)
        has_letter = lengths > 1
        predictions[has_letter] = np.array(model.languages, object)[
            outputs.argmax(axis=1)[has_letter]
        ]
        scores[has_letter] = (smoothed.max(axis=1) / smoothed.sum(axis=1))[has_letter]
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
    )


def _collect_projections(
    sample_df: DataFrame, basis: np.ndarray | None
) -> tuple[list[str], np.ndarray]:
    """Collect the labels and projections of a bounded sample, in an order independent of partitioning."""

    def project_batch(texts: pa.Array) -> pa.Array:
        projections = _project(*_letters(texts), basis).astype(np.float32)
        return to_list_array(
            projections.ravel(), np.full(len(projections), projections.shape[1])
        )

    table = sample_df.select(
        "label", "draw", map_texts(project_batch, "array<float>", "text").alias("row")
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("draw", "ascending")])
    values = table.column("row").combine_chunks().flatten().to_numpy()
    return table.column("label").to_pylist(), values.reshape(len(table), -1)


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lower-case code points of all texts, and the number of code points per text.

    Every text starts with a space, and each run of non-letter characters is collapsed to one space.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = np.arange(code_points.max() + 1, dtype="<u4")
    code_points = np.where(
        np.strings.isalpha(alphabet.view("<U1")), alphabet, np.uint32(ord(" "))
    ).take(code_points)
    starts = counts_to_offsets([len(text) for text in padded])[:-1]
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[starts] = True
    return code_points[keep_mask], np.add.reduceat(
        keep_mask, starts, dtype=np.int32
    ).astype(np.int64)


def _project(
    code_points: np.ndarray, lengths: np.ndarray, basis: np.ndarray | None
) -> np.ndarray:
    """Project each text's kernel feature vector onto ``basis``, or return it unprojected if ``basis`` is None."""
    n_passages = -(-lengths // PASSAGE_CHARS)
    text_idx, passage_idx = ragged_indices(n_passages)
    text_starts = counts_to_offsets(lengths)
    starts = np.append(
        text_starts[text_idx] + lengths[text_idx] * passage_idx // n_passages[text_idx],
        len(code_points),
    )
    ngrams = list(_hashed_ngrams(code_points, text_starts))

    projections = np.zeros(
        (len(lengths), 1 << FEATURE_BITS if basis is None else basis.shape[1])
    )
    buffer = np.empty((_PASSAGE_BATCH_SIZE, 1 << FEATURE_BITS), np.float32)
    ones = np.ones(1 << FEATURE_BITS, np.float32)
    for batch_start in range(0, len(text_idx), _PASSAGE_BATCH_SIZE):
        bounds = starts[batch_start : batch_start + _PASSAGE_BATCH_SIZE + 1]
        presence = buffer[: len(bounds) - 1]
        presence.fill(0)
        row_offsets = np.repeat(
            np.arange(len(presence)) << FEATURE_BITS, np.diff(bounds)
        )
        for feature_idx in ngrams:
            presence.ravel()[row_offsets + feature_idx[bounds[0] : bounds[-1]]] = 1
        passage_projections = (
            presence if basis is None else presence @ basis
        ) / np.sqrt(presence @ ones)[:, None]
        batch_text_idx, offsets = np.unique(
            text_idx[batch_start : batch_start + _PASSAGE_BATCH_SIZE], return_index=True
        )
        projections[batch_text_idx] += np.add.reduceat(
            passage_projections, offsets, dtype=np.float64
        )
    return projections / n_passages[:, None]


def _hashed_ngrams(
    code_points: np.ndarray, text_starts: np.ndarray
) -> Iterator[np.ndarray]:
    """For each n, yield the feature indices of the n-grams ending at each position, truncated at text boundaries."""
    prefix_hashes = np.zeros_like(code_points)
    for _ in range(MAX_NGRAM):
        hashes = (prefix_hashes + code_points) * _HASH_MULTIPLIER
        yield (hashes >> (32 - FEATURE_BITS)).astype(np.uint16)
        prefix_hashes[1:] = hashes[:-1]
        prefix_hashes[text_starts[:-1]] = 0
