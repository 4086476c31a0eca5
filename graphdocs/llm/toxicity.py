"""Toxicity scoring with logistic regression, trained by FTRL-Proximal (McMahan et al., KDD 2013).

Each text is represented as a set of hashed words, word stems, bigrams and skip-grams. Per-feature learning
rates let the model learn a rare insult from a few examples. L1 regularization keeps nearly all other weights
at exactly zero, so the model sent to the executors is only a few kilobytes.

A toxic text has a few predictive features among a thousand irrelevant ones. To avoid overfitting to the
irrelevant ones, feature values are scaled using their log-count ratio (Wang and Manning, ACL 2012).
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64
from xxhash import xxh64_intdigest

from graphdocs.llm.arrays import to_list_array, combine_hashes, counts_to_offsets
from graphdocs.llm.sampling import sample_by_label
from graphdocs.llm.texts import NOT_ALPHANUMERIC, map_texts, split_words
from graphdocs.operators.joins import union_all
from graphdocs.workspace import materialize

log = logging.getLogger(__name__)

# Offsets for word-pair features: one bigram and two skip-grams.
PAIR_DISTANCES = (1, 2, 3)

# Length of the prefix used as a word's stem, so that inflected forms share a feature.
STEM_BYTES = 4

# Minimum document frequency for a feature to get a weight.
MIN_EXAMPLES = 3

# Label-independent pseudocount used to smooth each feature's log-count ratio.
PRIOR_EXAMPLES = 8

# Selects the low bits of a feature hash, for a prefilter that quickly rejects most zero-weight features.
_HASH_BUCKET_MASK = np.uint32((1 << 20) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted ``features``, their non-zero ``weights``, and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are the regularization strengths per pass over the examples. Training stops when the
    mean loss changes by less than ``tolerance``, or after ``max_passes`` with a warning.
    """

    alpha: float = 0.15
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    tolerance: float = 0.002
    max_passes: int = 100

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """Fit on examples given as arrays of feature indices, and return the weights and a convergence flag.

        ``values`` holds the value each feature takes when present. The last entry is the bias, which is not
        regularized. Examples are weighted so that both classes have the same total weight.
        """
        z = np.zeros(len(values))
        grad_norms = np.zeros(len(values))
        reg_mask = np.append(np.ones(len(values) - 1), 0)
        sample_weights = len(labels) / (2 * np.bincount(labels)[labels])

        def compute_weights(
            z: np.ndarray, grad_norms: np.ndarray, reg_scale: np.ndarray
        ) -> np.ndarray:
            thresholded = np.maximum(np.abs(z) - self.l1 * reg_scale, 0)
            return -np.copysign(thresholded, z) / (
                (self.beta + grad_norms) / self.alpha + self.l2 * reg_scale
            )

        rng = np.random.default_rng(0)
        previous_loss = np.inf
        for n_passes in range(1, self.max_passes + 1):
            loss, reg_scale = 0.0, reg_mask * n_passes
            for i in rng.permutation(len(examples)):
                active_idx = examples[i]
                label = labels[i]
                sample_weight = sample_weights[i]
                active_z = z[active_idx]
                active_norms = grad_norms[active_idx]
                active_values = values[active_idx]
                active_weights = compute_weights(
                    active_z, active_norms, reg_scale[active_idx]
                )
                margin = active_weights @ active_values
                loss += sample_weight * np.logaddexp(0, -margin if label else margin)
                gradient = sample_weight * (_sigmoid(margin) - label) * active_values
                grad_norms[active_idx] = new_norms = np.sqrt(
                    active_norms**2 + gradient**2
                )
                z[active_idx] = (
                    active_z
                    + gradient
                    - (new_norms - active_norms) / self.alpha * active_weights
                )
            if converged := abs(previous_loss - loss) <= self.tolerance * len(examples):
                break
            previous_loss = loss
        return compute_weights(z, grad_norms, reg_scale), bool(converged)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, sample_ids: int = 12_000
) -> DataFrame:
    """Sample the ``text`` and ``toxic`` label of up to ``sample_ids`` documents, with half the quota per label.

    The tables are joined on ``doc_id``. Ids are sampled by hash before any text is read, so the sample is
    small enough to broadcast and the corpus is never shuffled, regardless of the number of labels.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("boolean")).dropna().distinct()
    )
    sampled = union_all(
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_ids // 2)
        for label in (False, True)
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity_model(
    examples: DataFrame,
    sample_texts: int = 6_000,
    sample_bytes: int = 16 << 20,
    optimizer: Ftrl = Ftrl(),
    text: str = "text",
    toxic: str = "toxic",
) -> ToxicityModel:
    """Fit a model on up to ``sample_texts`` distinct, untruncated texts, capped at roughly ``sample_bytes``.

    Both limits are split evenly between toxic and clean texts. Features are extracted in parallel; the optimizer
    is sequential and runs in a single task. Rows with a null label are dropped, and a text with both labels
    counts in both classes. With only one class, all texts get the same score; with no examples, they score 0.5.
    """
    labelled = examples.select(
        col(text).alias("text"), col(toxic).cast("boolean").alias("label")
    )
    sample, _ = sample_by_label(labelled, sample_texts, sample_bytes)
    model_rows = (
        sample.withColumn("set", map_texts(_build_feature_sets, "array<int>", "text"))
        .selectExpr("draw", "int(boolean(label)) AS label", "set")
        .repartition(1)
        .sortWithinPartitions("draw", "label")
        .mapInArrow(
            partial(_train, optimizer),
            "features array<bigint>, weights array<double>, converged boolean",
        )
        .collect()
    )
    features, weights, converged = model_rows[0] if model_rows else ([], [0.0], True)
    if not converged:
        log.warning(
            "The toxicity model had not converged after %d passes", optimizer.max_passes
        )
    return ToxicityModel(
        np.array(features, np.uint32), np.array(weights[:-1]), weights[-1]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1, where higher means more likely toxic. Texts without words use only the bias."""
    return docs.withColumn("score", map_texts(partial(_score, model), "double", text))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and 32-bit hashes of all occurrences, one feature type at a time."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    vocabulary, vocab_idx = words.vocabulary()
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    hashes = np.array([xxh64_intdigest(word) for word in vocabulary], np.uint64)[
        vocab_idx
    ]
    stems = np.array(
        [xxh64_intdigest(word[:STEM_BYTES], 1) for word in vocabulary], np.uint64
    )
    yield text_idx, hashes.astype(np.uint32)
    yield text_idx, stems.astype(np.uint32)[vocab_idx]
    for distance in PAIR_DISTANCES:
        is_same_text = text_idx[:-distance] == text_idx[distance:]
        pairs = combine_hashes(
            combine_hashes(hashes[:-distance], distance), hashes[distance:]
        )
        yield text_idx[distance:][is_same_text], pairs.astype(np.uint32)[is_same_text]


def _distinct_pairs(
    text_indices: list[np.ndarray], values: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (text index, 32-bit value) pairs, returning them as two parallel arrays."""
    keys = np.sort(np.concatenate(text_indices) << 32 | np.concatenate(values))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys.astype(np.uint32)


def _build_feature_sets(texts: pa.Array) -> pa.ListArray:
    text_idx, features = _distinct_pairs(*zip(*_extract_features(texts), strict=True))
    return to_list_array(
        features.view(np.int32), np.bincount(text_idx, minlength=len(texts))
    )


def _lookup_feature_indices(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``features`` found in the sorted ``vocabulary``, and their vocabulary indices."""
    indices = np.searchsorted(vocabulary, features)
    found = (
        vocabulary.take(indices, mode="clip") == features
        if len(vocabulary)
        else np.zeros(len(features), bool)
    )
    return found, indices[found]


def _train(
    optimizer: Ftrl, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    labels = np.concatenate([batch.column("label").to_numpy() for batch in batches])
    feature_sets = [
        features
        for lists in (batch.column("set") for batch in batches)
        for features in np.split(
            lists.flatten().to_numpy().view(np.uint32),
            counts_to_offsets(lists.value_lengths())[1:-1],
        )
    ]
    vocabulary = _find_frequent_features(feature_sets)
    examples = [
        _lookup_feature_indices(vocabulary, features)[1].astype(np.int32)
        for features in feature_sets
    ]
    values = np.append(_feature_values(examples, labels, len(vocabulary)), 1)
    examples = [
        np.append(active_idx[values[active_idx] > 0], np.int32(len(vocabulary)))
        for active_idx in examples
    ]
    weights, converged = optimizer.fit(examples, labels, values)
    weights *= values
    nonzero = np.flatnonzero(weights[:-1])
    yield pa.record_batch(
        {
            "features": [vocabulary[nonzero].astype(np.int64)],
            "weights": [weights[[*nonzero, -1]]],
            "converged": [converged],
        }
    )


def _feature_values(
    examples: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the squared log-count ratio for features associated with the toxic class, and zero for the rest."""
    class_priors = np.bincount(labels, minlength=2) / len(labels)
    if not class_priors.all():
        return np.zeros(n_features)
    counts = np.zeros((2, n_features))
    for active_idx, label in zip(examples, labels, strict=True):
        counts[label, active_idx] += 1
    clean_counts, toxic_counts = counts / class_priors[:, None] + PRIOR_EXAMPLES
    return np.maximum(np.log(toxic_counts / clean_counts), 0) ** 2


def _find_frequent_features(feature_sets: list[np.ndarray]) -> np.ndarray:
    """Return the sorted features that occur in at least ``MIN_EXAMPLES`` feature sets."""
    all_features = np.concatenate(feature_sets)
    all_features.sort()
    shifted = all_features[MIN_EXAMPLES - 1 :]
    frequent = shifted[shifted == all_features[: len(shifted)]]
    return np.append(frequent[:1], frequent[1:][frequent[1:] != frequent[:-1]])


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    prefilter = np.zeros(_HASH_BUCKET_MASK + 1, bool)
    prefilter[model.features & _HASH_BUCKET_MASK] = True
    text_indices, feature_indices = [], []
    for text_idx, features in _extract_features(texts):
        candidates = np.flatnonzero(prefilter[features & _HASH_BUCKET_MASK])
        found, matched_idx = _lookup_feature_indices(
            model.features, features[candidates]
        )
        text_indices.append(text_idx[candidates[found]])
        feature_indices.append(matched_idx)
    text_idx, feature_idx = _distinct_pairs(text_indices, feature_indices)
    return pa.array(
        _sigmoid(
            model.bias + np.bincount(text_idx, model.weights[feature_idx], len(texts))
        )
    )
