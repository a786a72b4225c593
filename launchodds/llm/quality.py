"""Text quality scoring using ordinal regression with a cumulative logit link.

A linear model over hashed features gives each text a latent score, and ordered thresholds map that score to grades:
P(grade <= j) = sigmoid(threshold[j] - score). This yields an expected grade for ranking and the probability of
reaching a minimum grade for filtering. Features are binary, so a few informative words matter even in a long text.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, xxhash64

from launchodds.errors import TooLargeError
from launchodds.llm.batches import (
    annotate,
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    text_or_empty,
)
from launchodds.llm.words import (
    GAP,
    Runs,
    WordSplitter,
    extend_hashes,
    character_table,
    mix64,
    parent_indices,
    hash_ngrams,
)
from launchodds.operators.joins import LookupTable
from launchodds.operators.sampling import exact_sample, uniform
from launchodds.operators.small import collect_arrow
from launchodds.session import SEED
from launchodds.sources.scratch import materialize_parquet

MAX_GRADES = 20

_HASH_BITS = 18
_NUM_FEATURES = 2**_HASH_BITS
_SHAPE_BINS = 10
_LBFGS_HISTORY_SIZE = 8
# Weights with a smaller scale would barely change during training, so they are fixed at zero.
_MIN_WEIGHT_SCALE = 0.01


@dataclass(frozen=True)
class QualityModel:
    """The observed ``grades`` in ascending order, the thresholds between adjacent grades, and the feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def _pack_feature_keys(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    return text_idx << _HASH_BITS | (hashes % _NUM_FEATURES).astype(np.int64)


def _extract_feature_keys(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Return packed (text, feature) keys for distinct runs and for the binned relative frequency of repeated runs."""
    keys, counts = np.unique(
        _pack_feature_keys(runs.hashes, parent_indices(runs.offsets)),
        return_counts=True,
    )
    repeated = keys[counts > 1] % _NUM_FEATURES
    text_idx = keys[counts > 1] >> _HASH_BITS
    log_inv_freq = 2 * np.log2(np.diff(runs.offsets)[text_idx] / counts[counts > 1])
    return keys, _pack_feature_keys(
        mix64(
            extend_hashes(repeated.astype(np.uint64), log_inv_freq.astype(np.uint64))
        ),
        text_idx,
    )


class _Featurizer:
    """Extracts hashed word, punctuation and shape features (length, lexical diversity, uppercase and short words)."""

    def __init__(self):
        self.splitter = WordSplitter()
        self.is_upper = character_table(r"\p{Lu}")

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature indices and per-text offsets. Every text has at least one feature."""
        runs = self.splitter.runs(texts)
        num_texts = len(texts)
        words = runs.where(runs.kinds != GAP)
        text_idx = parent_indices(words.offsets)
        word_counts = np.diff(words.offsets)
        key_arrays = [
            *_extract_feature_keys(words),
            *_extract_feature_keys(runs.where(runs.kinds == GAP)),
        ]
        bigrams, bigram_starts = hash_ngrams(words.hashes, words.offsets, 2)
        distinct_bigrams, _ = np.unique(
            _pack_feature_keys(bigrams, text_idx[bigram_starts]), return_counts=True
        )
        text_idx_by_metric = (
            key_arrays[0] >> _HASH_BITS,
            distinct_bigrams >> _HASH_BITS,
            text_idx[self.is_upper[words.characters[words.ends - 1]]],
            text_idx[words.ends - words.starts <= 3],
        )
        ratio_bins = [
            np.bincount(idx, minlength=num_texts)
            * _SHAPE_BINS
            // np.maximum(word_counts, 1)
            for idx in text_idx_by_metric
        ]
        for metric_id, bins in enumerate(
            [np.log2(1 + word_counts) * 2, *ratio_bins], start=1
        ):
            key_arrays.append(
                _pack_feature_keys(
                    mix64(bins.astype(np.uint64) << 8 | metric_id), np.arange(num_texts)
                )
            )
        keys = np.sort(np.concatenate(key_arrays))
        return (keys % _NUM_FEATURES).astype(np.int32), lengths_to_offsets(
            np.bincount(keys >> _HASH_BITS)
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*self.features(texts))]


def _compute_weight_scales(
    features: np.ndarray, labels: np.ndarray, num_grades: int
) -> np.ndarray:
    """Compute a scale from 0 to 1 for each weight, given the grade label of each feature occurrence.

    Most words are uninformative, but together they could overfit the sample. A weight is therefore shrunk towards zero
    unless the feature's association with the grades (its G statistic) exceeds chance, allowing for multiple testing.
    """
    observed = np.bincount(
        features * num_grades + labels, minlength=_NUM_FEATURES * num_grades
    ).reshape(-1, num_grades)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0) / len(labels))
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-300))
    ).sum(axis=1)
    return np.minimum(g_statistic / (2 * np.log(_NUM_FEATURES) + num_grades), 1) ** 3


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _to_ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log increments) to increasing thresholds."""
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def cumulative_link_loss(
    scores: np.ndarray, labels: np.ndarray, threshold_params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of 0-based labels and its gradients w.r.t. ``scores`` and ``threshold_params``."""
    edges = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(threshold_params), [np.inf]]
    )
    low = edges[labels] - scores
    high = edges[labels + 1] - scores
    width = -np.expm1(low - high)
    loss = np.sum(np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(width))
    grad_low = _sigmoid(low) + (1 - width) / width
    grad_high = -_sigmoid(-high) - (1 - width) / width
    grad_edges = np.bincount(labels, grad_low, len(edges)) + np.bincount(
        labels + 1, grad_high, len(edges)
    )
    grad_threshold_params = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(threshold_params[1:])]
    )
    return loss, -(grad_low + grad_high), grad_threshold_params


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search, starting from the origin."""
    params = np.zeros(num_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (gradient / max(np.linalg.norm(gradient), 1), gradient)
        )
        direction *= step @ grad_diff / max(grad_diff @ grad_diff, 1e-300)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if -gradient @ direction < 1e-7 * max(loss, 1):
            break
        while not (trial := objective(params + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params


def _collect_training_examples(
    docs: DataFrame, ratings: DataFrame, max_examples: int, max_features: int, seed: int
) -> pa.Table:
    valid_ratings = (
        ratings.select(col("doc_id").cast("long"), col("grade").cast("double"))
        .dropna()
        .distinct()
    )
    sampled_ratings = exact_sample(
        valid_ratings.withColumn("rating", xxhash64("doc_id", "grade")),
        "rating",
        max_examples,
        seed,
    )
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna()
    sample = (
        LookupTable(sampled_ratings, ["doc_id"]).join_to(texts, ["text"]).distinct()
    )
    sample = annotate(sample, col("text"), "features array<int>", _Featurizer)
    vectors = materialize_parquet(
        sample.select(
            uniform(seed, "fit", "rating", "text").alias("draw"), "grade", "features"
        )
    )
    sizes = collect_arrow(
        vectors.select("draw", size("features")).orderBy("draw").limit(max_examples),
        max_examples,
    )
    draws_within_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes[1].to_numpy()) <= max_features
    ]
    return collect_arrow(
        vectors.where(col("draw") <= float(draws_within_budget.max(initial=-1))),
        max_examples,
    ).sort_by("draw")


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4_000_000,
    l2_penalty: float = 0.1,
    max_iter: int = 100,
    seed: int = SEED,
) -> QualityModel:
    """Fit the model to ``ratings`` (``doc_id``, ``grade``) by maximum likelihood with L2 regularisation.

    Training uses a seeded sample of at most ``max_examples`` untruncated texts, with at most ``max_features`` features
    in total. Ratings that contain a null or refer to a missing or null text are ignored. Identical rows are
    deduplicated; different grades for the same document are all kept.
    """
    examples = _collect_training_examples(
        docs, ratings, max_examples, max_features, seed
    )
    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) > MAX_GRADES:
        raise TooLargeError(f"The ratings use more than {MAX_GRADES} different grades.")
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(_NUM_FEATURES))
    features, offsets = flatten_list_array(examples["features"])
    row_idx = parent_indices(offsets)
    scales = _compute_weight_scales(features, labels[row_idx], len(grades))
    is_active = scales >= _MIN_WEIGHT_SCALE
    row_idx, col_idx = (
        row_idx[is_active[features]],
        (np.cumsum(is_active) - 1)[features[is_active[features]]],
    )
    scales, num_active = scales[is_active], np.count_nonzero(is_active)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(
            row_idx, (scales * params[:num_active])[col_idx], len(labels)
        )
        loss, grad_scores, grad_threshold_params = cumulative_link_loss(
            scores, labels, params[num_active:]
        )
        grad_weights = scales * np.bincount(col_idx, grad_scores[row_idx], num_active)
        return (
            loss + l2_penalty / 2 * params @ params,
            np.concatenate([grad_weights, grad_threshold_params]) + l2_penalty * params,
        )

    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        best_params = _minimise_lbfgs(objective, num_active + len(grades) - 1, max_iter)
    weights = np.zeros(_NUM_FEATURES)
    weights[is_active] = scales * best_params[:num_active]
    return QualityModel(
        grades, _to_ordered_thresholds(best_params[num_active:]), weights
    )


def grade_texts(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``keep``.

    The full ``text`` is scored without a shuffle; null text is treated as empty. ``keep`` is true where the tail
    probability is at least ``min_probability``. A model fitted on no ratings gives null scores and sets ``keep`` to
    true for every row. All rows and other columns are preserved.
    """

    def make_scorer():
        featurizer = _Featurizer()

        def score_batch(texts: pa.Array) -> list:
            if not len(model.grades):
                return [pa.nulls(len(texts))] * 2
            features, offsets = featurizer.features(texts)
            scores = np.add.reduceat(model.weights[features], offsets[:-1])
            probs = np.diff(
                _sigmoid(model.thresholds - scores[:, None]), prepend=0, append=1
            )
            return [
                (probs * model.grades).sum(axis=1),
                probs[:, model.grades >= min_grade].sum(axis=1),
            ]

        return score_batch

    graded = annotate(
        docs,
        text_or_empty(),
        "expected_grade double, tail_probability double",
        make_scorer,
    )
    return graded.withColumn(
        "keep", coalesce(col("tail_probability") >= min_probability, lit(True))
    )
