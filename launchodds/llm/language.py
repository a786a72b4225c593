"""Language identification for texts that may mix languages.

A word's candidate languages are limited to those seen in its script during training. Candidates are scored with Naive
Bayes over the word and its character trigrams. Viterbi decoding over the words of a text, with a penalty for each
language switch, then labels its spans.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, lit

from launchodds.llm.batches import (
    WorkerSingleton,
    annotate,
    arrow_schema,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slices,
    text_or_empty,
)
from launchodds.llm.words import (
    IDEOGRAPH,
    LETTER,
    Runs,
    WordSplitter,
    character_table,
    parent_indices,
)
from launchodds.operators.sampling import uniform
from launchodds.operators.small import collect_arrow, collect_small, literal_table
from launchodds.session import SEED

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode blocks by script, as inclusive code point ranges. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Feature index layout: hashed trigrams, then hashed words, then scripts.
_HASH_BITS = 16
_WORDS = 2**_HASH_BITS
_SCRIPTS = 2 * 2**_HASH_BITS
_FEATURES = _SCRIPTS + len(SCRIPT_RANGES) + 1
_MIN_SCRIPT_SHARE = 0.005
_SMOOTHING_WEIGHT = 0.02
_EXCLUDED_LOG_PROB = -1e4
_SLICE_BYTES = 2**20
_COUNTS_SCHEMA = "language int, feature int, occurrences long"
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Feature log-probabilities and a mask of the scripts used, for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


@dataclass(frozen=True)
class _WordFeatures:
    """Letter count, feature index and script of each word, plus the trigram feature centred on each character."""

    runs: Runs
    letters: np.ndarray
    features: np.ndarray
    scripts: np.ndarray
    trigrams: np.ndarray
    in_word: np.ndarray


class _FeatureExtractor:
    def __init__(self):
        self.splitter = WordSplitter(digits_apart=True)
        self.is_letter = character_table(r"\p{L}")
        self.folded = np.where(
            np.isin(self.splitter.kinds, (LETTER, IDEOGRAPH)), self.splitter.lower, 0
        )
        self.scripts = np.full(sys.maxunicode + 1, len(SCRIPT_RANGES), np.int32)
        for script, blocks in enumerate(SCRIPT_RANGES.values()):
            for first, last in blocks:
                self.scripts[first : last + 1] = script

    def words(self, texts: pa.Array) -> _WordFeatures:
        runs = self.splitter.words(texts)
        letter_counts = runs.total(self.is_letter.take(runs.characters), np.int32)
        runs, folded = runs.where(letter_counts > 0), self.folded.take(runs.characters)
        trigrams = (
            (np.roll(folded, 1) * 0x01000193 + folded) * 0x85EBCA6B
            + np.roll(folded, -1)
        ) * 0x9E3779B1
        return _WordFeatures(
            runs=runs,
            letters=letter_counts[letter_counts > 0],
            features=(runs.hashes >> (64 - _HASH_BITS)).astype(np.int64) + _WORDS,
            scripts=self.scripts[runs.characters[runs.starts]],
            trigrams=(trigrams >> (32 - _HASH_BITS)).astype(np.int64),
            in_word=folded > 0,
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        words = self.words(texts)
        features = np.concatenate(
            [words.trigrams[words.in_word], words.features, words.scripts + _SCRIPTS]
        )
        return np.bincount(features, minlength=_FEATURES)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log-probabilities smoothed towards the cross-language mean, so unseen features favour no language."""
    probs = _normalize_counts(counts)
    floor = len(counts) / (2 * max(counts.sum(), 1))
    return np.log(
        probs + _SMOOTHING_WEIGHT * probs.sum(axis=0) / max(len(counts), 1) + floor
    )


def fit_language_model(
    docs: DataFrame, sample_size: int = 5_000, seed: int = SEED
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than ``sample_size`` distinct texts are downsampled to about that many by text hash. Duplicate
    texts count once. Features are counted on the executors, and only the model (fixed size per language) is collected.
    """
    spark = docs.sparkSession
    schema = arrow_schema(_COUNTS_SCHEMA)
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    sizes = sorted(
        collect_small(
            labelled.groupBy("lang").agg(approx_count_distinct("text")), MAX_LANGUAGES
        )
    )
    rate_rows = [
        (lang, index, sample_size / size) for index, (lang, size) in enumerate(sizes)
    ]
    rates = broadcast(
        literal_table(spark, rate_rows, "lang string, language int, rate double")
    )
    sample = labelled.join(rates, "lang").where(
        uniform(seed, "language", "text") < col("rate")
    )
    extractor = WorkerSingleton(spark, _FeatureExtractor)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                totals[language] += sum(
                    extractor.get().count(texts[chunk]) for chunk in slices(texts)
                )
        for language, total in totals.items():
            feature_ids = np.flatnonzero(total)
            yield pa.record_batch(
                [np.full(len(feature_ids), language), feature_ids, total[feature_ids]],
                schema=schema,
            )

    counts_df = (
        map_batches(
            sample.select("language", "text").distinct(), count_features, _COUNTS_SCHEMA
        )
        .groupBy("language", "feature")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    collected = collect_arrow(counts_df, MAX_LANGUAGES * _FEATURES)
    counts = np.zeros((len(sizes), _FEATURES))
    counts[collected["language"].to_numpy(), collected["feature"].to_numpy()] = (
        collected["occurrences"].to_numpy()
    )
    observed_langs = np.flatnonzero(counts.any(axis=1))
    trigrams, words, scripts = np.split(
        counts[observed_langs], [_WORDS, _SCRIPTS], axis=1
    )
    # Each character appears in three trigrams, so divide their weights by three to avoid overcounting.
    weights = np.hstack(
        [_smoothed_log_probs(trigrams) / 3, _smoothed_log_probs(words)]
    ).astype(np.float32)
    return LanguageModel(
        [sizes[index].lang for index in observed_langs],
        weights,
        _normalize_counts(scripts) >= _MIN_SCRIPT_SHARE,
    )


def viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on a batch of texts and return each span's first word index and language.

    ``scores`` has one row per word and one column per language. Rows are reordered by position in the text, longest
    text first, so each step is vectorized across texts. Ties prefer the current language, then the lowest index.
    """
    text_idx = parent_indices(offsets)
    word_idx = np.arange(len(scores))
    position = word_idx - offsets[text_idx]
    step_offsets = lengths_to_offsets(np.bincount(position))
    packed_idx = (
        step_offsets[position] + np.argsort(np.argsort(-np.diff(offsets)))[text_idx]
    )
    trellis = np.empty_like(scores)
    trellis[packed_idx] = scores
    bounds = step_offsets.tolist()
    for prev_start, start, stop in zip(bounds, bounds[1:], bounds[2:], strict=False):
        previous = trellis[prev_start : prev_start + stop - start]
        trellis[start:stop] += np.maximum(
            previous - previous.max(axis=1, keepdims=True), -penalty
        )
    trellis = trellis[packed_idx]

    best_lang = trellis.argmax(axis=1)
    is_start = (
        np.roll(trellis < trellis[word_idx, best_lang, None] - penalty, 1, axis=0)
        | (position == 0)[:, None]
    )
    span_starts = np.maximum.accumulate(np.where(is_start, word_idx[:, None], 0))
    span_langs = np.full(len(scores), -1)
    last = offsets[1:][np.diff(offsets) > 0] - 1
    while len(last):
        first = span_starts[last, best_lang[last]]
        span_langs[first] = best_lang[last]
        last = first[position[first] > 0] - 1
    return np.flatnonzero(span_langs >= 0), span_langs[span_langs >= 0]


class _LanguageLabeller:
    def __init__(self, model: LanguageModel, penalty: float):
        self.model = model
        self.penalty = penalty
        self.reader = _FeatureExtractor()
        self.names = pa.array([*model.languages, UNDETERMINED])

    def _word_scores(self, words: _WordFeatures) -> tuple[np.ndarray, np.ndarray]:
        scores = np.empty((len(words.features), len(self.model.languages)))
        for language, weights in enumerate(self.model.weights):
            is_candidate = self.model.scripts[language, words.scripts]
            trigram_scores = (
                words.runs.total(weights.take(words.trigrams), np.float64)
                if is_candidate.any()
                else 0
            )
            scores[:, language] = np.where(
                is_candidate, trigram_scores + weights[words.features], -np.inf
            )
        is_known = self.model.scripts.any(axis=0)[words.scripts]
        scores[~is_known] = 0
        return (
            np.maximum(scores - scores.max(axis=1, keepdims=True), _EXCLUDED_LOG_PROB),
            is_known,
        )

    def __call__(self, texts: pa.Array) -> list:
        words = self.reader.words(texts)
        runs, offsets = words.runs, words.runs.offsets
        scores, is_known = self._word_scores(words)
        first_words, languages = viterbi_spans(scores, offsets, self.penalty)
        span_offsets = np.searchsorted(first_words, offsets)
        text_idx = parent_indices(span_offsets)
        last_words = np.append(first_words, len(scores))[1:] - 1

        span_scores = np.add.reduceat(scores, first_words)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        span_probs = likelihoods[
            np.arange(len(first_words)), languages
        ] / likelihoods.sum(axis=1)
        coverage = np.zeros((len(texts), len(self.model.languages)))
        np.add.at(
            coverage,
            (text_idx, languages),
            span_probs * np.add.reduceat(words.letters * is_known, first_words),
        )
        letter_counts = np.diff(lengths_to_offsets(words.letters)[offsets])
        predictions = np.where(
            letter_counts > 0, coverage.argmax(axis=1), len(self.model.languages)
        )

        text_starts = runs.origins[text_idx]
        fields = [
            runs.starts[first_words] - text_starts,
            runs.ends[last_words] - text_starts,
            self.names.take(languages),
        ]
        spans = to_list_array(
            pa.StructArray.from_arrays(fields, ["start", "end", "lang"]), span_offsets
        )
        return [
            self.names.take(predictions),
            coverage.max(axis=1) / np.maximum(letter_counts, 1),
            spans,
        ]


def label_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``lang_spans`` using only the full ``text``, without a shuffle.

    Span offsets are in code points, end exclusive. ``score`` is the fraction of letters in spans of ``lang_pred``,
    with each span weighted by its probability. ``lang_pred`` maximizes this fraction, with ties broken alphabetically.
    Texts in an unknown script score 0. Null texts and texts without letters get ``und``, score 0 and no spans, as do
    all texts if the model has no languages. All rows and other columns are preserved.
    """
    if not model.languages:
        return annotate(docs, lit(""), _PREDICTION_SCHEMA, lambda: _undetermined_labels)
    return annotate(
        docs,
        text_or_empty(),
        _PREDICTION_SCHEMA,
        lambda: _LanguageLabeller(model, switch_penalty),
        _SLICE_BYTES,
    )


def _undetermined_labels(texts: pa.Array) -> list[list]:
    return [[value] * len(texts) for value in (UNDETERMINED, 0.0, [])]
