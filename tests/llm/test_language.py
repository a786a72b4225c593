"""Tests for language identification and span detection, using synthetic languages."""

import re
from itertools import pairwise, product

import numpy as np
import pytest

from launchodds.llm.batches import lengths_to_offsets
from launchodds.llm.language import (
    LanguageModel,
    viterbi_spans,
    fit_language_model,
    label_languages,
)
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_records

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    invalid_rows = [(None, "aa"), (generate_text(1, 20), None), ("12 34", "digits")]
    return fit_language_model(
        create_df(spark, rows + invalid_rows, LABELLED_SCHEMA), sample_size=20
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    penalty = 1.5
    lengths = [5, 0, 1, 7, 0, 7, 2, 6, 0]
    offsets = lengths_to_offsets(lengths)
    scores = rng.normal(size=(offsets[-1], 3)) * 2
    span_starts, languages = viterbi_spans(scores, offsets, penalty)
    path = languages[
        np.searchsorted(span_starts, np.arange(len(scores)), side="right") - 1
    ]

    def score_path(start: int, states) -> float:
        switches = np.count_nonzero(np.diff(states))
        return (
            sum(scores[start + i, lang] for i, lang in enumerate(states))
            - penalty * switches
        )

    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(start, states)
            for states in product(range(3), repeat=stop - start)
        )
        assert score_path(start, path[start:stop]) == pytest.approx(best_score)


def test_predicts_language_of_unseen_texts(spark, model):
    cases = list(product(SYLLABLES, [3, 30, 20_000]))
    texts = [
        generate_text(1000 + num_words, num_words, lang) for lang, num_words in cases
    ]
    actual = collect_by_key(
        "doc_id",
        label_languages(create_documents_df(spark, [*texts, texts[1].upper()]), model),
    )
    assert model.languages == sorted(SYLLABLES)
    assert [row["lang_pred"] for _, row in sorted(actual.items())] == [
        lang for lang, _ in cases
    ] + ["aa"]
    assert all(0.95 < row["score"] <= 1 for row in actual.values())


def test_splits_mixed_text_into_spans_but_ignores_isolated_word(spark, model):
    first = generate_text(100, 30, "aa")
    second = generate_text(101, 12, "bb")
    third = generate_text(102, 1, "ru")
    texts = [f"😀 {first}. {second}, {third}!", f"{first} zei {first}"]
    actual = collect_by_key(
        "doc_id", label_languages(create_documents_df(spark, texts), model)
    )
    spans = [
        (texts[0][span["start"] : span["end"]], span["lang"])
        for span in actual[0]["lang_spans"]
    ]
    assert spans == [(first, "aa"), (second, "bb"), (third, "ru")]
    letter_ratio = len(re.findall(r"\w", first)) / len(re.findall(r"\w", texts[0]))
    assert (actual[0]["lang_pred"], actual[0]["score"]) == (
        "aa",
        pytest.approx(letter_ratio),
    )
    assert len(actual[1]["lang_spans"]) == 1


def test_handles_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [None, "", "12 + 3 = ½ ́ 😀", "αβγ δεζ"]
    actual = collect_by_key(
        "doc_id",
        label_languages(
            with_conflicting_columns(
                create_documents_df(spark, texts), "score", "lang_pred"
            ),
            model,
        ),
    )
    assert [(row["lang_pred"], row["score"]) for _, row in sorted(actual.items())] == [
        ("und", 0)
    ] * 3 + [("aa", 0)]
    assert actual[0]["lang_spans"] == [] and actual[0]["odd.name"] == "clutter"


def test_handles_ties_duplicates_and_empty_input(spark):
    tied_model = fit_language_model(
        create_df(spark, [("same words", "y"), ("same words", "x")], LABELLED_SCHEMA)
    )
    docs_df = create_df(spark, [(1, "same"), (1, "same"), (None, "same")])
    assert [
        (row["lang_pred"], row["score"])
        for row in collect_records(label_languages(docs_df, tied_model))
    ] == [("x", 0.5)] * 3
    assert label_languages(create_documents_df(spark, []), tied_model).count() == 0
    empty_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert [
        row["lang_pred"]
        for row in collect_records(label_languages(docs_df, empty_model))
    ] == ["und"] * 3


def test_learns_language_with_only_duplicate_examples(spark):
    rows = [(generate_text(seed, 30), "aa") for seed in range(50)] + [
        (generate_text(1, 30, "bb"), "bb")
    ] * 2000
    assert fit_language_model(
        create_df(spark, rows, "text string, lang string"), sample_size=10
    ).languages == ["aa", "bb"]
