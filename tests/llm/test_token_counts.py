"""Tests that token counts match the output length of a reference unigram tokenizer."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers

from launchodds.errors import InputError
from launchodds.llm.token_counts import (
    TokenCounter,
    UnigramVocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    create_df,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_records


def build_unigram_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    reserved_tokens = [
        ("<unk>", 0.0),
        *[(f"<0x{byte:02X}>", 0.0) for byte in range(256)],
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*reserved_tokens, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return tokenizer


def get_token_counts(vocabulary: UnigramVocabulary, texts: list[str]) -> list[int]:
    return pa.array(TokenCounter(vocabulary)(pa.array(texts))[0]).to_pylist()


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert get_token_counts(UnigramVocabulary(scores), ["abcd"]) == [4]
    assert get_token_counts(UnigramVocabulary(scores | {"abc": -2.5}), ["abcd"]) == [3]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("signs", ["abc", "abc▁.\n"])
def test_counts_match_reference_with_tied_scores_and_unknown_characters(
    byte_fallback, signs
):
    for seed in range(40):
        rng = random.Random(seed)
        pieces = {
            rng.choice("abc▁.\n") + "".join(rng.choices(signs, k=rng.randint(0, 3)))
            for _ in range(50)
        }
        vocabulary = UnigramVocabulary(
            {piece: -float(rng.randint(1, 4)) for piece in sorted(pieces)},
            byte_fallback,
        )
        texts = [
            "".join(rng.choices("aabbcc  ▁.\né中", k=rng.randint(0, 40)))
            for _ in range(40)
        ]
        assert get_token_counts(vocabulary, texts) == [
            len(encoding)
            for encoding in build_unigram_tokenizer(vocabulary).encode_batch(texts)
        ]


def test_count_tokens_handles_edge_cases_and_long_texts_with_public_vocabulary(spark):
    vocabulary = read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))
    texts = [
        None,
        "",
        " ",
        "  Hello,\nWörld! 😀\u0001 ",
        "x" * 30_000,
        generate_text(1, 30_000),
        generate_text(2, 50, "ru"),
    ]
    actual = collect_by_key(
        "doc_id",
        count_tokens(
            with_conflicting_columns(create_documents_df(spark, texts), "n_tokens"),
            vocabulary,
        ),
    )
    expected = build_unigram_tokenizer(vocabulary).encode_batch(
        [text or "" for text in texts]
    )
    assert [actual[doc_id]["n_tokens"] for doc_id in range(len(texts))] == list(
        map(len, expected)
    )
    assert actual[0]["n_tokens"] == 0 and actual[0]["odd.name"] == "clutter"


def test_handles_duplicates_null_ids_and_empty_input(spark):
    vocabulary = UnigramVocabulary({"▁a": -1.0})
    actual = collect_records(
        count_tokens(
            create_df(spark, [(1, "a a"), (1, "a a"), (None, "a a")]), vocabulary
        )
    )
    assert [row["n_tokens"] for row in actual] == [2, 2, 2]
    assert count_tokens(create_documents_df(spark, []), vocabulary).count() == 0


def test_json_vocabulary_requires_scores(tmp_path):
    vocabulary = UnigramVocabulary({"▁a": -1.5, "b": -2.0}, True)
    path = str(tmp_path / "unigram.json")
    build_unigram_tokenizer(vocabulary).save(path)
    assert read_vocabulary(path) == vocabulary
    with pytest.raises(InputError, match="no scored pieces"):
        read_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
