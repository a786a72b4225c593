"""Count tokens under a unigram vocabulary without materialising them.

An Aho-Corasick automaton enumerates the pieces that end at each character. The Viterbi recurrence tracks only the
best score and its token count, over a window the size of the longest piece, so no lattice or backtracking is needed.
"""

import json
import math
import re
import string
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from launchodds.errors import InputError
from launchodds.llm import chunks, files
from launchodds.llm.batches import annotate, lengths_to_offsets, text_or_empty

_SPACE_MARKER = "\u2581"
# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_NO_MATCH = (-1, (0, 0.0))


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces that can match text, with their scores; "▁" stands for a space.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise, consecutive unknown
    characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False


def read_vocabulary(path: str) -> UnigramVocabulary:
    """Read pieces and scores from a SentencePiece model or a JSON unigram tokenizer, excluding special tokens."""
    content = files.read_model(path)
    if path.endswith(".json"):
        definition = json.loads(content)
        model, special_tokens = definition["model"], {
            token["content"] for token in definition["added_tokens"]
        }
        if model.get("type") != "Unigram":
            raise InputError(f"The tokenizer {path} has no scored pieces.")
        scores = {
            piece: score
            for piece_id, (piece, score) in enumerate(model["vocab"])
            if piece_id != model["unk_id"]
            and piece not in special_tokens
            and not re.fullmatch("<0x[0-9A-F]{2}>", piece)
        }
        return UnigramVocabulary(scores, model.get("byte_fallback", False))
    model = SentencePieceProcessor(model_proto=content)
    piece_ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in piece_ids
        if not any(check(i) for check in reserved_checks)
    }
    return UnigramVocabulary(scores, any(map(model.is_byte, piece_ids)))


class TokenCounter:
    """Counts the tokens in the highest-scoring segmentation of each text."""

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = {
            piece.replace(_SPACE_MARKER, " "): score
            for piece, score in vocabulary.scores.items()
        }
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.longest = max(map(len, scores))
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback
        # Texts can be split safely at any boundary that no piece or run of unknown characters can span.
        inner_chars = {
            char
            for piece in scores
            for char in re.findall(r"(?<=[A-Za-z]).|(?<=[^\0- ])[ \n]", piece)
        }
        split_chars = {
            c
            for c in " \n" + string.punctuation
            if c not in inner_chars and (self.byte_fallback or c in scores)
        }
        split_punctuation = "".join(split_chars - set(" \n"))
        self.cache = (
            chunks.ChunkCache(self._count_each, split_punctuation)
            if split_chars >= set(" \n")
            else None
        )

    def _count(self, text: str) -> int:
        scores = deque([0.0], self.longest)
        counts = deque([0], self.longest)
        matches = self.automaton.iter(text)
        match_end, (length, score) = next(matches, _NO_MATCH)
        prev_is_unknown = False
        for pos, character in enumerate(text):
            best_score, count, is_piece = -math.inf, 0, False
            # Matches ending at the same position arrive longest first, so the strict comparison favours longer pieces.
            while match_end == pos:
                if (total := scores[-length] + score) > best_score:
                    best_score, count = total, counts[-length] + 1
                is_piece = length == 1
                match_end, (length, score) = next(matches, _NO_MATCH)
            is_unknown = not is_piece and scores[-1] + self.unknown_score > best_score
            if is_unknown:
                best_score = scores[-1] + self.unknown_score
                num_bytes = len(character.replace(" ", _SPACE_MARKER).encode())
                count = counts[-1] + (
                    num_bytes if self.byte_fallback else not prev_is_unknown
                )
            prev_is_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]

    def _count_each(self, texts: list[str]) -> pa.Array:
        return pa.array(map(self._count, texts), pa.int64())

    def __call__(self, texts: pa.Array) -> list:
        normalised = pc.replace_substring(texts, _SPACE_MARKER, " ")
        normalised = pc.if_else(
            pc.equal(normalised, ""),
            normalised,
            pc.utf8_replace_slice(normalised, 0, 0, " "),
        )
        if self.cache is None:
            return [self._count_each(normalised.to_pylist())]
        counts, offsets = self.cache(normalised)
        return [np.diff(lengths_to_offsets(counts.to_numpy())[offsets])]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``, without a shuffle.

    As in SentencePiece, a space is prepended to the text; no other normalisation is applied. Ties between
    segmentations go to the one with the longer last piece, matching unigram tokenizers. Null or empty text has 0
    tokens. All rows and other columns are preserved, and empty input gives an empty result.
    """
    if not vocabulary.scores:
        raise InputError("The vocabulary has no pieces.")
    return annotate(
        docs,
        text_or_empty(),
        "n_tokens long",
        lambda: TokenCounter(vocabulary),
        chunks.SLICE_BYTES,
    )
