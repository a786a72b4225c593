"""Distributed BPE encoding by tree concatenation, and decoding.

A long text is recursively halved, ignoring word boundaries, into leaves that Spark encodes in parallel. The results
are then concatenated bottom-up. Tokens near a split boundary may be wrong, so a window around it is re-encoded and
doubled in size until it matches the existing tokens on both sides.

This is sufficient because a token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding
of its own text. Each adjacent pair in the result comes from the left half, the window or the right half.
"""

import json
import os
import re
import string
from collections.abc import Sequence
from functools import partial
from itertools import compress, pairwise
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    md5,
    posexplode,
    sequence,
)
from tokenizers import Tokenizer

from launchodds.llm import chunks, files
from launchodds.llm.batches import (
    WorkerSingleton,
    annotate,
    to_list_array,
    batched,
    flatten_list_array,
    lengths_to_offsets,
    slices,
    text_or_empty,
)

LEAF_CHARS = 2**14

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_INITIAL_CONTEXT_CHARS = 128
_CALL_BYTES = 2**16
# Latin, Greek and Cyrillic lie below this code point. Their letters don't compose with each other.
_ALPHABETS_END = 0x530
# Pre-tokenizers and normalizers that never depend on context across a chunk boundary; see ``ChunkCache``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "NFC"},
    {"type": "Lowercase"},
)


def _flatten_steps(config: dict) -> list[dict]:
    children = config.get("normalizers", config.get("pretokenizers"))
    return (
        [config]
        if children is None
        else [step for child in children for step in _flatten_steps(child)]
    )


def _tokenizes_words_independently(tokenizer: Tokenizer) -> bool:
    def matches_any(step: dict, specs: Sequence[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    stages = (tokenizer.normalizer, tokenizer.pre_tokenizer)
    normalizers, pre_tokenizers = (
        [] if stage is None else _flatten_steps(json.loads(stage.__getstate__()))
        for stage in stages
    )
    return (
        any(matches_any(step, _WORD_SPLITS) for step in pre_tokenizers[:1])
        and all(
            matches_any(step, _LOCAL_STEPS) for step in normalizers + pre_tokenizers[1:]
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or regex.search(r"\s|^\p{L}+$", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _common_prefix_length(first: list[int], second: list[int]) -> int:
    mismatches = (
        i for i, (a, b) in enumerate(zip(first, second, strict=False)) if a != b
    )
    return next(mismatches, min(len(first), len(second)))


class Encoder:
    """A ``tokenizers.Tokenizer`` wrapper that encodes without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        # A window boundary may split an added token or a contraction, so the match must extend beyond their length.
        self.margin = 8 + max(map(len, added_tokens), default=0)
        delimiters = "".join(set(string.punctuation).difference(*added_tokens))
        self.cache = None
        if _tokenizes_words_independently(self.tokenizer):
            self.spelling = self._spelling()
            self.plain_word = re.compile(
                f" ?[{''.join(map(chr, self.spelling)).strip()}]+"
            )
            self.cache = chunks.ChunkCache(self._chunk_lists, delimiters)

    def _spelling(self) -> dict[int, str]:
        """Build a translation table from in-word letters and a leading space to their normalized, pre-tokenized form."""

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                self.tokenizer.normalizer.normalize_str(text)
                if self.tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
            ]

        letter_pieces = {
            code: pre_tokenize(chr(code) + "a")
            for code in range(_ALPHABETS_END)
            if chr(code).isalpha()
        }
        return {
            code: pieces[0][:-1]
            for code, pieces in (letter_pieces | {ord(" "): pre_tokenize(" a")}).items()
            if len(pieces) == 1
        }

    def _chunk_lists(self, texts: list[str]) -> pa.Array:
        """Encode chunks, passing letter-only words directly to the BPE model to skip most of the tokenizer overhead."""
        tokenize = self.tokenizer.model.tokenize
        is_plain = [bool(self.plain_word.fullmatch(text)) for text in texts]
        plain_ids = (
            [token.id for token in tokenize(word.translate(self.spelling))]
            for word in compress(texts, is_plain)
        )
        other_ids = self._lists(list(compress(texts, map(not_, is_plain))))
        return pa.concat_arrays([other_ids, pa.array(plain_ids, _TOKEN_IDS_TYPE)]).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _lists(self, texts: list[str]) -> pa.Array:
        arrays = [
            pa.array(self._ids(batch), _TOKEN_IDS_TYPE)
            for batch in batched(texts, len, _CALL_BYTES)
        ]
        return pa.chunked_array(arrays, _TOKEN_IDS_TYPE).combine_chunks()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if self.cache is None:
            return flatten_list_array(self._lists(texts.to_pylist()))
        ids_per_chunk, chunk_offsets = self.cache(texts)
        ids, offsets = flatten_list_array(ids_per_chunk)
        return ids, offsets[chunk_offsets]

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*self.encode(texts))]

    def _agrees(
        self, ids: list[int], window_ids: list[int], num_changed: int, text: str
    ) -> bool:
        """Check that a half and its side of the window match for ``margin`` tokens past the changed ones.

        Both sequences are ordered outward from the split boundary.
        """
        min_match = num_changed + self.margin
        # Unicode normalization reorders and composes an entire run of combining marks, regardless of its length.
        return (
            len(window_ids) >= min_match
            and ids[:min_match] == window_ids[:min_match]
            and not regex.fullmatch(r"\p{M}+", text)
        )

    def _join(
        self, left_text: str, left_ids: list[int], right_text: str, right_ids: list[int]
    ) -> list[int]:
        context_chars = max(_INITIAL_CONTEXT_CHARS, self.margin)
        while True:
            tail = left_text[-context_chars:]
            head = right_text[:context_chars]
            tail_ids, head_ids, window_ids = self._ids([tail, head, tail + head])
            prefix_len = _common_prefix_length(tail_ids, window_ids)
            suffix_len = _common_prefix_length(
                head_ids[::-1], window_ids[prefix_len:][::-1]
            )
            left_trim = len(tail_ids) - prefix_len
            right_trim = len(head_ids) - suffix_len
            left_reversed = left_ids[: -len(tail_ids) - 1 : -1]
            left_matches = context_chars >= len(left_text) or self._agrees(
                left_reversed, tail_ids[::-1], left_trim, tail
            )
            right_matches = context_chars >= len(right_text) or self._agrees(
                right_ids, head_ids, right_trim, head
            )
            if left_matches and right_matches:
                return (
                    left_ids[: len(left_ids) - left_trim]
                    + window_ids[prefix_len : len(window_ids) - suffix_len]
                    + right_ids[right_trim:]
                )
            context_chars *= 2

    def concatenate(self, texts: list[str], ids: list[list[int]]) -> list[int]:
        """Merge the token ids of separately encoded texts into the encoding of their concatenation."""
        if len(texts) == 1:
            return ids[0]
        mid = len(texts) // 2
        left_ids = self.concatenate(texts[:mid], ids[:mid])
        right_ids = self.concatenate(texts[mid:], ids[mid:])
        return self._join(
            "".join(texts[:mid]), left_ids, "".join(texts[mid:]), right_ids
        )


class _Decoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocab_size = max(self.tokenizer.get_vocab().values()) + 1
        self.tokens = pa.array(
            map(self.tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self.known = np.flatnonzero(self.tokens.is_valid())

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        unknown_indices = np.flatnonzero(
            np.isin(ids, self.known, invert=True, kind="table")
        )
        ids, offsets = np.delete(ids, unknown_indices), offsets - np.searchsorted(
            unknown_indices, offsets
        )
        if self.tokenizer.decoder is None:
            return [pc.binary_join(to_list_array(self.tokens.take(ids), offsets), " ")]
        texts = (
            self.tokenizer.decode(ids[start:stop].tolist(), skip_special_tokens=False)
            for start, stop in pairwise(offsets)
        )
        return [pa.array(texts, pa.string())]


class _Codec:
    """An encoder with an optional decoder that runs in the same process and shares its vocabulary."""

    def __init__(self, tokenizer_json: str, with_decoder: bool):
        self.encoder = Encoder(tokenizer_json)
        self.decoder = _Decoder(self.encoder.tokenizer) if with_decoder else None

    def columns(self, ids: pa.Array) -> list[pa.Array]:
        if self.decoder is None:
            return [ids]
        return [
            ids,
            pa.concat_arrays(
                [self.decoder(ids[row_slice])[0] for row_slice in slices(ids)]
            ),
        ]

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        return self.columns(*self.encoder(texts))


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. It is later broadcast, so executors don't need a copy of the file."""
    return files.read_model(path).decode("utf-8")


def split_text_recursively(text: str, leaf_chars: int) -> list[str]:
    """Halve the text repeatedly until no leaf is longer than ``leaf_chars``."""
    num_leaves = 1 << (max(len(text) - 1, 0) // leaf_chars).bit_length()
    return [
        text[start:stop]
        for start, stop in pairwise(
            len(text) * i // num_leaves for i in range(num_leaves + 1)
        )
    ]


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = LEAF_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` of every row and return ``doc_id`` and the token ``ids``.

    If ``decoded`` is set, the output of ``decode`` is added in the same pass, avoiding a second Python process per task.

    Texts of at most ``leaf_chars`` characters form a single leaf and aren't shuffled. Null or empty texts produce no
    ids. Duplicate rows and rows with a null ``doc_id`` are encoded normally, extra columns are ignored, and empty input
    gives empty output. Ties between merges are resolved leftmost first, as in the tokenizer.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)
    codec = WorkerSingleton(
        docs_df.sparkSession, partial(_Codec, tokenizer_json, decoded)
    )
    output_cols, schema_ddl = (
        (["ids", "decoded"], "ids array<int>, decoded string")
        if decoded
        else (["ids"], "ids array<int>")
    )

    def split_into_leaves(texts: pa.Array) -> list[list]:
        return [
            [split_text_recursively(text, leaf_chars) for text in texts.to_pylist()]
        ]

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        ids, offsets = flatten_list_array(leaves["ids"])
        ids_per_leaf = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        merged_ids = codec.get().encoder.concatenate(
            leaves["text"].to_pylist(), ids_per_leaf
        )
        columns = [
            leaves["doc_id"][:1],
            leaves["copies"][:1],
            *codec.get().columns(pa.array([merged_ids], _TOKEN_IDS_TYPE)),
        ]
        return pa.table(columns, ["doc_id", "copies", *output_cols])

    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    is_long = length("text") > leaf_chars
    split_df = annotate(
        texts_df.where(is_long),
        col("text"),
        "leaves array<string>",
        lambda: split_into_leaves,
    )
    leaves_df = (
        split_df.select("doc_id", md5("text").alias("tree"), "leaves")
        .select("doc_id", "tree", posexplode("leaves").alias("leaf", "text"))
        .groupBy("doc_id", "tree", "leaf", "text")
        .agg(count("*").alias("copies"))
    )
    long_encoded_df = (
        annotate(
            leaves_df,
            col("text"),
            "ids array<int>",
            lambda: Encoder(tokenizer_json),
            chunks.SLICE_BYTES,
        )
        .groupBy("doc_id", "tree")
        .applyInArrow(merge_leaves, f"doc_id long, copies long, {schema_ddl}")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    short_encoded_df = annotate(
        texts_df.where(~is_long), col("text"), schema_ddl, codec, chunks.SLICE_BYTES
    )
    return short_encoded_df.select("doc_id", *output_cols).union(
        long_encoded_df.select("doc_id", *output_cols)
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of ``ids``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped; a null or empty
    list decodes to the empty string.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)
    return annotate(
        encoded_df,
        col("ids"),
        "decoded string",
        lambda: _Decoder(Tokenizer.from_str(tokenizer_json)),
    )
