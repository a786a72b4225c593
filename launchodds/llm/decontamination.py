"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Items and documents are split into token windows, both verbatim and as templates (see ``templates``). A Bloom filter
of the item windows drops nearly all document windows before the shuffle; the rest are hash-joined with the item
windows. Matches with the same alignment offset form a passage, which counts only if it fills the slots consistently:
each name or number in the item must have a single replacement, and distinct names must have distinct replacements.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    expr,
    flatten,
    least,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from launchodds.llm.batches import (
    WorkerSingleton,
    arrow_schema,
    map_batches,
    slices,
    text_or_empty,
)
from launchodds.llm.templates import NAME, WORD, Templater, Tokens
from launchodds.llm.words import hash_ngrams
from launchodds.operators.arrays import from_matrix
from launchodds.operators.joins import LookupTable
from launchodds.operators.small import collect_arrow, collect_small
from launchodds.sources.scratch import materialize_parquet

_MIN_FILTER_WORDS = 2**16
_MAX_FILTER_WORDS = 2**22
# Each key sets four bits in one Bloom filter word, selected by the key's 6-bit fields at these offsets.
_BIT_SHIFTS = (32, 38, 44, 50)
_WINDOW_SCHEMA = """
    owner long, key long, is_template boolean, position int, tokens int, start long, end long,
    slots array<byte>, fillers array<long>
"""


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows have ``window`` tokens, of which at least ``min_words`` must not be placeholders. A shorter item forms a
    single window, and items under ``min_item`` tokens are ignored as inconclusive. Matching windows must cover at
    least ``enough_tokens`` tokens of the item, or at least the fraction ``enough_share`` of it.
    """

    window: int = 8
    min_words: int = 3
    min_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.7


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter capped at 32 MiB for any benchmark size; false positives only send more windows to the join."""

    words: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame, num_keys: int) -> "_BloomFilter":
        num_words = min(
            max(1 << (2 * num_keys).bit_length(), _MIN_FILTER_WORDS), _MAX_FILTER_WORDS
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        word_masks = collect_arrow(
            keys_df.groupBy(expr(f"key & {num_words - 1}")).agg(
                bit_or(expr(mask_expr))
            ),
            num_words,
        )
        words = np.zeros(num_words, np.int64)
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(words)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[keys & (len(self.words) - 1)]
        candidates = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                (words[candidates] >> (keys[candidates] >> shift & 63)) & 1 == 1
            ]
        return candidates


def _build_window_columns(
    tokens: Tokens, is_template: bool, width: int, bloom_filter: _BloomFilter | None
) -> list:
    offsets = tokens.offsets
    keys, window_starts = hash_ngrams(tokens.canonical, offsets, width)
    keys = keys.view(np.int64)
    if bloom_filter is not None:
        candidates = bloom_filter.passing(keys)
        keys = keys[candidates]
        window_starts = window_starts[candidates]
    row_indices = np.searchsorted(offsets, window_starts, side="right") - 1
    token_indices = window_starts[:, None] + np.arange(width)
    slots = tokens.slots[token_indices]
    text_starts = tokens.origins[row_indices]
    return [
        row_indices,
        keys,
        np.full(len(keys), is_template),
        window_starts - offsets[row_indices],
        np.diff(offsets)[row_indices],
        tokens.starts[window_starts] - text_starts,
        tokens.ends[window_starts + width - 1] - text_starts,
        from_matrix(slots),
        from_matrix(
            np.where(slots == WORD, 0, tokens.values[token_indices].view(np.int64))
        ),
    ]


def _extract_windows(
    texts_df: DataFrame, widths: Sequence[int], bloom_filter: _BloomFilter | None = None
) -> DataFrame:
    """Return the token windows of each ``text`` that pass the optional Bloom filter, tagged with its ``owner``."""
    worker_state = WorkerSingleton(
        texts_df.sparkSession, lambda: (Templater(), bloom_filter)
    )
    schema = arrow_schema(_WINDOW_SCHEMA)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            templater, worker_filter = worker_state.get()
            for is_template, tokens in zip(
                (False, True), templater.views(sub_batch["text"]), strict=True
            ):
                for width in widths:
                    row_indices, *columns = _build_window_columns(
                        tokens, is_template, width, worker_filter
                    )
                    if len(row_indices):
                        yield pa.record_batch(
                            [sub_batch["owner"].take(row_indices), *columns],
                            schema=schema,
                        )

    return map_batches(texts_df, generate_windows, _WINDOW_SCHEMA)


def _extract_benchmark_windows(benchmark_df: DataFrame, rule: OverlapRule) -> DataFrame:
    items_df = benchmark_df.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items_df = items_df.withColumn("owner", xxhash64("item_id", "text"))
    word_count = size(F.filter("slots", lambda slot: slot == WORD))
    return (
        _extract_windows(
            items_df.select("owner", "text"),
            range(min(rule.min_item, rule.window), rule.window + 1),
        )
        .where(
            (size("slots") == least("tokens", lit(rule.window)))
            & (word_count >= rule.min_words)
        )
        .join(items_df.select("owner", "item_id"), "owner")
        .selectExpr(
            "key",
            "is_template",
            "owner AS item",
            "item_id",
            "position AS item_position",
            "tokens AS item_tokens",
            "slots",
            "fillers AS originals",
        )
    )


def _find_aligned_passages(matches_df: DataFrame) -> DataFrame:
    """Group matches into passages by alignment offset and keep those with consistent substitutions.

    The arrays collected per group are bounded by the item length.
    """
    substitutions = F.filter(
        arrays_zip("slots", "originals", "fillers"), lambda slot: slot.slots != WORD
    )
    covered_positions = sequence(
        "item_position", col("item_position") + size("slots") - 1
    )
    alignment_offset = col("position") - col("item_position")
    passages_df = matches_df.groupBy(
        "owner", "item", "item_id", "is_template", "item_tokens", alignment_offset
    ).agg(
        array_distinct(flatten(collect_set(substitutions))).alias("filled"),
        array_distinct(flatten(collect_set(covered_positions))).alias("covered"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_slots = F.filter("filled", lambda slot: slot.slots == NAME)
    consistent_df = passages_df.where(
        all_distinct(col("filled.originals")) & all_distinct(name_slots.fillers)
    )
    return consistent_df.withColumn(
        "changed", exists("filled", lambda slot: slot.originals != slot.fillers)
    )


def _row_key() -> Column:
    return xxhash64("doc_id", text_or_empty())


def _find_contaminated_rows(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return each contaminated row's key, highest-coverage item and number of matched items."""
    window_lookup = LookupTable(
        _extract_benchmark_windows(benchmark_df, rule), ["key", "is_template"]
    )
    counts_by_width = dict(
        collect_small(window_lookup.table.groupBy(size("slots")).count())
    )
    bloom_filter = _BloomFilter.of(
        window_lookup.table.select("key"), sum(counts_by_width.values())
    )
    texts_df = docs_df.select(_row_key().alias("owner"), text_or_empty().alias("text"))
    candidates_df = materialize_parquet(
        _extract_windows(texts_df, sorted(counts_by_width), bloom_filter).drop(
            "slots", "tokens"
        )
    )
    matched_items_df = (
        _find_aligned_passages(window_lookup.join_to(candidates_df, ["owner"]))
        .withColumn("token", explode("covered"))
        .groupBy("owner", "item", "item_id", "is_template", "item_tokens")
        .agg(
            count_distinct("token").alias("covered"),
            bool_or("changed").alias("changed"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .withColumn("coverage", col("covered") / col("item_tokens"))
        .where(
            (col("covered") >= rule.enough_tokens)
            | (col("coverage") >= rule.enough_share)
        )
    )
    best_match = F.min(
        struct(
            (-col("coverage")).alias("order"),
            "changed",
            "item_id",
            "coverage",
            "start",
            "end",
        )
    )
    return matched_items_df.groupBy(col("owner").alias("_row")).agg(
        best_match.alias("_leak"), count_distinct("item").alias("_items")
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Search the full ``text`` of every row for the ``text`` of benchmark items, and add or replace these columns:

    - ``contaminated`` and ``n_items``, the number of items found in the text;
    - for the highest-coverage item (ties prefer an unchanged item, then the smallest id): ``item_id``, ``coverage``,
      ``reparameterised``, and ``leak_start`` and ``leak_end`` in code points. These are null for clean rows.

    Null and empty texts never match, as documents or as items; with an empty benchmark, all rows are clean. Duplicate
    items count once. Each row is evaluated on its own text, even if its ``doc_id`` is null or duplicated. Other columns
    are preserved.
    """
    leak_lookup = LookupTable(
        _find_contaminated_rows(docs_df, benchmark_df, rule), ["_row"]
    )
    joined_df = leak_lookup.join_to(
        docs_df.drop(*leak_lookup.table.columns).withColumn("_row", _row_key()),
        ["doc_id"],
        "left",
    )
    output_cols = {
        "contaminated": col("_items").isNotNull(),
        "n_items": coalesce("_items", lit(0)),
        "item_id": col("_leak.item_id"),
        "coverage": col("_leak.coverage"),
        "reparameterised": col("_leak.changed"),
        "leak_start": col("_leak.start"),
        "leak_end": col("_leak.end"),
    }
    return joined_df.withColumns(output_cols).drop(*leak_lookup.table.columns)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the columns unchanged."""
    leak_lookup = LookupTable(
        _find_contaminated_rows(docs_df, benchmark_df, rule).select("_row"), ["_row"]
    )
    keyed_df = docs_df.select(_row_key().alias("_row"), struct("*").alias("document"))
    return leak_lookup.join_to(keyed_df, ["_row"], "left_anti").select("document.*")
