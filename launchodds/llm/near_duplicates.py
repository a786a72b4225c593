"""Near-duplicate clustering with Order MinHash candidate generation and banded alignment verification.

Two texts share an edge if their word-level edit similarity, ignoring case and punctuation, meets the threshold. A
cluster (the ``class`` column) is a connected component of this graph. Texts with the same sketch share a bucket. An
edit changes every shingle that overlaps it, so similar texts may match on very few sketches; one shared bucket of any
size therefore makes a candidate pair. Buckets are processed without materializing all pairs of a large bucket:

1. Deduplicate identical texts.
2. Align each text with the first texts of a few of its buckets. This merges most of a duplicate group in linear time
   and is only an optimization for the next step.
3. Exhaustively check cross-cluster pairs in buckets that still contain multiple clusters. Small buckets use a
   self-join, and hot buckets are split into tiles that each emit no more edges than they have texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    md5,
    min_by,
    posexplode,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from launchodds.llm.alignment import EPSILON, are_similar
from launchodds.llm.batches import (
    annotate,
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    text_or_empty,
)
from launchodds.llm.components import UnionFind
from launchodds.llm.order_minhash import OrderMinHash, label_occurrences
from launchodds.llm.tiles import cogroup_by_tile
from launchodds.llm.words import WordSplitter, parent_indices, hash_ngrams
from launchodds.operators.arrays import from_matrix
from launchodds.operators.joins import LookupTable
from launchodds.sources.scratch import materialize, materialize_parquet

SIMILARITY_THRESHOLD = 0.8
HOT_BUCKET_THRESHOLD = 32
BLOCK_WORDS = 2**20

_INITIAL_CANDIDATES = 3
# Per-text overhead, in words, for sizing blocks. The cost of a tile is quadratic in the number of texts per block.
_WORDS_PER_ROW = 1024
_CELLS_PER_WORD = 4
# Surrogate ids use the top of the int64 range, so a cluster is labelled with a real id whenever it has one.
_MIN_SURROGATE_ID = 2**63 - 2**56


def _compute_sketches(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def make_sketcher():
        splitter = WordSplitter()

        def sketch(batch: pa.Array) -> list:
            words = splitter.words(batch)
            return [
                np.diff(words.offsets),
                from_matrix(minhash.sketch(words.hashes, words.offsets)),
            ]

        return sketch

    return annotate(
        texts, col("text"), "length int, sketch array<long>", make_sketcher
    ).drop("text")


def _nodes(df: DataFrame, node_col: Column | str = "node") -> LookupTable:
    return LookupTable(df.select(node_col).toDF("node").distinct(), ["node"])


def _filter_by_nodes(df: DataFrame, nodes: LookupTable) -> DataFrame:
    return nodes.join_to(df, ["node"], "left_semi")


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    def make_tokenizer():
        splitter = WordSplitter()

        def tokenize(batch: pa.Array) -> list:
            words = splitter.words(batch)
            return [to_list_array(words.hashes.astype(np.int32), words.offsets)]

        return tokenize

    return annotate(texts, col("text"), "words array<int>", make_tokenizer).drop("text")


def _passes_length_filter(left_col: str, right_col: str, threshold: float) -> Column:
    return (
        least(left_col, right_col)
        >= threshold * greatest(left_col, right_col) - EPSILON
    )


def _bucket_memberships(sketches: DataFrame) -> DataFrame:
    """Return one row per text and non-singleton bucket, with the bucket's ``size`` and smallest node (``first``)."""
    entries = sketches.select(
        "node", "length", posexplode("sketch").alias("slot", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("first")
    )
    return materialize_parquet(
        LookupTable(buckets.where("size > 1"), ["bucket"]).join_to(entries, ["node"])
    )


def _top_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each text with the few most frequent ``first`` nodes across its buckets."""
    pair_counts = members.where("node != first").groupBy("node", "first").count()
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("count"), "first"))
    return (
        pair_counts.withColumn("place", rank)
        .where(col("place") <= _INITIAL_CANDIDATES)
        .selectExpr("first AS a", "node AS b")
    )


def _cross_cluster_pairs(members: DataFrame, threshold: float) -> DataFrame:
    left, right = (
        members.selectExpr(
            "bucket",
            f"node AS {side}",
            f"class AS class_{side}",
            f"length AS length_{side}",
        )
        for side in "ab"
    )
    pairs = left.join(right, "bucket").where("class_a < class_b")
    return (
        pairs.where(_passes_length_filter("length_a", "length_b", threshold))
        .select("a", "b")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, words: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose edit similarity meets the threshold. Only join key ``a`` may be skewed."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sequences = (
            (row.values.to_numpy().tolist() for row in side) for side in (left, right)
        )
        return pa.array(
            [are_similar(*pair, threshold) for pair in zip(*sequences, strict=True)],
            pa.bool_(),
        )

    pairs = materialize_parquet(pairs)
    words_lookup = LookupTable(
        _filter_by_nodes(words, _nodes(pairs, explode(array("a", "b")))), ["node"]
    )
    with_left_words = words_lookup.join_to(pairs.withColumnRenamed("a", "node"), ["b"])
    joined = with_left_words.join(words_lookup.table.toDF("b", "other_words"), "b")
    return materialize_parquet(
        joined.where(is_similar("words", "other_words")).selectExpr("node AS a", "b")
    )


def _ngram_prefilter(
    words: np.ndarray, offsets: np.ndarray, split: int, threshold: float
) -> np.ndarray:
    """Return a candidate mask for texts from ``split`` onwards (rows) against the texts before it (columns).

    An entry is False only if the pair cannot meet the threshold. An edit changes at most n word n-grams, so similar
    texts share all the others (Ukkonen 1992). The n-grams are hashed into bins and overlaps are counted with a matrix
    multiplication. Hash collisions can only increase a count.
    """
    lengths = np.diff(offsets)
    max_lengths = np.maximum.outer(lengths[split:], lengths[:split])
    max_edits = ((1 - threshold) * max_lengths + EPSILON).astype(np.int64)
    num_bins = _WORDS_PER_ROW + int(_CELLS_PER_WORD * lengths.mean())
    is_candidate = np.ones(max_lengths.shape, bool)
    for n in (1, 2):
        ngrams = hash_ngrams(words.astype(np.uint64), offsets, n)[0]
        counts = lengths - n + 1
        bins = np.zeros((len(lengths), num_bins), np.float32)
        ngram_offsets = lengths_to_offsets(counts)
        bins[
            parent_indices(ngram_offsets),
            label_occurrences(ngrams, ngram_offsets) % num_bins,
        ] = 1
        collisions = counts - np.count_nonzero(bins, axis=1)
        overlap = bins[split:] @ bins[:split].T + np.minimum.outer(
            collisions[split:], collisions[:split]
        )
        is_candidate &= overlap >= max_lengths - n + 1 - n * max_edits
    return is_candidate


def _find_tile_edges(
    probes: pa.Table, members: pa.Table, threshold: float, num_sketches: int
) -> list[tuple[int, int]]:
    """Return enough edges to connect the similar texts in one tile of a hot bucket."""
    if not probes.num_rows or not members.num_rows:
        return []
    rows = pa.concat_tables(
        [members, probes.select(members.column_names)], promote_options="permissive"
    )
    nodes, clusters, is_probe = (
        rows[name].to_numpy() for name in ("node", "class", "is_outsider")
    )
    (words, offsets), (slots, slot_offsets) = flatten_list_array(
        rows["words"]
    ), flatten_list_array(rows["slots"])
    buckets = np.zeros((len(nodes), num_sketches), np.int64)
    is_tiled = np.zeros((len(nodes), num_sketches), bool)
    indices = parent_indices(slot_offsets), slots
    buckets[indices], is_tiled[indices] = flatten_list_array(rows["buckets"])[0], True
    current_slot = rows["slot"][0].as_py()
    clusters = clusters.copy()
    edges = []
    for i, is_candidate in enumerate(
        _ngram_prefilter(words, offsets, members.num_rows, threshold), members.num_rows
    ):
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[
            (clusters[candidates] != clusters[i])
            & (~is_probe[candidates] | (nodes[candidates] < nodes[i]))
        ]
        if not len(candidates):
            continue
        # A pair can share many buckets. Align it in only one, chosen deterministically from its node ids.
        is_shared = (
            (buckets[candidates] == buckets[i]) & is_tiled[candidates] & is_tiled[i]
        )
        slot_ranks = (
            np.arange(num_sketches)
            - (nodes[candidates] ^ nodes[i])[:, None] % num_sketches
        ) % num_sketches
        assigned_slots = np.where(is_shared, slot_ranks, num_sketches).argmin(axis=1)
        probe_words = words[offsets[i] : offsets[i + 1]].tolist()
        for j in candidates[assigned_slots == current_slot]:
            candidate_words = words[offsets[j] : offsets[j + 1]]
            if clusters[j] != clusters[i] and are_similar(
                probe_words, candidate_words.tolist(), threshold
            ):
                clusters[clusters == clusters[j]] = clusters[i]
                edges.append((nodes[i], nodes[j]))
    return edges


def _find_hot_bucket_edges(
    members: DataFrame,
    words: DataFrame,
    threshold: float,
    num_sketches: int,
    block_words: int,
) -> DataFrame:
    """In each hot bucket, compare the texts outside the largest cluster (the probes) against all bucket members."""

    def find_edges(probes: pa.Table, tile_members: pa.Table) -> pa.Table:
        edges = np.array(
            _find_tile_edges(probes, tile_members, threshold, num_sketches), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    cluster_sizes = members.groupBy("bucket", "class").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "class")).alias("top"), count("*").alias("kinds")
    )
    mixed_buckets = LookupTable(
        bucket_stats.where("kinds > 1").selectExpr("bucket", "top.class AS main_class"),
        ["bucket"],
    )
    memberships = materialize_parquet(
        mixed_buckets.join_to(members, ["node"])
        .withColumn("is_outsider", col("class") != col("main_class"))
        .groupBy("node", "class", "length")
        .agg(collect_list(struct("bucket", "slot", "is_outsider")).alias("places"))
    )
    rows = materialize_parquet(
        memberships.join(_filter_by_nodes(words, _nodes(memberships)), "node")
    ).selectExpr(
        "node",
        "class",
        "length",
        "words",
        "places.bucket AS buckets",
        "places.slot AS slots",
        "inline(places)",
    )
    row_weight = (col("length") + _WORDS_PER_ROW) / block_words
    return cogroup_by_tile(
        rows.where("is_outsider"), rows, "node", row_weight
    ).applyInArrow(find_edges, "a long, b long")


def _assign_node_ids(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text`` and assign a unique ``node`` id, keeping the full record in ``row``.

    The node id is the ``doc_id``. If that is null or shared with a text that sorts earlier, a surrogate id is hashed
    from both columns.
    """
    rows = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        struct("*").alias("row"),
    )
    ambiguous_ids = LookupTable(
        rows.groupBy("doc_id")
        .count()
        .where("count > 1 OR doc_id IS NULL")
        .drop("count"),
        ["doc_id"],
    )
    if ambiguous_ids.table.count() == 0:
        return rows.withColumn("node", col("doc_id"))
    variants = materialize(
        ambiguous_ids.join_to(rows, ["text"], "left_semi")
        .unionByName(rows.where("doc_id IS NULL"))
        .groupBy("doc_id", "text")
        .agg(min_by("row", to_json("row")).alias("row"))
        .withColumn(
            "stand_in",
            _MIN_SURROGATE_ID + shiftrightunsigned(xxhash64("doc_id", "text"), 8),
        )
    )
    first_variants = LookupTable(
        variants.groupBy("doc_id").agg(min_by("stand_in", "text").alias("first")),
        ["doc_id"],
    )
    resolved = first_variants.join_to(variants, ["stand_in"], "left").selectExpr(
        *rows.columns, "if(stand_in = first, doc_id, stand_in) AS node"
    )
    unambiguous = ambiguous_ids.join_to(
        rows.where("doc_id IS NOT NULL"), ["text"], "left_anti"
    )
    return resolved.unionByName(unambiguous.withColumn("node", col("doc_id")))


def _find_components(
    rows: DataFrame,
    threshold: float,
    minhash: OrderMinHash,
    hot_bucket_threshold: int,
    block_words: int,
) -> UnionFind:
    texts = rows.select("node", "text")
    sketches = materialize_parquet(
        _compute_sketches(texts.withColumn("fingerprint", unhex(md5("text"))), minhash)
    )
    groups = sketches.groupBy("fingerprint").agg(
        F.min("node").alias("original"), count("*").alias("copies")
    )
    with_original = LookupTable(
        groups.where("copies > 1").drop("copies"), ["fingerprint"]
    ).join_to(sketches, ["node"], "left")
    deduplicated = with_original.where("original IS NULL OR original = node").select(
        "node", "length", "sketch"
    )

    members = _bucket_memberships(deduplicated.where("length > 0"))
    words = materialize_parquet(
        _tokenize_texts(_filter_by_nodes(texts, _nodes(members)))
    )
    components = UnionFind()
    components.connect(_verify_pairs(_top_candidate_pairs(members), words, threshold))

    members = materialize_parquet(
        components.label(members.drop("first"), "node", "class")
    )
    small_buckets = members.where(col("size") <= hot_bucket_threshold)
    hot_buckets = members.where(col("size") > hot_bucket_threshold)
    edges = (
        _verify_pairs(_cross_cluster_pairs(small_buckets, threshold), words, threshold)
        .union(
            _find_hot_bucket_edges(
                hot_buckets, words, threshold, minhash.sketches, block_words
            )
        )
        .union(with_original.where("original != node").select("original", "node"))
    )
    components.connect(materialize_parquet(edges))
    return components


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: OrderMinHash = OrderMinHash(),
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest ``doc_id`` among its transitive near duplicates.

    Two texts are compared in full if any of their sketches match, regardless of bucket size, and every edge is
    verified. A similar pair with no matching sketch can only be connected through other texts. Buckets larger than
    ``hot_bucket_threshold`` are processed in tiles sized by ``block_words``; neither setting affects the result.

    Null text is treated as empty, and texts without words only match identical texts. Rows with the same id and text
    are deduplicated. A text whose id is null or shared with a text that sorts earlier is clustered normally but does
    not supply its id as ``class_id``; a cluster of only such texts gets a large surrogate id. Other columns are
    ignored. Empty input produces empty output.
    """
    rows = _assign_node_ids(docs.select("doc_id", "text"))
    components = _find_components(
        rows, threshold, minhash, hot_bucket_threshold, block_words
    )
    return components.label(rows.select("doc_id", "node"), "node", "class_id").drop(
        "node"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the row that supplies each cluster's id, with all its columns. See ``cluster_near_duplicates``."""
    rows = _assign_node_ids(docs)
    components = _find_components(
        rows, threshold, OrderMinHash(), HOT_BUCKET_THRESHOLD, BLOCK_WORDS
    )
    duplicates = (
        components.label(rows.select("node"), "node", "class")
        .where("node != class")
        .drop("class")
    )
    return (
        LookupTable(duplicates, ["node"])
        .join_to(rows.select("node", "row"), ["node"], "left_anti")
        .select("row.*")
    )
