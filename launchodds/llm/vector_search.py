"""Approximate nearest-neighbour search by inner product, using cross-polytope LSH with exact reranking.

Every vector hashes to one bucket per hash table. A query probes several buckets per table and is cogrouped with
their vectors in tiles of bounded size. Each table used shuffles all vectors once, and each probe shuffles all queries.
The number of tables and probes needed for the target recall depends on the data, so it is calibrated by running an
exact search for a bounded sample of the queries. The search then uses the cheapest plan that meets the target.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    size,
)

from launchodds.llm.batches import (
    annotate,
    arrow_schema,
    flatten_list_array,
    map_batches,
    concat_ranges,
)
from launchodds.llm.cross_polytope import CrossPolytopeHash
from launchodds.llm.tiles import cogroup_by_tile
from launchodds.operators.arrays import from_matrix, to_matrix
from launchodds.operators.sampling import exact_sample
from launchodds.operators.small import collect_arrow, materialize_small
from launchodds.session import SEED
from launchodds.sources.scratch import materialize_parquet

log = logging.getLogger(__name__)

BLOCK_ROWS = 2048

_MAX_PROBES = 1024
_PROBE_CELLS = 2**21
# Misses within one hash table are correlated; independent tables reduce the variance in recall across queries.
_MIN_TABLES = 3
# Approximate costs of a probe (including its matches) and of an inner product, relative to shuffling an indexed vector.
_PROBE_COST, _PRODUCT_COST = 3, 1 / 256
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


class SearchPlan(NamedTuple):
    """The number of hash tables to search and the number of buckets to probe per table."""

    tables: int
    probes: int


def find_cheapest_plan(
    required_probes: np.ndarray, recall: float, table_cost: float, probe_cost: float
) -> SearchPlan | None:
    """Return the cheapest plan that reaches ``recall`` on the ground-truth neighbours, or None if no plan does.

    ``required_probes`` holds the number of probes needed per neighbour and table, or infinity if unreachable.
    """
    sorted_min_probes = np.sort(np.minimum.accumulate(required_probes, axis=1), axis=0)
    probes_at_recall = sorted_min_probes[
        max(math.ceil(recall * len(required_probes)) - 1, 0)
    ]
    candidates = list(enumerate(probes_at_recall, start=1))[
        min(_MIN_TABLES, len(probes_at_recall)) - 1 :
    ]
    plans = [
        SearchPlan(tables, int(probes))
        for tables, probes in candidates
        if probes < math.inf
    ]
    return min(
        plans,
        key=lambda plan: plan.tables * (table_cost + plan.probes * probe_cost),
        default=None,
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    """Filter to finite, non-zero vectors and deduplicate by ``vec_id``, keeping the lexicographically smallest."""
    vectors = df.select(col("vec_id").cast("long"), "embedding").dropna()
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    valid_vectors = vectors.where(is_finite & exists("embedding", lambda x: x != 0))
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``dimensions``."""
    values, offsets = flatten_list_array(vectors)
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _nearest_in_tile(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> list[np.ndarray]:
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix = _to_padded_matrix(queries["embedding"], dimensions)
    vec_matrix = _to_padded_matrix(vectors["embedding"], dimensions)
    is_candidate = query_ids[:, None] != vec_ids
    if len(vec_ids) > k:
        # Rounding in a matrix product varies by position, so only use it to prune candidates clearly outside the top k.
        approx_scores = np.where(is_candidate, query_matrix @ vec_matrix.T, -np.inf)
        tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(vec_matrix).max()
        is_candidate &= ~(
            approx_scores
            < (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    query_idx, vec_idx = np.nonzero(is_candidate)
    scores = np.zeros(len(query_idx))
    for query_component, vec_component in zip(
        query_matrix.T.copy(), vec_matrix.T.copy(), strict=True
    ):
        scores += query_component[query_idx] * vec_component[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return [query_ids[query_idx[top_k]], vec_ids[vec_idx[top_k]], scores[top_k]]


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query.

    Duplicate matches from different hash tables share a dense rank. Spark also applies the limit before the shuffle.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


class VectorIndex:
    """A materialised LSH index over the valid vectors in a DataFrame of ``vec_id`` and ``embedding``.

    Rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite component, are
    dropped from both the index and the queries. Duplicate ids keep the lexicographically smallest vector. Shorter
    vectors are zero-padded, and other columns are ignored. The number of buckets scales with the data so that each
    holds about ``bucket_rows`` vectors.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tables: int = 16,
        bucket_rows: int = 256,
        block_rows: int = BLOCK_ROWS,
        seed: int = SEED,
    ):
        valid_vectors = materialize_parquet(_clean_vectors(vectors))
        self.count, dimensions = valid_vectors.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        self.dimensions = dimensions or 1
        self.block_rows = block_rows
        self.seed = seed
        self.hashing = CrossPolytopeHash.sized(
            self.dimensions, self.count // bucket_rows, tables, seed
        )
        self.rows = materialize_parquet(
            self._with_buckets(valid_vectors, SearchPlan(tables, 1))
        )

    def _with_buckets(self, vectors: DataFrame, plan: SearchPlan) -> DataFrame:
        hasher = replace(self.hashing, tables=plan.tables)
        probes = plan.probes
        dimensions = self.dimensions

        def assign_buckets(batch: pa.Array) -> list[pa.Array]:
            return [
                from_matrix(
                    hasher.probes(_to_padded_matrix(batch, dimensions), probes).reshape(
                        len(batch), -1
                    )
                )
            ]

        batch_size = max(
            1,
            _PROBE_CELLS // max(probes * hasher.tables, 16 * probes, 16 * hasher.width),
        )
        return annotate(
            vectors,
            col("embedding"),
            "buckets array<long>",
            lambda: assign_buckets,
            batch_size * dimensions,
        )

    def _rank(self, queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours among the vectors that share one of its ``buckets``."""
        dimensions = self.dimensions
        schema = arrow_schema(_MATCH_SCHEMA)

        def search_tile(query_block: pa.Table, vec_block: pa.Table) -> pa.Table:
            if not query_block.num_rows or not vec_block.num_rows:
                return schema.empty_table()
            return pa.table(
                _nearest_in_tile(query_block, vec_block, dimensions, k), schema=schema
            )

        sides = (
            side.select("vec_id", "embedding", explode("buckets").alias("bucket"))
            for side in (queries, vectors)
        )
        matches = cogroup_by_tile(
            *sides, "vec_id", lit(1 / self.block_rows)
        ).applyInArrow(search_tile, _MATCH_SCHEMA)
        return _rank_top_k(matches, k)

    def _exhaustive(self, queries: DataFrame, k: int) -> DataFrame:
        queries, vectors = (
            side.withColumn("buckets", array(lit(0))) for side in (queries, self.rows)
        )
        return self._rank(queries, vectors, k)

    def _true_neighbours(self, sample: pa.Table, k: int) -> pa.Table:
        """Return ``query_id`` and ``buckets`` for each exact neighbour of the sampled queries.

        The sample is sent to every task to avoid shuffling the indexed vectors.
        """
        dimensions = self.dimensions
        block_rows = self.block_rows
        schema = arrow_schema(_MATCH_SCHEMA)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[i : i + block_rows]
                for batch in batches
                for i in range(0, len(batch), block_rows)
            ):
                yield pa.record_batch(
                    _nearest_in_tile(sample, block, dimensions, k), schema=schema
                )

        ground_truth = materialize_small(
            _rank_top_k(
                map_batches(
                    self.rows.select("vec_id", "embedding"),
                    search_partition,
                    _MATCH_SCHEMA,
                ),
                k,
            )
        )
        return collect_arrow(
            self.rows.join(broadcast(ground_truth), "vec_id").select(
                "query_id", "buckets"
            )
        )

    def _plan(
        self, sample: pa.Table, num_queries: int, k: int, recall: float
    ) -> SearchPlan | None:
        """Return the cheapest plan for ``num_queries`` queries that reaches ``recall`` on the sample, if any."""
        if (
            not sample.num_rows
            or not (neighbours := self._true_neighbours(sample, k)).num_rows
        ):
            return None
        probed_buckets = self.hashing.probes(
            _to_padded_matrix(sample["embedding"], self.dimensions), _MAX_PROBES
        )
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
        )
        neighbour_buckets = to_matrix(neighbours["buckets"])
        required_probes = np.full(neighbour_buckets.shape, np.inf)
        for table in range(self.hashing.tables):
            neighbour_idx, probe_idx = np.nonzero(
                probed_buckets[query_idx, table] == neighbour_buckets[:, table, None]
            )
            required_probes[neighbour_idx, table] = probe_idx + 1
        avg_bucket_size = self.count / 2**self.hashing.bits
        return find_cheapest_plan(
            required_probes,
            recall,
            self.count,
            num_queries * (_PROBE_COST + avg_bucket_size * _PRODUCT_COST),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.96,
        sample_size: int = 200,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches found per query.

        The score is the double-precision inner product of the original vectors, with ties broken by ascending
        ``vec_id``. A query never matches its own id. The plan is tuned to reach ``recall`` on ``sample_size`` queries.
        Queries with fewer than ``k`` candidates fall back to exhaustive search. Empty input gives an empty result.
        """
        queries = materialize_parquet(_clean_vectors(queries))
        sample = collect_arrow(
            exact_sample(queries, "vec_id", sample_size, self.seed)
        ).sort_by("vec_id")
        if (plan := self._plan(sample, queries.count(), k, recall)) is None:
            log.warning(
                "No number of probes reaches a recall of %s; all vectors are compared.",
                recall,
            )
            return self._exhaustive(queries, k)
        log.info("Searching %d tables with %d probes each.", *plan)
        vectors = self.rows.withColumn("buckets", F.slice("buckets", 1, plan.tables))
        matches = materialize_parquet(
            self._rank(
                materialize_parquet(self._with_buckets(queries, plan)), vectors, k
            )
        )
        complete_query_ids = matches.where(col("rank") == k).select("query_id")
        fallback_queries = materialize_parquet(
            queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if fallback_queries.count() == 0:
            return matches
        return matches.join(complete_query_ids, "query_id", "left_semi").union(
            self._exhaustive(fallback_queries, k)
        )
