"""Resolve top-N list requests: successful games that match a question's filters, ranked by tag count.

Results are computed once per distinct filter. Each game is exploded into the filter keys it matches (any subset of
its genres, its year or a wildcard, its price type or a wildcard), so filters and games can be equi-joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    split,
    struct,
    when,
)

from launchodds.assistant.intents import GENRE_KEYWORDS
from launchodds.functions.bitsets import bitset, enumerate_subsets
from launchodds.functions.conditions import first_matching_key
from launchodds.operators.joins import LookupTable
from launchodds.operators.layout import repartition_for_compute
from launchodds.operators.running import running_totals
from launchodds.sources.scratch import materialize

LISTED_FEATURES = ("name", "release_year", "price", "tag_count")

_FILTER_KEYS = ["genres", "year", "kind"]
_WILDCARD = -1
_FREE, _PAID = 0, 1
_PAGE_BITS = 16


def _explode_matching_filters(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per filter that matches its genres, year and price type."""
    for col_name in ("year", "kind"):
        rows = rows.withColumn(
            col_name, explode(array_distinct(array(lit(_WILDCARD), col_name)))
        )
    return rows.withColumn("genres", explode(enumerate_subsets("genres")))


def _page_for_rank(rank: Column) -> Column:
    """Return the page index for a rank. Page size doubles with each page, capped at 65,536 rows."""
    fixed_size_page = shiftright(rank, _PAGE_BITS) + (_PAGE_BITS - 1)
    return when(rank < 2**_PAGE_BITS, floor(log2(rank))).otherwise(fixed_size_page)


class ListRequests:
    """Matches top-N list requests against games, which must have the ``LISTED_FEATURES`` and ``flags`` columns."""

    def __init__(
        self, parsed_questions: DataFrame, games: DataFrame, genre_flags: Sequence[str]
    ):
        filterable_genres = [flag for flag in genre_flags if flag in GENRE_KEYWORDS]
        free_filter = col("free_filter")
        price = col("price")
        year = col("release_year")
        self.requests = materialize(
            parsed_questions.where("top_n IS NOT NULL").select(
                "question_id",
                "top_n",
                bitset(split("genre_filters", ","), filterable_genres).alias("genres"),
                coalesce("year_filter", lit(_WILDCARD)).alias("year"),
                first_matching_key(
                    {_FREE: free_filter, _PAID: ~free_filter}, _WILDCARD
                ).alias("kind"),
            )
        )
        self.games = games.select(
            "appid",
            "success",
            *LISTED_FEATURES,
            bitset("flags", filterable_genres).alias("genres"),
            when(year == floor(year), year.cast("int"))
            .otherwise(_WILDCARD)
            .alias("year"),
            first_matching_key({_FREE: price == 0, _PAID: price > 0}, _WILDCARD).alias(
                "kind"
            ),
        )
        self.filters = LookupTable(self._measure_filters(), _FILTER_KEYS)

    def _measure_filters(self) -> DataFrame:
        """Compute counts, the maximum ``top_n`` (``longest``) and a cutoff for each requested filter with matches.

        Games are pre-aggregated into groups, each represented by its top-ranked successful game. No top-N game can
        rank below the Nth representative, so its sort key is a safe pruning cutoff (null if there are fewer than N).
        The window runs over groups, so its size is bounded by the distinct genre sets, years and tag counts.
        """
        group_stats = self.games.groupBy(*_FILTER_KEYS, "tag_count").agg(
            count("*").alias("games"),
            F.sum("success").alias("successes"),
            F.min(when(col("success") == 1, col("appid"))).alias("appid"),
        )
        requested_filters = self.requests.groupBy(*_FILTER_KEYS).agg(
            F.max("top_n").alias("longest")
        )
        group_rank = count("appid").over(
            Window.partitionBy(*_FILTER_KEYS).orderBy(self._position())
        )
        is_cutoff = col("appid").isNotNull() & (col("leader_no") >= col("longest"))
        return (
            LookupTable(requested_filters, _FILTER_KEYS)
            .join_to(
                _explode_matching_filters(
                    repartition_for_compute(group_stats, _FILTER_KEYS)
                ),
                ["tag_count", "appid"],
            )
            .withColumn("leader_no", group_rank)
            .groupBy(*_FILTER_KEYS, "longest")
            .agg(
                F.sum("games").alias("games"),
                F.sum("successes").alias("successes"),
                F.min(when(is_cutoff, self._position())).alias("cutoff"),
            )
        )

    @staticmethod
    def _position() -> Column:
        return struct((-col("tag_count")).alias("fewer_tags"), "appid")

    def matches(self) -> DataFrame:
        """Return the counts of ``games`` and ``successes`` that match each request's filters."""
        totals = self.filters.join_to(self.requests, ["question_id"], "left")
        return totals.select("question_id", "games", "successes").fillna(0)

    def top_games(self) -> DataFrame:
        """Return each request's top N games, for any N, ranked by tag count descending with ties broken by appid."""
        candidates = materialize(
            self.filters.join_to(
                _explode_matching_filters(self.games.where("success = 1")), ["appid"]
            )
            .where(col("cutoff").isNull() | (self._position() <= col("cutoff")))
            .select(*_FILTER_KEYS, "appid", *LISTED_FEATURES, "longest")
        )
        ranked_games = (
            running_totals(
                candidates,
                _FILTER_KEYS,
                [-col("tag_count"), col("appid")],
                {"ahead": lit(1)},
            )
            .where("ahead < longest")
            .withColumn("place", (col("ahead") + 1).cast("int"))
            .withColumn("page", _page_for_rank(col("place")))
        )
        # Include the page in the join key so a small request doesn't scan the longest list for the same filter.
        page_indices = sequence(lit(0), _page_for_rank(least("top_n", "successes")))
        request_pages = (
            self.filters.join_to(self.requests, ["question_id"])
            .where("top_n > 0 AND successes > 0")
            .select(
                "question_id",
                "top_n",
                "successes",
                *_FILTER_KEYS,
                explode(page_indices).alias("page"),
            )
        )
        request_pages = repartition_for_compute(request_pages, ["question_id", "page"])
        results = (
            LookupTable(ranked_games, [*_FILTER_KEYS, "page"])
            .join_to(request_pages, ["question_id"])
            .where("place <= top_n")
        )
        return results.selectExpr(
            "question_id",
            "place",
            "appid",
            *LISTED_FEATURES,
            "successes AS successful_matches",
        )
