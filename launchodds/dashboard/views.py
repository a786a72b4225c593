"""Aggregate games for many dashboard views without joining views to individual games.

Views are deduplicated by filter, and games are pre-aggregated into cells by year, price band, outcome and genres. A
filter matches games with *any* of its genres, which an equi-join can't express. The total is therefore rewritten as a
signed sum of *terms* that can be equi-joined, and computed once per distinct genre selection:

- small selections use inclusion-exclusion: for each subset of the selection, the games that have *all* its genres;
- large selections use the complement: all games, minus those that have *exactly* a subset of the unselected genres.

With 15 genres, a selection thus has at most 129 terms.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_remove,
    bit_count,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    size,
    transform,
    translate,
    when,
)

from launchodds.features.listing import price_band
from launchodds.features.table import engineer_features
from launchodds.features.vocabulary import GENRES_ONLY, FLAG_PREFIXES, genre_label
from launchodds.functions.bitsets import bitset, enumerate_subsets
from launchodds.functions.constants import string_array
from launchodds.operators.joins import LookupTable
from launchodds.operators.layout import repartition_for_compute
from launchodds.sources.scratch import materialize

DEFAULT_YEAR_FROM = 2018
PRICE_FILTERS = ("free", "paid", "budget", "mid", "premium", "aaa")
SUCCESS_FILTERS = ("successful", "unsuccessful")

_GENRE_SELECTION_KEYS = ["any_genre", "genres"]
FILTER_KEYS = [
    "year_from",
    "year_to",
    "price_filter",
    "success_filter",
    *_GENRE_SELECTION_KEYS,
]

_PAID_BANDS = PRICE_FILTERS[2:]
# A negative price has no band, so it matches only when there is no price filter.
_NO_BAND = "none"
_CELL_KEYS = ["year", "band", "success", "item"]
_UNBOUNDED_YEAR_TO = 2**31 - 1


def _normalize_filters(views: DataFrame, genre_flags: list[str]) -> DataFrame:
    """Normalize each view's filter so that equivalent filters compare equal."""

    def normalize_choice(name: str, allowed: tuple[str, ...]) -> Column:
        return when(col(name).isin(*allowed), col(name)).otherwise("all").alias(name)

    labels = coalesce(array_compact("selected_genres"), array())
    prefix = lit(FLAG_PREFIXES["genres"])
    flags = transform(
        labels, lambda label: concat(prefix, translate(lower(label), " ", "_"))
    )
    return views.withColumn("flags", flags).select(
        "view_id",
        coalesce("year_from", lit(DEFAULT_YEAR_FROM)).alias("year_from"),
        coalesce("year_to", lit(_UNBOUNDED_YEAR_TO)).alias("year_to"),
        normalize_choice("price_filter", PRICE_FILTERS),
        normalize_choice("success_filter", SUCCESS_FILTERS),
        (size("flags") == 0).alias("any_genre"),
        bitset("flags", genre_flags).alias("genres"),
    )


def _expand_filters(filters: DataFrame) -> DataFrame:
    """Explode each filter into one row per matching ``band`` and ``success`` value."""
    price_filter = col("price_filter")
    success_filter = col("success_filter")
    bands = when(
        price_filter == "all", string_array([_NO_BAND, "free", *_PAID_BANDS])
    ).when(price_filter == "paid", string_array(_PAID_BANDS))
    outcomes = when(success_filter == "all", lit([0, 1])).otherwise(
        array((success_filter == "successful").cast("int"))
    )
    with_bands = filters.withColumn(
        "band", explode(bands.otherwise(array(price_filter)))
    )
    return with_bands.withColumn("success", explode(outcomes))


def build_inclusion_exclusion_terms(
    selections: DataFrame, genre_count: int
) -> DataFrame:
    """Explode each selection into one row per ``term``, with its ``sign``.

    A term is a subset's bitmask for an "all of" match, or its bitwise NOT for an exact match.
    """
    term = col("term")
    use_complement = 2 * bit_count("genres") > genre_count
    terms = (
        when(col("any_genre"), array(lit(0)))
        .when(
            use_complement,
            array_append(
                transform(
                    enumerate_subsets("others"), lambda subset: bitwise_not(subset)
                ),
                0,
            ),
        )
        .otherwise(array_remove(enumerate_subsets("genres"), 0))
    )
    sign = when((term == 0) | ((term > 0) & (bit_count(term) % 2 == 1)), 1).otherwise(
        -1
    )
    with_complement = selections.withColumn(
        "others", 2**genre_count - 1 - col("genres")
    )
    return (
        with_complement.withColumn("term", explode(terms))
        .withColumn("sign", sign)
        .drop("others")
    )


class Dashboard:
    """A catalogue and its logged dashboard views."""

    def __init__(self, games: DataFrame, views: DataFrame):
        features = engineer_features(
            games, ["release_year", "price", "tag_count"], GENRES_ONLY
        )
        self.games = features.rows
        self.genre_flags = features.vocabulary.flags()
        self.views = materialize(_normalize_filters(views, self.genre_flags).distinct())

    def filter_choices(self) -> DataFrame:
        """Return a single row of filter options: the first and last release year, and the genre labels."""
        labels = transform(
            string_array(self.genre_flags), lambda flag: genre_label(flag)
        )
        return self.games.agg(
            F.min("release_year").cast("int").alias("first_year"),
            F.max("release_year").cast("int").alias("last_year"),
        ).withColumn("genre_labels", labels)

    def totals(self, group_by: Column, where: Column | None = None) -> DataFrame:
        """Aggregate ``games``, ``successes`` and paid prices per distinct filter and ``group_by`` value (``item``).

        ``group_by`` must have low cardinality; it may be a generator, for games that count towards several items.
        """
        filters = _expand_filters(self.views.select(*FILTER_KEYS).distinct())
        filter_lookup = LookupTable(
            filters, [*_GENRE_SELECTION_KEYS, "band", "success"]
        )
        in_year_range = col("year").between(col("year_from"), col("year_to"))
        year_bounds = filter_lookup.table.groupBy(*filter_lookup.keys).agg(
            F.min("year_from").alias("year_from"), F.max("year_to").alias("year_to")
        )
        terms = build_inclusion_exclusion_terms(
            repartition_for_compute(year_bounds, filter_lookup.keys),
            len(self.genre_flags),
        )
        required_terms = build_inclusion_exclusion_terms(
            filter_lookup.table.select(*_GENRE_SELECTION_KEYS).distinct(),
            len(self.genre_flags),
        )
        selection_totals = (
            LookupTable(
                self._cells(group_by, where, required_terms.select("term").distinct()),
                ["term", "band", "success"],
            )
            .join_to(terms, spread_by=_GENRE_SELECTION_KEYS)
            .where(in_year_range)
            .groupBy(*_GENRE_SELECTION_KEYS, *_CELL_KEYS)
            .agg(
                *[
                    F.sum(col("sign") * col(name)).alias(name)
                    for name in ("games", "prices")
                ]
            )
            .where("games > 0")
        )
        games = col("games")
        is_paid = col("band").isin(*_PAID_BANDS)
        return (
            filter_lookup.join_to(
                repartition_for_compute(
                    selection_totals, [*_GENRE_SELECTION_KEYS, *_CELL_KEYS]
                ),
                spread_by=["year", "item"],
            )
            .where(in_year_range)
            .groupBy(*FILTER_KEYS, "item")
            .agg(
                F.sum(games).alias("games"),
                F.sum(games * col("success")).alias("successes"),
                F.sum(when(is_paid, games)).alias("paid_games"),
                F.sum(when(is_paid, col("prices"))).alias("paid_prices"),
            )
        )

    def _cells(
        self, group_by: Column, where: Column | None, required_terms: DataFrame
    ) -> DataFrame:
        """Aggregate games by cell and required term. With 15 genres, there are fewer than 65,536 terms."""
        games = self.games if where is None else self.games.where(where)
        projected = games.select(
            col("release_year").alias("year"),
            coalesce(price_band(col("price")), lit(_NO_BAND)).alias("band"),
            "success",
            "price",
            bitset("flags", self.genre_flags).alias("held"),
            group_by.alias("item"),
        )
        genre_set_totals = projected.groupBy(*_CELL_KEYS, "held").agg(
            count("*").alias("games"), F.sum("price").alias("prices")
        )
        return (
            repartition_for_compute(genre_set_totals, _CELL_KEYS)
            .withColumn(
                "term",
                explode(array_append(enumerate_subsets("held"), bitwise_not("held"))),
            )
            .join(broadcast(required_terms), "term", "left_semi")
            .groupBy(*_CELL_KEYS, "term")
            .agg(F.sum("games").alias("games"), F.sum("prices").alias("prices"))
        )

    def for_each_view(self, metrics: DataFrame, how: str = "inner") -> DataFrame:
        """Join metrics computed per distinct filter back to the views that use each filter."""
        return (
            LookupTable(metrics, FILTER_KEYS)
            .join_to(self.views, ["view_id"], how)
            .drop(*FILTER_KEYS)
        )
