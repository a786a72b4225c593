"""Multi-hot encoding of the top genres, categories and tags. Each resulting 0/1 feature is called a flag."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    inline,
    lit,
    lower,
    replace,
    row_number,
    struct,
    substr,
    transform,
    translate,
    when,
)

from launchodds.features.listing import explode_list_fields
from launchodds.functions.bitsets import PackedSet
from launchodds.functions.conditions import first_matching_key
from launchodds.functions.constants import string_array
from launchodds.functions.text import capitalize_words
from launchodds.operators.layout import ensure_parallelism
from launchodds.operators.small import collect_small

# Vocabulary size and flag name prefix for each field.
VOCABULARY_SIZES = {"genres": 15, "categories": 12, "tags": 20}
FLAG_PREFIXES = {"genres": "genre_", "categories": "cat_", "tags": "tag_"}

GENRES_ONLY = {"genres": VOCABULARY_SIZES["genres"]}


def flag_name(field: str, entry: Column) -> Column:
    """Normalize an entry to a prefixed, lowercase flag name.

    Spaces and hyphens become underscores. Apostrophes are removed, except in genres.
    """
    name = lower(entry)
    for old, new in {
        " ": "_",
        "-": "_",
        **({} if field == "genres" else {"'": ""}),
    }.items():
        name = replace(name, lit(old), lit(new))
    return concat(lit(FLAG_PREFIXES[field]), name)


def flag_field(flag: Column) -> Column:
    """Return a flag's source field, based on its prefix."""
    return first_matching_key(
        {field: flag.startswith(prefix) for field, prefix in FLAG_PREFIXES.items()}
    )


def filter_flags_by_field(flags: Column | str, field: str) -> Column:
    """Filter an array of flags to those derived from ``field``."""
    return F.filter(flags, lambda flag: flag.startswith(FLAG_PREFIXES[field]))


def genre_label(flag: Column) -> Column:
    """Format a genre flag for display: ``genre_free_to_play`` becomes ``Free To Play``."""
    return capitalize_words(
        translate(substr(flag, lit(len(FLAG_PREFIXES["genres"]) + 1)), "_", " ")
    )


def all_flags() -> Column:
    """Return flag names for all of a parsed game's genres, categories and tags, including out-of-vocabulary ones."""

    def to_flag_names(field: str) -> Column:
        return transform(field, lambda entry: flag_name(field, entry))

    return concat(*map(to_flag_names, FLAG_PREFIXES))


def get_top_entries(
    games: DataFrame, sizes: Mapping[str, int] = VOCABULARY_SIZES
) -> DataFrame:
    """Return each field's top entries and their flags, ranking tags by total votes and other entries by frequency."""
    field, rank = col("field"), col("place")
    weight = F.sum(when(field == "tags", col("votes")).otherwise(1))
    entries_df = explode_list_fields(ensure_parallelism(games, "appid"), tuple(sizes))
    weights_df = entries_df.groupBy("field", "entry").agg(weight.alias("weight"))
    rank_window = Window.partitionBy(field).orderBy(desc("weight"), "entry")
    ranked_df = weights_df.withColumn("place", row_number().over(rank_window))
    # Spark pushes a constant rank limit below the shuffle, so each field's task receives only the top candidates.
    top_df = ranked_df.where(rank <= max(sizes.values())).where(
        rank <= coalesce(*[when(field == name, size) for name, size in sizes.items()])
    )
    flag = coalesce(
        *[when(field == name, flag_name(name, col("entry"))) for name in sizes]
    )
    return top_df.select("field", "place", "entry", flag.alias("flag"), "weight")


@dataclass(frozen=True)
class Vocabulary:
    """Maps each flag, in code point order, to its source field and the exact entry that sets it."""

    terms: Mapping[str, tuple[str, str]]

    @classmethod
    def fit(
        cls, games: DataFrame, sizes: Mapping[str, int] = VOCABULARY_SIZES
    ) -> "Vocabulary":
        """Fit the vocabulary on a catalog. If two entries map to the same flag, the lower-weighted one is used."""
        top_entries = (
            collect_small(get_top_entries(games, sizes), sum(sizes.values()))
            if sizes
            else []
        )
        return cls(
            {
                row.flag: (row.field, row.entry)
                for row in sorted(top_entries, key=lambda row: (row.flag, row.place))
            }
        )

    def flags(self, field: str | None = None) -> list[str]:
        """Return the flag names for ``field``, or for all fields by default."""
        return [
            flag
            for flag, (source_field, _) in self.terms.items()
            if field in (None, source_field)
        ]

    def _packed(self) -> dict[str, PackedSet]:
        fields = dict.fromkeys(field for field, _ in self.terms.values())
        return {
            field: PackedSet(field, [self.terms[flag][1] for flag in self.flags(field)])
            for field in fields
        }

    def encode(self) -> dict[str, Column]:
        """Return the bitset columns that encode the flags of a parsed catalog row."""
        return {
            name: bits
            for field, packed in self._packed().items()
            for name, bits in packed.pack(field).items()
        }

    def set_flags(self) -> Column:
        """Decode the bitset columns into an array of active flag names, in code point order."""
        return concat(
            string_array([]),
            *[
                packed.unpack(self.flags(field))
                for field, packed in self._packed().items()
            ]
        )

    def tests(self) -> dict[str, str]:
        """Map each flag to a SQL expression that extracts its 0/1 value from the bitset columns."""
        expressions = [
            expression
            for packed in self._packed().values()
            for expression in packed.tests()
        ]
        return dict(zip(self.terms, expressions, strict=True))


def compute_coverage(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each encoded field, compute the fraction of games with at least one of its flags in ``flags``."""
    field_structs = [
        struct(
            lit(field).alias("field"),
            lit(len(vocabulary.flags(field))).alias("n_encoded"),
            (F.size(filter_flags_by_field("flags", field)) > 0).alias("covered"),
        )
        for field in FLAG_PREFIXES
    ]
    return (
        encoded_df.select(inline(array(*field_structs)))
        .where("n_encoded > 0")
        .groupBy("field", "n_encoded")
        .agg(
            expr("avg(int(covered)) AS coverage"),
            expr("count_if(NOT covered) AS games_uncovered"),
        )
    )
