"""Build the full feature table, or only the columns a job needs."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from launchodds.catalog.labels import with_success
from launchodds.features.listing import (
    PRODUCT_FEATURES,
    POST_LAUNCH_FEATURES,
    ROW_FEATURES,
    parse_catalog,
)
from launchodds.features.track_records import (
    COMPANY_COLUMNS,
    TRACK_RECORD_FEATURES,
    select_releases,
    with_track_records,
)
from launchodds.features.vocabulary import VOCABULARY_SIZES, Vocabulary
from launchodds.operators.layout import ensure_parallelism
from launchodds.operators.quantiles import quantiles
from launchodds.operators.small import collect_small
from launchodds.session import run_in_parallel
from launchodds.sources.scratch import materialize_parquet

IDENTIFIERS = ("appid", "name")

# Model features other than vocabulary flags, in model input order.
BASE_FEATURES = (
    "price",
    "is_free",
    "price_tier",
    "required_age",
    "achievements",
    "has_achievements",
    "platform_count",
    "language_count",
    "audio_language_count",
    "release_year",
    "release_month",
    "release_day_of_week",
    "release_quarter",
    "released_in_sale_month",
    "description_length",
    "has_website",
    "developer_historical_success",
    "publisher_historical_success",
    "developer_game_count",
    "genre_count",
    "has_genres",
    "category_count",
    "has_categories",
    "tag_count",
    "has_tags",
)

# Nullable model features, imputed with the median.
MEDIAN_IMPUTED_FEATURES = (
    "required_age",
    "release_year",
    "release_month",
    "release_day_of_week",
    "release_quarter",
)

ALL_COLUMNS = ("name", *BASE_FEATURES, *POST_LAUNCH_FEATURES)
COLUMN_ORDER = (*IDENTIFIERS, "success", *BASE_FEATURES, "flags", *POST_LAUNCH_FEATURES)


def compute_game_features(
    games: DataFrame, names: Iterable[str], **extra_columns: Column
) -> DataFrame:
    """Return ``appid``, ``success``, the named features or source columns, and ``extra_columns``.

    Columns are evaluated against the parsed catalog, without median imputation. A large catalog is shuffled only
    if a track record feature is requested.
    """
    names = list(names)
    expressions = {
        name: ROW_FEATURES.get(name, name)
        for name in names
        if name not in TRACK_RECORD_FEATURES
    }
    needs_track_records = any(name in TRACK_RECORD_FEATURES for name in names)
    if needs_track_records:
        expressions |= COMPANY_COLUMNS
    needs_list_parsing = extra_columns or any(
        name in PRODUCT_FEATURES for name in names
    )
    source_df = ensure_parallelism(games, "appid") if needs_list_parsing else games
    columns = [
        expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]
    columns += [column.alias(name) for name, column in extra_columns.items()]
    features_df = parse_catalog(with_success(source_df)).select(
        "appid", "success", *columns
    )
    if needs_track_records:
        features_df = with_track_records(
            features_df, basis=materialize_parquet(select_releases(games))
        )
    return features_df.selectExpr("appid", "success", *names, *extra_columns)


def unpivot_features(
    features_df: DataFrame, names: Iterable[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named features into one (``feature``, ``value``) row per game and feature."""
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, double({name}) AS value)" for name in names
    )
    return features_df.selectExpr(*id_columns, f"inline(array({structs_sql}))")


def fit_medians(games: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each requested nullable feature, defaulting to 0 if all its values are null."""
    names = [name for name in names if name in MEDIAN_IMPUTED_FEATURES]
    if not names:
        return {}
    medians_df = quantiles(
        unpivot_features(compute_game_features(games, names), names),
        ["feature"],
        {"median": 0.5},
    )
    return dict.fromkeys(names, 0.0) | dict(collect_small(medians_df, len(names)))


def flag_column_name(flag: str) -> str:
    """Return a flag's wide-table column name, suffixed if it collides with a base feature (e.g. a "Count" tag)."""
    return f"{flag} flag" if flag in BASE_FEATURES else flag


def column_name_to_flag(name: str) -> str:
    """Convert a wide-table column name back to its flag name."""
    return name.removesuffix(" flag")


@dataclass(frozen=True)
class Features:
    """Imputed feature rows, with the vocabulary and medians fitted on the catalog to produce them."""

    rows: DataFrame
    vocabulary: Vocabulary
    medians: Mapping[str, float]

    def materialized(self) -> "Features":
        """Return a copy backed by a scratch table, so features are computed once and readers can prune columns."""
        return replace(
            self,
            rows=materialize_parquet(self.rows.drop("flags")).withColumn(
                "flags", self.vocabulary.set_flags()
            ),
        )

    def wide(self) -> DataFrame:
        """Return the published wide table: identifiers, label, base features, flags and post-launch columns."""
        flag_exprs = {
            flag_column_name(flag): expression
            for flag, expression in self.vocabulary.tests().items()
        }
        columns = {}
        for name in COLUMN_ORDER:
            if name in self.rows.columns:
                columns |= flag_exprs if name == "flags" else {name: name}
        return self.rows.selectExpr(*columns.values()).toDF(*columns)


def engineer_features(
    games: DataFrame,
    names: Sequence[str] = ALL_COLUMNS,
    sizes: Mapping[str, int] = VOCABULARY_SIZES,
    **extra_columns: Column,
) -> Features:
    """Run ``compute_game_features``, impute nulls with medians, and add flags as bitsets and a ``flags`` array.

    ``sizes`` selects the vocabularies to encode, so a job can skip the cost of those it doesn't need.
    """
    vocabulary, medians = run_in_parallel(
        games.sparkSession,
        [lambda: Vocabulary.fit(games, sizes), lambda: fit_medians(games, names)],
    )
    features_df = compute_game_features(
        games, names, **vocabulary.encode(), **extra_columns
    )
    imputed_columns = {
        name: coalesce(col(name).cast("double"), lit(median))
        for name, median in medians.items()
    }
    return Features(
        features_df.withColumns({**imputed_columns, "flags": vocabulary.set_flags()}),
        vocabulary,
        medians,
    )
