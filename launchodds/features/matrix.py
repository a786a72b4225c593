"""The design matrix: each game's model features as one array of doubles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode_outer

from launchodds.features.listing import POST_LAUNCH_PREFIX
from launchodds.features.table import IDENTIFIERS, BASE_FEATURES, engineer_features
from launchodds.functions.constants import name_at
from launchodds.functions.text import quote_identifier
from launchodds.operators.quantiles import (
    quantile,
    ranked_values,
    value_counts,
    weighted_mean,
)
from launchodds.sources.tables import require_columns

# Cutoff for all time-based splits: games released in or after this year are in the "newer" set.
SPLIT_YEAR = 2022


def get_model_features(features_df: DataFrame) -> list[str]:
    """Return the model input columns, excluding identifiers, the label and post-launch columns."""
    excluded = (*IDENTIFIERS, "success")
    return [
        name
        for name in features_df.columns
        if name not in excluded and not name.startswith(POST_LAUNCH_PREFIX)
    ]


@dataclass(frozen=True)
class Matrix:
    """Rows of ``appid``, ``success`` and a ``features`` array, with the matching feature names in ``names``."""

    rows: DataFrame
    names: list[str]

    @classmethod
    def from_table(cls, features_df: DataFrame) -> "Matrix":
        """Build the matrix from a wide feature table. Null, NaN and non-numeric values become 0."""
        names = get_model_features(
            require_columns(features_df, ["appid", "success"], "feature table")
        )
        values_sql = ", ".join(
            f"nanvl(coalesce(try_cast({quote_identifier(name)} AS double), 0D), 0D)"
            for name in names
        )
        return cls(
            features_df.selectExpr(
                "appid", "int(success) AS success", f"array({values_sql}) AS features"
            ),
            names,
        )

    @classmethod
    def from_games(cls, games: DataFrame) -> "Matrix":
        """Build the matrix from a game catalog."""
        return cls.from_table(engineer_features(games, BASE_FEATURES).wide())

    def is_older(self, split_year: int = SPLIT_YEAR) -> Column:
        """Return whether the game was released before ``split_year``."""
        if "release_year" not in self.names:
            require_columns(self.rows, ["release_year"], "feature table")
        return col("features")[self.names.index("release_year")] < split_year

    def values(self, *id_columns: Column | str) -> DataFrame:
        """Explode the matrix into one row per game and feature, with a 0-based ``feature_no`` and its ``value``."""
        return self.rows.select(
            *id_columns, posexplode_outer("features").alias("feature_no", "value")
        )

    def ranked_values(self) -> DataFrame:
        """Return each feature's distinct values with their counts and ranks."""
        return ranked_values(
            value_counts(self.values(), ["feature_no"]), ["feature_no"]
        )

    def statistics(self) -> DataFrame:
        """Return each feature's position, minimum, maximum, mean and exact median."""
        stats_df = (
            self.ranked_values()
            .groupBy("feature_no")
            .agg(
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                weighted_mean(col("value")).alias("mean_value"),
                quantile(0.5).alias("median_value"),
            )
        )
        return stats_df.select(
            name_at(self.names, "feature_no").alias("feature"),
            (col("feature_no") + 1).alias("feature_order"),
            *stats_df.columns[1:],
        )
