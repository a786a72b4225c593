"""Score the catalogue with a model that may have been trained on an older snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from launchodds.catalog.labels import BASE_RATE
from launchodds.features.table import (
    BASE_FEATURES,
    engineer_features,
    column_name_to_flag,
)
from launchodds.features.vocabulary import all_flags
from launchodds.functions.bitsets import PackedSet
from launchodds.operators.quantiles import medians
from launchodds.operators.reshape import fill_missing_groups
from launchodds.scoring.model import BANDS, Model
from launchodds.sources.scratch import materialize


def encode_for_model(model: Model, games: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``appid``, ``success``, ``extra_cols`` and a ``features`` array in the model's feature order.

    Flags are matched by name, so they are set even if the entry is no longer in the current vocabularies.
    """
    base_features = [name for name in model.features if name in BASE_FEATURES]
    flag_features = [name for name in model.features if name not in BASE_FEATURES]
    bitset = PackedSet("flag", list(map(column_name_to_flag, flag_features)))
    features = engineer_features(
        games, [*base_features, *extra_cols], sizes={}, **bitset.pack(all_flags())
    ).rows
    flag_exprs = dict(zip(flag_features, bitset.tests(), strict=True))
    values_sql = ", ".join(
        f"double({flag_exprs.get(name, name)})" for name in model.features
    )
    return features.selectExpr(
        "appid", "success", *extra_cols, f"array({values_sql}) AS features"
    )


def band_outcomes(model: Model, games: DataFrame) -> DataFrame:
    """Aggregate actual game outcomes by decision band, including empty bands."""
    encoded = encode_for_model(model, games, "eda_owners_midpoint", "eda_peak_ccu")
    scored = materialize(model.score(encoded).drop("appid", "features", "margin"))
    means = scored.groupBy("band").agg(
        count("*").alias("games"),
        avg("probability").alias("mean_probability"),
        avg("success").alias("success_rate"),
        (avg("success") / BASE_RATE).alias("lift"),
        avg("eda_peak_ccu").alias("mean_peak_ccu"),
    )
    band_stats = means.join(
        medians(scored, ["band"], {"median_owners": col("eda_owners_midpoint")}), "band"
    )
    all_bands = fill_missing_groups(band_stats, zip(BANDS), "band string", ["games"])
    return all_bands.select(
        "band",
        "games",
        "mean_probability",
        "success_rate",
        "lift",
        "median_owners",
        "mean_peak_ccu",
    )
