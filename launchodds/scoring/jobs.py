"""Scoring jobs. The model is loaded from ``data_dir`` unless ``model_dir`` points to an exported model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from launchodds.scoring import attributions, games, presets, requests
from launchodds.scoring.model import Model, load_defaults
from launchodds.session import run_in_parallel
from launchodds.sources.output import Output
from launchodds.sources.scratch import materialize
from launchodds.sources.tables import read_games, read_table


def _read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])


def _load_model_and_games(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[Model, DataFrame]:
    model = Model.load(spark, model_dir or data_dir)
    return model, games.encode_for_model(model, read_games(spark, data_dir))


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate requests against the form's limits, write valid ones, quarantine the rest, and return the errors."""
    output = Output(spark, output_dir)
    validated = materialize(
        _read_distinct_requests(spark, data_dir).withColumn(
            "offences", requests.validation_errors()
        )
    )
    quarantined, _ = run_in_parallel(
        spark,
        [
            lambda: output.parquet("quarantine", validated.where("size(offences) > 0")),
            lambda: output.parquet(
                "score_requests", validated.where("size(offences) = 0").drop("offences")
            ),
        ],
    )
    return quarantined.select("request_id", inline("offences"))


def request_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build each request's full feature vector, computing derived features and filling the rest with defaults."""
    return requests.input_values(
        _read_distinct_requests(spark, data_dir),
        load_defaults(spark, model_dir or data_dir),
    )


def request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the planned games submitted through the form and compare each with the base rate."""
    scored = requests.score(
        _read_distinct_requests(spark, data_dir),
        Model.load(spark, model_dir or data_dir),
    )
    predictions = scored.select(
        "request_id",
        "preset",
        "probability",
        "above_base",
        "band",
        "confidence",
        "lift",
    )
    return Output(spark, output_dir).parquet("scored_requests", predictions)


def request_explanations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the twelve features that contribute most to each request's prediction."""
    return requests.top_attributions(
        _read_distinct_requests(spark, data_dir),
        Model.load(spark, model_dir or data_dir),
    )


def preset_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Infer the form's presets from the request log and compare each with the requests based on it."""
    return presets.preset_outcomes(
        _read_distinct_requests(spark, data_dir),
        Model.load(spark, model_dir or data_dir),
    )


def catalog_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Encode all games using the model's feature list and score them."""
    model, encoded = _load_model_and_games(spark, data_dir, model_dir)
    scores = model.score(encoded).select("appid", "margin", "probability", "band")
    return Output(spark, output_dir).parquet("scores", scores)


def score_band_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Validate the decision bands against actual outcomes: success, owners and concurrent players."""
    return games.band_outcomes(
        Model.load(spark, model_dir or data_dir), read_games(spark, data_dir)
    )


def game_attributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each game's prediction into additive feature attributions."""
    return attributions.attributions(
        *_load_model_and_games(spark, data_dir, model_dir)
    ).drop("feature_no")


def attribution_ranking(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the model's features by mean importance across the catalogue, with the direction of each effect."""
    return attributions.ranking(*_load_model_and_games(spark, data_dir, model_dir))


def hypothesis_verdicts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the five business hypotheses using the attribution ranks of their features."""
    return attributions.verdicts(attribution_ranking(spark, data_dir, model_dir))
