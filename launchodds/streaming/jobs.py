"""Backfills: each job replays a table from ``data_dir`` through a streaming job and returns the final result.

When rerun with the same ``output_dir``, a job resumes from its checkpoint, or aborts if its input has changed. To
stream from a live directory instead, start the same classes on ``watch_table`` or ``watch_files``.
"""

from pyspark.sql import DataFrame, SparkSession

from launchodds.operators.sampling import random_split
from launchodds.scoring.model import Model
from launchodds.sources.deliveries import land_files, watch_files
from launchodds.sources.output import Output
from launchodds.sources.tables import read_games, read_table
from launchodds.streaming.base import replay_table
from launchodds.streaming.crawls import GenreRates, LabelChanges
from launchodds.streaming.files import FileLabelling
from launchodds.streaming.usage import QuestionRouting, RequestScoring

DEFAULT_BATCHES = 3


def stream_file_labelling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest and label CSV exports as they arrive in a landing directory, logging each file's ingestion status."""
    output = Output(spark, output_dir).build_on(data_dir, "catalog_files")
    job = FileLabelling(spark, output.folder)
    landing_dir = output.path("landing")
    for batch_files in random_split(
        read_table(spark, data_dir, "catalog_files"), "file_name", batches
    ):
        land_files(batch_files, landing_dir)
        job.catch_up(watch_files(spark, landing_dir))
    return job.read()


def stream_label_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count how many times each game gained and lost its success label across crawls."""
    output = Output(spark, output_dir).build_on(data_dir, "game_updates")
    stream = replay_table(
        spark, data_dir, "game_updates", output.path("inbox"), batches
    )
    return LabelChanges(spark, output.folder).catch_up(stream)


def stream_genre_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update success rates by genre as crawls relabel games, change their genres or delist them."""
    output = Output(spark, output_dir).build_on(data_dir, "game_updates", "games")
    stream = replay_table(
        spark, data_dir, "game_updates", output.path("inbox"), batches
    )
    return GenreRates(spark, output.folder, read_games(spark, data_dir)).catch_up(
        stream
    )


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score form requests as they arrive and maintain daily metrics for each decision band."""
    model = Model.load(spark, model_dir or data_dir)
    output = Output(spark, output_dir).build_on(data_dir, "score_requests")
    output.build_on(model_dir or data_dir, "model_inputs", "model_trees")
    stream = replay_table(
        spark, data_dir, "score_requests", output.path("inbox"), batches
    )
    return RequestScoring(spark, output.folder, model).catch_up(stream)


def stream_question_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Route questions as they arrive and maintain daily counts by topic."""
    output = Output(spark, output_dir).build_on(data_dir, "questions", "games")
    stream = replay_table(spark, data_dir, "questions", output.path("inbox"), batches)
    return QuestionRouting(spark, output.folder, read_games(spark, data_dir)).catch_up(
        stream
    )
