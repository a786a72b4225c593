"""Streaming jobs for scoring requests and assistant questions, with daily usage metrics for both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from launchodds.assistant import intents
from launchodds.assistant.lookup import build_title_index
from launchodds.features.vocabulary import GENRES_ONLY, Vocabulary
from launchodds.scoring import requests
from launchodds.scoring.model import Model
from launchodds.sources.scratch import materialize
from launchodds.streaming.base import StreamJob, update_running_sums, deduplicate_batch


class RequestScoring(StreamJob):
    """Appends each scored request to ``requests`` and maintains daily metrics for each decision band."""

    def __init__(self, spark: SparkSession, output_dir: str, model: Model):
        super().__init__(spark, output_dir)
        self.model = model
        self.requests = self.table("requests")
        self.daily = self.sums(
            "daily",
            "day date, band string, requests bigint, from_preset bigint, chances double",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_requests = deduplicate_batch(
            batch_df, self.requests, batch_id, ["request_id"], "submitted_at"
        )
        counts = self.requests.write(
            batch_id, requests.score(new_requests, self.model)
        ).selectExpr(
            "date(submitted_at) AS day",
            "band",
            "1 AS requests",
            "int(preset IS NOT NULL) AS from_preset",
            "probability AS chances",
        )
        update_running_sums(self.daily, batch_id, counts, ["day", "band"])

    def read(self) -> DataFrame:
        return (
            self.daily.last()
            .withColumn("mean_probability", col("chances") / col("requests"))
            .drop("chances")
        )


class QuestionRouting(StreamJob):
    """Appends each question's topics, filters and game to ``questions`` and maintains daily counts by topic."""

    def __init__(self, spark: SparkSession, output_dir: str, games: DataFrame):
        super().__init__(spark, output_dir)
        self.genre_flags = Vocabulary.fit(games, GENRES_ONLY).flags()
        self.titles = build_title_index(games).stored()
        self.questions = self.table("questions")
        self.sessions = self.table(
            "sessions", "day date, topic string, session_id bigint"
        )
        self.daily = self.sums(
            "daily", "day date, topic string, questions bigint, sessions bigint"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_questions = deduplicate_batch(
            batch_df, self.questions, batch_id, ["question_id"], "asked_at"
        )
        parsed = materialize(intents.with_filters(new_questions, self.genre_flags))
        routed = self.questions.write(
            batch_id, intents.with_topics(parsed, self.titles)
        )
        events = routed.selectExpr(
            "date(asked_at) AS day", "explode(topics) AS topic", "session_id"
        )
        new_sessions = deduplicate_batch(
            events.where("session_id IS NOT NULL"),
            self.sessions,
            batch_id,
            events.columns,
            "day",
        )
        counts = events.selectExpr(
            "day", "topic", "1 AS questions", "0 AS sessions"
        ).union(
            self.sessions.write(batch_id, new_sessions).selectExpr(
                "day", "topic", "0", "1"
            )
        )
        update_running_sums(self.daily, batch_id, counts, ["day", "topic"])

    def read(self) -> DataFrame:
        return self.daily.last()
