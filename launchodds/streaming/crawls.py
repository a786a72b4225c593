"""Streaming jobs over crawl updates. Crawls may be duplicated or arrive arbitrarily late, so there is no watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    lag,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from launchodds.catalog.labels import success
from launchodds.catalog.upsert import init_crawl_state, get_latest_crawls, supersedes
from launchodds.features.listing import parse_list_field
from launchodds.operators.running import SLICE, Slices
from launchodds.sources.scratch import materialize
from launchodds.streaming.base import INITIAL_BATCH_ID, StreamJob, update_running_sums

_ORDER_COLUMNS = ["crawled_at", "update_id"]
_CRAWL_SCHEMA = "appid bigint, crawled_at timestamp_ntz, update_id bigint"
_SEGMENT_SCHEMA = f"{_CRAWL_SCHEMA}, crawls bigint, first_success int, last_success int, gains bigint, losses bigint"


def _merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    sort_key = struct(*_ORDER_COLUMNS)
    prev_label = col("before")
    first_label = col("first_success")
    merged = (
        segments.withColumn(
            "before",
            lag("last_success").over(
                Window.partitionBy(*keys).orderBy(*_ORDER_COLUMNS)
            ),
        )
        .groupBy(*keys)
        .agg(
            F.max(sort_key).alias("end"),
            F.sum("crawls").alias("crawls"),
            min_by("first_success", sort_key).alias("first_success"),
            max_by("last_success", sort_key).alias("last_success"),
            (F.sum("gains") + count_if(prev_label < first_label)).alias("gains"),
            (F.sum("losses") + count_if(prev_label > first_label)).alias("losses"),
        )
    )
    return merged.select("*", "end.*").drop("end")


def build_label_histories(segments: DataFrame) -> DataFrame:
    """Merge each game's segments of consecutive crawls into a single row.

    A segment holds its first and last label, its gain and loss counts, and the sort key of its last crawl. Segments
    are pre-aggregated within slices to handle skew, so a game with most of the crawls doesn't end up in one task.
    """
    slices = Slices(segments, ["appid"], [col(name) for name in _ORDER_COLUMNS])
    if slices.cuts is not None:
        segments = _merge_segments(slices.assign(segments), ["appid", SLICE])
    return _merge_segments(segments, ["appid"])


class LabelChanges(StreamJob):
    """Tracks how many times each game gained and lost its success label.

    In-order crawls update a game's stored row incrementally. Only games with a late or duplicate crawl are
    recomputed from the log.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.log = self.table(
            "crawls", f"{_CRAWL_SCHEMA}, success int", key="appid", replaces=False
        )
        self.histories = self.table("histories", _SEGMENT_SCHEMA, key="appid")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where("listed").select(
            "appid", *_ORDER_COLUMNS, success().alias("success")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.log.write(batch_id, batch_df)
        affected_games = batch_df.groupBy("appid").agg(
            F.min(struct(*_ORDER_COLUMNS)).alias("earliest")
        )
        state = self.histories.read(before=batch_id, among=affected_games).join(
            affected_games, "appid"
        )
        state = materialize(
            state.withColumn(
                "is_late", col("earliest") <= struct(*_ORDER_COLUMNS)
            ).drop("earliest")
        )
        replayed_crawls = self.log.read(before=batch_id, among=state.where("is_late"))
        crawls = batch_df.unionByName(replayed_crawls).distinct()
        crawl_segments = crawls.selectExpr(
            "appid",
            *_ORDER_COLUMNS,
            "1L crawls",
            "success first_success",
            "success last_success",
            "0L gains",
            "0L losses",
        )
        segments = materialize(
            crawl_segments.unionByName(state.where("NOT is_late").drop("is_late"))
        )
        self.histories.write(batch_id, build_label_histories(segments))

    def read(self) -> DataFrame:
        return self.histories.read().drop(*_ORDER_COLUMNS)


class GenreRates(StreamJob):
    """Maintains success rates by genre. A superseding crawl retracts its game's previous counts and adds new ones."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        games: DataFrame,
        min_games: int = 30,
    ):
        super().__init__(spark, output_dir)
        self.min_games = min_games
        self.versions = self.table(
            "versions",
            f"{_CRAWL_SCHEMA}, genres array<string>, success int",
            key="appid",
        )
        self.totals = self.sums(
            "totals", "genre string, games bigint, successes bigint"
        )
        initial_versions = self.versions.write(
            INITIAL_BATCH_ID, self.prepare(init_crawl_state(games))
        )
        update_running_sums(
            self.totals, INITIAL_BATCH_ID, self._counts(initial_versions, +1), ["genre"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        genres = when(col("listed"), array_distinct(parse_list_field("genres")))
        return stream.select(
            "appid", *_ORDER_COLUMNS, genres.alias("genres"), success().alias("success")
        )

    @staticmethod
    def _counts(versions: DataFrame, sign: int) -> DataFrame:
        return versions.selectExpr(
            "explode(genres) AS genre",
            f"{sign} AS games",
            f"{sign} * success AS successes",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_crawls = materialize(get_latest_crawls(batch_df))
        state = self.versions.read(before=batch_id, among=latest_crawls)
        changes = materialize(
            latest_crawls.alias("new")
            .join(state.alias("old"), col("new.appid") == col("old.appid"), "left")
            .where(supersedes("new", "old"))
            .select(struct("new.*").alias("new"), struct("old.*").alias("old"))
        )
        new = changes.select("new.*")
        old = changes.select("old.*")
        self.versions.write(batch_id, new)
        update_running_sums(
            self.totals,
            batch_id,
            self._counts(new, +1).union(self._counts(old, -1)),
            ["genre"],
        )

    def read(self) -> DataFrame:
        frequent_genres = self.totals.last().where(col("games") >= self.min_games)
        return frequent_genres.withColumn(
            "success_rate", try_divide("successes", "games")
        )
