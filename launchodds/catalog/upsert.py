"""Upsert crawl updates into the catalogue.

The latest crawl of each game takes precedence, with ties broken by the higher ``update_id``. Removed games are kept as
tombstones (unlisted rows with that crawl's timestamp and ID), so a late-arriving older crawl can't overwrite or
restore a row. Merges are idempotent and independent of arrival order and batching.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from launchodds.catalog.labels import label
from launchodds.errors import MissingInputError
from launchodds.operators.reshape import get_latest_rows
from launchodds.sources import storage
from launchodds.sources.batches import BatchTable

CRAWLED_COLUMNS = (
    "name",
    "release_date",
    "price",
    "developers",
    "publishers",
    "genres",
    "positive",
    "negative",
)


def get_latest_crawls(updates: DataFrame) -> DataFrame:
    """Return the latest update for each game."""
    return get_latest_rows(updates, "appid", [col("crawled_at"), col("update_id")])


def init_crawl_state(games: DataFrame) -> DataFrame:
    """Prepare the catalogue for merges by marking every game as listed and not yet crawled."""
    null = lit(None)
    return games.withColumns(
        {
            "listed": lit(True),
            "crawled_at": null.cast("timestamp_ntz"),
            "update_id": null.cast("bigint"),
        }
    )


def supersedes(new: str, old: str) -> Column:
    """Return whether the row aliased ``new`` is a later crawl than the row aliased ``old``, which may be absent."""
    is_newer = expr(
        f"({new}.crawled_at, {new}.update_id) > ({old}.crawled_at, {old}.update_id)"
    )
    return col(f"{new}.update_id").isNotNull() & (
        col(f"{old}.update_id").isNull() | is_newer
    )


def merge_crawls(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the game versions. Columns absent from the updates are preserved, or null for new games."""
    joined = versions.alias("old").join(
        get_latest_crawls(updates).alias("new"), "appid", "full"
    )
    should_update = supersedes("new", "old")

    def merge_column(name: str) -> Column:
        old = col(f"old.{name}")
        return (
            when(should_update, col(f"new.{name}")).otherwise(old)
            if name in updates.columns
            else old
        )

    return joined.select(
        "appid",
        *[
            merge_column(name).alias(name)
            for name in versions.columns
            if name != "appid"
        ],
    )


def apply_catalog_updates(games: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the updates and return the listed games with their current values."""
    return merge_crawls(init_crawl_state(games), updates).where("listed").drop("listed")


class CatalogStore:
    """A merge-on-read catalogue store: a full snapshot plus the crawl batches appended since.

    A merge writes only its batch's latest crawl per game, so its cost doesn't depend on the catalogue size. Readers
    apply these batches to the snapshot, and ``compact`` writes the result as a new snapshot. Committed files are
    never modified, so a failure at any point leaves the last committed table readable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.crawls = BatchTable(spark, storage.join(folder, "crawls"))
        # A snapshot's batch ID is that of the last crawl batch it includes.
        self.snapshots = BatchTable(spark, storage.join(folder, "snapshots"))

    def create(self, games: DataFrame) -> None:
        """Write the initial snapshot if it doesn't exist."""
        self.snapshots.write(-1, label(init_crawl_state(games)))

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of crawls."""
        self.crawls.append(get_latest_crawls(updates))

    def compact(self) -> None:
        """Write a snapshot that contains all merges so far."""
        latest_batch_id = self.crawls.latest()
        if latest_batch_id is not None:
            self.snapshots.write(latest_batch_id, self._versions())

    def read(self) -> DataFrame:
        """Return the current labelled catalogue, with the ``update_id`` of each game's latest crawl, or null if none."""
        return self._versions().where("listed").drop("listed")

    def _versions(self) -> DataFrame:
        snapshot_id = self.snapshots.latest()
        if snapshot_id is None:
            raise MissingInputError(
                f"No catalogue has been stored at {self.snapshots.folder}."
            )
        versions = self.snapshots.rows_of([snapshot_id]).drop("batch")
        pending = self.crawls.batches(after=snapshot_id)
        return (
            label(merge_crawls(versions, self.crawls.rows_of(pending)))
            if pending
            else versions
        )
