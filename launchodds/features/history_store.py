"""Incremental maintenance of stored developer and publisher histories as the catalog changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from launchodds.features.track_records import (
    ROLES,
    compute_company_history,
    select_releases,
    with_histories,
)
from launchodds.functions.conditions import first_matching_key
from launchodds.operators.joins import LookupTable
from launchodds.session import run_in_parallel
from launchodds.sources.batches import BatchTable
from launchodds.sources.scratch import materialize

HISTORY_COLUMNS = (
    "developer_games",
    "developer_successes",
    "publisher_games",
    "publisher_successes",
)
_SOURCE_COLUMNS = (*ROLES, "release_day", "success")


class HistoryStore:
    """Stores each game's company history alongside the source columns it was computed from.

    A change to one game affects the history of every later game from the same developer or publisher. A refresh
    therefore recomputes only the old and new companies of changed games, and appends only the rows that differ.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, key="appid")

    def create(self, games: DataFrame) -> None:
        """Write the initial histories for a catalog. Does nothing if a batch already exists."""
        if self.table.latest() is None:
            self.table.write(
                0,
                with_histories(select_releases(games)).withColumn(
                    "change", lit("added")
                ),
            )

    def read(self) -> DataFrame:
        """Return the current source and history columns for every game."""
        return (
            self.table.read().where(~col("change").eqNullSafe("removed")).drop("change")
        )

    def refresh(self, games: DataFrame) -> DataFrame:
        """Sync the store with the catalog and return the added, removed and changed histories."""
        old_df = self.read().select(
            "appid",
            struct(*_SOURCE_COLUMNS).alias("old"),
            struct(*HISTORY_COLUMNS).alias("stored"),
        )
        new_df = select_releases(games).select(
            "appid", struct(*_SOURCE_COLUMNS).alias("new")
        )
        joined_df = materialize(old_df.join(new_df, "appid", "full"))
        source_changed = ~col("old").eqNullSafe(col("new"))

        merged_df = joined_df
        tasks = [
            partial(self._recomputed, joined_df, joined_df.where(source_changed), role)
            for role in ROLES
        ]
        for recomputed_df in run_in_parallel(games.sparkSession, tasks):
            merged_df = merged_df.join(recomputed_df, "appid", "left")
        in_catalog = col("new").isNotNull()
        merged_df = merged_df.withColumns(
            {c: when(in_catalog, coalesce(c, f"stored.{c}")) for c in HISTORY_COLUMNS}
        )
        change_type = first_matching_key(
            {
                "added": col("old").isNull(),
                "removed": ~in_catalog,
                "changed": struct(*HISTORY_COLUMNS) != col("stored"),
            }
        )
        updates_df = merged_df.withColumn("change", change_type).where(
            source_changed | col("change").isNotNull()
        )
        appended_df = self.table.append(
            updates_df.select("appid", "new.*", *HISTORY_COLUMNS, "change")
        )
        return appended_df.where("change IS NOT NULL").select(
            "appid", "change", *HISTORY_COLUMNS
        )

    @staticmethod
    def _recomputed(
        joined_df: DataFrame, changed_df: DataFrame, role: str
    ) -> DataFrame:
        companies_df = changed_df.select(
            explode(array(f"old.{role}", f"new.{role}")).alias(role)
        ).distinct()
        current_df = joined_df.where("new IS NOT NULL").select(
            "appid", f"new.{role}", "new.release_day", "new.success"
        )
        affected_df = materialize(
            LookupTable(companies_df, [role]).join_to(
                current_df, ["appid"], "left_semi"
            )
        )
        return (
            compute_company_history(affected_df, role)
            .add_to(affected_df)
            .select("appid", f"{role}_games", f"{role}_successes")
        )
