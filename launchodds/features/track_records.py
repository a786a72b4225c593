"""Track record features: the performance of earlier releases by a game's developer and publisher.

The data can be heavily skewed toward one company or the "Unknown" placeholder, so all cumulative sums use sliced
running totals instead of plain window functions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide

from launchodds.catalog.labels import with_success
from launchodds.features.listing import parse_catalog
from launchodds.operators.joins import LookupTable
from launchodds.operators.running import RunningTotals, running_totals
from launchodds.session import run_in_parallel
from launchodds.sources.scratch import materialize

ROLES = ("developer", "publisher")
UNKNOWN_COMPANY = "Unknown"
TRACK_RECORD_FEATURES = (
    "developer_game_count",
    "developer_historical_success",
    "publisher_historical_success",
)

# Sentinel for a missing release date; sorts after every real date.
MISSING_RELEASE_DAY = 2**31 - 1

# SQL expressions over the parsed catalog: the primary developer and publisher, and the sort key for their games.
COMPANY_COLUMNS = {
    "developer": f"coalesce(get(developers, 0), '{UNKNOWN_COMPANY}')",
    "publisher": f"coalesce(get(publishers, 0), '{UNKNOWN_COMPANY}')",
    "release_day": f"coalesce(unix_date(release_date), {MISSING_RELEASE_DAY})",
}


def select_releases(games: DataFrame) -> DataFrame:
    """Select the track record inputs: each game's developer, publisher, release day and label."""
    columns = [
        f"{expression} AS {name}" for name, expression in COMPANY_COLUMNS.items()
    ]
    return parse_catalog(with_success(games)).selectExpr("appid", *columns, "success")


def compute_company_history(basis: DataFrame, role: str) -> RunningTotals:
    """Compute ``<role>_games`` and ``<role>_successes`` over a company's prior games, ordered by day, then appid."""
    totals = {f"{role}_games": lit(1), f"{role}_successes": col("success")}
    return RunningTotals(basis, [role], [col("release_day"), col("appid")], totals)


def with_histories(df: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Add developer and publisher histories. Both ``df`` and ``basis`` need the ``select_releases`` columns."""
    basis = df if basis is None else basis
    for history in run_in_parallel(
        df.sparkSession,
        [partial(compute_company_history, basis, role) for role in ROLES],
    ):
        df = history.add_to(df)
    return df


def with_track_records(df: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Add the track record features. Both ``df`` and ``basis`` need the ``select_releases`` columns.

    There are two minor sources of target leakage: a company's first game falls back to the catalog-wide success
    rate, which includes later games, and same-day releases with a lower appid count as prior games.
    ``compute_point_in_time_track_records`` avoids both.
    """
    overall_rate = (df if basis is None else basis).agg(avg("success")).scalar()
    rates = {
        f"{role}_historical_success": coalesce(
            try_divide(f"{role}_successes", f"{role}_games"), overall_rate
        )
        for role in ROLES
    }
    track_records_df = with_histories(df, basis).withColumns(
        {"developer_game_count": col("developer_games"), **rates}
    )
    return track_records_df.select(*df.columns, *TRACK_RECORD_FEATURES)


def _compute_prior_day_stats(releases_df: DataFrame, group_col: str) -> LookupTable:
    """Compute the game count and success rate over all earlier days, for each group and release day."""
    keys = [group_col, "release_day"]
    daily_df = releases_df.groupBy(*keys).agg(
        count("*").alias("games"), F.sum("success").alias("successes")
    )
    totals = {
        f"{group_col}_prior_games": col("games"),
        "prior_successes": col("successes"),
    }
    cumulative_df = running_totals(
        materialize(daily_df), [group_col], [col("release_day")], totals
    )
    rate = try_divide("prior_successes", f"{group_col}_prior_games").alias(
        f"{group_col}_rate"
    )
    return LookupTable(
        cumulative_df.select(*keys, f"{group_col}_prior_games", rate), keys
    )


def compute_point_in_time_track_records(games: DataFrame) -> DataFrame:
    """Compute track records and the fallback rate from strictly earlier days, for games with a release date."""
    releases_df = materialize(
        select_releases(games).withColumn("market", lit(0))
    ).where(col("release_day") != MISSING_RELEASE_DAY)
    track_records_df = releases_df
    for prior_stats in run_in_parallel(
        games.sparkSession,
        [partial(_compute_prior_day_stats, releases_df, g) for g in (*ROLES, "market")],
    ):
        track_records_df = prior_stats.join_to(
            track_records_df, ["appid"], basis=releases_df
        )
    return track_records_df.select(
        "appid",
        *[f"{role}_prior_games" for role in ROLES],
        *[
            coalesce(f"{role}_rate", "market_rate").alias(f"{role}_rate")
            for role in ROLES
        ],
        "market_rate",
    )
