"""Dashboard jobs. Each reads its tables from ``data_dir``; those that write output take an ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from launchodds.dashboard import panels
from launchodds.dashboard.views import Dashboard
from launchodds.sources.output import Output
from launchodds.sources.tables import read_games, read_table


def _load_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    return Dashboard(
        read_games(spark, data_dir), read_table(spark, data_dir, "dashboard_views")
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the KPIs of every logged view, and write the available filter options."""
    dashboard = _load_dashboard(spark, data_dir)
    Output(spark, output_dir).json(
        "filter_choices", dashboard.filter_choices().first().asDict()
    )
    return panels.compute_kpis(dashboard)


def dashboard_genre_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every view's genres by success rate and compare them with the view's average."""
    return panels.compute_genre_rates(_load_dashboard(spark, data_dir))


def dashboard_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every view's release volume and success rate by year."""
    return panels.compute_year_trend(_load_dashboard(spark, data_dir))


def dashboard_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, for every view, the prices of successful and unsuccessful paid games."""
    return panels.compute_price_histogram(_load_dashboard(spark, data_dir))
