"""Market segmentation using k-means on price, review count, peak concurrent players and tag count."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    log1p,
    row_number,
    sqrt,
    when,
)

from launchodds.catalog.labels import review_total
from launchodds.features.table import compute_game_features
from launchodds.operators.layout import repartition_deterministically
from launchodds.operators.small import materialize_small
from launchodds.session import SEED, run_in_parallel
from launchodds.sources.scratch import materialize

CLUSTERING_FEATURES = ("price", "reviews", "players", "tags")


def _clipped_log1p(value: Column) -> Column:
    return log1p(greatest(value, lit(0)))


def _exact_mean(value: Column) -> Column:
    """Compute the mean in decimal arithmetic, so the result is independent of summation order and partitioning."""
    return avg(value.cast("decimal(26, 18)")).cast("double")


def build_clustering_features(games: DataFrame) -> DataFrame:
    """Compute the four standardised clustering features for each game."""
    unscaled = materialize(
        compute_game_features(
            games, ["price", "peak_ccu", "tag_count"], total=review_total()
        ).select(
            "appid",
            "success",
            _clipped_log1p(col("price")).alias("price"),
            _clipped_log1p(col("total")).alias("reviews"),
            _clipped_log1p(col("peak_ccu")).alias("players"),
            col("tag_count").cast("double").alias("tags"),
        )
    )
    means = unscaled.agg(
        *[_exact_mean(col(name)) for name in CLUSTERING_FEATURES]
    ).first()
    centred = unscaled.withColumns(
        {
            name: col(name) - mean
            for name, mean in zip(CLUSTERING_FEATURES, means, strict=True)
        }
    )
    variances = centred.agg(
        *[
            when(F.min(name) < F.max(name), _exact_mean(col(name) ** 2))
            for name in CLUSTERING_FEATURES
        ]
    ).first()
    scaled = [
        col(name) / variance**0.5 if variance else lit(0.0)
        for name, variance in zip(CLUSTERING_FEATURES, variances, strict=True)
    ]
    return centred.withColumns(dict(zip(CLUSTERING_FEATURES, scaled, strict=True)))


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, restarts: int, seed: int
) -> KMeansModel:
    """Fit k-means ``restarts`` times on distinct points weighted by game count, and return the lowest-cost model."""
    point_counts = repartition_deterministically(
        materialize(points.groupBy(*CLUSTERING_FEATURES).count()),
        CLUSTERING_FEATURES,
        min_rows=10_000,
    )
    weighted_points = point_counts.select(
        array_to_vector(array(*CLUSTERING_FEATURES)).alias("features"), "count"
    ).persist()

    def fit_model(attempt: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            solver="row",
            initSteps=4,
            maxIter=300,
            tol=2e-3,
        )
        return kmeans.setSeed(seed + attempt).fit(weighted_points)

    try:
        models = run_in_parallel(
            points.sparkSession,
            [partial(fit_model, attempt) for attempt in range(restarts)],
        )
    finally:
        weighted_points.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_market(
    games: DataFrame, num_segments: int = 5, restarts: int = 4, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return each game's segment and distance to its centroid, and each segment's size, centroid and success rate.

    Segments are numbered from 1 in descending order of size.
    """
    points = build_clustering_features(games)
    if points.isEmpty():
        clustered = points.withColumn("prediction", lit(0))
    else:
        model = _fit_best_kmeans(points, num_segments, restarts, seed)
        clustered = model.transform(
            points.withColumn("features", array_to_vector(array(*CLUSTERING_FEATURES)))
        )
    cluster_stats = clustered.groupBy("prediction").agg(
        count("*").alias("games"),
        F.min("appid").alias("first_appid"),
        *[avg(name).alias(f"centre_{name}") for name in CLUSTERING_FEATURES],
        avg("success").alias("success_rate"),
    )
    segment_id = row_number().over(Window.orderBy(desc("games"), "first_appid"))
    centroids = materialize_small(
        cluster_stats.select(segment_id.alias("segment"), "*").drop("first_appid")
    )
    distance = sqrt(
        sum((col(name) - col(f"centre_{name}")) ** 2 for name in CLUSTERING_FEATURES)
    )
    assignments = clustered.join(broadcast(centroids), "prediction").select(
        "appid", "segment", distance.alias("distance")
    )
    return assignments, centroids.drop("prediction")
