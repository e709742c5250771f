"""Segment shoppers by activity level and cart and purchase behavior."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, expr, lit

from millrace.plans.shoppers.sessions import IS_PURCHASE
from millrace.storage.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = ("log10(event_count)", "cart_share", "purchase_share")
# K-means can converge to a poor local optimum. Restart it while the within-cluster variance
# exceeds this fraction of the total variance.
ACCEPTED_VARIANCE = 0.45


def compute_shopper_features(events: DataFrame) -> DataFrame:
    """Compute each shopper's event count and the fractions of those events that are cart actions and purchases."""
    by_shopper = events.filter("user_id IS NOT NULL").groupBy("user_id")
    return by_shopper.agg(
        expr("count(*) AS event_count"),
        expr("count_if(startswith(user_action, 'cart')) / count(*) AS cart_share"),
        expr(f"count_if({IS_PURCHASE}) / count(*) AS purchase_share"),
    )


def segment_shoppers(
    events: DataFrame, segments: int = 4, max_starts: int = 8
) -> DataFrame:
    """Return each shopper's features and k-means ``segment``. Segments are numbered from least to most active.

    If none of the ``max_starts`` runs meets ``ACCEPTED_VARIANCE``, log a warning and use the best model.
    """
    shoppers = materialize(compute_shopper_features(events))
    stats = (f"array(avg({feature}), stddev_pop({feature}))" for feature in FEATURES)
    shopper_count, *stats = shoppers.selectExpr("count(*)", *stats).first()
    scaled_cols = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(FEATURES, stats)
        if stddev
    ]
    if not scaled_cols:
        return shoppers.withColumn("segment", lit(0))

    # Most shoppers have duplicate feature vectors, so weighted distinct points give k-means far fewer rows to process.
    points = shoppers.groupBy(array(*scaled_cols).alias("point")).count()
    points = materialize(points).withColumn("point", array_to_vector("point"))
    model = _fit_best_kmeans(
        points, segments, shopper_count * len(scaled_cols), max_starts
    )
    return shoppers.withColumn(
        "segment",
        _find_nearest_centroid(
            scaled_cols, sorted(c.tolist() for c in model.clusterCenters())
        ),
    )


def _fit_best_kmeans(
    points: DataFrame, segments: int, total_sum_of_squares: float, max_starts: int
) -> KMeansModel:
    models_by_cost = {}
    for seed in range(max_starts):
        model = KMeans(
            k=segments, seed=seed, tol=0.01, featuresCol="point", weightCol="count"
        ).fit(points)
        models_by_cost[model.summary.trainingCost / total_sum_of_squares] = model
        if min(models_by_cost) <= ACCEPTED_VARIANCE:
            return model
    logger.warning(
        "The segments are loose: the best of %s starts leaves %.2f of the variance",
        max_starts,
        min(models_by_cost),
    )
    return models_by_cost[min(models_by_cost)]


def _find_nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(point, centroid))
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
