"""Market segmentation using k-means clustering on budget, revenue, rating and popularity."""

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.columns import alias_columns
from reelwright.functions.numbers import has_multiple_values
from reelwright.models.trend import has_plausible_money
from reelwright.workspace import Staged

log = logging.getLogger(__name__)

SEGMENTS = 6


def segment_films(
    films: DataFrame, segments: int = SEGMENTS, seed: int = 42
) -> DataFrame:
    """Assign each film a zero-based ``segment`` from four standardized features. Logs cluster sizes and centroids."""
    features = {
        "log_budget": F.log("budget_musd"),
        "log_revenue": F.log("revenue_musd"),
        "rating": F.col("vote_average"),
        "log_popularity": F.log("popularity"),
    }
    eligible_films = films.filter(
        has_plausible_money() & F.isnotnull("vote_average") & (F.col("popularity") > 0)
    )
    points = Staged(
        eligible_films.select("id", *alias_columns(features)),
        **{f"{feature}_mean": F.avg(feature) for feature in features},
        **{
            f"{feature}_spread": F.when(
                has_multiple_values(feature), F.stddev_pop(feature)
            )
            for feature in features
        },
    )
    stddevs = {feature: points.metrics[f"{feature}_spread"] for feature in features}
    # Drop features without a finite, nonzero standard deviation. This is equivalent to scaling them to 0.
    scaling_stats = {
        feature: (points.metrics[f"{feature}_mean"], stddev)
        for feature, stddev in stddevs.items()
        if stddev and math.isfinite(stddev)
    }
    if not scaling_stats:
        log.warning("Nothing to segment: the %d films don't differ", points.count)
        return points.rows.select("id", F.lit(0).alias("segment"))

    scaled = F.array(
        *(
            (F.col(feature) - mean) / stddev
            for feature, (mean, stddev) in scaling_stats.items()
        )
    )
    vectors = points.rows.select("id", array_to_vector(scaled).alias("features"))
    model = KMeans(
        k=segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(vectors)
    for segment_id, (size, centroid) in enumerate(
        zip(model.summary.clusterSizes, model.clusterCenters())
    ):
        centroid_summary = ", ".join(
            f"{feature} {mean + stddev * z:.2f}"
            for z, (feature, (mean, stddev)) in zip(centroid, scaling_stats.items())
        )
        log.info("Segment %d: %d films around %s", segment_id, size, centroid_summary)
    return model.transform(vectors).select("id", "segment")


def film_segments(
    spark: SparkSession, data_dir: str, segments: int = SEGMENTS
) -> DataFrame:
    """Group films into market segments by budget, revenue, rating and popularity."""
    return segment_films(
        load_films(
            spark, data_dir, "budget_musd", "revenue_musd", "vote_average", "popularity"
        ),
        segments,
    )
