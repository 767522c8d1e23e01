"""Labour market segmentation: cluster departments by the sector mix of their offers."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, expr, lit, sort_array

from offerhouse.models.staging import get_current_offers, join_location
from offerhouse.operators.reuse import checkpoint
from offerhouse.session import run_concurrently

N_INITIALIZATIONS = 4


def _sector_profiles(
    source: DataFrame, postal: DataFrame, min_offers: int
) -> DataFrame:
    """Compute each department's ``shares`` array, with one entry per observed sector code."""
    offers = get_current_offers(source, "workplace_postal_code", "activity_sector_code")
    counts = checkpoint(
        join_location(offers, postal, "department_code")
        .selectExpr("department_code", "activity_sector_code AS sector")
        .dropna()
        .groupBy("department_code", "sector")
        .count()
    )
    return (
        counts.groupBy("department_code")
        .agg(
            F.sum("count").alias("n_offers"),
            expr("map_from_entries(collect_list(struct(sector, count))) AS counts"),
        )
        .filter(col("n_offers") >= min_offers)
        .withColumn("sectors", counts.agg(sort_array(collect_set("sector"))).scalar())
        .selectExpr(
            "department_code",
            "n_offers",
            "transform(sectors, sector -> coalesce(counts[sector], 0) / n_offers) AS shares",
        )
    )


def _fit_best_kmeans(features_df: DataFrame, n_segments: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model.

    A single initialization often converges on a few outlier departments.
    """

    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles fewer distinct profiles than segments.
        return KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.0, solver="row").fit(
            features_df
        )

    models = run_concurrently(
        features_df.sparkSession,
        *(partial(fit, seed) for seed in range(N_INITIALIZATIONS)),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def department_segments(
    source: DataFrame, postal: DataFrame, n_segments: int = 6, min_offers: int = 10
) -> DataFrame:
    """Assign each department to a segment and compute its distance to the segment centroid."""
    # Sort so that the same profiles always produce the same initial centroids.
    profiles = checkpoint(
        _sector_profiles(source, postal, min_offers).orderBy("department_code")
    )
    if profiles.isEmpty():
        predictions = profiles.withColumn("prediction", lit(0))
    else:
        features_df = profiles.withColumn("features", array_to_vector(col("shares")))
        predictions = _fit_best_kmeans(features_df, n_segments).transform(features_df)
    centroid = avg("share").over(Window.partitionBy("segment", "sector_no"))
    return (
        predictions.selectExpr(
            "department_code",
            "n_offers",
            "bigint(prediction) AS segment",
            "posexplode(shares) AS (sector_no, share)",
        )
        .withColumn("gap", col("share") - centroid)
        .groupBy("department_code", "n_offers", "segment")
        .agg(expr("sqrt(sum(gap * gap)) AS centre_distance"))
    )
