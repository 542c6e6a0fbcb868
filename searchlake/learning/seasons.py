"""Seasonal clustering of search queries, using k-means on each query's share of rows per calendar month."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.report.slices import (
    TRANSLATED_COLUMN,
    filter_valid_dates,
    filter_text_searches,
)
from searchlake.workspace import materialize

MONTHS = range(1, 13)
MIN_REPORT_ROWS = 5
MAX_ITERATIONS = 1000
# K-means has converged once no centroid moves further than this. Each profile's shares sum to 1.
TOLERANCE = 0.001


def cluster_seasons(
    report: DataFrame,
    n_clusters: int,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return (search_query_translated, report_rows, cluster, distance), with the squared distance to the centroid.

    Raises RuntimeError if k-means does not converge before reaching `max_iterations`.
    """
    row_count = F.count("*")
    profile = F.array(
        *[F.count_if(F.month("search_day") == month) / row_count for month in MONTHS]
    )
    query_stats = (
        filter_valid_dates(filter_text_searches(report))
        .groupBy(TRANSLATED_COLUMN)
        .agg(row_count.alias("report_rows"), profile.alias("profile"))
    )
    profiles = materialize(query_stats.filter(F.col("report_rows") >= MIN_REPORT_ROWS))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", F.lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector(F.col("profile")))
        kmeans = KMeans(
            predictionCol="cluster",
            k=n_clusters,
            maxIter=max_iterations,
            tol=TOLERANCE,
            seed=seed,
        )
        model = kmeans.fit(features)
        if model.summary.numIter >= max_iterations:
            raise RuntimeError(
                f"the clusters have not settled after {max_iterations} iterations"
            )
        assignments = model.transform(features)

    # The model's centroids lag the final assignments by one iteration, so recompute them (one row per cluster).
    centroid = F.array(*[F.avg(F.element_at("profile", month)) for month in MONTHS])
    centroids = F.broadcast(
        assignments.groupBy("cluster").agg(centroid.alias("centre"))
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(centroids, "cluster").select(
        TRANSLATED_COLUMN, "report_rows", "cluster", distance.alias("distance")
    )
