"""Cluster municipalities by benefit dependence, wealth and education."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import YEAR_KEY
from munipanel.models.linear import DEVELOPMENT_MEASURES
from munipanel.operators.moments import filter_complete_rows, compute_moments
from munipanel.sources.scratch import materialize

NUM_CLUSTERS = 5

# k-means can converge to a poor local optimum. Restart with the next seed if a cluster is
# empty or the fraction of unexplained variance exceeds this threshold.
SEEDS = (1, 2, 3, 4, 5)
MAX_UNEXPLAINED_VARIANCE = 0.45

# Raise an error if the centroids have not converged after this many iterations.
MAX_ITERATIONS = 2000


def municipality_types(table: DataFrame, groups: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster municipalities with k-means on their latest complete year's standardised measures."""
    latest_df = materialize(
        filter_complete_rows(table, DEVELOPMENT_MEASURES)
        .groupBy("id_municipio")
        .agg(F.max(F.struct("ano", "mes", *DEVELOPMENT_MEASURES)).alias("latest"))
        .select("id_municipio", "latest.*")
    )
    measure_cols = [F.col(name) for name in DEVELOPMENT_MEASURES]
    moments = compute_moments(latest_df, measure_cols)
    if moments is None or not moments.varies.any():
        return latest_df.select(*YEAR_KEY, F.lit(0).alias("grupo"))

    features_df = latest_df.withColumn(
        "features", array_to_vector(F.array(*moments.standardised(measure_cols)))
    )
    total_sum_squares = moments.count * int(moments.varies.sum())
    return (
        _fit_best_model(features_df, groups, total_sum_squares)
        .transform(features_df)
        .select(*YEAR_KEY, "grupo")
    )


def _fit_best_model(
    features_df: DataFrame, groups: int, total_sum_squares: float
) -> KMeansModel:
    candidates = []
    for seed in SEEDS:
        k_means = KMeans(
            k=groups, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="grupo"
        )
        model = k_means.fit(features_df)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the groups still changed after {MAX_ITERATIONS} iterations"
            )
        num_empty_clusters = groups - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_ratio = model.summary.trainingCost / total_sum_squares
        if num_empty_clusters == 0 and unexplained_ratio <= MAX_UNEXPLAINED_VARIANCE:
            return model
        candidates.append((num_empty_clusters, unexplained_ratio, seed, model))
    return min(candidates)[-1]
