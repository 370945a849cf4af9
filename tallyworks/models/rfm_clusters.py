"""Cluster payers by recency, frequency and monetary value, as an alternative to tertiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    floor,
    lit,
)

from tallyworks.session import run_in_parallel
from tallyworks.workspace import checkpoint

# Counts and amounts are long-tailed, so they are log-transformed before clustering.
FEATURE_EXPRESSIONS = (
    "double(recency)",
    "ln(frequency)",
    "ln(1 + greatest(monetary, 0))",
)

# Grid cell width in standard deviations. Payers in a cell form one weighted point for k-means.
GRID_STEP = 0.05

NUM_INITIALISATIONS = 4


def rfm_clusters(rfm_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add ``cluster_id`` to the ``rfm_metrics`` output; 0 is the highest-spending cluster.

    K-means runs on the non-empty cells of a fine grid, whose count levels off as the number of
    payers grows. The lowest-cost model of several initialisations is selected, and each payer is
    then assigned to the centroid nearest to their own feature vector.
    """
    rfm_df = checkpoint(rfm_df)
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster_id", lit(0))
    features = _standardise_features(rfm_df)
    grid_df = checkpoint(
        rfm_df.groupBy(*(floor(feature / GRID_STEP) for feature in features))
        .agg(array(*map(avg, features)).alias("centre"), count("*").alias("payers"))
        .select(array_to_vector("centre").alias("features"), "payers")
    )
    centroids = sorted(
        _fit_centroids(grid_df, num_clusters), key=lambda centroid: -centroid[-1]
    )
    distances = array(
        *(_squared_distance(features, centroid) for centroid in centroids)
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    return rfm_df.withColumn("distances", distances).select(
        *rfm_df.columns, nearest_index.cast("int").alias("cluster_id")
    )


def _fit_centroids(grid_df: DataFrame, num_clusters: int) -> list[list[float]]:
    first_cells = grid_df.take(num_clusters + 1)
    if len(first_cells) <= num_clusters:
        return [cell.features.toArray().tolist() for cell in first_cells]

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="payers", seed=seed, maxIter=100, tol=2e-3
        ).fit(grid_df)

    models = run_in_parallel(
        grid_df.sparkSession, fit_kmeans, range(NUM_INITIALISATIONS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _standardise_features(rfm_df: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    feature_stats = rfm_df.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in FEATURE_EXPRESSIONS
        )
    ).first()
    return [
        (F.expr(expr) - mean) / stddev if has_variance else lit(0.0)
        for expr, (mean, stddev, has_variance) in zip(
            FEATURE_EXPRESSIONS, feature_stats
        )
    ]


def _squared_distance(features: list[Column], centroid: list[float]) -> Column:
    return sum(
        (feature - coordinate) ** 2 for feature, coordinate in zip(features, centroid)
    )
