"""Cluster series by their recent shape, using k-means on standardised values."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from quarterhouse.functions.periods import QUARTER_COLUMNS
from quarterhouse.session import checkpoint_rows

_MAX_ITERATIONS = 300
# Iteration stops when no centroid moves further than this. For scale, a shape of n quarters has L2 norm sqrt(n).
_CONVERGENCE_TOLERANCE = 0.01


def compute_shapes(
    complete_years: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the z-scored ``shape`` of every non-constant series that has all quarters in the year range."""
    year_struct = struct("year", array(*QUARTER_COLUMNS.values()).alias("values"))
    trajectories = (
        complete_years.where(col("year").between(first_year, last_year))
        .groupBy("series_id")
        .agg(flatten(sort_array(collect_list(year_struct))["values"]).alias("path"))
        .withColumns({"low": array_min("path"), "high": array_max("path")})
    )
    num_quarters = 4 * (last_year - first_year + 1)
    low = col("low")
    high = col("high")
    # Min-max scale first so that squaring very large or very small values does not overflow or underflow.
    return (
        trajectories.where((array_size("path") == num_quarters) & (low < high))
        .withColumn(
            "path", transform("path", lambda value: (value - low) / (high - low))
        )
        .withColumn("mean", _array_sum(col("path")) / num_quarters)
        .withColumn(
            "path",
            zip_with(
                "path",
                array_repeat("mean", num_quarters),
                lambda value, mean: value - mean,
            ),
        )
        .withColumn(
            "deviation",
            sqrt(
                _array_sum(transform("path", lambda value: value * value))
                / num_quarters
            ),
        )
        .select(
            "series_id",
            zip_with("path", array_repeat("deviation", num_quarters), try_divide).alias(
                "shape"
            ),
        )
    )


def cluster_shapes(
    series_shapes: DataFrame, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Assign each series a ``cluster`` and compute its Euclidean ``distance`` to the cluster centroid."""
    series_shapes = checkpoint_rows(series_shapes).withColumn(
        "features", array_to_vector(col("shape"))
    )
    if series_shapes.isEmpty():
        return series_shapes.select(
            "series_id", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    # Spark's block solver fails when there are fewer distinct shapes than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        solver="row",
    )
    assignments = (
        k_means.setPredictionCol("cluster").fit(series_shapes).transform(series_shapes)
    )
    means = (
        assignments.select("cluster", posexplode("shape"))
        .groupBy("cluster", "pos")
        .agg(avg("col").alias("mean"))
    )
    centroid = sort_array(collect_list(struct("pos", "mean")))["mean"]
    centroids = means.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "shape", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    # Safe to broadcast: one row per cluster, regardless of the number of series.
    with_centroids = assignments.join(broadcast(centroids), "cluster")
    return with_centroids.select(
        "series_id", "cluster", sqrt(_array_sum(squared_diffs)).alias("distance")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
