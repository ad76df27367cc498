"""Cluster price areas by their seasonal reservoir fill profile using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from tailrace.concurrency import map_concurrently
from tailrace.functions import exact
from tailrace.functions.dates import WEEKS_IN_YEAR
from tailrace.models.staging import PERCENT_PLACES
from tailrace.sources.scratch import materialize

NUM_REGIMES = 4

# k-means converges to a local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 200
# A run has converged when no centroid moves by more than this many percentage points.
_TOLERANCE = 0.01


def build_seasonal_profiles(reservoir_weeks: DataFrame) -> DataFrame:
    """Build an array of mean fill for weeks 1 to 52 per area, dropping areas with missing weeks."""
    valid_df = reservoir_weeks.filter(
        col("fill_pct").isNotNull() & col("iso_week").between(1, WEEKS_IN_YEAR)
    )
    mean_fill = exact.unrounded_mean("fill_pct", PERCENT_PLACES)
    sorted_weeks = sort_array(collect_list(struct("iso_week", "fill")))
    return (
        valid_df.groupBy("el_area", "iso_week")
        .agg(count("*").alias("rows"), mean_fill.alias("fill"))
        .groupBy("el_area")
        .agg(F.sum("rows").alias("observations"), sorted_weeks["fill"].alias("profile"))
        .filter(F.size("profile") == WEEKS_IN_YEAR)
    )


def cluster_regimes(
    reservoir_weeks: DataFrame, num_regimes: int = NUM_REGIMES
) -> DataFrame:
    """Return each area's cluster, labelled by its minimum ``el_area``, and distance to the centroid."""
    profiles_df = materialize(build_seasonal_profiles(reservoir_weeks))
    assigned_df = _assign_clusters(
        profiles_df.withColumn("features", array_to_vector("profile")), num_regimes
    )
    weekly_means = [avg(col("profile")[week]) for week in range(WEEKS_IN_YEAR)]
    centroids_df = assigned_df.groupBy("prediction").agg(
        F.min("el_area").alias("cluster"), array(weekly_means).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # There are at most ``num_regimes`` centroids, so they are always small enough to broadcast.
    return assigned_df.join(broadcast(centroids_df), "prediction").select(
        "el_area", "observations", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles_df: DataFrame, num_regimes: int) -> DataFrame:
    """Add a ``prediction`` column that identifies each row's cluster."""
    if profiles_df.select("profile").distinct().count() <= num_regimes:
        return profiles_df.withColumn("prediction", col("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_regimes, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        ).fit(profiles_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return num_regimes - non_empty_clusters, model.summary.trainingCost

    best_model = min(
        map_concurrently(profiles_df.sparkSession, fit_kmeans, _SEEDS),
        key=selection_key,
    )
    return best_model.transform(profiles_df)
