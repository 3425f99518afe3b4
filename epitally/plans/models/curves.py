"""Compare and cluster countries by the shape of their weekly case curves, independent of scale."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from epitally.functions import utc
from epitally.operators import series
from epitally.operators.neighbours import nearest_neighbours
from epitally.sources.inputs import read_table
from epitally.sources.workspace import materialize

# K-means initialization steps per attempt. The fit is retried with more steps only if a cluster is
# empty, which can happen with very few curves.
_SEEDING_PASSES = (2, 5, 8)


def build_normalized_curves(reports: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Materialize an L2-normalized ``curve`` per country with at least ``min_weeks`` positive weeks.

    A curve has one element for every week in which any country had cases. Missing and negative
    weekly sums are treated as 0.
    """
    positive_weeks = series.window_cases(reports, utc.WEEK_DAYS, "cases").filter(
        "cases > 0"
    )
    all_weeks = positive_weeks.agg(sort_array(collect_set("window_start"))).scalar()
    curves = (
        positive_weeks.groupBy("country_code")
        .agg(
            map_from_entries(collect_list(struct("window_start", "cases"))).alias(
                "cases"
            ),
            sqrt(F.sum(F.pow("cases", 2))).alias("length"),
        )
        .filter(size("cases") >= min_weeks)
        .withColumn("weeks", all_weeks)
        .selectExpr(
            "country_code",
            "transform(weeks, week -> coalesce(cases[week], 0) / length) AS curve",
        )
    )
    return materialize(curves, "curves")


def find_nearest_neighbors(curves: DataFrame, k: int = 5) -> DataFrame:
    """Find each normalized curve's approximate ``k`` nearest neighbors by cosine similarity."""
    return nearest_neighbours(curves.toDF("id", "vector"), k).selectExpr(
        "id AS country_code", "place", "neighbour AS neighbour_code", "similarity"
    )


def assign_clusters(curves: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each normalized curve's k-means cluster and its distance to the centroid."""
    if curves.isEmpty():
        return curves.selectExpr("country_code", "0 AS cluster_id", "0D AS distance")
    features_df = curves.withColumn("features", array_to_vector("curve"))
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    for seed, init_steps in enumerate(_SEEDING_PASSES):
        # The default block solver fails when there are fewer distinct curves than clusters.
        kmeans = KMeans(
            k=num_clusters,
            initSteps=init_steps,
            maxIter=100,
            tol=1e-3,
            seed=seed,
            solver="row",
        )
        assignments = kmeans.fit(features_df).transform(features_df)
        centroids = assignments.groupBy("prediction").agg(centroid)
        if centroids.count() == num_clusters:
            break
    return assignments.join(broadcast(centroids), "prediction").select(
        "country_code",
        col("prediction").alias("cluster_id"),
        _euclidean_distance("curve", "mean").alias("distance"),
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def similar_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, find the five others with the most similar normalized weekly case curves."""
    return find_nearest_neighbors(
        build_normalized_curves(read_table(spark, data_dir, "country_reports"))
    )


def cluster_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into six clusters by curve shape, as an alternative to continents."""
    return assign_clusters(
        build_normalized_curves(read_table(spark, data_dir, "country_reports"))
    )
