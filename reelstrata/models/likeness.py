"""Film similarity: k-means clustering and nearest-neighbour search."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from reelstrata.functions.statistics import has_multiple_values
from reelstrata.models.features import filter_known_year_and_runtime
from reelstrata.operators.joins import lookup
from reelstrata.operators.neighbours import nearest_neighbours
from reelstrata.plans.catalogue import Catalogue
from reelstrata.sources.scratch import materialize


def cluster_films(
    catalogue: Catalogue, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster relevant films with k-means on standardised rating, popularity, runtime and year.

    `distance` is the Euclidean distance from a film to its cluster centroid.
    """
    feature_cols = ["average_rating", "log_votes", "runtime_minutes", "start_year"]
    films = filter_known_year_and_runtime(catalogue.relevant).withColumn(
        "log_votes", log1p("num_votes")
    )
    films = materialize(films.select("tconst", *feature_cols))
    feature_stats = films.agg(
        *[_mean_and_stddev(name).alias(name) for name in feature_cols]
    ).first()

    def standardise(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    points = films.withColumns({name: standardise(name) for name in feature_cols})
    points = points.withColumn("features", array_to_vector(array(*feature_cols)))
    if any(stddev for _, stddev in feature_stats):
        k_means = KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
        )
        points = k_means.fit(points).transform(points)
    else:
        points = points.withColumn("segment", lit(0))
    centroids = points.groupBy("segment").agg(
        *[avg(name).alias(f"mean_{name}") for name in feature_cols]
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in feature_cols)
    )
    # Safe to broadcast: one row per cluster, regardless of the number of films.
    with_centroids = points.join(broadcast(centroids), "segment")
    return with_centroids.select("tconst", "segment", distance.alias("distance"))


def find_similar_films(catalogue: Catalogue, k: int = 5) -> DataFrame:
    """Find the `k` nearest neighbours of each relevant film, for use as rating peers.

    Ten years, thirty minutes, a factor of e in votes and one unshared genre each count as one unit
    of distance. The search is approximate, but the reported distances are exact.
    """
    features = {
        "era": col("start_year") / 10,
        "length": col("runtime_minutes") / 30,
        "popularity": log1p("num_votes"),
    }
    point_cols = features | {"id": col("tconst"), "tags": coalesce("genres", array())}
    points = filter_known_year_and_runtime(catalogue.relevant).withColumns(point_cols)
    return nearest_neighbours(points, list(features), k).select(
        col("id").alias("tconst"),
        "place",
        col("neighbour").alias("similar_tconst"),
        "distance",
    )


def compare_rating_to_peers(
    catalogue: Catalogue, similar_films: DataFrame
) -> DataFrame:
    """Compute each film's rating minus the mean rating of its peers from `find_similar_films`."""
    ratings = catalogue.ratings.select("tconst", "average_rating")
    peer_stats = (
        lookup(
            similar_films,
            ratings.toDF("similar_tconst", "peer_rating"),
            "similar_tconst",
        )
        .groupBy("tconst")
        .agg(count("*").alias("n_peers"), avg("peer_rating").alias("peer_rating"))
    )
    return ratings.join(peer_stats, "tconst").withColumn(
        "rating_lead", col("average_rating") - col("peer_rating")
    )


def _mean_and_stddev(col_name: str) -> Column:
    """Return the mean and population standard deviation. The latter is null for a constant."""
    return struct(
        avg(col_name), when(has_multiple_values(col(col_name)), stddev_pop(col_name))
    )
