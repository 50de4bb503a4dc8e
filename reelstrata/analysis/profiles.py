"""Frequent itemset analysis of the traits associated with highly rated films."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    lit,
    size,
    transform,
    try_divide,
)

from reelstrata.functions.statistics import (
    EXACT_SUM_TYPE,
    to_exact_decimal,
    rounded_ratio,
)
from reelstrata.operators.itemsets import find_frequent_itemsets
from reelstrata.operators.joins import lookup
from reelstrata.plans.catalogue import Catalogue
from reelstrata.settings import Settings
from reelstrata.sources.scratch import materialize


def high_rating_profiles(
    catalogue: Catalogue, min_films: int = 50, rating_threshold: float = 7.0
) -> DataFrame:
    """Summarize ratings for each set of traits shared by at least `min_films` relevant films.

    Traits are genres, decade, runtime band, popularity band and having a prolific director.
    `lift` is the set's share of highly rated films divided by the share among all relevant films.
    """
    catalogue = catalogue.with_rated_stored("genres", "decade", "runtime_minutes")
    rating = col("average_rating")
    is_high = (rating >= rating_threshold).cast("int")
    baskets = catalogue.relevant.join(
        _films_by_prolific_directors(catalogue), "tconst", "left"
    ).select(
        _build_traits_array(catalogue.settings).alias("items"),
        is_high.alias("n_high"),
        to_exact_decimal(rating).alias("total"),
    )
    baseline_share = catalogue.relevant.agg(avg(is_high)).scalar()
    n_movies = col("n_rows")
    return find_frequent_itemsets(baskets, min_films, ["n_high", "total"]).select(
        array_join("items", ",").alias("profile"),
        size("items").alias("n_traits"),
        n_movies.alias("n_movies"),
        "n_high",
        rounded_ratio(col("total").cast(EXACT_SUM_TYPE), n_movies).alias("avg_rating"),
        try_divide(col("n_high") / n_movies, baseline_share).alias("lift"),
    )


def _films_by_prolific_directors(catalogue: Catalogue) -> DataFrame:
    credits = materialize(catalogue.per_director(catalogue.relevant.select("tconst")))
    film_counts = credits.groupBy("nconst").count()
    prolific = film_counts.filter(col("count") >= catalogue.settings.prolific_films)
    films = lookup(credits, prolific, "nconst", "left_semi").select("tconst").distinct()
    return films.withColumn("director", lit("prolific"))


def _build_traits_array(settings: Settings) -> Column:
    scalar_traits = {
        "decade:": col("decade").cast("string"),
        "runtime:": settings.runtime_bands.label(col("runtime_minutes")),
        "votes:": settings.vote_bands.label(col("num_votes")),
        "director:": col("director"),
    }
    non_null_traits = array_compact(
        array(*[concat(lit(prefix), scalar_traits[prefix]) for prefix in scalar_traits])
    )
    genres = transform("genres", lambda genre: concat(lit("genre:"), genre))
    return coalesce(concat(non_null_traits, genres), non_null_traits)
