"""Top-k film rankings and percentile ranks within each decade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide

from reelstrata.functions.statistics import (
    EXACT_SUM_TYPE,
    to_exact_decimal,
    rounded_ratio,
)
from reelstrata.operators.joins import lookup
from reelstrata.operators.keys import top_per_key, top_rows
from reelstrata.operators.ranks import cumulative_counts
from reelstrata.plans.catalogue import Catalogue, explode_genres
from reelstrata.sources.scratch import materialize

_RANKING_COLUMNS = ("tconst", "primary_title", "average_rating", "num_votes")


def top_films_per_genre(catalogue: Catalogue, k: int = 10) -> DataFrame:
    """Return the `k` highest-rated relevant films per genre.

    Ties are broken by most votes, then lowest `tconst`.
    """
    films = explode_genres(catalogue.relevant).select("genre", *_RANKING_COLUMNS)
    order = [desc("average_rating"), desc("num_votes"), "tconst"]
    return top_per_key(films, ["genre"], order, k).select(
        "genre", "place", *_RANKING_COLUMNS
    )


def top_films_damped(
    catalogue: Catalogue, k: int = 250, prior_votes: int = 1000
) -> DataFrame:
    """Return the top `k` of all rated films by Bayesian average rating.

    Each film gets `prior_votes` extra votes at the global mean. This shrinks ratings with few votes
    towards the mean instead of excluding them with a minimum vote threshold.
    """
    films = catalogue.rated.select(*_RANKING_COLUMNS)
    rating = col("average_rating")
    votes = col("num_votes").cast("double")
    global_mean = films.agg(
        try_divide(F.sum(to_exact_decimal(rating)).cast("double"), count("*"))
    ).scalar()
    damped_rating = (votes * rating + prior_votes * global_mean) / (votes + prior_votes)
    order = [desc("damped_rating"), "tconst"]
    return top_rows(films.withColumn("damped_rating", damped_rating), order, k)


def film_standing_in_decade(catalogue: Catalogue) -> DataFrame:
    """For each relevant film, compute its decade's mean rating and share of lower-rated films."""
    key_cols = ["decade", "average_rating"]
    films = materialize(
        catalogue.relevant.select("tconst", *key_cols).dropna(subset="decade")
    )
    counts = films.groupBy(*key_cols).agg(
        count("*").alias("n"),
        F.sum(to_exact_decimal(col("average_rating"))).alias("rating"),
    )
    mean = rounded_ratio(col("rating_total").cast(EXACT_SUM_TYPE), col("n_total"))
    ranks = cumulative_counts(
        counts, ["decade"], "average_rating", {"rating": col("rating")}
    )
    ranks = ranks.select(
        *key_cols,
        col("n_total").alias("n_peers"),
        (col("n_before") / col("n_total")).alias("share_below"),
        mean.alias("decade_rating"),
    )
    return lookup(films, ranks, key_cols).select("tconst", *ranks.columns)
