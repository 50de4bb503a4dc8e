"""Genre analyses and robustness checks for the genre ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    log1p,
    posexplode,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from reelstrata.functions.statistics import (
    to_exact_decimal,
    sum_exact_partials,
    pearson,
    rounded_ratio,
)
from reelstrata.operators.bootstrap import bootstrap_means
from reelstrata.plans.catalogue import Catalogue, explode_genres
from reelstrata.sources.scratch import materialize


def grain(by_genre: Column, by_decade: Column) -> Column:
    """Label the aggregation level of a row in a genre-by-decade cube."""
    return (
        when(by_genre & by_decade, "genre_decade")
        .when(by_genre, "genre")
        .when(by_decade, "decade")
        .otherwise("all")
    )


def genre_decade_cube(catalogue: Catalogue) -> DataFrame:
    """Aggregate relevant films by genre and decade, with subtotals that count each film once."""
    # Summing across genres would double-count films, so give each film a null genre for the totals.
    genres = array_append(coalesce("genres", array()), lit(None).cast("string"))
    partials = (
        catalogue.relevant.withColumn("genre", explode(genres))
        .groupBy("genre", "decade")
        .agg(*_partial_rating_aggs(), F.sum("num_votes").alias("votes"))
    )
    return (
        partials.groupingSets([["genre", "decade"], ["genre"]], "genre", "decade")
        .agg(
            grain(col("genre").isNotNull(), grouping("decade") == 0).alias("grain"),
            F.sum("votes").alias("total_votes"),
            *_final_rating_aggs(),
        )
        .select("grain", "genre", "decade", "n_movies", "total_votes", "avg_rating")
    )


def genre_rating_weighted(catalogue: Catalogue) -> DataFrame:
    """Compute mean rating per genre: unweighted, weighted by 1 / genre count, and vote-weighted."""
    rating = col("average_rating")
    share = 1 / size("genres")
    votes = col("num_votes")
    return (
        explode_genres(catalogue.relevant)
        .groupBy("genre")
        .agg(
            count("*").alias("n_movies"),
            F.sum(share).alias("film_share"),
            avg(rating).alias("plain_rating"),
            (F.sum(rating * share) / F.sum(share)).alias("share_rating"),
            try_divide(F.sum(rating * votes), F.sum(votes)).alias("vote_rating"),
        )
        .filter(col("n_movies") >= catalogue.settings.min_genre_films)
    )


def genre_pair_ratings(catalogue: Catalogue) -> DataFrame:
    """Compute the film count, mean rating and lift for each pair of co-occurring genres.

    Films are pre-aggregated by distinct genre list, so pairs are generated once per list rather
    than once per film, and every generated pair appears in the result.
    """
    genre_lists = (
        catalogue.relevant.filter(col("genres").isNotNull())
        .groupBy(sort_array("genres").alias("genres"))
        .agg(*_partial_rating_aggs())
    )
    genre_lists = materialize(genre_lists)
    remaining_genres = F.slice("genres", col("index") + 2, size("genres"))
    pairs = (
        genre_lists.select("*", posexplode("genres").alias("index", "genre_a"))
        .withColumn("genre_b", explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(*_final_rating_aggs())
    )
    genre_counts = (
        explode_genres(genre_lists).groupBy("genre").agg(F.sum("n").cast("double"))
    )
    expected_count = col("n_a") * col("n_b") / genre_lists.agg(F.sum("n")).scalar()
    return (
        pairs.join(genre_counts.toDF("genre_a", "n_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "n_b"), "genre_b")
        .select(*pairs.columns, (col("n_movies") / expected_count).alias("lift"))
    )


def correlations_by_genre(catalogue: Catalogue) -> DataFrame:
    """Correlate runtime, year and popularity with rating in each genre that has enough films."""
    factors = {
        "runtime": col("runtime_minutes"),
        "year": col("start_year"),
        "log_votes": log1p("num_votes"),
    }
    film_factors = catalogue.relevant.select(
        "genres",
        "average_rating",
        *[expr.alias(name) for name, expr in factors.items()],
    )
    return (
        explode_genres(film_factors)
        .unpivot(["genre", "average_rating"], list(factors), "factor", "value")
        .groupBy("genre", "factor")
        .agg(
            count("*").alias("genre_size"),
            count("value").alias("n_movies"),
            pearson(col("value"), col("average_rating")).alias("pearson_r"),
        )
        .filter(col("genre_size") >= catalogue.settings.min_genre_films)
        .drop("genre_size")
    )


def vote_floor_sensitivity(
    catalogue: Catalogue, floors: Sequence[int] = (0, 100, 1000, 10_000, 100_000)
) -> DataFrame:
    """Rank genres at each minimum vote threshold in a single pass over the films."""
    floor_cases = [
        when(col("num_votes") >= floor, floor) for floor in sorted(floors, reverse=True)
    ]
    rank_window = Window.partitionBy("min_votes").orderBy(desc("avg_rating"), "genre")
    return (
        explode_genres(catalogue.rated)
        .groupBy("genre", coalesce(*floor_cases).alias("highest_floor"))
        .agg(*_partial_rating_aggs())
        .withColumn("min_votes", explode(lit(sorted(set(floors)))))
        .filter(col("min_votes") <= col("highest_floor"))
        .groupBy("min_votes", "genre")
        .agg(*_final_rating_aggs())
        .filter(col("n_movies") >= catalogue.settings.min_genre_films)
        .withColumn("place", row_number().over(rank_window))
    )


def genre_rating_bootstrap(catalogue: Catalogue, n_resamples: int = 1000) -> DataFrame:
    """Compute each ranked genre's mean rating with a 95% bootstrap confidence interval.

    Differences between genres with overlapping intervals may be sampling noise.
    """
    films = explode_genres(catalogue.relevant)
    min_films = catalogue.settings.min_genre_films
    return bootstrap_means(
        films, "genre", "average_rating", n_resamples, min_films
    ).select(
        "genre",
        col("n").alias("n_movies"),
        rounded_ratio(col("total"), col("n")).alias("avg_rating"),
        "ci_low",
        "ci_high",
    )


def _partial_rating_aggs() -> list[Column]:
    return [
        count("*").alias("n"),
        F.sum(to_exact_decimal(col("average_rating"))).alias("total"),
    ]


def _final_rating_aggs() -> list[Column]:
    mean = rounded_ratio(sum_exact_partials(col("total")), F.sum("n"))
    return [F.sum("n").alias("n_movies"), mean.alias("avg_rating")]
