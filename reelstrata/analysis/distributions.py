"""Vote and rating distributions, and the factors that explain their variance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    try_divide,
    when,
)

from reelstrata.functions.statistics import (
    to_exact_decimal,
    sum_exact_partials,
    round_statistic,
    rounded_ratio,
    set_fingerprint,
)
from reelstrata.operators.ranks import (
    concentration,
    exact_percentiles,
    rank_correlation,
    value_counts,
)
from reelstrata.operators.reports import fill_missing_labels
from reelstrata.plans.catalogue import Catalogue
from reelstrata.sources.scratch import materialize


def film_quantiles_exact(
    catalogue: Catalogue, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute exact discrete percentiles of votes, rating and non-null runtime for rated films."""
    measures = ["num_votes", "average_rating", "runtime_minutes"]
    values = catalogue.rated.unpivot([], measures, "measure", "value")
    percentiles = exact_percentiles(values, ["measure"], "value", percents)
    return fill_missing_labels(
        percentiles, {"measure": measures, "pct": percents}, ["n_values"]
    )


def votes_rating_rank_corr(catalogue: Catalogue) -> DataFrame:
    """Compute the Spearman correlation of votes and rating for all rated and for relevant films."""
    populations = ["all", "relevant"]
    is_relevant = col("num_votes") >= catalogue.settings.vote_floor
    row_populations = when(is_relevant, lit(populations)).otherwise(lit(["all"]))
    counts = value_counts(catalogue.rated, [], "num_votes", "average_rating")
    counts = materialize(counts).withColumn("population", explode(row_populations))
    correlations = rank_correlation(
        counts, ["population"], "num_votes", "average_rating"
    )
    return fill_missing_labels(
        correlations.withColumnRenamed("n", "n_movies"),
        {"population": populations},
        ["n_movies"],
    )


def vote_concentration(catalogue: Catalogue) -> DataFrame:
    """Compute the vote share of the top 1% of rated films and the Gini index per decade."""
    dated_films = catalogue.rated.filter(col("decade").isNotNull())
    summary = concentration(dated_films, ["decade"], "num_votes", top_percent=1)
    return summary.withColumnsRenamed({"n": "n_movies", "total": "total_votes"})


def yearly_rating_trend(catalogue: Catalogue, span_years: int = 5) -> DataFrame:
    """Return yearly total, rated and relevant film counts, with mean and moving average ratings."""
    is_relevant = col("num_votes") >= catalogue.settings.vote_floor
    yearly_totals = (
        catalogue.films.filter(col("start_year").isNotNull())
        .join(catalogue.ratings, "tconst", "left")
        .groupBy("start_year")
        .agg(
            count("*").alias("n_movies"),
            count("num_votes").alias("n_rated"),
            count_if(is_relevant).alias("n_relevant"),
            F.sum(when(is_relevant, to_exact_decimal(col("average_rating")))).alias(
                "total"
            ),
        )
    )

    def current_year_value(name: str):
        return F.max(when(col("age") == 0, col(name)))

    # Each year contributes to its own moving average and to those of the following calendar years.
    return (
        yearly_totals.withColumn("age", explode(lit(list(range(span_years)))))
        .groupBy((col("start_year") + col("age")).alias("start_year"))
        .agg(
            *[
                current_year_value(name).alias(name)
                for name in ("n_movies", "n_rated", "n_relevant")
            ],
            rounded_ratio(
                current_year_value("total"), current_year_value("n_relevant")
            ).alias("avg_rating"),
            rounded_ratio(sum_exact_partials(col("total")), F.sum("n_relevant")).alias(
                "moving_rating"
            ),
        )
        .filter(col("n_movies").isNotNull())
    )


def factor_variance_explained(catalogue: Catalogue) -> DataFrame:
    """Compute the share of rating variance explained by each of five factors for relevant films.

    `adjusted` corrects for the number of groups; otherwise directors would score highest purely
    from high cardinality. Films are grouped by their full set of genres or directors.
    """
    settings = catalogue.settings
    crews = catalogue.credits.groupBy("tconst").agg(
        set_fingerprint(col("nconst")).alias("crew")
    )
    factors = {
        "genres": array_join(sort_array("genres"), ","),
        "directors": col("crew"),
        "decade": col("decade"),
        "runtime": settings.runtime_bands.label(col("runtime_minutes")),
        "votes": settings.vote_bands.label(col("num_votes")),
    }
    rating = col("average_rating")
    group_stats = (
        catalogue.relevant.join(crews, "tconst", "left")
        .select(
            rating, *[expr.cast("string").alias(name) for name, expr in factors.items()]
        )
        .unpivot(rating, list(factors), "factor", "group")
        .groupBy("factor", "group")
        .agg(
            count("*").alias("n"),
            F.sum(rating).alias("total"),
            F.sum(rating * rating).alias("squares"),
            F.min(rating).alias("lowest"),
            F.max(rating).alias("highest"),
        )
    )
    n_movies, n_groups = F.sum("n"), count("*")
    correction_term = F.sum("total") ** 2 / n_movies
    ss_between = F.sum(col("total") ** 2 / col("n")) - correction_term
    eta_squared = when(
        F.min("lowest") < F.max("highest"),
        try_divide(ss_between, F.sum("squares") - correction_term),
    )
    adjusted = 1 - (1 - eta_squared) * try_divide(n_movies - 1, n_movies - n_groups)
    summary = group_stats.groupBy("factor").agg(
        n_movies.alias("n_movies"),
        n_groups.alias("n_groups"),
        round_statistic(eta_squared, 4).alias("eta_squared"),
        round_statistic(adjusted, 4).alias("adjusted"),
    )
    return fill_missing_labels(
        summary, {"factor": list(factors)}, ["n_movies", "n_groups"]
    )
