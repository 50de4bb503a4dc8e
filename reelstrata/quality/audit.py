"""Data quality summary for a refresh: count issues in bronze and check that none reach gold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from reelstrata.functions.parsing import is_missing
from reelstrata.functions.statistics import percentage, total
from reelstrata.operators.profiling import is_outlier, tukey_fences
from reelstrata.operators.reports import combine_summaries
from reelstrata.plans.silver import parse_film_columns, parse_rating_columns
from reelstrata.quality.bronze_checks import filter_raw_films
from reelstrata.quality.gold_checks import check_range
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.tables import Tables


def audit(bronze: Tables, gold: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize bronze completeness, uniqueness, ranges and outliers, plus gold checks, in one row.

    Only the film dimension and the ratings fact table are read from `gold`.
    """
    film_columns = parse_film_columns(settings)
    rating_columns = parse_rating_columns(settings)
    film_metrics = _compute_audit_counts(
        filter_raw_films(bronze, settings),
        year=is_missing(col("startYear")),
        runtime=is_missing(col("runtimeMinutes")),
        genres=is_missing(col("genres")),
        n_bad_years=settings.years.exclude(film_columns["startYear"]),
        n_bad_runtimes=settings.runtimes.exclude(film_columns["runtimeMinutes"]),
    ).select(
        col("n_rows").alias("n_film_rows"),
        *[
            percentage(col(name), col("n_rows")).alias(f"pct_missing_{name}")
            for name in ("year", "runtime", "genres")
        ],
        col("n_repeated_keys").alias("n_duplicate_films"),
        "n_bad_years",
        "n_bad_runtimes",
    )
    fences = tukey_fences(bronze["title_ratings"], rating_columns["num_votes"])
    rating_metrics = _compute_audit_counts(
        bronze["title_ratings"],
        n_bad_ratings=settings.ratings.exclude(rating_columns["average_rating"]),
        n_vote_outliers=is_outlier(rating_columns["num_votes"], fences),
    ).select(
        col("n_repeated_keys").alias("n_duplicate_ratings"),
        "n_bad_ratings",
        fences["q1"].alias("votes_q1"),
        fences["q3"].alias("votes_q3"),
        "n_vote_outliers",
    )
    has_bad_year = settings.years.exclude(col("start_year"))
    gold_film_metrics = _compute_audit_counts(
        gold["dim_movie"], gold_bad_years=has_bad_year
    )
    gold_rating_metrics = check_range(
        gold["fact_movie_ratings"], "average_rating", settings.ratings
    )
    return combine_summaries(
        film_metrics, rating_metrics, gold_film_metrics, gold_rating_metrics
    ).select(
        *film_metrics.columns,
        *rating_metrics.columns,
        "gold_bad_years",
        col("n_violations").alias("gold_bad_ratings"),
        col("n_repeated_keys").alias("gold_duplicate_films"),
    )


def _compute_audit_counts(df: DataFrame, **conditions: Column) -> DataFrame:
    """Count total rows, duplicate title keys and rows matching each condition in a single scan."""
    key_counts = df.groupBy("tconst").agg(
        count("*").alias("n_rows"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return key_counts.agg(
        count_if(col("n_rows") > 1).alias("n_repeated_keys"),
        *[total(name).alias(name) for name in ("n_rows", *conditions)],
    )
