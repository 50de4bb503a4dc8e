"""Entry points that run each analysis using a folder of input tables as the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.analysis import (
    asking,
    careers,
    distributions,
    genres,
    profiles,
    questions,
    rankings,
    sketches,
)
from reelstrata.plans import queries as layers
from reelstrata.plans.catalogue import BronzeCatalogue, GoldCatalogue
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.tables import TableFolder
from reelstrata.sources.warehouse import Warehouse


def rating_factors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Answer all five business questions from a single snapshot of the stored star schema."""
    return questions.rating_factors_report(
        GoldCatalogue(layers.build_gold_tables(spark, folder))
    )


def warehouse_question(spark: SparkSession, folder: str) -> DataFrame:
    """Run each question against the stored star schema with default and lower thresholds."""
    warehouse = layers.create_full_warehouse(spark, folder)
    reader = Warehouse(spark, str(warehouse.root), f"{warehouse.prefix}reader_")
    custom_settings = Settings(
        vote_floor=100, min_genre_films=10, prolific_films=3, listed_directors=25
    )
    return asking.compare_answers(
        reader, {"default": DEFAULTS, "custom": custom_settings}
    )


def high_rating_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ratings by frequent genre, decade, runtime, popularity and director itemsets."""
    return profiles.high_rating_profiles(BronzeCatalogue.at(spark, folder))


def rating_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genres by mean rating."""
    return questions.rating_by_genre(BronzeCatalogue.at(spark, folder))


def rating_by_genre_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genres using SQL over temporary views of the gold tables."""
    gold_tables = {
        "bridge_movie_genre": layers.silver_genre_bridge(spark, folder),
        "fact_movie_ratings": layers.gold_fact_ratings(spark, folder),
    }
    questions.register_temp_views(gold_tables)
    return questions.rating_by_genre_sql(spark)


def runtime_rating_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between runtime and rating."""
    return questions.runtime_rating_corr(BronzeCatalogue.at(spark, folder))


def rating_by_runtime_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating for each of five runtime bands."""
    return questions.rating_by_runtime_band(BronzeCatalogue.at(spark, folder))


def rating_by_known_runtime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean ratings and correlations by runtime band, excluding null runtimes."""
    return questions.rating_by_known_runtime(BronzeCatalogue.at(spark, folder))


def director_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each director's film count, mean rating and rating standard deviation."""
    return questions.director_stats(BronzeCatalogue.at(spark, folder))


def director_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean rating and rating consistency between prolific and occasional directors."""
    return questions.director_cohorts(BronzeCatalogue.at(spark, folder))


def top_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 highest-rated prolific directors."""
    return questions.top_directors(BronzeCatalogue.at(spark, folder))


def rating_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating per release decade."""
    return questions.rating_by_decade(BronzeCatalogue.at(spark, folder))


def votes_rating_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between popularity and rating."""
    return questions.votes_rating_corr(BronzeCatalogue.at(spark, folder))


def rating_by_votes_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating for each of four popularity bands."""
    return questions.rating_by_votes_band(BronzeCatalogue.at(spark, folder))


def top_films_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 highest-rated relevant films per genre."""
    return rankings.top_films_per_genre(BronzeCatalogue.at(spark, folder))


def top_films_damped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 250 films by Bayesian average rating, with no minimum vote threshold."""
    return rankings.top_films_damped(BronzeCatalogue.at(spark, folder))


def film_standing_in_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each relevant film's percentile rank within its decade."""
    return rankings.film_standing_in_decade(BronzeCatalogue.at(spark, folder))


def genre_decade_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ratings by genre and decade, with subtotals that count each film once."""
    return genres.genre_decade_cube(BronzeCatalogue.at(spark, folder))


def genre_rating_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean rating per genre: unweighted, weighted by 1 / genre count, and vote-weighted."""
    return genres.genre_rating_weighted(BronzeCatalogue.at(spark, folder))


def genre_pair_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ratings for pairs of co-occurring genres."""
    return genres.genre_pair_ratings(BronzeCatalogue.at(spark, folder))


def correlations_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate runtime, year and popularity with rating within each genre."""
    return genres.correlations_by_genre(BronzeCatalogue.at(spark, folder))


def vote_floor_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of the genre ranking to the minimum vote threshold."""
    return genres.vote_floor_sensitivity(BronzeCatalogue.at(spark, folder))


def genre_rating_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap confidence intervals for genre means to show which differences could be noise."""
    return genres.genre_rating_bootstrap(BronzeCatalogue.at(spark, folder))


def film_quantiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact vote, rating and runtime percentiles for choosing thresholds and band edges."""
    return distributions.film_quantiles_exact(BronzeCatalogue.at(spark, folder))


def votes_rating_rank_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rank correlation of votes and rating, which is robust to skewed vote counts."""
    return distributions.votes_rating_rank_corr(BronzeCatalogue.at(spark, folder))


def vote_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated votes are among the most-voted films of each decade."""
    return distributions.vote_concentration(BronzeCatalogue.at(spark, folder))


def yearly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly mean ratings and the number of films that meet the minimum vote threshold."""
    return distributions.yearly_rating_trend(BronzeCatalogue.at(spark, folder))


def factor_variance_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of rating variance explained by each of the five factors."""
    return distributions.factor_variance_explained(BronzeCatalogue.at(spark, folder))


def director_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence each director's films to show whether ratings change with experience."""
    return careers.director_careers(BronzeCatalogue.at(spark, folder))


def director_debut_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Count directors who went on to direct more films, grouped by debut rating."""
    return careers.director_debut_survival(BronzeCatalogue.at(spark, folder))


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate vote count percentiles per genre."""
    return sketches.approx_vote_quantiles(BronzeCatalogue.at(spark, folder))


def approx_distinct_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct director counts per genre and decade from stored sketches."""
    catalogue = BronzeCatalogue.at(spark, folder)
    warehouse = Warehouse.scratch(spark)
    director_sketches = sketches.store_director_sketches(catalogue, warehouse)
    return sketches.approx_distinct_directors(director_sketches)


def approx_busiest_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent titles (heavy hitters) in the ratings feed using bounded memory."""
    return sketches.approx_busiest_titles(TableFolder(spark, folder)["rating_updates"])
