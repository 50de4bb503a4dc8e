"""Model entry points that use a folder of input tables as the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.models import anomalies, effects, likeness, predictions
from reelstrata.models.genre_suggestion import suggest_genres
from reelstrata.operators.reports import union_with_label
from reelstrata.plans.catalogue import BronzeCatalogue
from reelstrata.session import run_concurrently
from reelstrata.sources.tables import TableFolder


def director_decade_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the separate effects of director and decade on ratings."""
    return effects.director_decade_effects(BronzeCatalogue.at(spark, folder))


def rating_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a multiple regression of rating on runtime, year, popularity and genre."""
    tables = TableFolder(spark, folder)
    return effects.rating_regression(BronzeCatalogue(tables), tables["allowed_genres"])


def rating_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the ratings of newer films with a model trained on older ones."""
    return predictions.rating_forecast(BronzeCatalogue.at(spark, folder)).reported()


def high_rating_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each film's probability of being highly rated."""
    return predictions.high_rating_classifier(
        BronzeCatalogue.at(spark, folder)
    ).reported()


def runtime_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing runtimes."""
    return predictions.runtime_imputation(BronzeCatalogue.at(spark, folder)).reported()


def genre_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest an allowed genre for every film, including unlabelled films."""
    tables = TableFolder(spark, folder)
    return suggest_genres(BronzeCatalogue(tables), tables["allowed_genres"]).reported()


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return held-out metrics for the four predictive models and their baselines."""
    tables = TableFolder(spark, folder)
    catalogue = BronzeCatalogue(tables)
    models = {
        "rating_forecast": lambda: predictions.rating_forecast(catalogue),
        "high_rating_classifier": lambda: predictions.high_rating_classifier(catalogue),
        "runtime_imputation": lambda: predictions.runtime_imputation(catalogue),
        "genre_suggestion": lambda: suggest_genres(catalogue, tables["allowed_genres"]),
    }
    results = run_concurrently(spark, models.values())
    return union_with_label(
        "model", {name: result.quality for name, result in zip(models, results)}
    )


def film_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster relevant films by rating, popularity, runtime and release year."""
    return likeness.cluster_films(BronzeCatalogue.at(spark, folder))


def similar_films(spark: SparkSession, folder: str) -> DataFrame:
    """Find five similar films for each relevant film."""
    return likeness.find_similar_films(BronzeCatalogue.at(spark, folder))


def rating_against_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each relevant film's rating with the mean rating of five similar films."""
    catalogue = BronzeCatalogue.at(spark, folder)
    return likeness.compare_rating_to_peers(
        catalogue, likeness.find_similar_films(catalogue)
    )


def rating_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag films whose rating updates suggest coordinated voting or load errors."""
    tables = TableFolder(spark, folder)
    return anomalies.rating_anomalies(BronzeCatalogue(tables), tables["rating_updates"])
