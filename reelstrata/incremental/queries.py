"""Feed queries that run on a folder of input tables. Stored feeds are applied in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.incremental import events, history
from reelstrata.incremental.star import IncrementalStarSchema
from reelstrata.operators.reports import union_with_label
from reelstrata.plans import queries as layers
from reelstrata.plans.catalogue import BronzeCatalogue
from reelstrata.plans.layers import GOLD
from reelstrata.sources.tables import TableFolder


def ratings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's rating history as validity periods."""
    return history.ratings_history(TableFolder(spark, folder)["rating_updates"])


def genre_ratings_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre ranking as of each month end."""
    tables = TableFolder(spark, folder)
    return history.genre_ratings_as_of(
        BronzeCatalogue(tables), tables["rating_updates"]
    )


def daily_vote_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten films by vote gain for each day."""
    tables = TableFolder(spark, folder)
    return history.daily_vote_gainers(BronzeCatalogue(tables), tables["rating_updates"])


def movie_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the films added, removed or changed by the catalogue edits."""
    changes = TableFolder(spark, folder)["title_changes"]
    return history.movie_snapshot_diff(layers.silver_movies(spark, folder), changes)
