"""Entry points that replay an input folder's feeds through the streaming jobs in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.plans import queries as layers
from reelstrata.plans.catalogue import BronzeCatalogue
from reelstrata.sources.tables import TableFolder
from reelstrata.sources.warehouse import Warehouse
from reelstrata.streaming.activity import (
    DailyGenreActivity,
    UpdateBursts,
    UpdatesAfterChanges,
)
from reelstrata.streaming.current import (
    LatestFilmRatings,
    VoteFloorCrossings,
    VotesBandSummary,
)
from reelstrata.streaming.edits import GenreRanking
from reelstrata.streaming.intake import DistinctUpdates, RatingsIngest


def stream_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ratings feed into bronze exactly once across restarts, quarantining bad rows."""
    return RatingsIngest(Warehouse.scratch(spark)).replay(TableFolder(spark, folder))


def stream_distinct_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw ratings feed into typed, timely, deduplicated updates."""
    return DistinctUpdates(Warehouse.scratch(spark)).replay(TableFolder(spark, folder))


def stream_latest_film_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the live feed into the ratings fact table."""
    tables = TableFolder(spark, folder)
    warehouse = layers.create_empty_warehouse(spark, folder)
    return LatestFilmRatings(warehouse, BronzeCatalogue(tables)).replay(tables)


def stream_votes_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the mean rating per popularity band as films move between bands."""
    tables = TableFolder(spark, folder)
    warehouse = layers.create_empty_warehouse(spark, folder)
    return VotesBandSummary(warehouse, BronzeCatalogue(tables)).replay(tables)


def stream_daily_genre_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Track rating activity per genre and day."""
    tables = TableFolder(spark, folder)
    warehouse = layers.create_empty_warehouse(spark, folder)
    return DailyGenreActivity(warehouse, BronzeCatalogue(tables)).replay(tables)


def stream_vote_floor_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect when a film first reaches the vote floor and qualifies for analysis."""
    tables = TableFolder(spark, folder)
    warehouse = layers.create_empty_warehouse(spark, folder)
    return VoteFloorCrossings(warehouse, BronzeCatalogue(tables)).replay(tables)


def stream_update_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of rating activity per title."""
    return UpdateBursts(Warehouse.scratch(spark)).replay(TableFolder(spark, folder))


def stream_updates_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find rating updates that occur shortly after a title is edited or deleted."""
    return UpdatesAfterChanges(Warehouse.scratch(spark)).replay(
        TableFolder(spark, folder)
    )


def stream_genre_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the genre ranking from live rating updates and catalogue edits."""
    job = GenreRanking(
        layers.create_empty_warehouse(spark, folder),
        layers.build_cleaned_tables(spark, folder),
    )
    return job.replay(TableFolder(spark, folder))
