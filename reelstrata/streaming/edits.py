"""Streaming jobs that apply catalogue edits by running the `incremental` merges per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from reelstrata.incremental.live_tables import LiveFilms, LiveGenreRanking
from reelstrata.incremental.star import IncrementalStarSchema
from reelstrata.operators.reports import union_with_label
from reelstrata.plans.layers import GOLD
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.tables import Tables
from reelstrata.sources.warehouse import Warehouse
from reelstrata.streaming.job import StreamJob, for_each_batch


class CurrentFilms(StreamJob):
    """Maintain the film table and its genre bridge, initialized from the silver `movies` table."""

    feeds = ("title_changes",)

    def __init__(
        self, warehouse: Warehouse, silver: Tables, settings: Settings = DEFAULTS
    ):
        super().__init__(warehouse, settings)
        self.films = LiveFilms(warehouse, silver["movies"], settings)

    def read(self) -> DataFrame:
        """Read the stored film table."""
        return self.films.movies()

    def _sinks(self, title_changes: DataFrame) -> dict[str, DataStreamWriter]:
        return {"current_films": for_each_batch(title_changes, self.films.apply)}


class _DualFeedJob(StreamJob):
    """Base job that unions both feeds into one stream, so its live table has a single writer."""

    feeds = ("rating_updates", "title_changes")
    _name: str
    _live: LiveGenreRanking | IncrementalStarSchema

    def _sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        combined_stream = union_with_label("feed", dict(zip(self.feeds, streams)))
        return {self._name: for_each_batch(combined_stream, self._apply)}

    def _apply(self, batch_number: int, df: DataFrame) -> None:
        self._live.apply(
            batch_number, *[df.filter(col("feed") == feed) for feed in self.feeds]
        )


class GenreRanking(_DualFeedJob):
    """Maintain the genre ranking from both feeds, initialized from silver movies and ratings."""

    _name = "genre_ranking"

    def __init__(
        self, warehouse: Warehouse, silver: Tables, settings: Settings = DEFAULTS
    ):
        super().__init__(warehouse, settings)
        self._live = LiveGenreRanking(
            warehouse, silver["movies"], silver["ratings"], settings
        )

    def read(self) -> DataFrame:
        """Read the published ranking."""
        return self._live.read()


class CurrentStar(_DualFeedJob):
    """Maintain the gold tables from both feeds, reprocessing the feeds after a full refresh."""

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        super().__init__(warehouse, settings)
        self._live = IncrementalStarSchema(warehouse, settings)
        self._name = self._live.name

    def read(self) -> DataFrame:
        """Return the sizes of the published gold tables."""
        return GOLD.sizes(GOLD.read(self.warehouse))
