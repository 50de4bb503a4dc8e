"""Streaming jobs that keep each film's rating and vote count up to date.

These jobs apply updates no matter how late they arrive, so state can never be evicted. It is
therefore kept in a merged table on shared storage rather than a state store with a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from reelstrata.incremental.events import update_tiebreak_order, filter_usable_updates
from reelstrata.incremental.live_tables import LAYER, LiveMeans, LiveRatings
from reelstrata.plans.catalogue import Catalogue
from reelstrata.sources.merged import MergedTable
from reelstrata.sources.tables import create_literal_df
from reelstrata.sources.warehouse import Warehouse
from reelstrata.streaming.job import StreamJob, for_each_batch
from reelstrata.streaming.timely import UPDATE_SCHEMA


class LatestFilmRatings(StreamJob):
    """Upsert each film's latest rating and votes into the fact table, ignoring non-film titles."""

    _name = "fact_movie_ratings"

    def __init__(self, warehouse: Warehouse, catalogue: Catalogue):
        super().__init__(warehouse, catalogue.settings)
        self._films = self._lookup_table(
            f"{self._name}_films", catalogue.films.select("tconst")
        )
        initial_ratings = catalogue.ratings.join(self._films, "tconst", "left_semi")
        self._fact = LiveRatings(warehouse, initial_ratings, self._name)

    def read(self) -> DataFrame:
        """Read the fact table. `updated_at` is null for films that have never been updated."""
        return self._fact.read()

    def _sinks(self, rating_updates: DataFrame) -> dict[str, DataStreamWriter]:
        updates = filter_usable_updates(rating_updates, self.settings)
        return {self._name: for_each_batch(updates, self._apply)}

    def _apply(self, batch_number: int, updates: DataFrame) -> None:
        self._fact.merge(batch_number, updates, only=self._films)


class VotesBandSummary(LatestFilmRatings):
    """Publish the mean rating per popularity band after each batch, as films move between bands."""

    _name = "votes_band_ratings"

    def __init__(self, warehouse: Warehouse, catalogue: Catalogue):
        super().__init__(warehouse, catalogue)
        initial_ratings = self._banded(self._fact.read())
        self._means = LiveMeans(
            warehouse, "votes_band_summary", "votes_bucket", initial_ratings
        )

    def read(self) -> DataFrame:
        """Read the published summary."""
        return self._means.read()

    def _apply(self, batch_number: int, updates: DataFrame) -> None:
        if self._means.awaits(batch_number):
            super()._apply(batch_number, updates)
            self._means.adjust(batch_number, self._banded(self._fact.last_transition()))

    def _banded(self, films: DataFrame) -> DataFrame:
        return films.withColumn(
            "votes_bucket", self.settings.vote_bands.label(col("num_votes"))
        )


class VoteFloorCrossings(StreamJob):
    """Record when each film below the vote floor first reaches it. Late rows correct the record."""

    def __init__(self, warehouse: Warehouse, catalogue: Catalogue):
        super().__init__(warehouse, catalogue.settings)
        votes = col("num_votes")
        films_below_floor = (
            catalogue.films.join(catalogue.ratings, "tconst", "left")
            .filter(votes.isNull() | (votes < self.settings.vote_floor))
            .select("tconst", votes.alias("starting_votes"))
        )
        self._watched = self._lookup_table("films_below_vote_floor", films_below_floor)
        self._crossings = MergedTable(
            warehouse,
            LAYER,
            "vote_floor_crossings",
            keys=["tconst"],
            precedence=["updated_at", *update_tiebreak_order()],
            starting_rows=create_literal_df(warehouse.spark, UPDATE_SCHEMA),
        )

    def read(self) -> DataFrame:
        """Return each film's first update at or above the floor, with its initial vote count."""
        crossings = self._crossings.read().withColumnRenamed("updated_at", "crossed_at")
        return crossings.join(self._watched, "tconst")

    def _sinks(self, rating_updates: DataFrame) -> dict[str, DataStreamWriter]:
        updates = filter_usable_updates(rating_updates, self.settings)
        qualifying_updates = updates.filter(
            col("num_votes") >= self.settings.vote_floor
        )
        return {"vote_floor_crossings": for_each_batch(qualifying_updates, self._apply)}

    def _apply(self, batch_number: int, updates: DataFrame) -> None:
        self._crossings.merge(batch_number, updates, only=self._watched)
