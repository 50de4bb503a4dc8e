"""The cleaned catalogue used by the analyses, read from gold or derived from bronze on the fly."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list

from reelstrata.functions.parsing import list_items
from reelstrata.operators.columns import per_item
from reelstrata.operators.joins import lookup
from reelstrata.plans import gold, silver
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.scratch import materialize
from reelstrata.sources.tables import TableFolder, Tables


class Catalogue(ABC):
    """Films with their genres, ratings and directors. Tables are read lazily.

    `ratings` and `credits` may include titles that are not films. They are meant to be joined
    to `films`, which filters those out at no extra cost.
    """

    def __init__(self, tables: Tables, settings: Settings = DEFAULTS):
        self._tables = tables
        self.settings = settings

    @property
    @abstractmethod
    def films(self) -> DataFrame:
        """The film dimension, with an array of distinct `genres` (null if the film has none)."""

    @property
    @abstractmethod
    def ratings(self) -> DataFrame:
        """One row per rated `tconst`, with `average_rating` and `num_votes`."""

    @property
    @abstractmethod
    def credits(self) -> DataFrame:
        """Distinct pairs of `tconst` and the director's `nconst`."""

    @property
    @abstractmethod
    def names(self) -> DataFrame:
        """At most one row per `nconst`, with `primary_name`."""

    @cached_property
    def rated(self) -> DataFrame:
        """Films joined to their ratings, excluding unrated films."""
        return self.films.join(self.ratings, "tconst")

    @cached_property
    def relevant(self) -> DataFrame:
        """Rated films that meet the minimum vote threshold."""
        return self.rated.filter(col("num_votes") >= self.settings.vote_floor)

    def per_director(self, films: DataFrame) -> DataFrame:
        """Return one row per film and director."""
        return lookup(self.credits, films, "tconst")

    def with_rated_stored(self, *columns: str) -> "Catalogue":
        """Return a copy with the rating columns and `columns` of `rated` materialized for reuse."""
        catalogue = type(self)(self._tables, self.settings)
        catalogue.rated = materialize(
            self.rated.select(*self.ratings.columns, *columns)
        )
        return catalogue


class BronzeCatalogue(Catalogue):
    """Cleans the four bronze tables at query time without persisting the results."""

    @classmethod
    def at(cls, spark: SparkSession, input_dir: str) -> "BronzeCatalogue":
        """Create a catalogue from a directory of input tables, using the default settings."""
        return cls(TableFolder(spark, input_dir))

    @cached_property
    def films(self) -> DataFrame:
        movies = silver.movies(self._tables["title_basics"], self.settings)
        return gold.dim_movie(movies, list_items(col("genres")).alias("genres"))

    @cached_property
    def ratings(self) -> DataFrame:
        return silver.ratings(self._tables["title_ratings"], self.settings)

    @cached_property
    def credits(self) -> DataFrame:
        return silver.extract_directing_credits(self._tables["title_crew"])

    @cached_property
    def names(self) -> DataFrame:
        return silver.names(self._tables["name_basics"])

    def per_director(self, films: DataFrame) -> DataFrame:
        # Join first so that only these films' director lists are split and deduplicated.
        crews = lookup(
            self._tables["title_crew"].select("tconst", "directors"), films, "tconst"
        )
        return silver.extract_directing_credits(crews, *films.drop("tconst").columns)


class GoldCatalogue(Catalogue):
    """Reads the five stored gold tables, where films, ratings and genres join without a shuffle."""

    @cached_property
    def films(self) -> DataFrame:
        # The array size is bounded because a film's genres come from a single source field.
        bridge = self._tables["bridge_movie_genre"]
        genres = bridge.groupBy("tconst").agg(collect_list("genre").alias("genres"))
        return self._tables["dim_movie"].join(genres, "tconst", "left")

    @property
    def ratings(self) -> DataFrame:
        return self._tables["fact_movie_ratings"]

    @property
    def credits(self) -> DataFrame:
        return self._tables["bridge_movie_director"]

    @property
    def names(self) -> DataFrame:
        return self._tables["dim_director"]


def explode_genres(films: DataFrame) -> DataFrame:
    """Return one row per film and genre."""
    return per_item(films, "genres", "genre")
