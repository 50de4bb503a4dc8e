"""Gold layer: a star schema with a ratings fact table, two dimensions and two bridge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelstrata.functions.ranges import decade_of
from reelstrata.plans.layers import GOLD, SILVER, get_next_run_number
from reelstrata.sources.tables import Tables
from reelstrata.sources.warehouse import Warehouse


def dim_movie(movies: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build the film dimension: every film, rated or not, with its decade and any `extra_cols`."""
    return movies.select(
        "tconst",
        "primary_title",
        col("startYear").alias("start_year"),
        decade_of(col("startYear")).alias("decade"),
        col("runtimeMinutes").alias("runtime_minutes"),
        *extra_cols,
    )


def dim_director(director_bridge: DataFrame, names: DataFrame) -> DataFrame:
    """Build the director dimension: one row per film director, with a null name if unknown."""
    return director_bridge.select("nconst").distinct().join(names, "nconst", "left")


def build_fact_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build the fact table of ratings and votes for all rated films, with no vote threshold."""
    return ratings.join(movies, "tconst", "left_semi")


def build_star_schema(silver: Tables) -> dict[str, DataFrame]:
    """Build the five gold tables from the five silver tables."""
    return {
        "dim_movie": dim_movie(silver["movies"]),
        "dim_director": dim_director(silver["movie_director_bridge"], silver["names"]),
        "bridge_movie_genre": silver["movie_genre_bridge"],
        "bridge_movie_director": silver["movie_director_bridge"],
        "fact_movie_ratings": build_fact_ratings(silver["ratings"], silver["movies"]),
    }


def build(warehouse: Warehouse, run_number: int | None = None) -> dict[str, DataFrame]:
    """Rebuild the five gold tables from the stored silver layer and return the stored tables."""
    return GOLD.store(
        warehouse,
        build_star_schema(SILVER.read(warehouse)),
        run_number or get_next_run_number(warehouse),
    )
