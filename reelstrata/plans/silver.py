"""Silver layer: typed, deduplicated, range-checked tables, with lists exploded into bridge tables.

Deduplication runs before range checks. If the row selected for a key is out of range, the key is
dropped entirely, even if one of its other rows would have passed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from reelstrata.functions.parsing import (
    list_items,
    missing_to_null,
    read_decimal,
    read_integer,
)
from reelstrata.operators.joins import lookup
from reelstrata.operators.keys import deduplicate
from reelstrata.plans.layers import BRONZE, SILVER, get_next_run_number
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.warehouse import Warehouse

FILM_COLUMNS = ("tconst", "primary_title", "startYear", "runtimeMinutes", "genres")


def is_film_type(settings: Settings = DEFAULTS) -> Column:
    """Return whether a raw title has the configured film type. The result is never null."""
    return col("titleType").eqNullSafe(settings.film_type)


def parse_film_columns(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the expressions that parse a raw title, in deduplication sort order."""
    return {
        "primary_title": col("primaryTitle"),
        "startYear": read_integer(col("startYear"), settings.strict_numbers),
        "runtimeMinutes": read_integer(col("runtimeMinutes"), settings.strict_numbers),
        "genres": missing_to_null(col("genres")),
    }


def parse_rating_columns(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the expressions that parse a raw rating, in deduplication sort order."""
    return {
        "average_rating": read_decimal(col("averageRating"), settings.strict_numbers),
        "num_votes": read_integer(col("numVotes"), settings.strict_numbers),
    }


def film_reject_reason(settings: Settings = DEFAULTS) -> Column:
    """Return a parsed film's reject reason, or null if it is valid. Null values are allowed."""
    return when(settings.years.exclude(col("startYear")), "bad_year").when(
        settings.runtimes.exclude(col("runtimeMinutes")), "bad_runtime"
    )


def rating_reject_reason(settings: Settings = DEFAULTS) -> Column:
    """Return a parsed rating's reject reason, or null if valid. Rating and votes are required."""
    return when(~settings.ratings.contain(col("average_rating")), "bad_rating").when(
        ~settings.votes.contain(col("num_votes")), "bad_votes"
    )


def movies(title_basics: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one typed row per film whose year and runtime are each in range or null."""
    typed = title_basics.filter(is_film_type(settings)).withColumns(
        parse_film_columns(settings)
    )
    return deduplicate(typed.select(*FILM_COLUMNS), "tconst").filter(
        film_reject_reason(settings).isNull()
    )


def ratings(title_ratings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one typed, in-range rating per title, regardless of title type."""
    parsed_columns = parse_rating_columns(settings)
    typed = title_ratings.withColumns(parsed_columns).select("tconst", *parsed_columns)
    return deduplicate(typed, "tconst").filter(rating_reject_reason(settings).isNull())


def genre_bridge(films: DataFrame) -> DataFrame:
    """Build the film-genre bridge. Cleaned films are already unique, so no shuffle is needed."""
    return films.select("tconst", explode(list_items(col("genres"))).alias("genre"))


def extract_directing_credits(title_crew: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct title-director pairs across all crew rows of each title.

    Any `extra_columns` are passed through and must be constant within a title.
    """
    director = explode(list_items(col("directors"))).alias("nconst")
    return title_crew.select("tconst", director, *extra_columns).dropDuplicates(
        ["tconst", "nconst"]
    )


def build_director_bridge(title_crew: DataFrame, films: DataFrame) -> DataFrame:
    """Build the film-director bridge, filtering crew rows to cleaned films before exploding."""
    crews = title_crew.select("tconst", "directors")
    return extract_directing_credits(lookup(crews, films, "tconst", "left_semi"))


def names(name_basics: DataFrame) -> DataFrame:
    """Return the lexicographically smallest non-null name per person, without normalizing it."""
    return name_basics.groupBy("nconst").agg(F.min("primaryName").alias("primary_name"))


def build(
    warehouse: Warehouse, settings: Settings = DEFAULTS, run_number: int | None = None
) -> dict[str, DataFrame]:
    """Overwrite the five silver tables from the stored bronze layer and return them as stored."""
    run_number = run_number or get_next_run_number(warehouse)
    bronze = BRONZE.read(warehouse)
    cleaned_tables = {
        "movies": movies(bronze["title_basics"], settings),
        "ratings": ratings(bronze["title_ratings"], settings),
        "names": names(bronze["name_basics"]),
    }
    films = warehouse.read(
        SILVER.write(warehouse, cleaned_tables, run_number)["movies"]
    )
    # Build the bridges from the stored films so they match that table and cleaning runs only once.
    bridges = {
        "movie_genre_bridge": genre_bridge(films),
        "movie_director_bridge": build_director_bridge(bronze["title_crew"], films),
    }
    return SILVER.store(warehouse, bridges, run_number)
