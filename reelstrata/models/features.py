"""Feature engineering from film attributes other than the rating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
)

from reelstrata.functions.parsing import missing_to_null
from reelstrata.operators.joins import lookup

# Models add one column per allowed genre, so the list must stay short.
_MAX_ALLOWED_GENRES = 1000
# Approximate number of rows per film from `explode_film_traits`. Only used to size shuffles.
TRAITS_PER_FILM = 8


def validate_allowed_genres(allowed_genres: DataFrame) -> list[str]:
    """Return the sorted, distinct allowed genres, raising `ValueError` if there are too many."""
    rows = (
        allowed_genres.select("genre")
        .distinct()
        .limit(_MAX_ALLOWED_GENRES + 1)
        .collect()
    )
    if len(rows) > _MAX_ALLOWED_GENRES:
        raise ValueError(
            f"the list of allowed genres has over {_MAX_ALLOWED_GENRES} entries"
        )
    return sorted(row.genre for row in rows)


def has_genre(genre: str) -> Column:
    """Return 1 if the film's genres contain an exact match for `genre`, otherwise 0."""
    return array_contains("genres", genre).eqNullSafe(True).cast("int")


def filter_known_year_and_runtime(films: DataFrame) -> DataFrame:
    """Drop films with a null year or runtime."""
    return films.dropna(subset=["start_year", "runtime_minutes"])


def title_words() -> Column:
    """Tokenize the full title into distinct lowercase words, in any Unicode script."""
    title = lower(missing_to_null(col("primary_title")))
    return array_distinct(regexp_extract_all(title, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def year_features() -> dict[str, Column]:
    """Return the release year in decades since 2000 and a missing-value indicator."""
    return _impute_with_missing_flag("year", (col("start_year") - 2000) / 10)


def runtime_features() -> dict[str, Column]:
    """Return the log runtime relative to 100 minutes and a missing-value indicator."""
    return _impute_with_missing_flag("runtime", log(col("runtime_minutes") / 100))


def explode_film_traits(
    films: DataFrame, credits: DataFrame, array_cols: Sequence[str]
) -> DataFrame:
    """Return one row per film and `trait`: each element of `array_cols` and each director.

    `kind` is the source column name or 'director'. Other film columns are passed through.
    The long format needs no vocabulary and puts no limit on the rows per film or director.
    """
    passthrough = films.drop(*array_cols)
    unpivoted = films.unpivot(passthrough.columns, list(array_cols), "kind", "trait")
    # Films look small enough on disk to broadcast, but their hash table is many times larger.
    directors = lookup(
        credits.withColumnRenamed("nconst", "trait"),
        passthrough.hint("merge"),
        "tconst",
    )
    return unpivoted.withColumn("trait", explode("trait")).unionByName(
        directors.withColumn("kind", lit("director"))
    )


def _impute_with_missing_flag(name: str, value: Column) -> dict[str, Column]:
    return {
        name: coalesce(value, lit(0.0)),
        f"{name}_unknown": value.isNull().cast("double"),
    }
