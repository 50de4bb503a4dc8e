"""Range, primary key and foreign key checks on the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from reelstrata.functions.parsing import missing_to_null
from reelstrata.functions.ranges import Bounds
from reelstrata.functions.statistics import total
from reelstrata.operators.joins import lookup
from reelstrata.operators.reports import union_with_label
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.tables import Tables


def check_star_schema(gold: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Run eight checks, each reporting its row count and violation count (expected to be zero)."""
    films = gold["dim_movie"]
    directors = gold["dim_director"]
    fact = gold["fact_movie_ratings"]
    director_bridge = gold["bridge_movie_director"]
    checks = {
        "year_range": check_range(films, "start_year", settings.years),
        "movie_key": check_primary_key(films, "tconst"),
        "director_key": check_primary_key(directors, "nconst"),
        "rating_range": check_range(fact, "average_rating", settings.ratings),
        "fact_movie": check_foreign_key(fact, films, "tconst"),
        "genre_bridge_movie": check_foreign_key(
            gold["bridge_movie_genre"], films, "tconst"
        ),
        "director_bridge_movie": check_foreign_key(director_bridge, films, "tconst"),
        "director_bridge_director": check_foreign_key(
            director_bridge, directors, "nconst"
        ),
    }
    return union_with_label("check_name", checks)


def check_range(df: DataFrame, column: str, bounds: Bounds) -> DataFrame:
    """Count the non-null values outside the bounds."""
    violations = count_if(bounds.exclude(col(column)))
    return df.agg(count("*").alias("n_checked"), violations.alias("n_violations"))


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Count the keys that occur more than once."""
    violations = count_if(col("count") > 1)
    key_counts = df.groupBy(key).count()
    return key_counts.agg(
        total("count").alias("n_checked"), violations.alias("n_violations")
    )


def check_foreign_key(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Count rows with no matching key in `parent`. Duplicate parent keys do not inflate counts."""
    parent_keys = parent.select(key).distinct().withColumn("is_known", lit(True))
    violations = total(when(col("is_known").isNull(), col("count")))
    key_counts = df.groupBy(key).count().join(parent_keys, key, "left")
    return key_counts.agg(
        total("count").alias("n_checked"), violations.alias("n_violations")
    )


def find_duplicate_films(dim_movie: DataFrame) -> DataFrame:
    """Find possible duplicate films by matching on year and title, ignoring case and extra spaces.

    Returns one row per film rather than per pair, with its group's minimum key and size.
    """
    normalized_title = trim(
        regexp_replace(lower(missing_to_null(col("primary_title"))), " +", " ")
    )
    films = dim_movie.select(
        "tconst", normalized_title.alias("match_title"), "start_year"
    ).filter((col("match_title") != "") & col("start_year").isNotNull())
    match_keys = ["match_title", "start_year"]
    groups = films.groupBy(*match_keys).agg(
        F.min("tconst").alias("group_tconst"), count("*").alias("group_size")
    )
    duplicates = lookup(films, groups.filter(col("group_size") > 1), match_keys)
    return duplicates.select(*films.columns, "group_tconst", "group_size")
