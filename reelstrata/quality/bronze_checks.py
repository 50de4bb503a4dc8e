"""Data quality checks on the raw dumps. Counts include duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from reelstrata.functions.parsing import is_missing, list_items
from reelstrata.functions.ranges import Bounds
from reelstrata.operators import profiling
from reelstrata.operators.reports import union_with_label, union_all
from reelstrata.plans.silver import (
    parse_film_columns,
    is_film_type,
    parse_rating_columns,
)
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.dumps import DUMPS, TITLES, without_provenance
from reelstrata.sources.tables import Tables


def filter_raw_films(bronze: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter raw titles to the configured film type, without cleaning them."""
    return bronze["title_basics"].filter(is_film_type(settings))


def completeness(bronze: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Report missing values for each column required by the analysis."""
    required_columns = [
        (filter_raw_films(bronze, settings), ["startYear", "runtimeMinutes", "genres"]),
        (bronze["title_crew"], ["directors"]),
        (bronze["title_ratings"], ["averageRating"]),
    ]
    return union_all(
        profiling.profile_completeness(df, columns) for df, columns in required_columns
    )


def duplicate_keys(bronze: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Find duplicate keys in each dump. In the titles dump, only films are checked."""
    duplicates_by_table = {}
    for dump in DUMPS:
        df = (
            filter_raw_films(bronze, settings) if dump == TITLES else bronze[dump.table]
        )
        duplicates_by_table[dump.table] = profiling.find_duplicate_keys(
            without_provenance(df), dump.key
        )
    return union_with_label("table_name", duplicates_by_table)


def find_invalid_numbers(bronze: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Find raw numeric values that are unparseable or out of range, with a row count for each.

    With `settings.strict_numbers`, an unparseable value fails the job instead.
    """
    film_columns = parse_film_columns(settings)
    rating_columns = parse_rating_columns(settings)
    film_checks = array(
        _validate_number("startYear", film_columns["startYear"], settings.years),
        _validate_number(
            "runtimeMinutes", film_columns["runtimeMinutes"], settings.runtimes
        ),
    )
    rating_checks = array(
        _validate_number(
            "averageRating", rating_columns["average_rating"], settings.ratings
        ),
        _validate_number("numVotes", rating_columns["num_votes"], settings.votes),
    )
    return (
        filter_raw_films(bronze, settings)
        .select(inline(film_checks))
        .union(bronze["title_ratings"].select(inline(rating_checks)))
        .filter(col("problem").isNotNull())
        .groupBy("column_name", "raw_value", "problem")
        .agg(count("*").alias("n_rows"))
    )


def count_vote_outliers(bronze: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Count IQR outliers in the vote counts of all titles. Outliers indicate skew, not errors."""
    votes = parse_rating_columns(settings)["num_votes"].alias("num_votes")
    return profiling.count_iqr_outliers(
        bronze["title_ratings"].select(votes), "num_votes"
    )


def find_unknown_genres(
    bronze: Tables, allowed_genres: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find film genres that are not in `allowed_genres`, with a row count for each."""
    genre = explode(list_items(col("genres"))).alias("genre")
    film_genres = filter_raw_films(bronze, settings).select(genre)
    return profiling.find_orphan_keys(
        film_genres, allowed_genres, "genre"
    ).withColumnRenamed("key_value", "value")


def orphan_keys(bronze: Tables) -> DataFrame:
    """Find title and person foreign keys that have no match in the parent dump."""
    titles = bronze["title_basics"]
    crew = bronze["title_crew"]
    directors = crew.select(explode(list_items(col("directors"))).alias("nconst"))
    checks = {
        "rating_title": profiling.find_orphan_keys(
            bronze["title_ratings"], titles, "tconst"
        ),
        "crew_title": profiling.find_orphan_keys(crew, titles, "tconst"),
        "crew_director": profiling.find_orphan_keys(
            directors, bronze["name_basics"], "nconst"
        ),
    }
    return union_with_label("check_name", checks)


def column_profile(bronze: Tables) -> DataFrame:
    """Profile every column of the four dumps."""
    return _apply_to_dumps(bronze, profiling.column_profile)


def preview(bronze: Tables) -> DataFrame:
    """Return five arbitrary rows from each dump as a sanity check on the load."""
    return _apply_to_dumps(bronze, profiling.preview)


def _apply_to_dumps(bronze: Tables, report_fn) -> DataFrame:
    reports = {
        dump.table: report_fn(without_provenance(bronze[dump.table])) for dump in DUMPS
    }
    return union_with_label("table_name", reports)


def _validate_number(column: str, parsed_value: Column, bounds: Bounds) -> Column:
    error_type = (
        when(is_missing(col(column)) | bounds.contain(parsed_value), None)
        .when(parsed_value.isNull(), "unreadable")
        .when(parsed_value < bounds.low, "too_low")
        .otherwise("too_high")
    )
    return struct(
        lit(column).alias("column_name"),
        col(column).alias("raw_value"),
        error_type.alias("problem"),
    )
