"""Historical queries over the feeds, based on event time rather than arrival order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lag,
    lead,
    lit,
)

from reelstrata.functions.statistics import (
    to_exact_decimal,
    sum_exact_partials,
    rounded_ratio,
)
from reelstrata.functions.times import utc_day, utc_month
from reelstrata.incremental import events
from reelstrata.operators.columns import per_item
from reelstrata.operators.keys import first_per_key, top_per_key
from reelstrata.operators.periods import build_validity_periods, detect_row_changes
from reelstrata.operators.reports import union_all
from reelstrata.plans.catalogue import Catalogue, explode_genres
from reelstrata.session import estimate_task_count
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.tables import Tables


def ratings_history(
    rating_updates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each title's SCD Type 2 rating history: contiguous periods, the last one open-ended."""
    updates = events.deduplicate_valid_updates(rating_updates, settings)
    n_tasks = estimate_task_count(rating_updates)
    periods = build_validity_periods(
        updates,
        "tconst",
        "updated_at",
        "average_rating",
        ["num_votes"],
        n_tasks=n_tasks,
    )
    return periods.withColumnsRenamed(
        {"n_readings": "n_updates", "num_votes": "last_votes"}
    )


def genre_ratings_as_of(catalogue: Catalogue, rating_updates: DataFrame) -> DataFrame:
    """Return the genre ranking as of the end of each month that has a rating update."""
    settings = catalogue.settings
    # Spark would infer this filter for the joined branch only. Filtering both lets them share a scan.
    keyed_updates = rating_updates.filter(col("tconst").isNotNull())
    monthly_latest = events.latest_updates_per_period(
        keyed_updates, utc_month(col("updated_at")), settings
    )
    # A film has at most one row per month here. Its dump row has a null month and sorts first.
    valid_from = col("period")
    valid_to = col("until")
    rating_periods = union_all([monthly_latest, catalogue.ratings]).withColumn(
        "until",
        lead(valid_from).over(
            Window.partitionBy("tconst").orderBy(valid_from.asc_nulls_first())
        ),
    )
    eligible_ratings = rating_periods.filter(col("num_votes") >= settings.vote_floor)
    # Pre-aggregate by validity period so that only the aggregates are exploded per month.
    period_totals = (
        explode_genres(eligible_ratings.join(catalogue.films, "tconst"))
        .groupBy("genre", valid_from, valid_to)
        .agg(
            count("*").alias("n"),
            F.sum(to_exact_decimal(col("average_rating"))).alias("total"),
        )
    )
    month = col("month_start")
    return (
        period_totals.withColumn(
            "months", monthly_latest.agg(collect_set(valid_from)).scalar()
        )
        .transform(per_item, "months", "month_start")
        .filter(
            (valid_from.isNull() | (valid_from <= month))
            & (valid_to.isNull() | (month < valid_to))
        )
        .groupBy(month, "genre")
        .agg(
            rounded_ratio(sum_exact_partials(col("total")), F.sum("n")).alias(
                "avg_rating"
            ),
            F.sum("n").alias("n_movies"),
        )
        .filter(col("n_movies") >= settings.min_genre_films)
    )


def daily_vote_gainers(
    catalogue: Catalogue, rating_updates: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` films by vote gain for each day.

    The baseline is the film's previous end-of-day count, falling back to its count in the dump.
    """
    day = utc_day(col("updated_at"))
    daily_latest = events.latest_updates_per_period(
        rating_updates, day, catalogue.settings
    ).select(
        "tconst",
        col("period").alias("update_day"),
        col("num_votes").alias("closing_votes"),
    )
    # A film has at most one row per day here, however many updates it had.
    previous_votes = lag("closing_votes").over(
        Window.partitionBy("tconst").orderBy("update_day")
    )
    gain = col("closing_votes").cast("bigint") - coalesce(
        previous_votes, "num_votes", lit(0)
    )
    gains = (
        daily_latest.join(catalogue.ratings, "tconst", "left")
        .join(catalogue.films.select("tconst"), "tconst")
        .select("update_day", "tconst", "closing_votes", gain.alias("vote_gain"))
        .filter(col("vote_gain") > 0)
    )
    top_gainers = top_per_key(gains, ["update_day"], [desc("vote_gain"), "tconst"], k)
    return top_gainers.select(
        "update_day", "place", "tconst", "closing_votes", "vote_gain"
    )


def movie_snapshot_diff(
    movies: DataFrame, title_changes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the films added, removed or changed by the edits. Only edited titles can differ."""
    return detect_row_changes(
        movies, _get_latest_edits(title_changes, settings), "tconst", "is_film"
    )


def apply_feeds(silver: Tables, feeds: Tables, settings: Settings = DEFAULTS) -> Tables:
    """Apply both feeds in full to silver `movies` and `ratings`, without writing the result."""
    movies = silver["movies"]
    edits = _get_latest_edits(feeds["title_changes"], settings)
    movie_upserts = edits.filter("is_film").select(*movies.columns)
    updates = events.filter_usable_updates(feeds["rating_updates"], settings).drop(
        "received_at"
    )
    all_ratings = union_all([silver["ratings"], updates])
    return {
        "movies": movies.join(edits, "tconst", "left_anti").unionByName(movie_upserts),
        "ratings": first_per_key(all_ratings, ["tconst"], events.latest_update_first()),
    }


def _get_latest_edits(title_changes: DataFrame, settings: Settings) -> DataFrame:
    edits = events.parse_film_edits(title_changes, settings)
    return first_per_key(edits, ["tconst"], events.latest_edit_first())
