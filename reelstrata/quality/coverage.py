"""Coverage reports showing how much data reaches the analysis and where rows are dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from reelstrata.functions.ranges import Bands
from reelstrata.functions.statistics import percentage, rounded_mean, total
from reelstrata.functions.times import microseconds, microseconds_between
from reelstrata.operators.reports import combine_summaries, union_with_label
from reelstrata.plans.catalogue import Catalogue
from reelstrata.plans.silver import is_film_type
from reelstrata.sources.tables import Tables

_EVENT_TIMES = {"rating_updates": "updated_at", "title_changes": "changed_at"}
_DELAY_LIMITS = (
    timedelta(minutes=1),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=7),
)
_DELAY_BANDS = Bands(
    edges=(0, *(microseconds(limit) + 1 for limit in _DELAY_LIMITS)),
    labels=(
        "early",
        "within a minute",
        "within an hour",
        "within a day",
        "within a week",
        "later",
    ),
)


def cleaning_funnel(title_basics: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Count the rows remaining after each step from raw titles to relevant films, in step order."""
    is_film = is_film_type(catalogue.settings)
    raw_counts = (
        title_basics.groupBy(when(is_film, col("tconst")).alias("film"))
        .agg(count("*").alias("n"), count_if(is_film).alias("n_film"))
        .agg(
            total("n").alias("title_rows"),
            total("n_film").alias("film_rows"),
            count("film").alias("distinct_films"),
        )
    )
    cleaned_counts = catalogue.films.join(catalogue.ratings, "tconst", "left").agg(
        count("*").alias("plausible_films"),
        count("num_votes").alias("rated_films"),
        count_if(col("num_votes") >= catalogue.settings.vote_floor).alias(
            "relevant_films"
        ),
    )
    steps = [
        struct(
            lit(step_number).alias("step_no"),
            lit(step_name).alias("step"),
            col(step_name).alias("n_rows"),
            percentage(col(step_name), col("title_rows")).alias("pct_of_titles"),
        )
        for step_number, step_name in enumerate(
            [*raw_counts.columns, *cleaned_counts.columns], start=1
        )
    ]
    return combine_summaries(raw_counts, cleaned_counts).select(inline(array(*steps)))


def missing_runtime_bias(catalogue: Catalogue) -> DataFrame:
    """Report the runtime null rate and mean ratings with and without a runtime, per vote bucket.

    If the two means differ, the choice between dropping and imputing null runtimes affects results.
    """
    is_runtime_null = col("runtime_minutes").isNull()
    rating = col("average_rating")
    votes_bucket = catalogue.settings.vote_bands.label(col("num_votes")).alias(
        "votes_bucket"
    )
    return catalogue.rated.groupBy(votes_bucket).agg(
        count("*").alias("n_movies"),
        percentage(count_if(is_runtime_null), count("*")).alias("pct_unknown"),
        rounded_mean(when(~is_runtime_null, rating)).alias("rating_if_known"),
        rounded_mean(when(is_runtime_null, rating)).alias("rating_if_unknown"),
    )


def feed_lateness(feeds: Tables) -> DataFrame:
    """Report each feed's arrival delay distribution to help tune `Settings.max_delay`."""

    def summarize_delays(feed: DataFrame, time_column: str) -> DataFrame:
        delay = microseconds_between(col(time_column), col("received_at"))
        return feed.groupBy(
            _DELAY_BANDS.label(delay, unknown="no time").alias("arrival")
        ).agg(
            count("*").alias("n_rows"),
            (F.max(delay) / microseconds(timedelta(hours=1))).alias("max_delay_hours"),
        )

    return union_with_label(
        "feed",
        {
            name: summarize_delays(feeds[name], column)
            for name, column in _EVENT_TIMES.items()
        },
    )
