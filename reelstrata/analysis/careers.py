"""Director career analyses: ratings by experience and retention after a debut."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, struct

from reelstrata.functions.statistics import (
    EXACT_SUM_TYPE,
    to_exact_decimal,
    rounded_ratio,
)
from reelstrata.operators.running import with_preceding, with_range_blocks
from reelstrata.plans.catalogue import Catalogue

_CAREER_ORDER = ["start_year", "tconst"]


def director_careers(catalogue: Catalogue) -> DataFrame:
    """Sequence each director's relevant films, adding the previous rating and the running mean.

    A director with many films is split across multiple tasks; see `with_preceding`.
    """
    dated_films = catalogue.relevant.filter(col("start_year").isNotNull())
    films = catalogue.per_director(dated_films).select(
        "nconst", *_CAREER_ORDER, "average_rating"
    )
    rating = to_exact_decimal(col("average_rating"))
    careers = with_preceding(
        with_range_blocks(films, ["nconst", *_CAREER_ORDER]),
        ["nconst"],
        _CAREER_ORDER,
        sums={"films": lit(1), "ratings": rating},
        previous=["average_rating", "start_year"],
    )
    film_no = col("films_before") + 1
    running_rating_sum = col("ratings_before").cast(EXACT_SUM_TYPE) + rating
    return careers.select(
        "nconst",
        "tconst",
        film_no.cast("int").alias("film_no"),
        "start_year",
        "average_rating",
        col("previous.average_rating").alias("previous_rating"),
        (col("start_year") - col("previous.start_year")).alias("gap_years"),
        rounded_ratio(running_rating_sum, film_no).alias("career_rating"),
    )


def director_debut_survival(catalogue: Catalogue) -> DataFrame:
    """Count directors who made more films after a relevant debut, by floored debut rating.

    If directors with well-rated debuts return more often, survivorship bias inflates the ratings
    of prolific directors.
    """
    dated_films = catalogue.films.filter(col("start_year").isNotNull())
    films = catalogue.per_director(
        dated_films.join(catalogue.ratings, "tconst", "left")
    )
    directors = films.groupBy("nconst").agg(
        count("*").alias("n_films"),
        F.min(struct(*_CAREER_ORDER, "average_rating", "num_votes")).alias("debut"),
    )
    return (
        directors.filter(col("debut.num_votes") >= catalogue.settings.vote_floor)
        .groupBy(floor("debut.average_rating").cast("int").alias("debut_band"))
        .agg(
            count("*").alias("n_directors"),
            count_if(col("n_films") >= 2).alias("n_returned"),
            count_if(col("n_films") >= 5).alias("n_five_films"),
        )
        .withColumn("return_rate", col("n_returned") / col("n_directors"))
    )
