"""The five business questions: rating by genre, runtime, director, decade and popularity.

The popularity analysis uses all rated films, since a minimum vote threshold would truncate the
variable being studied. The other four use relevant films only (those that meet the threshold).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    stack,
    stddev_samp,
    when,
)

from reelstrata.functions.statistics import pearson, round_statistic, rounded_mean
from reelstrata.operators.reports import union_with_label, fill_missing_labels
from reelstrata.plans.catalogue import Catalogue, explode_genres
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.tables import Tables, create_literal_df

GENRE_RANKING_SQL = """
SELECT genre,
       (200 * sum(CAST(average_rating AS DECIMAL(21, 17))) + count(*)) DIV (2 * count(*)) / 100
           AS avg_rating,
       count(*) AS n_movies
FROM fact_movie_ratings JOIN bridge_movie_genre USING (tconst)
WHERE num_votes >= :vote_floor
GROUP BY genre
HAVING n_movies >= :min_genre_films
ORDER BY avg_rating DESC, genre
"""


def rating_by_genre(catalogue: Catalogue) -> DataFrame:
    """Rank genres with enough films by mean rating. A film counts fully in each of its genres."""
    return (
        explode_genres(catalogue.relevant)
        .groupBy("genre")
        .agg(*_rating_aggs())
        .filter(col("n_movies") >= catalogue.settings.min_genre_films)
        .orderBy(desc("avg_rating"), "genre")
    )


def register_temp_views(gold_tables: Tables) -> None:
    """Register gold tables as session-scoped temporary views under their unqualified names."""
    for name, df in gold_tables.items():
        df.createOrReplaceTempView(name)


def rating_by_genre_sql(
    spark: SparkSession, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run `rating_by_genre` as parameterized SQL over the views from `register_temp_views`."""
    thresholds = {
        "vote_floor": settings.vote_floor,
        "min_genre_films": settings.min_genre_films,
    }
    return spark.sql(GENRE_RANKING_SQL, thresholds)


def runtime_rating_corr(catalogue: Catalogue) -> DataFrame:
    """Compute the correlation between runtime and rating, treating null runtimes as 0 minutes.

    `rating_by_known_runtime` excludes these films instead.
    """
    return _correlation_with_rating(
        catalogue.relevant, coalesce("runtime_minutes", lit(0))
    )


def rating_by_runtime_band(catalogue: Catalogue) -> DataFrame:
    """Return runtime bands by ascending mean rating. Null runtimes fall in the longest band."""
    bands = catalogue.settings.runtime_bands
    band = bands.label(col("runtime_minutes"), unknown=bands.labels[-1]).alias(
        "runtime_bucket"
    )
    summary = catalogue.relevant.groupBy(band).agg(*_rating_aggs())
    return summary.orderBy("avg_rating", "runtime_bucket")


def rating_by_known_runtime(catalogue: Catalogue) -> DataFrame:
    """Compute mean rating and correlation per runtime band and overall, excluding null runtimes."""
    runtime = col("runtime_minutes")
    bands = array(catalogue.settings.runtime_bands.label(runtime), lit("all"))
    summary = (
        catalogue.relevant.filter(runtime.isNotNull())
        .withColumn("runtime_bucket", explode(bands))
        .groupBy("runtime_bucket")
        .agg(
            *_rating_aggs(), pearson(runtime, col("average_rating")).alias("pearson_r")
        )
    )
    labels = {"runtime_bucket": [*catalogue.settings.runtime_bands.labels, "all"]}
    return fill_missing_labels(summary, labels, ["n_movies"]).filter(
        (col("n_movies") > 0) | (col("runtime_bucket") == "all")
    )


def director_stats(catalogue: Catalogue) -> DataFrame:
    """Compute each director's film count, mean rating and sample standard deviation.

    A co-directed film counts fully for each of its directors.
    """
    return _join_director_names(_aggregate_director_stats(catalogue), catalogue.names)


def director_cohorts(catalogue: Catalogue) -> DataFrame:
    """Compare prolific and occasional directors using unweighted means of `director_stats`."""
    is_prolific = col("n_movies") >= catalogue.settings.prolific_films
    cohorts = (
        _aggregate_director_stats(catalogue)
        .groupBy(when(is_prolific, "prolific").otherwise("occasional").alias("cohort"))
        .agg(
            rounded_mean(col("avg_rating")).alias("mean_of_means"),
            rounded_mean(col("stddev_rating")).alias("mean_stddev"),
            count("*").alias("n_directors"),
        )
    )
    return fill_missing_labels(
        cohorts, {"cohort": ["prolific", "occasional"]}, ["n_directors"]
    )


def top_directors(catalogue: Catalogue) -> DataFrame:
    """Return top prolific directors by rounded mean rating, breaking ties by lowest `nconst`."""
    settings = catalogue.settings
    order = [desc("avg_rating"), "nconst"]
    prolific = _aggregate_director_stats(catalogue).filter(
        col("n_movies") >= settings.prolific_films
    )
    # Collect the top rows first so their keys can filter the scan of the names table.
    top_rows = prolific.orderBy(*order).limit(settings.listed_directors).collect()
    names = catalogue.names.filter(col("nconst").isin([row.nconst for row in top_rows]))
    stats = create_literal_df(
        prolific.sparkSession, prolific.schema.toNullable().toDDL(), top_rows
    )
    return (
        _join_director_names(stats, names)
        .orderBy(*order)
        .limit(settings.listed_directors)
    )


def rating_by_decade(catalogue: Catalogue) -> DataFrame:
    """Compute the mean rating per release decade, oldest first."""
    dated_films = catalogue.relevant.filter(col("decade").isNotNull())
    return dated_films.groupBy("decade").agg(*_rating_aggs()).orderBy("decade")


def votes_rating_corr(catalogue: Catalogue) -> DataFrame:
    """Correlate rating with ln(1 + votes). The log transform reduces the skew of vote counts."""
    return _correlation_with_rating(catalogue.rated, log1p("num_votes"))


def rating_by_votes_band(catalogue: Catalogue) -> DataFrame:
    """Compute the mean rating per popularity band."""
    band = catalogue.settings.vote_bands.label(col("num_votes")).alias("votes_bucket")
    return catalogue.rated.groupBy(band).agg(*_rating_aggs())


def rating_factors_report(catalogue: Catalogue) -> DataFrame:
    """Combine all five answers into one report with columns `section`, `label`, `value` and `n`."""
    catalogue = catalogue.with_rated_stored("genres", "runtime_minutes", "decade")

    def to_section(
        answer: DataFrame, label: Column, value_col="avg_rating", count_col="n_movies"
    ) -> DataFrame:
        return answer.select(
            label.cast("string").alias("label"),
            col(value_col).alias("value"),
            col(count_col).alias("n"),
        )

    cohorts = director_cohorts(catalogue).select(
        stack(
            lit(2),
            lit("cohort_mean"),
            "mean_of_means",
            lit("cohort_stddev"),
            "mean_stddev",
        ).alias("section", "value"),
        col("cohort").alias("label"),
        col("n_directors").alias("n"),
    )
    sections = {
        "genre": to_section(rating_by_genre(catalogue), col("genre")),
        "runtime_corr": to_section(
            runtime_rating_corr(catalogue), lit("all"), "pearson_r"
        ),
        "runtime_band": to_section(
            rating_by_runtime_band(catalogue), col("runtime_bucket")
        ),
        "top_director": to_section(top_directors(catalogue), col("nconst")),
        "decade": to_section(rating_by_decade(catalogue), col("decade")),
        "votes_corr": to_section(votes_rating_corr(catalogue), lit("all"), "pearson_r"),
        "votes_band": to_section(rating_by_votes_band(catalogue), col("votes_bucket")),
    }
    return union_with_label("section", sections).unionByName(cohorts)


def _rating_aggs() -> list[Column]:
    """Return the common `avg_rating` and `n_movies` aggregate expressions."""
    mean = rounded_mean(col("average_rating"))
    return [mean.alias("avg_rating"), count("*").alias("n_movies")]


def _correlation_with_rating(films: DataFrame, factor: Column) -> DataFrame:
    correlation = pearson(factor, col("average_rating"))
    return films.agg(correlation.alias("pearson_r"), count("*").alias("n_movies"))


def _aggregate_director_stats(catalogue: Catalogue) -> DataFrame:
    stddev = round_statistic(stddev_samp("average_rating"), 2).alias("stddev_rating")
    films = catalogue.per_director(catalogue.relevant)
    return films.groupBy("nconst").agg(*_rating_aggs(), stddev)


def _join_director_names(stats: DataFrame, names: DataFrame) -> DataFrame:
    """Join names after aggregation, when each director is a single row, to avoid join skew."""
    joined = stats.join(names, "nconst", "left")
    return joined.select(
        "nconst", "primary_name", "n_movies", "avg_rating", "stddev_rating"
    )
