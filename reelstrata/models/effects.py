"""Estimate each factor's effect on ratings, controlling for the other factors."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, log1p, posexplode, stddev_pop, when

from reelstrata.functions.statistics import total, has_multiple_values
from reelstrata.models.features import (
    validate_allowed_genres,
    filter_known_year_and_runtime,
    has_genre,
)
from reelstrata.operators.reports import union_with_label
from reelstrata.plans.catalogue import Catalogue
from reelstrata.sources.scratch import materialize
from reelstrata.sources.tables import create_literal_df


def rating_regression(
    catalogue: Catalogue, allowed_genres: DataFrame, ridge: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of relevant films' ratings on runtime, year, popularity and genres.

    The unstandardised coefficients minimise the sum of squared errors plus `ridge` times their
    squared L2 norm. The intercept is not penalised. Genres with no films are omitted.
    """
    numeric_terms = {
        "runtime_hours": col("runtime_minutes") / 60,
        "decades_since_2000": (col("start_year") - 2000) / 10,
        "log_votes": log1p("num_votes"),
    }
    genre_terms = {
        f"genre:{genre}": has_genre(genre)
        for genre in validate_allowed_genres(allowed_genres)
    }
    terms = numeric_terms | genre_terms
    train_df = filter_known_year_and_runtime(catalogue.relevant).select(
        col("average_rating").alias("label"), array(*terms.values()).alias("values")
    )
    train_df = materialize(train_df)
    schema = "term string, coefficient double, n_movies bigint"
    n_movies = train_df.count()
    if not n_movies:
        return create_literal_df(train_df.sparkSession, schema)

    ranges = Summarizer.metrics("min", "max").summary(array_to_vector("values"))
    min_values, max_values = train_df.agg(ranges).first()[0]
    # Constant terms are collinear with the unpenalised intercept and would make the system singular.
    varying_indices = [
        index for index in range(len(terms)) if min_values[index] < max_values[index]
    ]
    intercept, coefficients = _fit_ridge(train_df, varying_indices, ridge)
    rows = [("intercept", intercept, n_movies)] + [
        (term, coefficients.get(index, 0.0), n_movies)
        for index, term in enumerate(terms)
        if term in numeric_terms or max_values[index]
    ]
    return create_literal_df(train_df.sparkSession, schema, rows)


def _fit_ridge(
    train_df: DataFrame, indices: list[int], ridge: float
) -> tuple[float, dict[int, float]]:
    """Fit on the `values` at `indices` and return the intercept and the coefficients by index."""
    label = col("label")
    n, mean, stddev = train_df.agg(
        F.count("*"), avg(label), when(has_multiple_values(label), stddev_pop(label))
    ).first()
    if not (stddev and indices):
        return mean, {}
    # MLlib averages the squared errors and divides the penalty by the label's standard deviation.
    penalty = ridge * stddev / n
    estimator = LinearRegression(
        solver="normal", standardization=False, regParam=penalty
    )
    features = array_to_vector(array(*[col("values")[index] for index in indices]))
    model = estimator.fit(train_df.select(label, features.alias("features")))
    return model.intercept, dict(zip(indices, model.coefficients.tolist()))


def director_decade_effects(catalogue: Catalogue, ridge: float = 5.0) -> DataFrame:
    """Estimate director ratings adjusted for decade, and decade ratings adjusted for director.

    The model is mean + director effect + decade effect, fitted by least squares with an L2 penalty
    of `ridge` on the effects. It is solved exactly rather than iteratively: given the decade
    effects, each director effect has a closed form, and substituting it leaves one equation per
    decade. Spark aggregates these over directors, so only a dozen or so equations are collected.
    """
    dated_films = catalogue.relevant.filter(col("decade").isNotNull())
    director_decades = materialize(
        catalogue.per_director(dated_films)
        .groupBy("nconst", "decade")
        .agg(F.count("*").alias("n"), F.sum("average_rating").alias("total"))
    )
    decade_totals = sorted(
        director_decades.groupBy("decade").agg(F.sum("n"), F.sum("total")).collect()
    )
    schema = "label string, n_observations bigint, adjusted_rating double"
    if not decade_totals:
        return create_literal_df(
            director_decades.sparkSession, f"kind string, {schema}"
        )
    decades, counts, sums = map(list, zip(*decade_totals))
    mean = sum(sums) / sum(counts)

    count_exprs = [total(when(col("decade") == decade, col("n"))) for decade in decades]
    directors = director_decades.groupBy("nconst").agg(
        F.sum("n").alias("n"),
        F.sum(col("total") - mean * col("n")).alias("residual"),
        array(*count_exprs).alias("in_decade"),
    )
    decade_counts = [col("in_decade")[index] for index in range(len(decades))]
    weight = col("n_in_decade") / (col("n") + ridge)
    corrections = (
        directors.select("*", posexplode("in_decade").alias("index", "n_in_decade"))
        .filter(col("n_in_decade") > 0)
        .groupBy("index")
        .agg(
            F.sum(weight * col("residual")),
            *[F.sum(weight * count) for count in decade_counts],
        )
    )
    corrections = np.array(sorted(corrections.collect()))
    decade_effects = np.linalg.solve(
        np.diag(np.add(counts, ridge)) - corrections[:, 2:],
        np.array(sums) - mean * np.array(counts) - corrections[:, 1],
    ).tolist()

    decade_contribution = sum(
        count * effect for count, effect in zip(decade_counts, decade_effects)
    )
    director_effect = (col("residual") - decade_contribution) / (col("n") + ridge)
    adjusted_ratings = [mean + effect for effect in decade_effects]
    by_decade = create_literal_df(
        director_decades.sparkSession, schema, zip(decades, counts, adjusted_ratings)
    )
    by_director = directors.select("nconst", "n", mean + director_effect).toDF(
        *by_decade.columns
    )
    return union_with_label("kind", {"director": by_director, "decade": by_decade})
