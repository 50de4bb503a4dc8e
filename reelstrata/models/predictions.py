"""Out-of-sample predictions of a film's rating, high-rating probability and runtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from reelstrata.functions.ranges import Bounds
from reelstrata.models.cross_fitting import SCORE_ONLY_FOLD, cross_fit, hashed_fold
from reelstrata.models.evaluation import EvaluationResult, roc_area, scorecard
from reelstrata.models.features import runtime_features, title_words, year_features
from reelstrata.plans.catalogue import Catalogue
from reelstrata.session import small_tasks
from reelstrata.sources.scratch import materialize


def rating_forecast(catalogue: Catalogue, cutoff_year: int = 2015) -> EvaluationResult:
    """Predict ratings of relevant films from `cutoff_year` onwards using pre-release features.

    The model is trained only on ratings of films released before `cutoff_year`. The baseline
    always predicts the training mean.
    """
    rating = col("average_rating")
    is_train = col("start_year") < cutoff_year
    is_test = ~is_train & (col("num_votes") >= catalogue.settings.vote_floor)
    train_rating = when(is_train, rating)
    fold = when(is_train, hashed_fold()).otherwise(SCORE_ONLY_FOLD)
    features = year_features() | runtime_features()
    films = _stored(
        catalogue.rated.filter(is_train | is_test),
        average_rating=rating,
        label=train_rating,
        outcome=train_rating,
        fold=fold,
        **features,
    )
    predicted_rating = _clamp(col("prediction"), catalogue.settings.ratings).alias(
        "predicted_rating"
    )
    predictions = cross_fit(films, catalogue.credits, list(features), [SCORE_ONLY_FOLD])
    predictions = predictions.select("tconst", rating, predicted_rating)

    def compute_rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - rating) ** 2))

    eval_df = predictions.withColumn("mean", films.agg(avg("label")).scalar())
    errors = compute_rmse("predicted_rating"), compute_rmse("mean")
    metrics = scorecard(eval_df, "root_mean_squared_error", *errors)
    return EvaluationResult(predictions, metrics)


def high_rating_classifier(
    catalogue: Catalogue, rating_threshold: float = 7.0
) -> EvaluationResult:
    """Predict each film's probability of a rating of at least `rating_threshold` once relevant.

    Only relevant films are labelled. Low-vote films still contribute to per-trait statistics.
    """
    rating = col("average_rating")
    is_high = when(
        col("num_votes") >= catalogue.settings.vote_floor, rating >= rating_threshold
    )
    features = year_features() | runtime_features()
    films = _stored(
        catalogue.films.join(catalogue.ratings, "tconst", "left"),
        is_high=is_high,
        label=is_high.cast("double"),
        outcome=rating,
        fold=hashed_fold(),
        **features,
    )
    predictions = cross_fit(
        films, catalogue.credits, list(features), classify=True
    ).select("tconst", "is_high", col("prediction").alias("probability"))
    return EvaluationResult(
        predictions, roc_area(predictions, "is_high", "probability")
    )


def runtime_imputation(catalogue: Catalogue) -> EvaluationResult:
    """Estimate every film's runtime and impute missing values in `filled_minutes`.

    The target is log-transformed so that a few very long films do not inflate all estimates. The
    baseline always predicts the median.
    """
    runtime = col("runtime_minutes")
    features = year_features()
    films = _stored(
        catalogue.films,
        runtime_minutes=runtime,
        label=log(runtime),
        outcome=log(runtime),
        fold=hashed_fold(),
        **features,
    )
    estimate = _clamp(exp("prediction"), catalogue.settings.runtimes)
    predictions = cross_fit(films, catalogue.credits, list(features)).select(
        "tconst",
        runtime,
        estimate.alias("estimated_minutes"),
        coalesce(runtime, F.round(estimate).cast("int")).alias("filled_minutes"),
    )

    def compute_mae(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - runtime))

    # The exact median keeps one counter per distinct runtime; range validation limits their number.
    median = films.agg(F.median(runtime)).scalar()
    eval_df = predictions.filter(runtime.isNotNull()).withColumn("median", median)
    metrics = scorecard(
        eval_df,
        "mean_absolute_error",
        compute_mae("estimated_minutes"),
        compute_mae("median"),
    )
    return EvaluationResult(predictions, metrics)


def _stored(films: DataFrame, **columns: Column) -> DataFrame:
    """Materialize the film key, genres, title words and `columns` as input for `cross_fit`."""
    columns |= {"genre": col("genres"), "word": title_words()}
    with small_tasks(films.sparkSession):
        return materialize(films.withColumns(columns).select("tconst", *columns))


def _clamp(value: Column, bounds: Bounds) -> Column:
    clamped = least(greatest(value, lit(bounds.low)), lit(bounds.high))
    return when(value.isNotNull(), clamped)
