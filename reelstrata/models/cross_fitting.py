"""Out-of-fold prediction: score each film with a model trained without that film's label.

Films are assigned to folds by a hash of their key. A film's traits (its directors, genres and title
words) are *target encoded* as the deviation of each trait's other films from the mean. To prevent
leakage, the held-out fold is excluded from both model training and the encodings. A training film's
encodings also exclude its own fold, as a scored film's do.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from reelstrata.functions.statistics import total
from reelstrata.models.features import TRAITS_PER_FILM, explode_film_traits
from reelstrata.operators.joins import balanced_lookup
from reelstrata.session import run_concurrently, small_tasks, estimate_task_count
from reelstrata.sources.scratch import ScratchTable, materialize

N_FOLDS = 4
# Fold for films that are only scored. Its model is trained on all other folds.
SCORE_ONLY_FOLD = N_FOLDS

_LIST_COLUMNS = ("genre", "word")
_TRAIT_KINDS = ("director", *_LIST_COLUMNS)
# Pseudo-count of films at the mean, which smooths the target encodings of rare traits.
_PRIOR_FILMS = 3.0
_RIDGE = 0.001


def hashed_fold() -> Column:
    """Assign a deterministic fold by hashing the film's key."""
    return pmod(xxhash64("tconst"), N_FOLDS)


def cross_fit(
    films: DataFrame,
    credits: DataFrame,
    features: Sequence[str],
    scored_folds: Sequence[int] = range(N_FOLDS),
    classify: bool = False,
) -> DataFrame:
    """Return the films in `scored_folds` with a `prediction`, null only if no other film is labelled.

    Args:
        films: `tconst`, its `fold`, the arrays `genre` and `word`, the numeric `features`, the
            `label` to predict and the `outcome` used for target encoding. The last two are
            nullable. This DataFrame is read several times, so it should be materialized.
        credits: Distinct film and director pairs.
        classify: Whether to treat the label as binary (0 or 1) and predict its probability.
    """
    fold_stats = _describe_folds(films)
    with small_tasks(
        films.sparkSession, TRAITS_PER_FILM * sum(stats.n_films for stats in fold_stats)
    ):
        outcomes = films.select("tconst", "fold", "outcome", *_LIST_COLUMNS)
        traits = ScratchTable(explode_film_traits(outcomes, credits, _LIST_COLUMNS))
        encodings = _target_encode_traits(traits.rows, fold_stats, scored_folds)
        films = films.drop(*_LIST_COLUMNS)
        encoded_films = materialize(films.join(encodings, "tconst", "left"))
    traits.free()

    def fit_fold(held_out: int) -> Column:
        train_stats = [
            stats for stats in fold_stats if stats.fold != held_out and stats.n_labels
        ]
        labels = {label for stats in train_stats for label in (stats.low, stats.high)}
        if not labels:
            return _out_of_fold_mean(fold_stats)
        if len(labels) == 1:
            return lit(labels.pop())
        input_columns = [*map(col, features)]
        input_columns += [
            coalesce(f"{kind}_{held_out}", lit(0.0)) for kind in _TRAIT_KINDS
        ]
        train_df = encoded_films.filter(
            (col("fold") != held_out) & col("label").isNotNull()
        )
        return _fit_linear_model(train_df, input_columns, classify)

    predictions = run_concurrently(
        films.sparkSession, [partial(fit_fold, fold) for fold in scored_folds]
    )
    by_fold = [
        when(col("fold") == fold, value)
        for fold, value in zip(scored_folds, predictions)
    ]
    scored = encoded_films.filter(col("fold").isin(list(scored_folds)))
    return scored.select(*films.columns, coalesce(*by_fold).alias("prediction"))


def _describe_folds(films: DataFrame) -> list[Row]:
    summary = films.groupBy("fold").agg(
        count("*").alias("n_films"),
        count("label").alias("n_labels"),
        total("label").alias("label_sum"),
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        count("outcome").alias("n_outcomes"),
        total("outcome").alias("outcome_sum"),
    )
    return sorted(summary.collect())


def _target_encode_traits(
    traits: DataFrame, fold_stats: list[Row], scored_folds: Sequence[int]
) -> DataFrame:
    """Compute each film's mean target encoding, `<kind>_<fold>`, per trait kind and scored fold."""
    fold, outcome = col("fold"), col("outcome")
    fold_outcomes = [when(fold == index, outcome) for index in range(N_FOLDS)]
    trait_stats = traits.groupBy("kind", "trait").agg(
        *[
            count(value).alias(f"n_{index}")
            for index, value in enumerate(fold_outcomes)
        ],
        *[
            total(value).alias(f"sum_{index}")
            for index, value in enumerate(fold_outcomes)
        ],
    )

    def encode(held_out: int) -> Column:
        def sum_out_of_fold(prefix: str) -> Column:
            train_folds = (index for index in range(N_FOLDS) if index != held_out)
            return sum(
                when(fold != i, col(f"{prefix}_{i}")).otherwise(0) for i in train_folds
            )

        train_stats = [stats for stats in fold_stats if stats.fold != held_out]
        mean = sum(s.outcome_sum for s in train_stats) / max(
            sum(s.n_outcomes for s in train_stats), 1
        )
        return (sum_out_of_fold("sum") + _PRIOR_FILMS * mean) / (
            sum_out_of_fold("n") + _PRIOR_FILMS
        ) - mean

    return (
        balanced_lookup(
            traits,
            trait_stats,
            ["kind", "trait"],
            "tconst",
            estimate_task_count(traits),
        )
        .withColumns(
            {f"record_{held_out}": encode(held_out) for held_out in scored_folds}
        )
        .groupBy("tconst")
        .agg(
            *[
                avg(when(col("kind") == kind, col(f"record_{held_out}"))).alias(
                    f"{kind}_{held_out}"
                )
                for kind in _TRAIT_KINDS
                for held_out in scored_folds
            ]
        )
    )


def _fit_linear_model(
    train_df: DataFrame, input_columns: list[Column], classify: bool
) -> Column:
    """Fit a linear model and return it as an expression, so that one scan scores every fold."""
    estimator = (LogisticRegression if classify else LinearRegression)(
        regParam=_RIDGE, tol=1e-4
    )
    features = array_to_vector(array(*input_columns)).alias("features")
    model = estimator.fit(train_df.select("label", features))
    score = sum(
        value * float(weight)
        for value, weight in zip(input_columns, model.coefficients)
    )
    score += model.intercept
    return 1 / (1 + exp(-score)) if classify else score


def _out_of_fold_mean(fold_stats: list[Row]) -> Column:
    label = col("label")
    other_label_sum = sum(stats.label_sum for stats in fold_stats) - coalesce(
        label, lit(0.0)
    )
    n_other_labels = sum(
        stats.n_labels for stats in fold_stats
    ) - label.isNotNull().cast("int")
    return try_divide(other_label_sum, n_other_labels)
