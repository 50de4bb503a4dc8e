"""Genre prediction from a film's title words, directors, decade and runtime.

The model is one-vs-rest naive Bayes. Because it is count-based, a film's own labels can be
subtracted exactly, giving leave-one-out predictions without cross-validation folds.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    least,
    lit,
    log,
    try_divide,
    when,
)

from reelstrata.functions.statistics import total
from reelstrata.models.evaluation import EvaluationResult, scorecard
from reelstrata.models.features import (
    TRAITS_PER_FILM,
    validate_allowed_genres,
    explode_film_traits,
    has_genre,
    title_words,
)
from reelstrata.operators.joins import lookup
from reelstrata.plans.catalogue import Catalogue
from reelstrata.session import small_tasks
from reelstrata.sources.scratch import materialize

# Pseudo-counts that smooth each trait towards the overall genre distribution. Directors are more
# predictive of genre than other traits, so they get less smoothing.
_PRIOR_WEIGHT = 20.0
_DIRECTOR_PRIOR_WEIGHT = 5.0
_RUNTIME_BIN_MINUTES = 15


def suggest_genres(catalogue: Catalogue, allowed_genres: DataFrame) -> EvaluationResult:
    """Predict each film's most likely allowed genre. The baseline is the most frequent genre."""
    genres = validate_allowed_genres(allowed_genres)
    labels = {f"has_{index}": has_genre(genre) for index, genre in enumerate(genres)}
    array_features = {
        "word": title_words(),
        "era": _to_feature_array(col("decade")),
        "length": _to_feature_array(
            floor(col("runtime_minutes") / _RUNTIME_BIN_MINUTES)
        ),
    }
    films = (
        catalogue.films.withColumns(labels | array_features)
        .withColumn("n_labels", sum(map(col, labels), lit(0)))
        .withColumn("is_labelled", least("n_labels", lit(1)))
        .select("tconst", "genres", "n_labels", "is_labelled", *labels, *array_features)
    )
    with small_tasks(films.sparkSession):
        films = materialize(films)
    label_totals = films.agg(
        *[total(name).alias(name) for name in ("is_labelled", *labels)]
    ).first()

    traits = explode_film_traits(
        films.drop("genres"), catalogue.credits, list(array_features)
    )
    scores = [
        col(f"for_{name}") + log(_odds(_leave_one_out_prior(name, label_totals)))
        for name in labels
    ]
    best_index = array_position("scores", array_max("scores")).cast("int") - 1
    best_genre = get(lit(genres).cast("array<string>"), best_index)
    has_training_data = col("is_labelled") < label_totals.is_labelled
    predictions = (
        films.join(_sum_log_odds_ratios(traits, list(labels), label_totals), "tconst")
        .withColumn("scores", array(*scores).cast("array<double>"))
        .select(
            "tconst",
            "genres",
            "n_labels",
            when(has_training_data, best_genre).alias("suggested_genre"),
        )
    )
    with small_tasks(films.sparkSession, TRAITS_PER_FILM * films.count()):
        predictions = materialize(predictions)

    hit_rate = avg(array_contains("genres", col("suggested_genre")).cast("int"))
    max_genre_count = max((label_totals[label] for label in labels), default=0)
    baseline = try_divide(lit(max_genre_count), lit(label_totals.is_labelled))
    metrics = scorecard(
        predictions.filter(col("n_labels") > 0), "hit_rate", hit_rate, baseline
    )
    return EvaluationResult(predictions.drop("genres"), metrics)


def _sum_log_odds_ratios(
    traits: DataFrame, labels: list[str], label_totals: Row
) -> DataFrame:
    """Sum each film's trait log odds ratios as `for_<label>` and count its traits as `n_traits`."""
    trait_counts = traits.groupBy("kind", "trait").agg(
        *[F.sum(name).alias(f"n_{name}") for name in ("is_labelled", *labels)]
    )
    prior_weight = when(col("kind") == "director", _DIRECTOR_PRIOR_WEIGHT).otherwise(
        _PRIOR_WEIGHT
    )
    smoothed_count = col("n_is_labelled") - col("is_labelled") + col("prior")

    def compute_log_odds_ratio(label: str) -> Column:
        prior = _leave_one_out_prior(label, label_totals)
        posterior = (
            col(f"n_{label}") - col(label) + col("prior") * prior
        ) / smoothed_count
        return log(_odds(posterior) / _odds(prior))

    log_odds_aggs = [
        F.sum(compute_log_odds_ratio(label)).alias(f"for_{label}") for label in labels
    ]
    return (
        lookup(
            traits, trait_counts.withColumn("prior", prior_weight), ["kind", "trait"]
        )
        .groupBy("tconst")
        .agg(count("*").alias("n_traits"), *log_odds_aggs)
    )


def _leave_one_out_prior(label: str, label_totals: Row) -> Column:
    """Return the genre's frequency among the other labelled films, smoothed to avoid 0 and 1."""
    n_other_films = label_totals.is_labelled - col("is_labelled")
    return (label_totals[label] - col(label) + 0.5) / (n_other_films + 1)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _to_feature_array(value: Column) -> Column:
    return array(coalesce(value.cast("string"), lit("unknown")))
