"""Run individual business questions against an existing warehouse with custom thresholds."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number

from reelstrata.analysis import questions
from reelstrata.operators.reports import union_with_label
from reelstrata.plans.catalogue import Catalogue, GoldCatalogue
from reelstrata.plans.layers import GOLD
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.warehouse import Warehouse

QUESTIONS: dict[str, Callable[[Catalogue], DataFrame]] = {
    question.__name__: question
    for question in (
        questions.rating_by_genre,
        questions.runtime_rating_corr,
        questions.rating_by_runtime_band,
        questions.rating_by_known_runtime,
        questions.director_stats,
        questions.director_cohorts,
        questions.top_directors,
        questions.rating_by_decade,
        questions.votes_rating_corr,
        questions.rating_by_votes_band,
    )
}


def answer_question(
    warehouse: Warehouse, question: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run one of the `QUESTIONS` using only the latest completed gold tables."""
    return QUESTIONS[question](GoldCatalogue(GOLD.read(warehouse), settings))


def compare_answers(
    warehouse: Warehouse, scenarios: Mapping[str, Settings]
) -> DataFrame:
    """Run the summary questions for each named set of thresholds and union the results.

    Each row has `setting`, `question`, `label` (the result row's key) and, for ordered results,
    `place`. `primary_name`, `value`, `deviation` and the count `n` are populated where applicable.
    """
    rating_desc = desc("avg_rating")
    # Key column and sort order for each question.
    specs = {
        "rating_by_genre": ("genre", rating_desc),
        "runtime_rating_corr": (None, None),
        "rating_by_runtime_band": ("runtime_bucket", asc("avg_rating")),
        "director_cohorts": ("cohort", None),
        "top_directors": ("nconst", rating_desc),
        "rating_by_decade": ("decade", asc("decade")),
        "votes_rating_corr": (None, None),
        "rating_by_votes_band": ("votes_bucket", None),
    }

    def run_questions(settings: Settings) -> DataFrame:
        answers = {name: answer_question(warehouse, name, settings) for name in specs}
        return union_with_label(
            "question",
            {name: _normalize_answer(answers[name], *specs[name]) for name in specs},
        )

    comparison = union_with_label(
        "setting",
        {name: run_questions(settings) for name, settings in scenarios.items()},
    )
    value_cols = ["primary_name", "value", "deviation", "n"]
    return comparison.select("setting", "question", "label", "place", *value_cols)


def _normalize_answer(
    answer: DataFrame, key: str | None, order: Column | None
) -> DataFrame:
    if order is not None:
        # The unpartitioned window is small: one row per genre, band, decade or top director.
        answer = answer.withColumn(
            "place", row_number().over(Window.orderBy(order, key))
        )
    label = col(key).cast("string") if key else lit("all")
    return answer.withColumn("label", label).withColumnsRenamed(
        dict.fromkeys(("avg_rating", "pearson_r", "mean_of_means"), "value")
        | dict.fromkeys(("stddev_rating", "mean_stddev"), "deviation")
        | dict.fromkeys(("n_movies", "n_directors"), "n")
    )
