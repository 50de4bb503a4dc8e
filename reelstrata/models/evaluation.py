"""Held-out evaluation metrics for models, each paired with a naive baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from reelstrata.functions.statistics import total
from reelstrata.operators.ranks import cumulative_counts

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's `predictions` and its single-row `quality` metrics from `scorecard`."""

    predictions: DataFrame
    quality: DataFrame

    def reported(self) -> DataFrame:
        """Log the evaluation metrics and return the predictions."""
        row = self.quality.first()
        logger.info(
            "held-out %s over %d films: %s, against %s for the baseline",
            row.metric,
            row.n_films,
            row.model_score,
            row.baseline_score,
        )
        return self.predictions


def scorecard(
    df: DataFrame,
    metric: str,
    model_score: Column,
    baseline_score: Column,
    n_films: Column | None = None,
) -> DataFrame:
    """Aggregate `df` into one row of `metric`, `n_films`, `model_score` and `baseline_score`."""
    return df.agg(
        lit(metric).alias("metric"),
        (count("*") if n_films is None else n_films).alias("n_films"),
        model_score.cast("double").alias("model_score"),
        baseline_score.cast("double").alias("baseline_score"),
    )


def roc_area(df: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Return a ROC AUC scorecard, with probabilities rounded to four decimal places."""
    histogram = (
        df.dropna(subset=[label_col, probability_col])
        .groupBy(F.round(probability_col, 4).alias("score"))
        .agg(
            count("*").alias("n"),
            count_if(~col(label_col)).cast("double").alias("n_false"),
        )
    )
    ranked = cumulative_counts(histogram, [], "score", {"false": col("n_false")})
    n_true = col("n") - col("n_false")
    u_statistic = F.sum(n_true * (col("false_before") + col("n_false") / 2))
    auc = try_divide(u_statistic, F.sum(n_true) * F.sum("n_false"))
    return scorecard(ranked, "roc_area", auc, lit(0.5), total("n"))
