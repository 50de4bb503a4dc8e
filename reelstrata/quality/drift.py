"""Detect drift between two catalogue snapshots to catch loads that are well-formed but incorrect.

A truncated dump passes every range and key check, so it can only be detected by comparison with
the previous snapshot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide

from reelstrata.functions.statistics import (
    percentage,
    round_statistic,
    rounded_mean,
    total,
)
from reelstrata.operators.reports import union_all
from reelstrata.settings import DEFAULTS, Settings
from reelstrata.sources.tables import Tables


def drift(
    before: Tables,
    after: Tables,
    settings: Settings = DEFAULTS,
    max_pct_change: float = 10.0,
) -> DataFrame:
    """Compare summary metrics between two snapshots of silver `movies` and `ratings`.

    A metric is flagged `is_suspect` if it changed by more than `max_pct_change` percent, or if it
    changed and the percentage is undefined (a zero baseline, or a null on one side).
    """
    metrics = union_all(
        [
            _compute_metrics(before, "before", settings),
            _compute_metrics(after, "after", settings),
        ]
    )
    old_value = F.max("before")
    new_value = F.max("after")
    pct_change = round_statistic(100 * try_divide(new_value - old_value, old_value), 2)
    return metrics.groupBy("measure").agg(
        old_value.alias("before"),
        new_value.alias("after"),
        pct_change.alias("pct_change"),
        coalesce(
            F.abs(pct_change) > max_pct_change, ~old_value.eqNullSafe(new_value)
        ).alias("is_suspect"),
    )


def _compute_metrics(
    silver: Tables, value_column: str, settings: Settings
) -> DataFrame:
    def null_percentage(column: str) -> Column:
        return percentage(count_if(col(column).isNull()), count("*"))

    metrics = {
        "n_movies": count("*"),
        "n_rated": count("num_votes"),
        "n_relevant": count_if(col("num_votes") >= settings.vote_floor),
        "total_votes": total("num_votes"),
        "avg_rating": rounded_mean(col("average_rating")),
        "pct_unknown_year": null_percentage("startYear"),
        "pct_unknown_runtime": null_percentage("runtimeMinutes"),
        "pct_unknown_genres": null_percentage("genres"),
    }
    return (
        silver["movies"]
        .join(silver["ratings"], "tconst", "left")
        .agg(*[expr.cast("double").alias(name) for name, expr in metrics.items()])
        .unpivot([], None, "measure", value_column)
    )
