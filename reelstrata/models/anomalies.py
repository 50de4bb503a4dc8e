"""Detect films whose rating updates suggest organised voting or a load error.

Changes in a film's rating and vote count are of three kinds: from the dump to its `first` update,
a `step` between consecutive updates, or the steps of a `day` combined. The expected size of a
change depends on its kind and on popularity, since one vote affects a film with ten votes but not
one with a million. A baseline is therefore computed per kind and order of magnitude of votes, as a
high percentile that is robust to rare anomalies. Each change is scored as a multiple of it.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log10,
    log1p,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
    window,
)

from reelstrata.functions.times import microseconds, microseconds_between, time_slot
from reelstrata.incremental.events import deduplicate_valid_updates
from reelstrata.operators.joins import lookup
from reelstrata.operators.running import with_preceding
from reelstrata.plans.catalogue import Catalogue
from reelstrata.session import small_tasks
from reelstrata.sources.scratch import materialize
from reelstrata.sources.tables import create_literal_df

_BASELINE_PERCENTILE = 0.95
# A percentile of n changes gets weight n / (n + this), since in a small sample it may be an anomaly.
_PRIOR_CHANGE_COUNT = 50
# Even in a quiet feed, one increment of the published rating or 1% of the votes is not anomalous.
_MIN_BASELINES = {"shift": 0.1, "pace": 0.01, "fall": 0.01}
_ISOLATED_SURGE_FACTOR = 4
# Daily windows slide every six hours, so each step falls in this many windows.
_DAYS_PER_STEP = 4
_REPORT_COLUMNS = [
    "updated_at",
    "rating_before",
    "rating_after",
    "votes_before",
    "votes_after",
]


def compute_rating_changes(
    catalogue: Catalogue, rating_updates: DataFrame
) -> DataFrame:
    """Pair each valid update with the film's values from the previous update, or else the dump."""
    updates = deduplicate_valid_updates(rating_updates, catalogue.settings)
    hourly = updates.withColumn(
        "block", time_slot(col("updated_at"), timedelta(hours=1))
    )
    value_columns = ["average_rating", "num_votes"]
    snapshot = catalogue.ratings.select(
        "tconst", struct(*value_columns).alias("dumped")
    )
    films = catalogue.films.select("tconst").join(snapshot, "tconst", "left")
    elapsed = microseconds_between(col("previous.updated_at"), col("updated_at"))
    lagged = with_preceding(
        hourly, ["tconst"], ["updated_at"], previous=["updated_at", *value_columns]
    )
    return (
        lookup(lagged, films, "tconst")
        .select(
            "tconst",
            "updated_at",
            (elapsed / microseconds(timedelta(days=1))).alias("days"),
            coalesce("previous.average_rating", "dumped.average_rating").alias(
                "rating_before"
            ),
            col("average_rating").alias("rating_after"),
            coalesce("previous.num_votes", "dumped.num_votes").alias("votes_before"),
            col("num_votes").alias("votes_after"),
        )
        .filter(col("votes_before").isNotNull())
    )


def rating_anomalies(
    catalogue: Catalogue, rating_updates: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return one row per film and `signal` with a change of at least `threshold` times the baseline.

    The signals are 'rating_jump', 'rating_drift' (small steps that accumulate within a day),
    'vote_surge' and 'vote_drop'. Each row counts the flagged changes and reports the worst, with
    its `score` and a `suspected_cause`. Vote totals should not decrease, so a drop is a
    'load_error', while a jump or drift suggests 'organised_voting'. A surge inherits the cause of
    the film's other signals. An isolated surge is usually organic, so it is reported, as
    'unexplained', only if it is several times the threshold.
    """
    with small_tasks(
        rating_updates.sparkSession, _DAYS_PER_STEP * rating_updates.count()
    ):
        rating_changes = materialize(compute_rating_changes(catalogue, rating_updates))
        return materialize(_flag_anomalies(rating_changes, threshold))


def _flag_anomalies(rating_changes: DataFrame, threshold: float) -> DataFrame:
    kind = when(col("days").isNull(), "first").otherwise("step")
    per_update = _with_change_metrics(rating_changes).withColumn("kind", kind)
    changes = per_update.withColumn("is_gradual", lit(False)).unionByName(
        _aggregate_daily_windows(per_update)
    )

    def ratio_to_baseline(metric: str) -> Column:
        return col(metric) / col(f"usual_{metric}")

    is_day = col("kind") == "day"
    scores = {
        "rating_jump": when(~is_day, ratio_to_baseline("shift")),
        "rating_drift": when(col("is_gradual"), ratio_to_baseline("shift")),
        "vote_surge": when(~is_day | col("is_gradual"), ratio_to_baseline("pace")),
        "vote_drop": when(~is_day, ratio_to_baseline("fall")),
    }
    # Safe to broadcast: there are three kinds, and ten orders of magnitude in a 32-bit count.
    flagged = (
        changes.join(broadcast(_compute_baselines(changes)), ["kind", "magnitude"])
        .withColumns(scores)
        .unpivot(["tconst", *_REPORT_COLUMNS], list(scores), "signal", "score")
        .filter(col("score") >= threshold)
        .groupBy("tconst", "signal")
        .agg(
            count("*").alias("n_moves"),
            F.max(struct("score", *_REPORT_COLUMNS)).alias("worst"),
        )
    )
    is_extreme = col("score") >= _ISOLATED_SURGE_FACTOR * threshold
    return flagged.select(
        "tconst", "signal", _suspected_cause(), "n_moves", "worst.*"
    ).filter((col("suspected_cause") != "unexplained") | is_extreme)


def _with_change_metrics(changes: DataFrame) -> DataFrame:
    log_growth = log1p("votes_after") - log1p("votes_before")
    return changes.withColumns(
        {
            "magnitude": floor(log10(col("votes_before") + 1.0)),
            "shift": F.abs(col("rating_after") - col("rating_before")),
            # Votes accumulate over time. The dump has no timestamp, so a first change has no duration.
            "pace": log_growth / (1 + coalesce("days", lit(0))),
            "fall": -log_growth,
        }
    )


def _aggregate_daily_windows(changes: DataFrame) -> DataFrame:
    """Aggregate each film's steps over 24-hour windows that slide every six hours.

    A window `is_gradual` if every step is less than half of its net rating change.
    """
    updated_at = col("updated_at")
    daily = (
        changes.filter(col("kind") == "step")
        .groupBy("tconst", window(updated_at, "24 hours", "6 hours"))
        .agg(
            F.max(updated_at).alias("updated_at"),
            F.sum("days").alias("days"),
            *[
                min_by(name, updated_at).alias(name)
                for name in ("rating_before", "votes_before")
            ],
            *[
                max_by(name, updated_at).alias(name)
                for name in ("rating_after", "votes_after")
            ],
            F.max("shift").alias("largest_step"),
        )
    )
    labels = {"kind": lit("day"), "is_gradual": col("shift") > 2 * col("largest_step")}
    return (
        _with_change_metrics(daily).withColumns(labels).drop("window", "largest_step")
    )


def _suspected_cause() -> Column:
    is_rating_signal = col("signal").isin("rating_jump", "rating_drift")

    def any_per_film(condition: Column) -> Column:
        return F.max(condition).over(Window.partitionBy("tconst"))

    return (
        when(
            any_per_film(col("signal") == "vote_drop") & ~is_rating_signal, "load_error"
        )
        .when(any_per_film(is_rating_signal), "organised_voting")
        .otherwise("unexplained")
        .alias("suspected_cause")
    )


def _compute_baselines(changes: DataFrame) -> DataFrame:
    """Compute the `usual_<metric>` baselines for each kind and magnitude."""
    aggregates = [
        percentile_approx(name, _BASELINE_PERCENTILE, 1000) for name in _MIN_BASELINES
    ]
    observed = (
        changes.groupBy("kind", "magnitude")
        .agg(count("*").alias("n"), *aggregates)
        .collect()
    )
    minimums = np.array(list(_MIN_BASELINES.values()))
    baseline_rows = []
    for kind in sorted({row.kind for row in observed}):
        stats = np.array(sorted(row[1:] for row in observed if row.kind == kind))
        magnitudes = stats[:, 0]
        counts = stats[:, 1]
        percentiles = stats[:, 2:]
        log_ratios = _shrink_to_trend(
            np.log(np.maximum(percentiles / minimums, 1)), magnitudes, counts
        )
        baselines = np.column_stack(
            [magnitudes, minimums * np.exp(np.maximum(log_ratios, 0))]
        )
        baseline_rows += [(kind, *row) for row in baselines.tolist()]
    columns = ", ".join(f"usual_{name} double" for name in _MIN_BASELINES)
    return create_literal_df(
        changes.sparkSession, f"kind string, magnitude bigint, {columns}", baseline_rows
    )


def _shrink_to_trend(
    values: np.ndarray, magnitudes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Shrink each magnitude's values towards a linear trend, more strongly for smaller counts.

    The trend is a count-weighted ridge regression, so it is itself shrunk towards zero.
    """
    design = np.column_stack(
        [np.ones(len(counts)), magnitudes - np.average(magnitudes, 0, counts)]
    )
    weighted = design.T * counts
    trend = design @ np.linalg.solve(
        weighted @ design + _PRIOR_CHANGE_COUNT * np.eye(2), weighted @ values
    )
    observed_weight = (counts / (counts + _PRIOR_CHANGE_COUNT))[:, None]
    return observed_weight * values + (1 - observed_weight) * trend
