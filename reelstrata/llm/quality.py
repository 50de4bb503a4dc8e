"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

One logistic regression model uses document content and another uses page metadata. In each round,
both score all unlabelled documents and exchange a sample of high-confidence pseudo-labels. The
final models are calibrated on held-out labels, and their log-odds are combined.

Features are computed once and stored in under 500 bytes per document, so training rounds never
reread the text. The models are fitted on a bounded sample. Scoring is one pass with no shuffle.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelstrata.llm import quality_features
from reelstrata.llm.quality_features import VIEW_DIMENSIONS
from reelstrata.llm.tasks import (
    Batches,
    apply_chunked_udf,
    sample_by_hash,
    struct_array,
    ticket,
    sampling_hash_threshold,
    total,
)
from reelstrata.operators.joins import lookup
from reelstrata.operators.reports import union_all
from reelstrata.sources.scratch import ScratchTable, materialize

_RIDGE = 0.03
_NEWTON_STEPS = 25
# Every fifth labelled row is held out for calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class CoTraining:
    """Co-training hyperparameters.

    Attributes:
        max_labelled: Maximum number of labelled rows to fit on, sampled by a hash of their ids.
        n_rounds: Number of rounds in which the views exchange pseudo-labels.
        per_round: Maximum number of pseudo-labels each view produces per round, stratified to
            match the class distribution of the true labels.
        confidence: Minimum calibrated probability for a pseudo-label.
    """

    max_labelled: int = 10_000
    n_rounds: int = 3
    per_round: int = 1000
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Calibrated `weights` per view (bias last) and the prior log-odds of a good document.

    `n_pseudo_labels` is the number of pseudo-labels each view received from the other.
    """

    weights: dict[str, np.ndarray]
    prior_log_odds: float
    n_pseudo_labels: dict[str, int]

    def log_odds(self, view: str, features: np.ndarray) -> np.ndarray:
        """Return the log-odds that each document is good, as predicted from `view`."""
        return features @ (self.weights[view][:-1] / 255) + self.weights[view][-1]


def train_quality_model(
    documents: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()
) -> QualityModel:
    """Co-train on `documents` (`doc_id`, `text`, `source`, `lang`) with `labels` for a subset.

    A `quality` of 1 is good and 0 is bad. Labels with a null value or id are ignored, and conflicts
    resolve to the lower quality. With no labels, every document scores 0.5.
    """
    schema = ", ".join(f"{view} binary" for view in VIEW_DIMENSIONS)
    packed = apply_chunked_udf(_pack_views, schema, **quality_features.input_columns())
    features = documents.select("doc_id", packed.alias("views")).select(
        "doc_id", "views.*"
    )
    resolved_labels = labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("is_good")
    )
    table = ScratchTable(lookup(features, resolved_labels, "doc_id", "left"))

    is_labelled = col("is_good").isNotNull()
    labelled = sample_by_hash(
        table.rows.filter(is_labelled), settings.max_labelled, "doc_id"
    )
    classifiers = {view: _ViewClassifier(view, labelled) for view in VIEW_DIMENSIONS}
    is_good = _extract_labels(labelled)
    prior = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))

    def fit_model() -> QualityModel:
        weights = {
            view: classifier.calibrated_weights()
            for view, classifier in classifiers.items()
        }
        return QualityModel(
            weights,
            prior,
            {view: classifiers[view].n_taught for view in VIEW_DIMENSIONS},
        )

    model = fit_model()
    for round_number in range(settings.n_rounds):
        pseudo_labels = _sample_pseudo_labels(
            table.rows.filter(~is_labelled), model, settings, round_number
        )
        for classifier in classifiers.values():
            classifier.take(pseudo_labels)
        model = fit_model()
    table.free()
    return model


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, probability of being good (`score`), per-view scores and `keep`.

    Null text is scored as empty, and a null source or language as a separate category. Duplicate
    rows are preserved. `keep` is true when the score is at least `threshold`.
    """
    scored = documents.select(
        "doc_id", _build_scores_column(model).alias("scores")
    ).select("doc_id", "scores.*")
    return scored.withColumn("keep", col("score") >= threshold)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `documents` to the rows that `score_quality` would flag as `keep`."""
    return documents.filter(_build_scores_column(model)["score"] >= threshold)


class _ViewClassifier:
    """Logistic regression classifier and training data for a single view."""

    def __init__(self, view: str, labelled: pa.Table):
        self._view = view
        features = _unpack_view(labelled, view)
        is_good = _extract_labels(labelled)
        held_out = np.arange(1, len(is_good) + 1) % _CALIBRATION_STRIDE == 0
        self._calibration = features[held_out], is_good[held_out]
        self._features = features[~held_out]
        self._is_good = is_good[~held_out]
        self._weights = np.zeros(VIEW_DIMENSIONS[view] + 1)
        self._seen = set()

    @property
    def n_taught(self) -> int:
        return len(self._seen)

    def take(self, pseudo_labels: pa.Table) -> None:
        """Add the other view's pseudo-labels to the training set, skipping ids already added."""
        doc_ids = pseudo_labels["doc_id"].to_pylist()
        teachers = pseudo_labels["teacher"].to_pylist()
        mask = [
            teacher != self._view and doc_id not in self._seen
            for doc_id, teacher in zip(doc_ids, teachers)
        ]
        pseudo_labels = pseudo_labels.filter(pa.array(mask, pa.bool_()))
        self._seen.update(pseudo_labels["doc_id"].to_pylist())
        self._features = np.concatenate(
            [self._features, _unpack_view(pseudo_labels, self._view)]
        )
        self._is_good = np.concatenate([self._is_good, _extract_labels(pseudo_labels)])

    def calibrated_weights(self) -> np.ndarray:
        """Fit the model and calibrate it on held-out labels using Platt scaling (Platt, 1999)."""
        design = _build_design_matrix(self._features)
        self._weights = _fit_logistic(design, self._is_good, self._weights, 0, _RIDGE)
        features, is_good = self._calibration
        calibration_design = np.column_stack(
            [_build_design_matrix(features) @ self._weights, np.ones(len(is_good))]
        )
        identity = np.array([1.0, 0.0])
        slope, intercept = _fit_logistic(
            calibration_design, is_good, np.zeros(2), identity, 1.0
        )
        return slope * self._weights + intercept * np.eye(len(self._weights))[-1]


def _fit_logistic(
    design: np.ndarray,
    labels: np.ndarray,
    initial_weights: np.ndarray,
    prior_mean: np.ndarray | int,
    ridge: float,
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with L2 regularization towards `prior_mean`."""

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, 1, -1) * (design @ weights)
        return (
            np.logaddexp(0, -margins).sum()
            + ridge / 2 * np.square(weights - prior_mean).sum()
        )

    weights = initial_weights
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ weights)
        gradient = design.T @ (probabilities - labels) + ridge * (weights - prior_mean)
        scaled = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        if step @ gradient < 1e-4:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _sample_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, settings: CoTraining, round_number: int
) -> pa.Table:
    """Draw a seeded sample of high-confidence documents for each `teacher` view and class."""
    n_good = round(settings.per_round * _sigmoid(model.prior_log_odds))
    class_quotas = {True: n_good, False: settings.per_round - n_good}
    strata = list(product(VIEW_DIMENSIONS, class_quotas))

    def is_confident(batch: pa.RecordBatch) -> np.ndarray:
        log_odds = {
            view: model.log_odds(view, _unpack_view(batch, view))
            for view in VIEW_DIMENSIONS
        }
        class_log_odds = [
            log_odds[view] if is_good else -log_odds[view] for view, is_good in strata
        ]
        return _sigmoid(np.array(class_log_odds)) >= settings.confidence

    def count_confident(batches: Batches) -> np.ndarray:
        return sum(
            (is_confident(batch).sum(axis=1) for batch in batches),
            np.zeros(len(strata)),
        )

    pool = unlabelled.select(
        "doc_id", *VIEW_DIMENSIONS, ticket("doc_id", round_number).alias("ticket")
    )
    quotas = np.array([class_quotas[is_good] for _, is_good in strata])
    hash_thresholds = sampling_hash_threshold(
        quotas, total(pool, count_confident, (len(strata),))
    )

    def select_candidates(batches: Batches) -> Batches:
        for batch in batches:
            is_candidate = is_confident(batch) & (
                batch["ticket"].to_numpy() < hash_thresholds[:, None]
            )
            for (view, is_good), mask in zip(strata, is_candidate):
                rows = batch.filter(mask)
                rows = rows.append_column("teacher", pa.repeat(view, len(rows)))
                yield rows.append_column("is_good", pa.repeat(is_good, len(rows)))

    schema = f"{pool.schema.toDDL()}, teacher string, is_good boolean"
    candidates = materialize(pool.mapInArrow(select_candidates, schema))
    samples = (
        candidates.filter((col("teacher") == view) & (col("is_good") == is_good))
        .orderBy("ticket", *VIEW_DIMENSIONS)
        .limit(class_quotas[is_good])
        for view, is_good in strata
    )
    return union_all(samples).toArrow()


def _build_scores_column(model: QualityModel) -> Column:
    def score(chunk: pa.RecordBatch) -> pa.StructArray:
        views = quality_features.views(chunk)
        log_odds = {
            view: model.log_odds(view, features) for view, features in views.items()
        }
        # Both views' log-odds include the prior, so subtract it once to avoid double counting.
        combined = sum(log_odds.values()) - model.prior_log_odds
        view_scores = {
            f"{view}_score": _sigmoid(log_odds[view]) for view in VIEW_DIMENSIONS
        }
        return struct_array(score=_sigmoid(combined), **view_scores)

    schema = ", ".join(
        ["score double", *(f"{view}_score double" for view in VIEW_DIMENSIONS)]
    )
    return apply_chunked_udf(score, schema, **quality_features.input_columns())


def _pack_views(chunk: pa.RecordBatch) -> pa.StructArray:
    views = quality_features.views(chunk)
    return struct_array(
        **{view: [row.tobytes() for row in views[view]] for view in VIEW_DIMENSIONS}
    )


def _unpack_view(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[view].to_pylist()), np.uint8).reshape(
        -1, VIEW_DIMENSIONS[view]
    )


def _extract_labels(rows: pa.Table) -> np.ndarray:
    return np.array(rows["is_good"].to_pylist(), bool)


def _build_design_matrix(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features / 255, np.ones(len(features))])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
