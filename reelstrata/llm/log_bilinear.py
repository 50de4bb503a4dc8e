"""A log-bilinear language model trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

Context embeddings are multiplied by position-specific matrices and summed into a predicted vector.
A symbol's probability is proportional to its unigram probability times exp(embedding . prediction).
Training only discriminates observed symbols from unigram noise, so it needs no normalisation.

Scoring normalises exactly, using a two-level hierarchical softmax for efficiency: one softmax over
classes and another over the symbols in a class. For V symbols this takes 2 sqrt(V) dot products.
"""

from math import isqrt, prod

import numpy as np

from reelstrata.llm.arrays import run_offsets

# Tokens in a group share noise samples, so the noise can be scored with one matrix multiplication.
_GROUP_TOKENS = 64
_NOISE_SAMPLES = 8
_BATCH_TOKENS = 4096
_SCORING_BATCH_SIZE = 2048
# Clip scores to avoid float32 overflow in exp().
_MAX_SCORE = 30.0


class LogBilinear:
    """A model over symbols `0 .. len(unigram) - 1`, initialised to the `unigram` distribution.

    All trainable weights are stored in the flat `parameters` array so that copies can be averaged.
    """

    def __init__(self, unigram: np.ndarray, n_context: int, n_dimensions: int):
        self.n_context = n_context
        self._side = isqrt(len(unigram) - 1) + 1
        probs = np.pad(unigram / unigram.sum(), (0, self._side**2 - len(unigram)))
        probs = probs.reshape(self._side, self._side)
        self._cumulative = np.cumsum(unigram / unigram.sum())[:-1]
        class_probs = probs.sum(axis=1)
        self._class_prior = class_probs.astype(np.float32)
        self._member_prior = (
            probs / np.where(class_probs > 0, class_probs, 1)[:, None]
        ).astype(np.float32)

        n_rows = [len(unigram), n_context * n_dimensions, self._side, self._side**2]
        self._shapes = [(rows, n_dimensions) for rows in n_rows]
        self.parameters = np.zeros(sum(map(prod, self._shapes)), np.float32)
        input_vectors, position_weights, _, _ = self._tables()
        input_vectors[:] = np.random.default_rng(0).normal(0, 0.1, input_vectors.shape)
        position_weights[:] = np.tile(np.eye(n_dimensions), (n_context, 1)) / np.sqrt(
            n_context
        )

    def log_lift(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return ln(P(target | context) / P_unigram(target)) for each target."""
        _, _, class_vectors, symbol_vectors = self._tables()
        classes, members = np.divmod(targets, self._side)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        predicted = self._predict(contexts[order])[1]
        classes, members = classes[order], members[order]

        lift = _softmax_log_ratio(predicted, class_vectors, self._class_prior, classes)
        offsets = run_offsets(np.bincount(classes, minlength=self._side))
        for class_id in np.flatnonzero(np.diff(offsets)):
            rows = slice(offsets[class_id], offsets[class_id + 1])
            vectors = symbol_vectors[
                class_id * self._side : (class_id + 1) * self._side
            ]
            prior = self._member_prior[class_id]
            lift[rows] += _softmax_log_ratio(
                predicted[rows], vectors, prior, members[rows]
            )
        unsorted_lift = np.empty_like(lift)
        unsorted_lift[order] = lift
        return unsorted_lift

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return sparse gradients of the NCE objective as (table, row indices, gradients)."""
        input_vectors, position_weights, class_vectors, symbol_vectors = self._tables()
        context_vectors, predicted = self._predict(contexts)
        group_size = min(_GROUP_TOKENS, len(targets))
        groups = predicted.reshape(-1, group_size, predicted.shape[1])
        noise = np.searchsorted(
            self._cumulative, rng.random((len(groups), _NOISE_SAMPLES))
        )

        grads = []
        grad_predicted = np.zeros_like(predicted)
        for table, divisor in ((class_vectors, self._side), (symbol_vectors, 1)):
            target_rows = targets // divisor
            noise_rows = noise // divisor
            target_vectors = table.take(target_rows, axis=0)
            noise_vectors = table.take(noise_rows, axis=0)
            target_error = (
                1
                - _nce_data_probability(
                    np.einsum("ij,ij->i", predicted, target_vectors)
                )[:, None]
            )
            noise_error = _nce_data_probability(groups @ noise_vectors.mT)
            grad_predicted += target_error * target_vectors - (
                noise_error @ noise_vectors
            ).reshape(predicted.shape)
            grad_noise = -(noise_error.mT @ groups).reshape(-1, predicted.shape[1])
            rows = np.concatenate([target_rows, noise_rows.ravel()])
            grads.append(
                (
                    table,
                    *_sum_gradients_by_row(
                        rows, np.concatenate([target_error * predicted, grad_noise])
                    ),
                )
            )
        grad_context = (grad_predicted @ position_weights.T).reshape(
            -1, input_vectors.shape[1]
        )
        grads.append(
            (input_vectors, *_sum_gradients_by_row(contexts.ravel(), grad_context))
        )
        grads.append(
            (
                position_weights,
                np.arange(len(position_weights)),
                context_vectors.T @ grad_predicted / len(targets),
            )
        )
        return grads

    def _tables(self) -> list[np.ndarray]:
        """Return `parameters` views: input vectors, position weights, class and symbol vectors."""
        parts = np.split(
            self.parameters, np.cumsum([prod(shape) for shape in self._shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        input_vectors, position_weights, _, _ = self._tables()
        context_vectors = input_vectors.take(contexts, axis=0).reshape(
            len(contexts), len(position_weights)
        )
        return context_vectors, context_vectors @ position_weights


class Trainer:
    """Trains a model in place using row-wise AdaGrad (one learning rate per table row)."""

    def __init__(self, model: LogBilinear, rate: float, seed: int):
        self._model, self._rate = model, np.float32(rate)
        self._random = np.random.default_rng(seed)
        self._squares = {}

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the tokens in random order, repeating some to pad the last group."""
        order = self._random.permutation(len(targets))
        order = np.resize(order, -(-len(order) // _GROUP_TOKENS) * _GROUP_TOKENS)
        for start in range(0, len(order), _BATCH_TOKENS):
            batch = order[start : start + _BATCH_TOKENS]
            grads = self._model.gradients(contexts[batch], targets[batch], self._random)
            for table_idx, (table, rows, gradient) in enumerate(grads):
                sum_sq = self._squares.setdefault(
                    table_idx, np.full(len(table), 0.1, np.float32)
                )
                sum_sq[rows] += (
                    np.einsum("ij,ij->i", gradient, gradient) / table.shape[1]
                )
                table[rows] += gradient * (self._rate / np.sqrt(sum_sq[rows]))[:, None]


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each scored symbol is data rather than noise."""
    return 1 / (1 + _NOISE_SAMPLES * np.exp(np.minimum(-scores, _MAX_SCORE)))


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the summed gradient for each."""
    is_used = np.bincount(rows) > 0
    group_ids = (np.cumsum(is_used) - 1)[rows]
    sums = [
        np.bincount(group_ids, column)
        for column in gradients.T.astype(np.float64, order="C")
    ]
    return np.flatnonzero(is_used), np.array(sums).T.astype(np.float32, order="C")


def _softmax_log_ratio(
    predicted: np.ndarray, vectors: np.ndarray, prior: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each target's prior-weighted softmax probability to its prior."""
    log_ratios = np.empty(len(targets))
    for start in range(0, len(targets), _SCORING_BATCH_SIZE):
        rows = slice(start, start + _SCORING_BATCH_SIZE)
        scores = predicted[rows] @ vectors.T
        np.clip(scores, -_MAX_SCORE, _MAX_SCORE, out=scores)
        target_scores = scores[np.arange(len(scores)), targets[rows]]
        log_ratios[rows] = target_scores - np.log(np.exp(scores, out=scores) @ prior)
    return log_ratios
