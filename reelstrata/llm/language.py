"""Language identification for multilingual documents (Lui, Lau and Baldwin, 2014).

Each text is modelled as a sequence of short, monolingual segments. Hashed byte n-grams give the
likelihood of each segment under each language, and expectation-maximisation (EM) estimates the
mixture weights. A language is reported only if it improves the log-likelihood by more than a
penalty.

Training aggregates n-gram counts over all labelled texts. Inference is one pass with no shuffle.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelstrata.llm.arrays import run_offsets, concat_ranges, run_sums
from reelstrata.llm.tasks import (
    MAX_SHARED_BYTES,
    Batches,
    apply_chunked_udf,
    iter_chunks,
    share,
    struct_array,
    total,
)
from reelstrata.llm.words import Words

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_SEGMENT_BYTES = 16
# Overlapping n-grams are not independent, so scale down each segment's summed log-likelihood.
_EVIDENCE_WEIGHT = 1 / 6
# Interpolation weight of the background distribution in each language's n-gram probabilities.
_SMOOTHING = 0.01
_EM_STEPS = 20

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram `log_likelihoods`, with one row per entry in `languages` and one column per bucket."""

    languages: list[str]
    log_likelihoods: np.ndarray


def learn_languages(documents: DataFrame, bucket_bits: int = 17) -> LanguageProfiles:
    """Train language profiles from the n-gram counts of `text`, grouped by `lang`.

    Rows with a null language or no letters are ignored, and duplicate rows are counted. Profiles
    take 4 << `bucket_bits` bytes per language. Raises ValueError if too large to broadcast.
    """
    labelled_df = documents.select("text", "lang").dropna(subset="lang")
    limit = MAX_SHARED_BYTES // (4 << bucket_bits)
    languages = sorted(
        row.lang for row in labelled_df.select("lang").distinct().take(limit)
    )
    if len(languages) == limit:
        raise ValueError(
            f"{limit} or more languages need fewer bucket_bits than {bucket_bits}"
        )
    shape = (len(languages), 1 << bucket_bits)

    def count_ngrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for chunk in iter_chunks(batches):
            words = Words.folded(chunk["text"])
            lang_ids = (
                pc.index_in(chunk["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            row_offsets = np.repeat(lang_ids << bucket_bits, words.n_bytes())
            for buckets in words.ngram_buckets(_NGRAM_ORDERS, bucket_bits):
                np.add.at(counts.reshape(-1), row_offsets + buckets, 1)
        return counts

    counts = total(labelled_df.filter(col("text").rlike(r"\p{L}")), count_ngrams, shape)
    has_ngrams = counts.any(axis=1)
    probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    # An unseen n-gram gets the same probability in every language, regardless of training set size.
    background = (probs.sum(axis=0) / max(len(probs), 1) + 1 / shape[1]) / 2
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING * background
    return LanguageProfiles(
        list(compress(languages, has_ngrams)), np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, penalty: float = 3.0
) -> DataFrame:
    """Predict the languages of each row from its full `text`, using no other features.

    Returns one row per input row: `doc_id`, the primary language `lang_pred`, and `languages`,
    sorted by descending `share` of the text. `score` is the primary language's share, smoothed
    towards a uniform prior for short texts. Ties are broken by language sort order. Texts that are
    null or have no letters get `und`, a score of 0 and no languages, as do all texts if `profiles`
    is empty.

    Each additional language must improve the log-likelihood by `penalty` plus half the log of the
    segment count (the Bayesian information criterion).
    """
    profiles_bc = share(documents.sparkSession, profiles)
    prediction = apply_chunked_udf(
        lambda chunk: _identify(chunk["text"], profiles_bc.value, penalty),
        _RESULT_SCHEMA,
        text=col("text"),
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _identify(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.StructArray:
    n_languages = len(profiles.languages)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_valid = has_letter.to_numpy(zero_copy_only=False) & (n_languages > 0)
    # Column 0 is `und`. Its share is always zero, so it ranks first only when all shares are zero.
    shares = np.zeros((len(texts), 1 + n_languages))
    scores = np.zeros(len(texts))
    if is_valid.any():
        likelihoods, n_segments = _segment_likelihoods(
            Words.folded(texts.filter(is_valid)), profiles
        )
        shares[is_valid, 1:] = _select_languages(likelihoods, n_segments, penalty).T
        n_primary_segments = shares[is_valid].max(axis=1) * n_segments
        scores[is_valid] = np.minimum(
            (n_primary_segments + 1 / n_languages) / (n_segments + 1), 1
        )

    labels = pa.array([UNDETERMINED, *profiles.languages])
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    is_present = shares > 0
    entries = struct_array(
        lang=labels.take(order[is_present]), share=shares[is_present]
    )
    languages = pa.ListArray.from_arrays(run_offsets(is_present.sum(axis=1)), entries)
    return struct_array(
        lang_pred=labels.take(order[:, 0]), score=scores, languages=languages
    )


def _segment_likelihoods(
    words: Words, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return max-normalised likelihoods by (language, segment) and the segment count per text."""
    n_bytes = words.n_bytes()
    n_segments = -(-n_bytes // _SEGMENT_BYTES)
    text_starts = np.repeat(run_offsets(n_bytes)[:-1], n_segments)
    starts = text_starts + _SEGMENT_BYTES * concat_ranges(0, n_segments)
    bucket_bits = profiles.log_likelihoods.shape[1].bit_length() - 1
    ngrams = words.ngram_buckets(_NGRAM_ORDERS, bucket_bits)
    byte_scores = (
        sum(row.take(buckets) for buckets in ngrams) for row in profiles.log_likelihoods
    )
    log_probs = np.array(
        [np.add.reduceat(values, starts) for values in byte_scores], np.float64
    )
    return np.exp(_EVIDENCE_WEIGHT * (log_probs - log_probs.max(axis=0))), n_segments


def _select_languages(
    likelihoods: np.ndarray, n_segments: np.ndarray, penalty: float
) -> np.ndarray:
    """Return mixture weights by (language, text), using penalised greedy forward selection.

    Candidates are tried in descending order of weight in the full mixture. That mixture's
    log-likelihood is an upper bound for any subset, so the search stops immediately for most texts.
    """
    lang_ids = np.arange(len(likelihoods))[:, None]
    full_mask = np.ones((len(likelihoods), len(n_segments)), bool)
    full_weights, upper_bound = _fit_mixture(
        likelihoods, n_segments, full_mask, _EM_STEPS
    )
    primary, *candidates = np.argsort(-full_weights, axis=0, kind="stable")
    weights, best_ll = _fit_mixture(likelihoods, n_segments, lang_ids == primary, 0)
    min_gain = penalty + np.log(n_segments) / 2
    for candidate in candidates:
        can_improve = upper_bound - best_ll > min_gain
        if not can_improve.any():
            break
        active = np.flatnonzero(can_improve)
        lang_mask = ((weights > 0) | (lang_ids == candidate))[:, active]
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, n_segments), axis=1
        )
        new_weights, new_ll = _fit_mixture(
            active_likelihoods, n_segments[active], lang_mask, _EM_STEPS
        )
        improved = new_ll - best_ll[active] > min_gain[active]
        weights[:, active[improved]], best_ll[active[improved]] = (
            new_weights[:, improved],
            new_ll[improved],
        )
    return weights


def _fit_mixture(
    likelihoods: np.ndarray, n_segments: np.ndarray, lang_mask: np.ndarray, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in `lang_mask`; return each text's weights and log-likelihood."""
    weights = lang_mask / lang_mask.sum(axis=0)
    for _ in range(n_steps):
        posteriors = np.repeat(weights, n_segments, axis=1) * likelihoods
        posteriors /= posteriors.sum(axis=0)
        weights = run_sums(posteriors, n_segments) / n_segments
    marginals = (np.repeat(weights, n_segments, axis=1) * likelihoods).sum(axis=0)
    return weights, run_sums(np.log(marginals), n_segments)
