"""Feature extraction for the quality classifier's two views: content and page metadata."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, pmod, xxhash64

from reelstrata.llm.arrays import run_offsets, run_indices, run_sums
from reelstrata.llm.words import Words, utf8_bytes

_TRIGRAM_BITS = 8
_WORD_BITS = 7
_FIELD_BUCKETS = 32
_N_LAYOUT_MEASURES = 10
# Lookback window, in words, for detecting a repeated word.
_MAX_REPEAT_DISTANCE = 3

# The number of features in each view.
VIEW_DIMENSIONS = {
    "content": (1 << _TRIGRAM_BITS) + (1 << _WORD_BITS) + 1,
    "metadata": 2 * _FIELD_BUCKETS + _N_LAYOUT_MEASURES,
}

_SENTENCE_MARKS = b".,;:?!"
# Lookup table of flags per byte value: uppercase, digit, punctuation, other symbol and newline.
_BYTE_CLASSES = np.array(
    [
        [
            byte.isupper(),
            byte.isdigit(),
            byte in _SENTENCE_MARKS,
            byte.isascii()
            and not (byte.isalnum() or byte.isspace() or byte in _SENTENCE_MARKS),
            byte == b"\n",
        ]
        for byte in (bytes([value]) for value in range(256))
    ],
    float,
)


def input_columns() -> dict[str, Column]:
    """Return the input columns for `views`, derived from `text`, `source` and `lang`."""
    buckets = {
        name: pmod(xxhash64(name), _FIELD_BUCKETS) for name in ("source", "lang")
    }
    return {"text": col("text"), **buckets}


def views(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Extract each view's feature matrix, one row per document, quantized from [0, 1] to uint8.

    The content view holds the frequencies of hashed words and byte trigrams. The metadata view
    holds the source, language, page size and layout, independent of vocabulary.
    """
    words = Words.spaced(chunk["text"])
    one_hot_fields = [
        np.eye(_FIELD_BUCKETS)[chunk[name].to_numpy()] for name in ("source", "lang")
    ]
    metadata = np.column_stack(
        [*one_hot_fields, _extract_layout_features(chunk["text"], words)]
    )
    return {
        "content": _quantize_to_uint8(_extract_content_features(words)),
        "metadata": _quantize_to_uint8(metadata),
    }


def _quantize_to_uint8(features: np.ndarray) -> np.ndarray:
    return np.rint(255 * features.clip(0, 1)).astype(np.uint8)


def _extract_content_features(words: Words) -> np.ndarray:
    hashes = words.hashes()
    word_buckets = (hashes >> 64 - _WORD_BITS).astype(np.intp)
    # All words repeated within the lookback window share one dedicated bucket.
    positions = np.arange(len(hashes)) - np.repeat(
        run_offsets(words.counts)[:-1], words.counts
    )
    for lag in range(1, _MAX_REPEAT_DISTANCE + 1):
        word_buckets[(hashes == np.roll(hashes, lag)) & (positions >= lag)] = (
            1 << _WORD_BITS
        )
    (trigrams,) = words.ngram_buckets((3,), _TRIGRAM_BITS)
    frequencies = [
        _bucket_frequencies(trigrams, words.n_bytes(), 1 << _TRIGRAM_BITS),
        _bucket_frequencies(word_buckets, words.counts, (1 << _WORD_BITS) + 1),
    ]
    return np.sqrt(np.column_stack(frequencies))


def _extract_layout_features(texts: pa.Array, words: Words) -> np.ndarray:
    raw_bytes, offsets = utf8_bytes(texts)
    n_bytes = np.diff(offsets)
    n_words = np.maximum(words.counts, 1)
    word_lengths = np.diff(words.edges) - 1
    features = [
        np.sqrt(
            _bucket_frequencies(np.frombuffer(raw_bytes, np.uint8), n_bytes, 256)
            @ _BYTE_CLASSES
        ),
        np.log2(n_bytes) / 24,
        1 / np.sqrt(n_words),
        np.log2(n_bytes / n_words) / 6,
        run_sums(word_lengths == 1, words.counts, np.int64) / n_words,
        run_sums((word_lengths > 1) & (word_lengths <= 4), words.counts, np.int64)
        / n_words,
    ]
    return np.column_stack(features)


def _bucket_frequencies(
    buckets: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the relative frequency of each bucket in each text."""
    counts = np.bincount(
        run_indices(sizes) * n_buckets + buckets, minlength=len(sizes) * n_buckets
    )
    return counts.reshape(-1, n_buckets) / np.maximum(sizes, 1)[:, None]
