"""Latent semantic analysis of passages, using a randomised SVD of their TF-IDF matrix.

The matrix A has one row per passage and one column per hashed term. It is never materialised: the
method of Halko, Martinsson and Tropp (2011) needs only two fixed-size aggregations over its rows,
each computed in one pass over the texts.

1. A'G for a random G. Its orthonormal basis Q approximates the row space of A.
2. The Gram matrix (AQ)'(AQ), whose eigenvectors rotate Q into singular vectors.

Power iterations are omitted because they would concentrate the limited dimensions on the most
frequent terms, while rarer terms are more discriminative.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from reelstrata.llm.arrays import run_offsets, run_indices, concat_ranges, hash_uint64
from reelstrata.llm.tasks import Batches, iter_chunks, total
from reelstrata.llm.words import Words

# The stride is one block, so consecutive passages overlap by two thirds.
BLOCK_WORDS = 8
_PASSAGE_BLOCKS = 3
PASSAGE_WORDS = BLOCK_WORDS * _PASSAGE_BLOCKS

_OVERSAMPLING = 16
# Number of entries per row of the sparse sign matrix G.
_SIGNS_PER_ROW = 2
_MIN_EIGENVALUE = 1e-6


class Passages:
    """A chunk of texts as `blocks` of term IDs. ID 0 pads each text to a whole number of passages.

    Terms are deduplicated within each block so that a repeated word cannot dominate a passage.
    """

    def __init__(self, word_hashes: np.ndarray, word_counts: np.ndarray, n_terms: int):
        self.n_tiles = -(-word_counts // PASSAGE_WORDS)
        self._counts = word_counts
        self._first_block = run_offsets(self.n_tiles)[:-1] * _PASSAGE_BLOCKS
        padded_ids = np.zeros(self.n_tiles.sum() * PASSAGE_WORDS, np.int32)
        term_ids = 1 + ((word_hashes >> 32) * (n_terms - 1) >> 32)
        padded_ids[concat_ranges(self._first_block * BLOCK_WORDS, word_counts)] = (
            term_ids
        )
        self.blocks = np.sort(padded_ids.reshape(-1, BLOCK_WORDS), axis=1)
        self.blocks[:, 1:] *= self.blocks[:, 1:] != self.blocks[:, :-1]

    def tiles(self) -> np.ndarray:
        """Return the term IDs of the non-overlapping passages that form the rows of A."""
        return self.blocks.reshape(-1, PASSAGE_WORDS)

    def sliding(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset in that text and first block of each sliding passage."""
        n_blocks = -(-self._counts // BLOCK_WORDS)
        n_passages = np.maximum(n_blocks - _PASSAGE_BLOCKS + 1, n_blocks > 0)
        word_offsets = BLOCK_WORDS * concat_ranges(0, n_passages)
        return (
            run_indices(n_passages),
            word_offsets,
            concat_ranges(self._first_block, n_passages),
        )


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings: the singular vectors, weighted by IDF and divided by the singular values."""

    term_vectors: np.ndarray

    def passages(self, word_hashes: np.ndarray, word_counts: np.ndarray) -> Passages:
        """Encode texts of lengths `word_counts` as passages of this space's term IDs."""
        return Passages(word_hashes, word_counts, len(self.term_vectors))

    def embed(self, term_ids: np.ndarray) -> np.ndarray:
        """Embed each row of term IDs as the sum of its term vectors."""
        vectors = self.term_vectors.take(term_ids[:, 0], axis=0)
        for column in term_ids.T[1:]:
            vectors += self.term_vectors.take(column, axis=0)
        return vectors

    def embed_sliding(self, passages: Passages, first_blocks: np.ndarray) -> np.ndarray:
        """Embed the passages at `first_blocks` (must be ascending), embedding each block once."""
        start = first_blocks[0]
        vectors = self.embed(
            passages.blocks[start : first_blocks[-1] + _PASSAGE_BLOCKS]
        )
        return sum(
            vectors.take(first_blocks - start + i, axis=0)
            for i in range(_PASSAGE_BLOCKS)
        )


def fit_latent_space(
    texts: DataFrame, rank: int = 128, n_terms: int = 8192
) -> LatentSpace:
    """Fit a latent space to all passages of `text`. Too few passages leave some dimensions zero."""
    width = rank + _OVERSAMPLING

    def compute_sketch(batches: Batches) -> np.ndarray:
        """Compute A'G without IDF weighting, plus a final column of passage counts per term."""
        sketch = np.zeros(n_terms * width, np.int64)
        doc_freq = np.zeros(n_terms, np.int64)
        for chunk in iter_chunks(batches):
            words = Words.folded(chunk["text"])
            passages = Passages(words.hashes(), words.counts, n_terms)
            tiles = np.sort(passages.tiles(), axis=1)
            doc_freq += np.bincount(
                tiles[np.diff(tiles, prepend=0) > 0], minlength=n_terms
            )
            doc_freq[0] += len(tiles)
            hashes = concat_ranges(chunk["seed"].to_numpy(), passages.n_tiles)
            for _ in range(_SIGNS_PER_ROW):
                hashes = hash_uint64(hashes)
                columns = (hashes % width).astype(np.intp)
                signs = np.where(hashes >> 63, 1, -1)
                flat_indices = (columns[:, None] * n_terms + tiles).ravel()
                np.add.at(sketch, flat_indices, np.repeat(signs, PASSAGE_WORDS))
        return np.column_stack([sketch.reshape(width, n_terms).T, doc_freq])

    seeded_df = texts.select("text", xxhash64("text").alias("seed"))
    sketch, doc_freq = np.hsplit(
        total(seeded_df, compute_sketch, (n_terms, width + 1)), [width]
    )
    # The padding term is counted once per passage, so doc_freq[0] is the total passage count.
    idf = np.log((doc_freq[0] + 1) / (doc_freq + 1)) + 1
    idf[0] = 0
    basis = LatentSpace(
        (idf * np.linalg.qr(idf * sketch)[0]).astype(np.float32, order="C")
    )

    def compute_gram(batches: Batches) -> np.ndarray:
        gram = np.zeros((width, width))
        for chunk in iter_chunks(batches):
            words = Words.folded(chunk["text"])
            projected = basis.embed(
                basis.passages(words.hashes(), words.counts).tiles()
            )
            gram += projected.T @ projected
        return gram

    eigenvalues, eigenvectors = np.linalg.eigh(
        total(texts.select("text"), compute_gram, (width, width))
    )
    eigenvalues = np.where(
        eigenvalues > _MIN_EIGENVALUE * eigenvalues[-1], eigenvalues, np.inf
    )
    projection = (eigenvectors / np.sqrt(eigenvalues))[:, -rank:]
    return LatentSpace((basis.term_vectors @ projection).astype(np.float32))
