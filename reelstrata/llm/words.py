"""Vectorised word tokenisation of text chunks, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstrata.llm.arrays import run_offsets, concat_ranges, run_sums, hash_uint64

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LOWER_CASE_TABLE = bytes(range(256)).lower()
_WHITESPACE_TO_SPACE = bytes(
    _SPACE if bytes([b]).isspace() else b for b in _LOWER_CASE_TABLE
)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in _LOWER_CASE_TABLE
)
# UTF-8 prefixes of non-ASCII punctuation and symbol blocks, mapped to bytes per character:
# U+0080 to U+00BF, U+2000 to U+2FFF, U+3000 to U+303F, and U+1F000 to U+1FFFF.
_MULTIBYTE_PUNCTUATION = {b"\xc2": 2, b"\xe2": 3, b"\xe3\x80": 3, b"\xf0\x9f": 4}
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated, space-terminated texts and their offsets. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    return data[: offsets[-1]].to_pybytes(), offsets


@dataclass(frozen=True)
class Words:
    """The words of several texts in one UTF-8 buffer, each followed by a single space.

    Word i is `data[edges[i] : edges[i + 1] - 1]`, and text j has `counts[j]` words.
    """

    data: np.ndarray
    edges: np.ndarray
    counts: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Words":
        """Tokenise on whitespace, matching `WORD_PATTERN`, and lowercase ASCII letters."""
        raw, offsets = utf8_bytes(texts)
        return cls._split(
            np.frombuffer(raw.translate(_WHITESPACE_TO_SPACE), np.uint8), offsets
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenise into case-folded alphanumeric runs in any script, dropping common punctuation."""
        raw, offsets = utf8_bytes(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"))
        data = np.frombuffer(bytearray(raw.translate(_PUNCTUATION_TO_SPACE)), np.uint8)
        for prefix, n_bytes in _MULTIBYTE_PUNCTUATION.items():
            starts = np.flatnonzero(data == prefix[0])
            starts = starts[
                data.take(starts + len(prefix) - 1, mode="clip") == prefix[-1]
            ]
            data.put(starts[:, None] + np.arange(n_bytes), _SPACE, mode="clip")
        return cls._split(data, offsets)

    @classmethod
    def _split(cls, data: np.ndarray, offsets: np.ndarray) -> "Words":
        in_word = data != _SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        counts = np.diff(np.searchsorted(np.flatnonzero(is_word_end), offsets))
        data = data[in_word | is_word_end]
        return cls(
            data, np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1]), counts
        )

    def n_bytes(self) -> np.ndarray:
        """Return the number of bytes each text occupies in `data`."""
        return np.diff(self.edges[run_offsets(self.counts)])

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        offsets = (self.edges - np.arange(len(self.edges))).astype(np.int32)
        data_buffer = pa.py_buffer(self.data.tobytes().translate(None, b" "))
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), data_buffer
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        # Hash the trailing space too, otherwise a final NUL would look like padding.
        starts = self.edges[:-1]
        lengths = np.diff(self.edges)
        hashes = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_masks = _LOW_BYTE_MASKS.take(lengths[word_indices] - offsets, mode="clip")
        block_hashes = hash_uint64(
            windows[starts[word_indices] + offsets] & block_masks
        )
        hashes[long_words] += run_sums(
            block_hashes * (offsets + 1).astype(np.uint64), n_extra_blocks
        )
        return hash_uint64(hashes)

    def ngram_buckets(self, orders: tuple[int, ...], n_bits: int) -> list[np.ndarray]:
        """Hash the n-gram ending at each byte to `n_bits` bits, for each order (at most 4).

        Each text is treated as left-padded with spaces, so n-grams never span adjacent texts.
        """
        padded = np.concatenate([np.full(4, _SPACE, np.uint8), self.data])
        windows = np.ndarray(len(self.data), "<u4", padded, offset=1, strides=1).copy()
        n_bytes = self.n_bytes()
        starts = run_offsets(n_bytes)[:-1]
        for offset in range(3):
            positions = starts[n_bytes > offset] + offset
            pad_mask = np.uint32(_LOW_BYTE_MASKS[3 - offset])
            windows[positions] = (
                windows[positions] & ~pad_mask | np.uint32(0x20202020) & pad_mask
            )
        golden_ratio = np.uint32(0x9E3779B1)
        return [
            ((windows >> 8 * (4 - order)) * golden_ratio >> 32 - n_bits).astype(np.intp)
            for order in orders
        ]
