"""Vectorized word tokenization and hashing for batches of texts, without creating Python strings."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    sliding_uint64,
    enumerate_runs,
    run_sums,
    mix64,
)

# Lookup tables of word bytes. Non-ASCII bytes always count, so a word never ends inside a multibyte character.
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))

# Non-ASCII spaces and punctuation: no-break space, inverted marks, guillemets, general and CJK punctuation.
_WIDE_SEPARATORS = r"[\xA0\xA1\xAB\xBB\xBF\x{2000}-\x{206F}\x{3000}-\x{3003}]"
# The UTF-8 lead bytes of those characters.
_WIDE_SEPARATOR_LEADS = b"\xc2\xe2\xe3"

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelling(self, index: int) -> bytes:
        return self.data[self.starts[index] : self.ends[index]].tobytes()

    def prefixes(self, length: int) -> np.ndarray:
        """Return each word's first ``length`` bytes (at most eight) packed into a uint64."""
        return (
            sliding_uint64(self.data)[self.starts]
            & _BYTE_PREFIX_MASKS[np.minimum(self.ends - self.starts, length)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        hashes = mix64(
            self.prefixes(8)
            + (self.ends - self.starts).view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words] + 8
        ends = self.ends[long_words]
        chunk_counts = (ends - starts + 7) >> 3
        word_idx, chunk_idx = enumerate_runs(chunk_counts)
        offsets = starts[word_idx] + 8 * chunk_idx
        chunks = (
            sliding_uint64(self.data)[offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(ends[word_idx] - offsets, 8)]
        )
        hashes[long_words] += run_sums(
            mix64(mix64(chunks) + chunk_idx.view(np.uint64)),
            sizes_to_offsets(chunk_counts),
        )
        return hashes


def split_words(texts: pa.Array, word_bytes: bytes = ALPHANUMERIC) -> TokenizedTexts:
    """Tokenize each text into maximal runs of word bytes. Nulls are treated as empty."""
    buffer, offsets = to_utf8_buffer(texts)
    data = np.insert(buffer, offsets, ord(" "))
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data, starts, ends, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words without punctuation, for similarity comparison."""
    data = to_utf8_buffer(texts)[0].tobytes()
    if any(lead_byte in data for lead_byte in _WIDE_SEPARATOR_LEADS):
        texts = pc.replace_substring_regex(texts, _WIDE_SEPARATORS, " ")
    return split_words(pc.utf8_lower(texts))
