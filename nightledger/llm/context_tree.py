"""Byte-level context-tree weighting (CTW) from n-gram counts. An n-gram is a byte plus its preceding context bytes.

Each byte is decomposed into eight binary decisions. Every possible bit prefix has its own context tree, which branches
on whole context bytes. A node with a zeros and b ones has the Krichevsky-Trofimov estimate Pe and the weighted
probability Pw = (Pe + the product of its children's Pw) / 2. Both depend only on counts, not on observation order, so
subtrees can be weighted independently.

See Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties" (1995).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import sizes_to_offsets, sliding_uint64, run_starts
from nightledger.llm.words import to_utf8_buffer

# Sentinel byte that never occurs in UTF-8. Pads the start of each text and marks its end.
BOUNDARY = 0xFF

_SMALL_LOG_GAMMAS = np.array([0.0, *(math.lgamma(n / 2) for n in range(1, 129))])


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte and per end-of-text marker, along with the per-text offsets.

    The predicted byte is the most significant, and the farthest context byte is the least significant.
    """
    buffer, offsets = to_utf8_buffer(texts)
    padded = np.insert(buffer, np.repeat(offsets, depth), BOUNDARY)
    windows = (sliding_uint64(padded) & np.uint64((1 << 8 * (depth + 1)) - 1)).view(
        np.int64
    )
    # Drop windows that end past the first padding byte between two texts, since they belong to neither text.
    ends = offsets[1:] + depth * np.arange(len(offsets) - 1)
    invalid = np.append(
        (ends[:, None] + np.arange(1, depth)).ravel(),
        np.arange(len(padded) - depth, len(padded)),
    )
    return np.delete(windows, invalid), sizes_to_offsets(np.diff(offsets) + 1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, by table lookup if small and by Stirling's series otherwise."""
    series = (
        (values - 0.5) * np.log(values)
        - values
        + math.log(2 * math.pi) / 2
        + (1 / 12 - values**-2 / 360) / values
    )
    return np.where(
        values > 64, series, _SMALL_LOG_GAMMAS[(2 * np.minimum(values, 64)).astype(int)]
    )


@dataclass(frozen=True)
class Level:
    """The context-tree nodes at one depth, sorted by ascending key.

    A key packs the context (nearest byte most significant) followed by one decision byte: a leading 1 and the bit
    prefix. ``trust`` is the posterior probability that the context ends at the node.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def weigh(
        cls,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        child_log_pw: np.ndarray | None = None,
    ) -> "Level":
        """Aggregate counts by key and compute each node's weighted probability.

        ``child_log_pw`` holds the children's ``log_weighted`` values, or None for the deepest level.
        """
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        zeros = np.add.reduceat(zeros[order], starts)
        ones = np.add.reduceat(ones[order], starts)
        log_pe = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1.0)
            - np.log(np.pi)
        )
        if child_log_pw is None:
            return cls(keys[order[starts]], zeros, ones, log_pe, np.ones(len(starts)))
        log_sum = np.logaddexp(log_pe, np.add.reduceat(child_log_pw[order], starts))
        return cls(
            keys[order[starts]],
            zeros,
            ones,
            log_sum - math.log(2),
            np.exp(log_pe - log_sum),
        )

    def parents(self) -> "Level":
        return Level.weigh(
            parent_keys(self.keys), self.zeros, self.ones, self.log_weighted
        )

    def mix(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each bit, mixing its node's estimate with the probability from the subtree."""
        node_idx = np.searchsorted(self.keys, keys)
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        posterior = self.trust[node_idx]
        return (
            posterior * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - posterior) * child_probs
        )


def parent_keys(keys: np.ndarray) -> np.ndarray:
    return keys >> 16 << 8 | keys & 0xFF


@dataclass(frozen=True)
class Decisions:
    """The binary decisions at one bit position for a batch of n-grams: leaf keys, bit values and training counts."""

    keys: np.ndarray
    bits: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, depth: int, bit_index: int
    ) -> "Decisions":
        byte = ngrams >> 8 * depth
        context = ngrams & (1 << 8 * depth) - 1
        return cls(
            context << 8 | (byte | 0x100) >> (8 - bit_index),
            byte >> (7 - bit_index) & 1,
            counts,
        )

    def levels(self, num_levels: int) -> list[Level]:
        """Build the deepest ``num_levels`` levels, deepest first.

        The batch must contain every n-gram under the last level's nodes.
        """
        levels = [
            Level.weigh(
                self.keys, self.counts * (1 - self.bits), self.counts * self.bits
            )
        ]
        while len(levels) < num_levels:
            levels.append(levels[-1].parents())
        return levels

    def probabilities(self, levels: list[Level]) -> np.ndarray:
        """Return the probability of each bit, mixed over all levels from the leaves to the root."""
        keys, probs = self.keys, 0.0
        for level in levels:
            keys, probs = parent_keys(keys), level.mix(keys, self.bits, probs)
        return probs
