"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity" (2020),
and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions" (2018).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    enumerate_runs,
    run_sums,
    mix64,
)
from nightledger.llm.words import NOT_SPACE, normalize_words, split_words

WeightedSet = tuple[np.ndarray, np.ndarray]

_MARK = np.uint64(0xFF)


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes, in ascending order, and their weights for each text in a batch."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> WeightedSet:
        span = slice(self.bounds[text], self.bounds[text + 1])
        return self.hashes[span], self.weights[span]

    def digests(self) -> np.ndarray:
        """Return a 64-bit digest of each weighted set."""
        return run_sums(
            mix64(self.hashes ^ self.weights.view(np.uint64)), self.bounds
        ).view(np.int64)


def build_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build each text's ``width``-word shingles, weighted by 1 + ln(count) so that repeated phrases do not dominate.

    A text with fewer words becomes a single shingle. So does a text with no words, which is hashed by its symbols.
    """
    words = normalize_words(texts)
    word_hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    shingle_counts = np.maximum(words.counts - width + 1, 1)
    text_ids, positions = enumerate_runs(shingle_counts)
    word_offsets = words.bounds[text_ids] + positions
    word_counts = words.counts[text_ids]
    hashes = np.zeros(len(word_offsets), np.uint64)
    for step in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[word_offsets + step] * (
            word_counts > step
        )

    offsets = sizes_to_offsets(shingle_counts)
    if len(wordless_ids := np.flatnonzero(words.counts == 0)):
        symbols = split_words(texts.take(wordless_ids), NOT_SPACE)
        positional_hashes = mix64(
            symbols.hashes() + enumerate_runs(symbols.counts)[1].view(np.uint64)
        )
        hashes[offsets[wordless_ids]] = run_sums(positional_hashes, symbols.bounds)

    hashes = mix64(hashes)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[starts],
        1 + np.log(np.diff(starts, append=len(hashes))),
        np.searchsorted(starts, offsets),
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ``size``-byte ProbMinHash signature for each text.

    Two texts match in a given byte with probability equal to their similarity, and otherwise collide 1 time in 256.

    Each shingle is a Poisson process, seeded by its hash, with its weight as the rate. Each arrival goes to a random
    register, which stores a one-byte fingerprint of its earliest arrival. A shingle stops once its arrival time exceeds
    every register of its text, so the cost is roughly the shingle count plus ``size * ln(size)``, not their product.
    """
    # Positive doubles sort like their bit patterns, so a time and its fingerprint are packed and updated with one min.
    registers = np.full(len(shingles) * size, np.inf).view(np.uint64)
    text_ids = np.repeat(np.arange(len(shingles)), np.diff(shingles.bounds))
    seeds = shingles.hashes
    rates = shingles.weights
    last_arrival = np.zeros(len(text_ids))
    num_draws = 0
    while len(seeds):
        batch_size = 1 + num_draws // 2
        random_bits = mix64(
            seeds
            + np.arange(num_draws + 1, num_draws + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO_64
        )
        uniform = ((random_bits >> 32).view(np.int64) + 0.5) / 2**32
        arrival_times = last_arrival + np.cumsum(-np.log(uniform), axis=0) / rates
        register_ids = ((((random_bits >> 8) & 0xFFFFFF) * np.uint64(size)) >> 24).view(
            np.int64
        )
        packed = (arrival_times.view(np.uint64) & ~_MARK) | (random_bits & _MARK)
        np.minimum.at(
            registers, (text_ids * size + register_ids).ravel(), packed.ravel()
        )

        cutoffs = registers.reshape(-1, size).max(axis=1) | _MARK
        active = np.flatnonzero(packed[-1] <= cutoffs[text_ids])
        text_ids = text_ids[active]
        seeds = seeds[active]
        rates = rates[active]
        last_arrival = arrival_times[-1][active]
        num_draws += batch_size
    return (registers & _MARK).astype(np.uint8).reshape(-1, size)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the probability Jaccard index: the sum over shared elements i of 1 / sum_j max(x_j / x_i, y_j / y_i).

    Here j ranges over all elements. With equal weights this is the ordinary Jaccard similarity.
    """
    (left_hashes, x), (right_hashes, y) = left, right
    indices = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[indices] == left_hashes
    shared_x = x[is_shared]
    shared_y = y[indices[is_shared]]
    # After sorting by x / y, the max is the y term for j <= i and the x term for j > i.
    order = np.argsort(shared_x / shared_y, kind="stable")
    shared_x = shared_x[order]
    shared_y = shared_y[order]
    x_suffix_sum = x.sum() - shared_x.cumsum()
    y_prefix_sum = y.sum() - shared_y.sum() + shared_y.cumsum()
    return float((1 / (x_suffix_sum / shared_x + y_prefix_sum / shared_y)).sum())
