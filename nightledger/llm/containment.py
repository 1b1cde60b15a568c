"""Containment search: find every text span with enough of an item's terms, regardless of the surrounding words.

Prefix filtering assumes an item's most frequent terms are present, which skips most lookups with no false negatives.
See Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007).
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd

from nightledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    enumerate_runs,
    run_starts,
    mix64,
)

_MATCHES_PER_BATCH = 1 << 18
# Terms assumed to be present account for at most this fraction of the lowest weight threshold.
_ASSUMED = 0.75
_ROUNDING_TOLERANCE = 1e-6

RunIndexBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class SearchItem(NamedTuple):
    """An item to search for: its terms, their normalized weights, an answer term and the maximum span in words."""

    terms: Sequence[int]
    shares: Mapping[int, float]
    answer_term: int
    reach: int


class ContainmentIndex:
    """Index for finding the text spans that contain an item.

    A span matches if it covers ``threshold`` of the item's weight, covers ``answer_threshold`` and has the answer
    nearby, or shares ``run`` consecutive terms with the item.
    """

    def __init__(
        self,
        items: Sequence[SearchItem],
        threshold: float,
        answer_threshold: float,
        run: int,
    ):
        self._share = threshold
        self._with_answer = answer_threshold
        self._run = run
        self._answers = np.array([item.answer_term for item in items], np.int64)
        self._reach = np.array([item.reach for item in items], np.int64)
        self._assumed = np.zeros(len(items))
        indexed_terms = []
        for item_id, item in enumerate(items):
            for term in sorted(item.shares, key=item.shares.get):
                if self._assumed[item_id] + item.shares[term] < _ASSUMED * min(
                    threshold, answer_threshold
                ):
                    self._assumed[item_id] += item.shares[term]
                else:
                    indexed_terms.append((item_id, term, item.shares[term]))
        self._telling = np.array(
            indexed_terms, [("item", np.int64), ("term", np.int64), ("share", float)]
        )

        item_ngrams = [
            np.unique(_run_hashes(np.array(item.terms, np.int64), run))
            for item in items
        ]
        hashes = np.concatenate([np.zeros(0, np.uint64), *item_ngrams])
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self._runs = pd.Index(unique_hashes)
        self._run_bounds = sizes_to_offsets(counts)
        self._run_items = np.repeat(np.arange(len(items)), list(map(len, item_ngrams)))[
            np.argsort(hashes)
        ]

    def places(self, terms: np.ndarray) -> RunIndexBatches:
        """Yield candidate item IDs and positions, sorted per batch. Every matching span has a candidate for its item."""
        return chain(self._weighty(terms), self._quoted(terms))

    def _weighty(self, terms: np.ndarray) -> RunIndexBatches:
        size = max(len(terms), 1)
        known_positions = np.flatnonzero(terms >= 0)
        postings = np.sort(terms[known_positions] * size + known_positions)
        sorted_terms, positions = np.divmod(postings, size)
        prev_positions = np.roll(positions, 1)
        prev_positions[run_starts(sorted_terms)] = -1
        term_offsets = sizes_to_offsets(
            np.bincount(
                sorted_terms, minlength=self._telling["term"].max(initial=0) + 1
            )
        )
        starts = term_offsets[self._telling["term"]]
        counts = np.diff(term_offsets)[self._telling["term"]]

        for entry_ids, offsets in _enumerate_runs_batched(
            counts, self._telling["item"]
        ):
            posting_ids = starts[entry_ids] + offsets
            keys = self._telling["item"][entry_ids] * size + positions[posting_ids]
            order = np.argsort(keys)
            keys = keys[order]
            entry_ids = entry_ids[order]
            posting_ids = posting_ids[order]
            item_ids = self._telling["item"][entry_ids]
            term_weights = self._telling["share"][entry_ids]
            match_positions = positions[posting_ids]
            # Each match starts a span. A term counts towards the spans that cover it and have no earlier occurrence.
            first_span_ids = np.searchsorted(
                keys,
                item_ids * size
                + np.maximum(
                    prev_positions[posting_ids], match_positions - self._reach[item_ids]
                ),
                "right",
            )
            span_weights = (
                np.cumsum(
                    np.bincount(first_span_ids, term_weights, len(keys)) - term_weights
                )
                + term_weights
                + self._assumed[item_ids]
                + _ROUNDING_TOLERANCE
            )
            meets_min_weight = span_weights >= min(self._share, self._with_answer)
            item_ids = item_ids[meets_min_weight]
            match_positions = match_positions[meets_min_weight]
            span_weights = span_weights[meets_min_weight]
            answer_window = np.clip(
                [
                    match_positions - self._reach[item_ids],
                    match_positions + self._reach[item_ids],
                ],
                0,
                size,
            )
            answer_starts, answer_ends = np.searchsorted(
                postings, self._answers[item_ids] * size + answer_window
            )
            is_candidate = (span_weights >= self._share) | (answer_starts < answer_ends)
            yield item_ids[is_candidate], match_positions[is_candidate]

    def _quoted(self, terms: np.ndarray) -> RunIndexBatches:
        ngram_ids = self._runs.get_indexer(_run_hashes(terms, self._run))
        positions = np.flatnonzero(ngram_ids >= 0)
        starts = self._run_bounds[ngram_ids[positions]]
        ends = self._run_bounds[ngram_ids[positions] + 1]
        for match_ids, offsets in _enumerate_runs_batched(ends - starts, positions):
            item_ids = self._run_items[starts[match_ids] + offsets]
            match_positions = positions[match_ids]
            order = np.argsort(item_ids, kind="stable")
            yield item_ids[order], match_positions[order]


def _run_hashes(terms: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive terms."""
    term_hashes = mix64(terms.astype(np.uint64))
    hashes = np.zeros(max(len(terms) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_RATIO_64
        hashes += term_hashes[offset : offset + len(hashes)]
    return hashes


def _enumerate_runs_batched(
    sizes: np.ndarray, group_ids: np.ndarray
) -> RunIndexBatches:
    """Yield ``enumerate_runs`` output in bounded batches without splitting a group. ``group_ids`` must be sorted."""
    batch_ids = (
        sizes_to_offsets(sizes)[np.searchsorted(group_ids, group_ids)]
        // _MATCHES_PER_BATCH
    )
    for run_ids in np.split(np.arange(len(sizes)), run_starts(batch_ids)[1:]):
        if sizes[run_ids].any():
            local_run_ids, offsets = enumerate_runs(sizes[run_ids])
            yield run_ids[local_run_ids], offsets
