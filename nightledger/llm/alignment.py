"""Sequence alignment: match the longest common contiguous run, then repeat on the gaps on either side.

Runs are compared by rolling hash, and all runs of equal length are matched in a single pass, which avoids O(n * m)
work. See Ratcliff and Metzener, "Pattern Matching: The Gestalt Approach" (1988).
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import accumulate

_MODULUS = (1 << 127) - 1
_BASE = 0x4F1BBCDCBFA53E0AF9CE60302E76E41B


def matching_runs(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching runs as sorted ``(left_start, right_start, length)`` tuples. Ties go to the earliest run."""
    symbol_ids = {symbol: index for index, symbol in enumerate((*left, *right))}
    left_hashes, right_hashes = (
        _prefix_hashes(map(symbol_ids.get, symbols)) for symbols in (left, right)
    )
    runs = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_span, right_span = gaps.pop()
        if not (
            length := _longest_run(left_hashes, left_span, right_hashes, right_span)
        ):
            continue
        starts_by_hash = defaultdict(list)
        for start, run_hash in zip(
            right_span, _run_hashes(right_hashes, right_span, length)
        ):
            starts_by_hash[run_hash].append(start)
        left_end = left_span.start
        right_end = right_span.start
        for start, run_hash in zip(
            left_span, _run_hashes(left_hashes, left_span, length)
        ):
            if (
                start >= left_end
                and run_hash in starts_by_hash
                and starts_by_hash[run_hash][-1] >= right_end
            ):
                right_start = starts_by_hash[run_hash][
                    bisect_left(starts_by_hash[run_hash], right_end)
                ]
                runs.append((start, right_start, length))
                gaps.append((range(left_end, start), range(right_end, right_start)))
                left_end = start + length
                right_end = right_start + length
        gaps.append(
            (range(left_end, left_span.stop), range(right_end, right_span.stop))
        )
    return sorted(runs)


def _longest_run(
    left_hashes: list[int], left_span: range, right_hashes: list[int], right_span: range
) -> int:
    def has_no_common_run(length: int) -> bool:
        return set(_run_hashes(left_hashes, left_span, length)).isdisjoint(
            _run_hashes(right_hashes, right_span, length)
        )

    return bisect_left(
        range(1, min(len(left_span), len(right_span)) + 1), True, key=has_no_common_run
    )


def _prefix_hashes(symbol_ids: Iterable[int]) -> list[int]:
    return list(
        accumulate(
            symbol_ids,
            lambda acc, symbol_id: (acc * _BASE + symbol_id) % _MODULUS,
            initial=0,
        )
    )


def _run_hashes(prefixes: list[int], span: range, length: int) -> list[int]:
    shift = pow(_BASE, length, _MODULUS)
    return [
        (prefixes[start + length] - prefixes[start] * shift) % _MODULUS
        for start in span[: len(span) - length + 1]
    ]
