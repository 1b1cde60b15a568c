"""Compile marked-up text templates into word-level automata.

Templates use SPDX license template markup. ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and may
be nested. ``<<var;name="holder";words="12">>`` matches any zero to twelve words. Everything else is required and must
match word for word, ignoring ASCII case, punctuation and line breaks.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa

from nightledger.llm.words import split_words

# Default maximum number of words that a replaceable region matches.
REPLACEABLE_WORDS = 12

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD_LIMIT = re.compile(r'\bwords="(\d+)"')


@dataclass(frozen=True)
class TemplateNFA:
    """A nondeterministic finite automaton in which state ``i`` precedes step ``i``. State sets are integer bitmasks.

    Each step matches one specific word, or any word if it is None. ``skips`` holds each state's epsilon closure: the
    states reachable without consuming input, including itself.
    """

    steps: tuple[bytes | None, ...]
    skips: tuple[int, ...]
    expecting: dict[bytes | None, int]

    def _after(self, states: int, word: bytes | None) -> int:
        matching_states = states & (
            self.expecting.get(word, 0) | self.expecting.get(None, 0)
        )
        next_states = 0
        while matching_states:
            next_states |= self.skips[(matching_states & -matching_states).bit_length()]
            matching_states &= matching_states - 1
        return next_states

    def longest_match(self, words: Iterable[bytes]) -> int:
        """Return the length of the longest prefix of ``words`` that the template accepts, or 0 if there is none."""
        states, longest = self.skips[0], 0
        for count, word in enumerate(words, 1):
            if not (states := self._after(states, word)):
                break
            if states >> len(self.steps):
                longest = count
        return longest

    def _expected(self, states: int) -> set[bytes | None]:
        return {
            word for word, state_mask in self.expecting.items() if state_mask & states
        }

    def openings(self) -> set[tuple[bytes, bytes]]:
        """Return the word bigrams that can start a match."""
        next_states = {
            first: self._after(self.skips[0], first)
            for first in self._expected(self.skips[0])
        }
        bigrams = {
            (first, second)
            for first, states in next_states.items()
            for second in self._expected(states)
        }
        accepts_early = any(
            states >> len(self.steps)
            for states in (self.skips[0], *next_states.values())
        )
        if accepts_early or any(None in bigram for bigram in bigrams):
            raise ValueError(
                "Every reading of a template has to begin with two fixed words."
            )
        return bigrams


def compile_template(markup: str) -> TemplateNFA:
    """Compile template markup into an NFA. Replaceable regions before the first word are ignored."""
    steps: list[bytes | None] = []
    epsilon_edges: list[tuple[int, int]] = []
    open_regions: list[int] = []
    for index, segment in enumerate(_MARKUP.split(markup)):
        tag = segment.split(";")[0].strip()
        if index % 2 == 0:
            words = split_words(pa.array([segment.encode().lower()]))
            steps += map(words.spelling, range(len(words.starts)))
        elif tag == "beginOptional":
            open_regions.append(len(steps))
        elif tag == "endOptional" and open_regions:
            epsilon_edges.append((open_regions.pop(), len(steps)))
        elif tag == "var":
            limit_match = _WORD_LIMIT.search(segment)
            max_words = (
                (int(limit_match[1]) if limit_match else REPLACEABLE_WORDS)
                if steps
                else 0
            )
            epsilon_edges += [
                (len(steps) + offset, len(steps) + max_words)
                for offset in range(max_words)
            ]
            steps += [None] * max_words
        else:
            raise ValueError(f"Unexpected template markup: <<{segment}>>")
    if open_regions:
        raise ValueError("An optional region of the template is never closed.")

    closures = [1 << state for state in range(len(steps) + 1)]
    for start, end in sorted(epsilon_edges, reverse=True):
        closures[start] |= closures[end]
    states_by_word: dict[bytes | None, int] = {}
    for state, word in enumerate(steps):
        states_by_word[word] = states_by_word.get(word, 0) | 1 << state
    return TemplateNFA(tuple(steps), tuple(closures), states_by_word)
