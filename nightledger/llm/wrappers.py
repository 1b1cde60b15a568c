"""Infer a site's wrapper: a union-free regular expression over tags and text slots that matches all its pages.

A page's token stream is an expression that matches only itself. Aligning two expressions generalizes them: differing
texts become a slot, a term present in only one becomes optional, and a run of matching terms or term sequences becomes
a repeated group. Slots track statistics about their observed texts.

See Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (2001).
"""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from nightledger.llm.alignment import matching_runs
from nightledger.llm.html_tokens import EndTag, StartTag, Token
from nightledger.llm.main_content import article_checksum
from nightledger.llm.wrapper_terms import (
    GROUP,
    PAGE,
    SLOT,
    TEMPLATE_ARTICLES,
    Term,
    checksum,
)

# Maximum length of a term sequence that can be detected as repeating.
_LONGEST_PERIOD = 4
# The rarest terms are pruned once a wrapper exceeds both MOST_TERMS and the size of _PAGES_OF_ROOM average pages.
# Terms shared by half of the pages take up at most two average pages. Processing a page re-adds its pruned terms.
MOST_TERMS, _PAGES_OF_ROOM = 1000, 8


def infer_wrapper(pages: Iterable[Iterable[Token]]) -> Term:
    return merge_wrappers(map(page_wrapper, pages))


def page_wrapper(tokens: Iterable[Token]) -> Term:
    """Build the wrapper for a single page, annotating each slot with the checksum of the page's article."""
    page, texts = parse_page(tokens)
    articles = (article_checksum(page, texts),)

    def annotate_slots(term: Term) -> Term:
        if term.tag == SLOT:
            return term._replace(articles=articles, blocks=())
        return term._replace(parts=tuple(map(annotate_slots, term.parts)))

    return annotate_slots(page)._replace(size=len(list(page.walk())))


def merge_wrappers(wrappers: Iterable[Term]) -> Term:
    """Merge wrappers from left to right, generalizing and pruning at each step."""
    return reduce(
        lambda merged, other: _prune_rare_terms(generalize(merged, other)), wrappers
    )


def _prune_rare_terms(wrapper: Term) -> Term:
    """Prune the lowest-credit terms when the wrapper exceeds its capacity.

    The highest pruned credit is subtracted from the retained terms, so a template seen late can still be learned.
    See Misra and Gries, "Finding Repeated Elements" (1982).
    """
    terms = list(wrapper.walk())
    capacity = max(MOST_TERMS, _PAGES_OF_ROOM * wrapper.size // wrapper.pages)
    if len(terms) <= capacity:
        return wrapper
    # No term has more credit or pages than its parent, which sorts earlier, so the retained terms form a tree.
    terms.sort(key=lambda term: (-term.credit, -term.pages))
    retained_ids = set(map(id, terms[:capacity]))
    decrement = terms[capacity].credit

    def prune(term: Term) -> Term:
        parts = tuple(prune(part) for part in term.parts if id(part) in retained_ids)
        return term._replace(parts=parts, credit=max(term.credit - decrement, 0))

    return prune(wrapper)


def to_json(wrapper: Term) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Term:
    def decode_term(fields: list) -> Term:
        return Term(
            fields[0],
            fields[1],
            tuple(map(decode_term, fields[2])),
            *fields[3:-2],
            tuple(fields[-2]),
        )

    return decode_term(json.loads(text))


def parse_page(tokens: Iterable[Token]) -> tuple[Term, list[str]]:
    """Return a page's expression, with repetitions collapsed, and its texts in document order."""
    texts = []
    open_elements = [(StartTag(PAGE, ""), [])]
    for token in tokens:
        if isinstance(token, StartTag):
            open_elements.append((token, []))
        elif isinstance(token, EndTag):
            start_tag, parts = open_elements.pop()
            if parts:
                open_elements[-1][1].append(Term(*start_tag, _fold_repeats(parts)))
        else:
            vote = {"texts": 1, "favourite": checksum(token.text), "lead": 1}
            slot = Term(
                SLOT,
                characters=len(token.text),
                linked=token.linked,
                blocks=(len(texts),),
                **vote,
            )
            open_elements[-1][1].append(slot)
            texts.append(token.text)
    return Term(PAGE, "", _fold_repeats(open_elements[0][1])), texts


def generalize(left: Term, right: Term, same_page: bool = False) -> Term:
    """Merge two aligned terms into an expression that matches everything either one matches."""
    same_candidate = left.favourite == right.favourite
    margin = left.lead + right.lead if same_candidate else left.lead - right.lead
    articles = left.articles if margin >= 0 else right.articles
    if same_candidate and articles != right.articles:
        articles = tuple(sorted({*articles, *right.articles})[:TEMPLATE_ARTICLES])
    return Term(
        left.tag,
        left.names,
        _align(left.parts, right.parts, same_page),
        left.optional or right.optional,
        left.repeated or right.repeated,
        max(left.pages, right.pages) if same_page else left.pages + right.pages,
        left.characters + right.characters,
        left.linked + right.linked,
        left.texts + right.texts,
        left.favourite if margin >= 0 else right.favourite,
        abs(margin),
        max(left.credit, right.credit) if same_page else left.credit + right.credit,
        left.size + right.size,
        articles,
        left.blocks + right.blocks,
    )


def _alignment_key(term: Term) -> tuple:
    """Return the key that two terms must share to be aligned."""
    return (
        tuple(map(_alignment_key, term.parts))
        if term.tag == GROUP
        else (term.tag, term.names)
    )


def _align(
    left: Sequence[Term], right: Sequence[Term], same_page: bool
) -> tuple[Term, ...]:
    if list(map(_alignment_key, left)) == list(map(_alignment_key, right)):
        return tuple(
            generalize(left_term, right_term, same_page)
            for left_term, right_term in zip(left, right)
        )
    left, right = _regroup(left, right), _regroup(right, left)
    runs = [
        *matching_runs([*map(_alignment_key, left)], [*map(_alignment_key, right)]),
        (len(left), len(right), 0),
    ]
    aligned, left_end, right_end = [], 0, 0
    for left_start, right_start, size in runs:
        aligned += (
            term._replace(optional=True)
            for term in (*left[left_end:left_start], *right[right_end:right_start])
        )
        left_end, right_end = left_start + size, right_start + size
        pairs = zip(left[left_start:left_end], right[right_start:right_end])
        aligned += (
            generalize(left_term, right_term, same_page)
            for left_term, right_term in pairs
        )
    return tuple(aligned)


def _regroup(terms: Sequence[Term], other_terms: Sequence[Term]) -> list[Term]:
    """Group each sequence that matches one repetition of a group in ``other_terms``, so that the two align."""
    terms = list(terms)
    for group_key in dict.fromkeys(
        _alignment_key(other) for other in other_terms if other.tag == GROUP
    ):
        for start in reversed(range(len(terms) - len(group_key) + 1)):
            if (
                tuple(
                    map(
                        _alignment_key,
                        parts := tuple(terms[start : start + len(group_key)]),
                    )
                )
                == group_key
            ):
                pages = max(part.pages for part in parts)
                credit = max(part.credit for part in parts)
                terms[start : start + len(group_key)] = [
                    Term(GROUP, "", parts, pages=pages, credit=credit)
                ]
    return terms


def _fold_repeats(terms: list[Term]) -> tuple[Term, ...]:
    """Collapse each run of matching sequences into one repeated term, shortest sequences first."""
    for period in range(1, min(_LONGEST_PERIOD, len(terms) // 2) + 1):
        keys, collapsed, start = list(map(_alignment_key, terms)), [], 0
        while start < len(terms):
            end = start + period
            while keys[end : end + period] == keys[start : start + period]:
                end += period
            if end == start + period:
                collapsed.append(terms[start])
                start += 1
                continue
            repetitions = [
                Term(GROUP, "", tuple(terms[i : i + period]))
                for i in range(start, end, period)
            ]
            group = _merge_repetitions(repetitions)
            collapsed.append(
                (group.parts[0] if period == 1 else group)._replace(repeated=True)
            )
            start = end
        terms = collapsed
    return tuple(terms)


def _merge_repetitions(repetitions: list[Term]) -> Term:
    """Merge by divide and conquer to avoid copying the slots' block lists once per repetition."""
    mid = len(repetitions) // 2
    return (
        generalize(
            _merge_repetitions(repetitions[:mid]),
            _merge_repetitions(repetitions[mid:]),
            same_page=True,
        )
        if mid
        else repetitions[0]
    )
