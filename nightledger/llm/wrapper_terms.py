"""The terms that form a wrapper's expression tree."""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

PAGE, GROUP, SLOT = "#page", "#group", "#text"
# A text counts as part of the site's template once it appears in the same slot alongside this many distinct articles.
TEMPLATE_ARTICLES = 3


class Term(NamedTuple):
    """A wrapper tree node: an element or group with child ``parts``, or a text slot.

    A slot counts its observed ``texts`` and runs a streaming majority vote over them: ``favourite`` is the checksum of
    the current candidate, and ``lead`` is its margin. ``articles`` holds the checksums of up to ``TEMPLATE_ARTICLES``
    distinct articles that the candidate appeared with. ``blocks`` holds the slot's text indices on the current page.

    A term gains ``credit`` for each page that contains it, and loses some when other terms are pruned. The root term's
    ``size`` is the total number of terms across all its pages.
    """

    tag: str
    names: str = ""
    parts: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    characters: int = 0
    linked: int = 0
    texts: int = 0
    favourite: int = 0
    lead: int = 0
    credit: int = 1
    size: int = 0
    articles: tuple[int, ...] = ()
    blocks: tuple[int, ...] = ()

    @property
    def is_constant(self) -> bool:
        """Whether a single value accounts for a large majority of the slot's texts."""
        return 2 * self.lead > self.texts

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.tag == SLOT:
            inner = "#constant" if self.is_constant else SLOT
        elif self.tag not in (PAGE, GROUP):
            inner = f"<{'.'.join([self.tag, *self.names.split()])}>{inner}</{self.tag}>"
        suffix = (
            "*"
            if self.optional and self.repeated
            else "?" * self.optional + "+" * self.repeated
        )
        return f"({inner}){suffix}" if suffix else inner

    def walk(self) -> Iterator["Term"]:
        yield self
        for part in self.parts:
            yield from part.walk()


def checksum(text: str) -> int:
    return zlib.crc32(text.encode())
