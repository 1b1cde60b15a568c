"""HTML tokenization into a balanced stream of block-level tags and text. Inline markup is flattened into the text."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# HTML elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset("body br hr tbody tfoot thead".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}
# Elements whose content is not readable page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements nested deeper than this are treated as block breaks, which bounds recursion without losing text.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?  # a tag and its attributes
        | !-- (?: -?> | .*?--> | .* )  # a comment
        | [!?/] [^>]*+ >?  # a declaration or a stray end
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SKIPPED_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in _SKIPPED_TAGS
}
_NAME_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class StartTag(NamedTuple):
    """A start tag with the words from its class, id and role. Digits are dropped because they vary between pages."""

    tag: str
    names: str


class EndTag(NamedTuple):
    tag: str


class Text(NamedTuple):
    """A block's text and the number of its characters that are inside links."""

    text: str
    linked: int


Token = StartTag | EndTag | Text


def tokenize(page: str) -> Iterator[Token]:
    """Tokenize a page, pairing each ``StartTag`` with an ``EndTag`` despite missing, repeated or misplaced end tags."""
    open_tags: list[str] = []
    for token in _iter_raw_tokens(page):
        if isinstance(token, Text):
            yield token
            continue
        target_depth = (
            _depth_after_start if isinstance(token, StartTag) else _depth_after_end
        )(open_tags, token.tag)
        while len(open_tags) > target_depth:
            yield EndTag(open_tags.pop())
        if isinstance(token, StartTag) and len(open_tags) < _MAX_DEPTH:
            open_tags.append(token.tag)
            yield token
    yield from map(EndTag, reversed(open_tags))


def _depth_after_start(open_tags: list[str], tag: str) -> int:
    """Return the number of elements still open after applying the end tags implied by this start tag."""
    closed_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
    for depth in reversed(range(len(open_tags) if closed_tags else 0)):
        if open_tags[depth] in closed_tags:
            return depth
        if open_tags[depth] in scope_tags:
            break
    return len(open_tags) - (open_tags[-1:] == ["p"])


def _depth_after_end(open_tags: list[str], tag: str) -> int:
    closed_tags = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
    return next(
        (
            depth
            for depth in reversed(range(len(open_tags)))
            if open_tags[depth] in closed_tags
        ),
        len(open_tags),
    )


def _iter_raw_tokens(page: str) -> Iterator[Token]:
    fragments = []
    link_chars = 0
    in_link = False
    position = 0
    while True:
        match = _MARKUP_PATTERN.search(page, position)
        if fragment := page[position : match.start() if match else None]:
            fragments.append(html.unescape(fragment))
            link_chars += in_link * len(fragments[-1].strip())
        closing, tag, attributes = (
            (match[1], (match[2] or "").lower(), match[3])
            if match
            else ("/", "body", "")
        )
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            if text := " ".join("".join(fragments).split()):
                yield Text(text, min(link_chars, len(text)))
            fragments = []
            link_chars = 0
            in_link = in_link and not closing
        if not match:
            return
        position = match.end()
        if tag in _BLOCK_TAGS:
            yield (
                EndTag(tag)
                if closing
                else StartTag(
                    tag, _extract_attribute_words(attributes) if attributes else ""
                )
            )
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in _SKIPPED_TAGS and not closing and not attributes.endswith("/"):
            end_match = _SKIPPED_END_PATTERNS[tag].search(page, position)
            position = (
                end_match.end()
                if end_match
                else len(page) if tag in ("script", "style") else position
            )


def _extract_attribute_words(attributes: str) -> str:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    words = _NAME_PATTERN.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    return " ".join(dict.fromkeys(map(str.lower, words + ["hidden"] * is_hidden)))
