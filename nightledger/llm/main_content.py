"""Main content extraction: identify the wrapper slots that contain the article."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from nightledger.llm.html_tokens import HEADING_TAGS
from nightledger.llm.wrapper_terms import GROUP, SLOT, TEMPLATE_ARTICLES, Term, checksum

# HTML tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus foot footer gdpr header hidden masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies share sharing side sidebar social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Layout containers, as opposed to text-level elements.
_CONTAINER_TAGS = frozenset("article center div form main section table td tr".split())

# An element is a link list if links make up more than this fraction of its text.
_MAX_LINK_DENSITY = 0.7
# A container is assumed to hold the article if it has at least this fraction of its parent's content score.
_DOMINANT_SHARE = 0.7
# Duplicates may differ in their shortest blocks, such as dates and counters, up to this fraction of the article.
_INCIDENTAL_SHARE = 0.1


def article_blocks(wrapper: Term, texts: Sequence[str]) -> list[int]:
    """Return the indices of the article's text blocks, given a wrapper already aligned with the page."""
    body = _remove_boilerplate(wrapper, _count_characters(wrapper), in_article=False)
    if body is None:
        return []
    region = _find_main_region(body)
    slots = [term for term in region.walk() if term.tag == SLOT]
    template_slots = [
        slot for slot in slots if _is_template(slot) and 2 * slot.pages > region.pages
    ]
    # If most of the text is constant, the pages share the article as well as the template, so keep every slot.
    if 2 * sum(slot.characters for slot in template_slots) >= _count_characters(region):
        return sorted(_get_block_ids(slots))
    title_slots = (
        slot for term in region.walk() if term.tag == "h1" for slot in term.walk()
    )
    template_blocks = {
        block
        for slot in template_slots
        for block in slot.blocks
        if checksum(texts[block]) == slot.favourite
    }
    return sorted(_get_block_ids(slots) - template_blocks | _get_block_ids(title_slots))


def article_checksum(page: Term, texts: Sequence[str]) -> int:
    """Compute an article fingerprint from a single page's term tree, ignoring the surrounding boilerplate."""
    body = _remove_boilerplate(page, sum(map(len, texts)), in_article=False)
    if body is None:
        return 0
    heading_blocks = _get_block_ids(
        slot for term in body.walk() if term.tag in HEADING_TAGS for slot in term.walk()
    )
    blocks = _get_block_ids(_find_main_region(body).walk())
    # With only one page, a region without a heading could be long template text, so fall back to the whole body.
    if blocks.isdisjoint(heading_blocks):
        blocks = _get_block_ids(body.walk())
    sorted_texts = sorted((texts[block] for block in sorted(blocks)), key=len)
    running_totals = list(accumulate(map(len, sorted_texts)))
    main_texts = (
        text
        for text, total in zip(sorted_texts, running_totals)
        if total > _INCIDENTAL_SHARE * running_totals[-1]
    )
    return checksum(
        "\n".join([*(texts[block] for block in sorted(heading_blocks)), *main_texts])
    )


def _get_block_ids(slots: Iterable[Term]) -> set[int]:
    return {block for slot in slots for block in slot.blocks}


def _is_template(slot: Term) -> bool:
    return slot.is_constant and len(slot.articles) >= TEMPLATE_ARTICLES


def _count_characters(term: Term) -> int:
    return term.characters + sum(map(_count_characters, term.parts))


def _contains_tag(term: Term, *tags: str) -> bool:
    return any(node.tag in tags for node in term.walk())


def _encloses_article(term: Term, page_characters: int) -> bool:
    """Return whether the term contains the article, as elements with names such as "has-sidebar" often do."""
    is_titled = term.tag in _CONTAINER_TAGS and _contains_tag(term, "main", "h1")
    return is_titled and (
        _contains_tag(term, "main", "article")
        or 2 * _count_characters(term) > page_characters
    )


def _remove_boilerplate(
    term: Term, page_characters: int, in_article: bool
) -> Term | None:
    """Prune boilerplate (menus, ads, etc.) and slots absent from the current page. Return None if nothing remains."""
    if term.tag == SLOT:
        return term if term.blocks else None
    names = term.names.split()
    if term.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(names):
        # Keep the headings of a header inside an article, since they hold its title.
        if in_article and "header" in (term.tag, *names):
            term = Term(
                GROUP,
                parts=tuple(
                    node._replace(names="")
                    for node in term.walk()
                    if node.tag in HEADING_TAGS
                ),
            )
        elif not _encloses_article(term, page_characters):
            return None
    in_article = in_article or term.tag in ("article", "main")
    children = tuple(
        filter(
            None,
            (
                _remove_boilerplate(child, page_characters, in_article)
                for child in term.parts
            ),
        )
    )
    term = term._replace(parts=children)
    is_prose = (
        term.tag == "h1"
        or in_article
        and term.tag in ("p", "li", "td", "th", "article", "main", *HEADING_TAGS)
    )
    is_link_list = not is_prose and sum(
        node.linked for node in term.walk()
    ) > _MAX_LINK_DENSITY * _count_characters(term)
    return term if children and not is_link_list else None


def _content_score(term: Term) -> float:
    """Score a term by non-link characters per page, downweighting template text and repeated records such as comments."""
    if term.tag == SLOT:
        return (
            (term.characters - term.linked)
            / term.pages
            * (0.05 if _is_template(term) else 1)
        )
    is_repeated_record = (
        term.repeated and term.tag in ("article", "div", "li") and len(term.parts) > 1
    )
    return sum(map(_content_score, term.parts)) * (
        0.2 if is_repeated_record and not _contains_tag(term, "h1", "h2") else 1
    )


def _find_main_region(page: Term) -> Term:
    """Return the innermost container that holds most of the content along with its title."""
    articles = [term for term in page.walk() if term.tag == "article"]
    titled_articles = [term for term in articles if _contains_tag(term, "h1")]
    if articles and (
        titled_articles
        or max(map(_content_score, articles)) * 3 >= _content_score(page)
    ):
        return max(titled_articles or articles, key=_content_score)
    region = next((term for term in page.walk() if term.tag == "main"), page)
    while containers := [
        child for child in region.parts if child.tag in _CONTAINER_TAGS
    ]:
        best_child = max(containers, key=_content_score)
        titled_children = [child for child in region.parts if _has_own_title(child)]
        if titled_children:
            best_child = max(titled_children, key=_content_score)
            has_body = best_child.tag in _CONTAINER_TAGS and _content_score(
                best_child
            ) > 3 * _title_score(best_child)
            if not has_body or _content_score(best_child) < (
                1 - _DOMINANT_SHARE
            ) * _content_score(region):
                break
        elif _content_score(best_child) < _DOMINANT_SHARE * _content_score(region):
            break
        region = best_child
    return region


def _title_score(term: Term) -> float:
    return sum(_content_score(node) for node in term.walk() if node.tag == "h1")


def _has_own_title(term: Term) -> bool:
    """Return whether the term has an ``h1`` with more than template text such as the site name."""
    title_slots = (
        slot
        for node in term.walk()
        if node.tag == "h1"
        for slot in node.walk()
        if slot.tag == SLOT
    )
    return not all(map(_is_template, title_slots))
