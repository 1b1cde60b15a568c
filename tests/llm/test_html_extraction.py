"""Tests for HTML article extraction. The pages and reader comments in this file are synthetic."""

import html
import random
import re
from difflib import SequenceMatcher

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import queries
from nightledger.llm.alignment import matching_runs
from nightledger.llm.html_extraction import (
    extract_article,
    extract_articles,
    infer_wrappers,
)
from nightledger.llm.html_tokens import tokenize
from nightledger.llm.wrappers import (
    MOST_TERMS,
    from_json,
    generalize,
    infer_wrapper,
    parse_page,
    to_json,
)
from tests.llm.support import (
    LONG_TEXT,
    generate_text,
    read_parquet_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div id="cookieNotice">We use cookies</div><main>
        <article><header><h1>{title}</h1><p>By {name}</p></header>{first}<div class="ad-slot">{noise}</div>{rest}
        <section class="comments">{comments}</section></article><aside>{noise}</aside></main>
        <footer>{noise}</footer>""",
    "named": """<div class="page has-sidebar"><div class="menu">{menu}</div><div class="post"><h1>{title}</h1>{first}
        {rest}<form><label>Mail</label><input></form></div><div class="sidebar">{noise}</div>
        <div id="comments">{comments}</div></div>""",
    "anonymous": """<div class="a"><h1>Site</h1>{menu}</div><div class="b"><div class="c"><h1>{title}</h1>
        <div class="d">{first}{rest}</div><div class="e">Tell your friends about us</div><ul>{menu}</ul></div>
        <div class="f">{noise}</div></div><div class="g">{comments}</div><div class="h">Imprint</div>""",
    "table": """<table><tr><td>{menu}<td class="x"><h2>{title}</h2>{first}{rest}<td class="y">{name}</table>""",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected article text."""
    rng = random.Random(seed)
    title, *paragraphs = (
        generate_text(rng.random(), 30 if i else 5) for i in range(rng.randrange(2, 7))
    )
    comment_template = '<div class="k"><div class="who">{}</div><p>{}</p></div>'
    page = LAYOUTS[layout].format(
        menu="".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in generate_text(rng.random(), 6).split()
        ),
        title=title,
        name=generate_text(rng.random(), 2),
        noise=generate_text(rng.random(), 12),
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{text}" for text in paragraphs[1:]),
        comments="".join(
            comment_template.format(
                generate_text(n, 1), generate_text(rng.random(), 40)
            )
            for n in range(rng.randrange(5))
        ),
    )
    return page, "\n".join([title, *paragraphs])


def infer_wrapper_from_html(*pages: str):
    return infer_wrapper(map(tokenize, pages))


def test_sample_matches_article_element_text(spark, sample):
    def extract_expected_text(page: str | None) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL)),
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (*key, extract_expected_text(page), len(extract_expected_text(page)))
        for *key, page in collect_tuples(read_parquet_table(sample, "pages"))
    ]
    assert_rows_equal(queries.page_articles(spark, sample), expected)


def test_mismatches_become_slots_optional_terms_and_repeated_groups():
    wrapper = infer_wrapper_from_html(
        "<h1>Shop</h1><ul><li>a</ul><dl><dt>k<dd>1</dl>",
        "<h1>Shop</h1><div class=sale>Now</div><ul><li>b<li>c</ul><dl><dt>l<dd>2<dt>m<dd>3</dl>",
    )
    assert str(wrapper) == (
        "<h1>#constant</h1>(<div.sale>#constant</div>)?<ul>(<li>#text</li>)+</ul>"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
    )
    assert from_json(to_json(wrapper)) == wrapper


def test_infers_and_applies_one_wrapper_per_host(spark, as_if_large):
    cases = [
        (layout, *generate_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(25)
    ]
    pages = frame(
        spark,
        PAGE_SCHEMA,
        [
            (n, f"https://{host}.example/{n}", page)
            for n, (host, page, _) in enumerate(cases)
        ],
    )
    wrappers = infer_wrappers(pages.repartition(5))
    assert_rows_equal(
        wrappers.select("host", "pages"),
        [(f"{layout}.example", 25) for layout in LAYOUTS],
    )
    assert_rows_equal(
        extract_articles(pages, wrappers).drop("url"),
        [(n, text) for n, (*_, text) in enumerate(cases)],
    )


def test_removing_unmarked_boilerplate_requires_host_wrapper():
    page, article = generate_page("anonymous", 1)
    assert "Tell your friends" in extract_article(page)
    assert (
        extract_article(
            page,
            infer_wrapper_from_html(
                *(generate_page("anonymous", seed)[0] for seed in range(2, 6))
            ),
        )
        == article
    )


def test_boilerplate_detection_tolerates_outliers_and_duplicate_pages():
    pages, articles = zip(*(generate_page("anonymous", seed) for seed in range(12)))
    page_with_quote = pages[0].replace("</p>", "</p><blockquote>Quoted</blockquote>", 1)
    wrapper = infer_wrapper_from_html(
        *pages, pages[1].replace("Tell your", "Ask your"), *[page_with_quote] * 3
    )
    assert extract_article(pages[2], wrapper) == articles[
        2
    ] and "Quoted" in extract_article(page_with_quote, wrapper)


def story(seed: int, visit: int = 0, tag: str = "article") -> tuple[str, str]:
    """Return a page with a lead, subheading and boilerplate line, plus its article text. ``visit`` seeds the noise."""
    texts = [
        generate_text(100 * seed + i, num_words)
        for i, num_words in enumerate([4, 10, 40, 40, 3, 40, 40])
    ]
    article_html = "<h1>{}</h1><p class=lead>{}</p><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(
        *texts
    )
    noise = f"<div class=ad>{generate_text(visit, 8)}</div><div class=x>{generate_text(visit, 12)}</div>"
    return (
        f"<{tag}>{article_html}<div class=e>Tell your friends</div></{tag}>{noise}",
        "\n".join(texts),
    )


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("copies, others", [(3, 0), (20, 1), (40, 4)])
def test_duplicate_pages_keep_lead_and_subheading(copies, others, tag):
    stories = [story(0, visit, tag) for visit in range(copies)] + [
        story(1 + seed, 0, tag) for seed in range(others)
    ]
    partial_wrappers = (
        infer_wrapper_from_html(*(page for page, _ in stories[start::2]))
        for start in range(2)
    )
    wrapper = generalize(*(from_json(to_json(partial)) for partial in partial_wrappers))
    retained_boilerplate = "\nTell your friends" if others < 2 else ""
    assert [extract_article(page, wrapper) for page, _ in stories] == [
        article + retained_boilerplate for _, article in stories
    ]


def test_pages_differing_only_in_view_count_are_duplicates():
    page, article = story(0)
    pages = [page.replace("Tell your friends", f"{views} views") for views in range(5)]
    assert (
        extract_article(pages[0], infer_wrapper_from_html(*pages))
        == f"{article}\n0 views"
    )


def test_keeps_unique_text_in_boilerplate_slot():
    pages, articles = zip(*map(story, range(10)))
    edited_page = pages[0].replace("Tell your friends", "A correction")
    assert (
        extract_article(edited_page, infer_wrapper_from_html(edited_page, *pages[1:]))
        == f"{articles[0]}\nA correction"
    )


def test_wrapper_size_is_capped_when_every_page_has_unique_elements():
    page_template = "<article><h1>{0}</h1><p class={0}>Own {0}</p><p>All pages say this</p><div>{1}</div></article>"
    pages = [
        page_template.format(word, generate_text(seed, 20))
        for seed, word in enumerate(sorted(set(generate_text(1, 1500).split())))
    ]
    wrapper = infer_wrapper_from_html(*pages)
    assert len(pages) > MOST_TERMS / 2 and len(list(wrapper.walk())) == MOST_TERMS
    assert all(
        "Own" in text and "All" not in text
        for text in (extract_article(page, wrapper) for page in pages[::50])
    )


@pytest.mark.parametrize("earlier", [0, 20])
def test_removes_all_boilerplate_from_large_template(earlier):
    class_names = sorted(set(generate_text(1, 3000).split()))

    def build_boilerplate(start: int, count: int) -> str:
        paragraphs = [
            f"<p class={name}>Fixed</p>" for name in class_names[start : start + count]
        ]
        return "".join(
            f"<div class={class_names[start + n]}>{''.join(paragraphs[n : n + 25])}</div>"
            for n in range(0, count, 25)
        )

    articles = [
        (generate_text(seed, 4), generate_text(100 + seed, 1500)) for seed in range(60)
    ]
    pages = [
        f"<article><h1>{title}</h1><p>{text}</p>{build_boilerplate(0, MOST_TERMS)}</article>"
        for title, text in articles
    ]
    wrapper = infer_wrapper_from_html(
        *[build_boilerplate(50 * i, 50) for i in range(earlier)] * 2, *pages
    )
    assert extract_article(pages[0], wrapper) == "\n".join(articles[0])


@pytest.mark.parametrize("siblings", [20, 600, 3000])
def test_removes_boilerplate_regardless_of_sibling_count(siblings):
    class_names = [
        "x" + "".join("bcdfghjklm"[int(digit)] for digit in str(i))
        for i in range(siblings + 5)
    ]
    boilerplate = "".join(f"<p class={name}>Fixed</p>" for name in class_names[5:])
    articles = [
        (
            generate_text(seed, 4),
            generate_text(100 + seed, 2 * siblings),
            generate_text(200 + seed, 9),
        )
        for seed in range(5)
    ]
    page_template = (
        "<article><h1>{}</h1><p>{}</p><p class={name}>{}</p>{fixed}</article>"
    )
    pages = [
        page_template.format(*article, name=name, fixed=boilerplate)
        for name, article in zip(class_names, articles)
    ]
    assert extract_article(pages[0], infer_wrapper_from_html(*pages)) == "\n".join(
        articles[0]
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_longest_common_runs_are_matched_first(left, right):
    assert (
        matching_runs(left, right)
        == SequenceMatcher(None, left, right, False).get_matching_blocks()[:-1]
    )


def test_extracts_article_with_wrapper_from_other_layout_or_identical_pages():
    page, article = generate_page("semantic", 1)
    assert (
        extract_article(
            page,
            infer_wrapper_from_html(
                *(generate_page("table", seed)[0] for seed in range(5))
            ),
        )
        == article
    )
    assert extract_article(page, infer_wrapper_from_html(*[page] * 5)) == article


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;lt; b&#x21;&nbsp;\n c<b>d</b></p>", "a &lt; b! cd"),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><P title="a>b">yes<STYLE>no</style>',
            "yes",
        ),
        ("one<br>two</div>1 < 2<p>cut <a hre", "one\ntwo\n1 < 2\ncut"),
        (
            "<article><p>a</p><p hidden>no</p><ul><li>b<li>c</ul><p>d</p>e</article>",
            "a\nb\nc\nd\ne",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
        (
            "<article class=has-comments><h1>a</h1><p>b</p><p class=comment>far longer</article>",
            "a\nb",
        ),
    ],
    ids=["references", "unread", "broken", "order", "deep", "furniture", "frame"],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_article(page) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<div> </div> <p> </p> <li> <h1> <br> <td> a b".split())
        ),
        min_size=2,
    )
)
def test_alignment_assigns_each_text_block_to_exactly_one_slot(pages):
    *other_pages, page = map("".join, pages)
    page_wrapper, texts = parse_page(tokenize(page))
    aligned = generalize(infer_wrapper_from_html(*other_pages), page_wrapper)
    assert sorted(block for term in aligned.walk() for block in term.blocks) == list(
        range(len(texts))
    )


def test_edge_case_rows(spark):
    long_page = "<article>" + "".join(f"<p>{word}" for word in LONG_TEXT.split())
    rows = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "no address", "plain", "plain"),
    ]
    rows += [
        (3, "http://a.example", long_page, LONG_TEXT.replace(" ", "\n")),
        *[(4, None, "<p>twice", "twice")] * 2,
    ]
    actual = extract_articles(with_conflicting_columns(frame(spark, PAGE_SCHEMA, rows)))
    assert_rows_equal(actual, [(page_id, url, text) for page_id, url, _, text in rows])


def test_empty_input(spark):
    assert_rows_equal(extract_articles(frame(spark, PAGE_SCHEMA, [])), [])
