"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.main_text import (
    MAX_WEIGHT,
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from larder.llm.min_cut import min_cut_source_mask
from larder.llm.tables import read_corpus_table
from tests.llm.brute_force import generate_text
from tests.support import assert_rows

FIRST_PARAGRAPH = "Soak the beans overnight, then simmer them with an onion and a bay leaf until they are soft all through."
LAST_PARAGRAPH = "Fry the spices in plenty of oil, stir them into the pot and leave it to stand for an hour before you serve it."
ASIDE = "Our newest box has twelve dinners for the price of ten, and it is delivered to your door free of charge."
TITLE = "<h1>Bean stew</h1>"
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>Salt</p><p>{LAST_PARAGRAPH}</p>"
BODY = TITLE + PARAGRAPHS
SUBTITLED = f"<h2>Bean stew</h2>{PARAGRAPHS}"
ARTICLE = f"Bean stew\n\n{FIRST_PARAGRAPH}\n\nSalt\n\n{LAST_PARAGRAPH}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/all">All our recipes</a></ul>'
LAYOUTS = {
    "landmarks": f"<header><h1>Shop</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside><p>{ASIDE}</aside>",
    "class names": f'<div id="topNav">{ASIDE}</div><div class="post-body">{BODY}</div><p class=cookie-bar>{ASIDE}',
    "no marks": f"<div>{MENU}</div><div>{ASIDE}</div><div>{BODY}</div><div>(c) The shop</div>",
    "no marks, wrapped": f"<div><div>{MENU}</div><div>{ASIDE}</div><div>{BODY}</div><div>(c) The shop</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>(c) The shop</table>",
    "bare": BODY,
    "inserts": f'<article>{BODY}<div class="ad">{ASIDE}</div>{MENU}<form><p>{ASIDE}</p></form></article>',
    "long comments": f'<main><article>{BODY}</article><div id="comments">{f"<article><p>{ASIDE}</article>" * 50}',
    "unmarked comments": f"<article>{BODY}</article><section><h2>Replies</h2><p>{ASIDE * 20}</p></section>",
    "wrappers": f'<form><div class="has-sidebar"><div class="sidebar-layout"><main>{BODY}</main></div></div></form>',
    "article header": f"<article>{BODY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1>By us</header>')}",
    "unshown": f'<title>T</title><script>"</p>"</script><!-- <p>x --><article>{BODY}<p hidden>{ASIDE}</article>',
    "inline advert": f'<article>{BODY.replace("Salt", f"Salt <span class=ad>{ASIDE}</span>")}</article>',
    "custom element": f"<div>{BODY}<cookie-notice><p>{ASIDE}</p></cookie-notice></div>",
    "label as name": f'<main>{BODY}<section aria-label="Comments"><p>{ASIDE}</p></section></main>',
    "microdata": f'<div>{f"<p>{ASIDE}</p>" * 3}</div><div itemprop="articleBody">{SUBTITLED}</div>',
    "names run together": f'<div>{BODY}<div class="cookiebanner">{ASIDE}</div><p id="sitefooter">{ASIDE}</div>',
    "form without a title": f"<form><div>{MENU}</div><article>{SUBTITLED}</article></form>",
    "frame without a title": f'<div class="sidebar-left"><div id="content">{SUBTITLED}</div><p id="side">{ASIDE}',
    "state as name": f'<article class="post comments-open">{SUBTITLED}</article><footer>{ASIDE}</footer>',
    "title above the text": f'<div>{TITLE}<div class="entry-content">{PARAGRAPHS}</div></div><div>{MENU}</div>',
    "title above the article": f"<main>{TITLE}<article>{PARAGRAPHS}</article></main>",
    "teasers": f"<main><article>{BODY}</article>{f'<article><h3>More</h3><p>{ASIDE}</p></article>' * 3}</main>",
    "comments by heading": f"<div>{BODY}</div><div><h3>Reader comments</h3>{f'<div><p>{ASIDE}</p></div>' * 9}</div>",
    "comments as siblings": f"<article>{BODY}<h2>2 comments</h2><h3>Tasty</h3><p>{ASIDE}</p></article>",
    "comments as articles": f"<article>{BODY}<section>{f'<article><p>{ASIDE}</p></article>' * 2}</section></article>",
    "nested drawings": f"<article>{BODY}<svg><svg></svg><text>{ASIDE}</text></svg></article>",
    "field without a form": f"<article>{BODY}<label>Your email <input></label></article>",
    "final slashes": f'<script src="a"/><article>{BODY}<script src=/a/>"{ASIDE}"</script></article>',
    "titled notice": f'<div>{BODY}<section class="cookie-notice"><h2>Cookie notice</h2><p>{ASIDE}</section></div>',
    "site name as article": f"<article><h1>Shop</h1></article><article>{SUBTITLED}</article>",
    "ornament": f'<article>{BODY}<blockquote aria-hidden="true">{FIRST_PARAGRAPH}</blockquote></article>',
    "inline icon": f'<article>{BODY.replace("Salt", "<i aria-hidden=true>star</i> Salt")}</article>',
    "page behind a dialog": f'<div aria-hidden="true"><article>{BODY}</article></div><div role="dialog">{ASIDE}</div>',
    "suggested values": f"<article>{BODY}<input list=a><datalist id=a><option>{ASIDE}</datalist></article>",
    "nested names": f'<div id="content"><div class="post">{BODY}</div><div class="box"><p>{ASIDE}</p></div></div>',
    "form around everything": f"<form id=form1><div>{SUBTITLED}</div></form>",
    "layout named after its sidebar": f"<div class=layout-sidebar-right><div>{SUBTITLED}</div><p class=sidebar>{ASIDE}",
    "article with a social class": f'<article class="post author-social">{SUBTITLED}</article>',
    "body to be shared": f'{TITLE}<div class="article-body social-share-target">{PARAGRAPHS}</div>',
    "body open to comments": f'{TITLE}<div class="entry commentable">{PARAGRAPHS}</div>',
    "sidebar longer than the article": f'<div>{SUBTITLED}</div><div class="sidebar">{f"<p>{ASIDE}</p>" * 9}</div>',
}
FRAGMENTS = "<p|</|div|<!--|<svg>|<a href>| hidden|body|<h1>|<h2>|comments|<article>|<a-b>|</a-b>| id=ad".split(
    "|"
)
# Article fragments that resemble boilerplate, mapped to their expected text.
BOILERPLATE_LOOKALIKES = {
    '<h2 id="side-dishes">Side dishes</h2>': "Side dishes",
    '<section id="cookie-dough"><h2>Cookie dough</h2><p>Chill it.</p></section>': "Cookie dough\n\nChill it.",
    '<table><tr class="header"><th>Item<tr><td>Beans</table>': "Item\n\nBeans",
    '<pre>salt = 1 <span class="comment"># grams</span></pre>': "salt = 1 # grams",
    '<p class="commentary">It keeps for <time-span>two days</time-span> or more.</p>': "It keeps for two days or more.",
    "<h2>Advertisement</h2><p>Buy now.</p><h2>Serving</h2>": "Serving",
    f'<div class="recipe chocolate-cookies"><p>{FIRST_PARAGRAPH}</p><p>Bake</p></div>': f"{FIRST_PARAGRAPH}\n\nBake",
    f'<div class="side-by-side"><p>{FIRST_PARAGRAPH}</p><p>{LAST_PARAGRAPH}</p></div>': f"{FIRST_PARAGRAPH}\n\n{LAST_PARAGRAPH}",
    '<h2><a href="#m">Methods</a></h2>': "Methods",
    f"<header><h2>Serving</h2><p>{LAST_PARAGRAPH}</p><div>By us</div></header>": f"Serving\n\n{LAST_PARAGRAPH}",
    "<div><x-b>Bold</x-b> start of a sentence</div>": "Bold start of a sentence",
}


@pytest.fixture(scope="module")
def fitted_weights(spark, small_dir):
    return fit_block_weights(read_corpus_table(spark, small_dir, "pages"))


def test_min_cut_finds_lowest_cost_labelling():
    rng = random.Random(0)
    for _ in range(300):
        terminals = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(10)]

        def compute_cost(labels):
            terminal_cost = sum(
                abs(value)
                for value, label in zip(terminals, labels)
                if (value > 0) != label
            )
            return terminal_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert compute_cost(min_cut_source_mask(terminals, edges)) == min(
            map(compute_cost, product([False, True], repeat=7))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, fitted_weights):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE
    assert extract_page_text(LAYOUTS[layout], fitted_weights) == ARTICLE


@pytest.mark.parametrize("part", BOILERPLATE_LOOKALIKES)
def test_keeps_content_that_resembles_boilerplate(part, fitted_weights):
    for weights in (PRIOR_WEIGHTS, fitted_weights):
        assert (
            extract_page_text(f"<article>{BODY}{part}</article>", weights)
            == f"{ARTICLE}\n\n{BOILERPLATE_LOOKALIKES[part]}"
        )


@pytest.mark.parametrize(
    "page", ["<div>{}</div><div>{}</div>", "{}<div>{}</div>", "<article>{}{}</article>"]
)
def test_keeps_short_article_followed_by_longer_text(page, fitted_weights):
    article = f"{TITLE}<p>{FIRST_PARAGRAPH}</p>"
    comments = f"<div><p>{ASIDE} {ASIDE}</p></div>" * 2
    with_comments = page.format(article, f"<h3>What readers say</h3>{comments}")
    assert (
        extract_page_text(with_comments, fitted_weights)
        == f"Bean stew\n\n{FIRST_PARAGRAPH}"
    )
    assert FIRST_PARAGRAPH in extract_page_text(
        page.format(article, f"<h2>More</h2>{comments}"), fitted_weights
    )


@pytest.mark.parametrize("frame", ['div id="comments"', "aside", "footer"])
def test_boilerplate_only_page_returns_empty_text(frame):
    assert (
        extract_page_text(
            f"<nav>{MENU}</nav><{frame}><article><p>{ASIDE}</p></article>"
        )
        == ""
    )


def unseen_page(seed: int) -> tuple[str, list[str]]:
    """Build a page from templates absent from the synthetic training pages; return its HTML and content blocks."""
    rng, content_blocks = random.Random(seed), []

    def render_template(template: str) -> str:
        def fill_placeholder(placeholder: re.Match) -> str:
            is_long = placeholder[0].lower() == "[long]"
            text = (
                generate_text(
                    rng.random(),
                    rng.randint(15, 60) if is_long else rng.randint(1, 5),
                    9999,
                )
                + "." * is_long
            )
            content_blocks.extend([text] * placeholder[0].isupper())
            return text

        return re.sub(
            r"\[(long|short)\]", fill_placeholder, template, flags=re.IGNORECASE
        )

    # Uppercase placeholders mark main content.
    links = "<a href=/a>[short]</a> | <a href=/b>[short]</a>"
    outer_templates = [
        *[
            f"<div id=masthead><a href=/><h1>[short]</h1></a>{links}</div>",
            f"<center>{links}</center>",
        ],
        *[
            "<div class='c9 gdprLayer'>[long]<button>[short]</button></div>",
            "<div><small>[short]</small></div>",
        ],
        *[
            "<ol class=commentlist><li><b>[short]</b><p>[long]<li><p>[long]</ol>",
            "<dialog><p>[long]</dialog>",
        ],
        "<div class='col-3'><h4>[short]</h4><p><a href=/c>[short]</a><p>[long]</div>",
    ]
    inner_templates = [
        *["<p>[LONG]</p>"] * 4,
        *[
            "<h3><a href=#s>[SHORT]</a></h3><p>[LONG]</p>",
            "<table><tr><td>[SHORT]<td>[SHORT]</table>",
        ],
        *[
            "<dl><dt>[SHORT]<dd>[LONG]</dl>",
            "<pre>[SHORT]</pre>",
            "<div class='foot-care'><p>[LONG]</div>",
        ],
        *[
            "<div class='inline-advert'>[long]</div>",
            f"<div class='related-links'><h4>[short]</h4>{links}</div>",
        ],
    ]
    article_template = rng.choice(
        [
            "<table><tr><td><a href=/>[short]</a><td><h2>[SHORT]</h2>{}</table>",
            "<div class='grid sidebar-first'><section><h1>[SHORT]</h1>{}</section></div>",
            "<h1>[SHORT]</h1><div itemprop=articleBody>{}</div>",
            "<article class='node share-enabled-x'><header><h2>[SHORT]</h2><p>[LONG]<p>[short]</header>{}</article>",
        ]
    )
    article = article_template.format(
        "".join(
            ["<p>[LONG]</p>"] * 2 + rng.choices(inner_templates, k=rng.randrange(9))
        )
    )
    return (
        render_template(
            "".join(
                [
                    *rng.sample(outer_templates, 2),
                    article,
                    *rng.sample(outer_templates, 2),
                ]
            )
        ),
        content_blocks,
    )


def test_block_precision_and_recall_on_held_out_layouts(fitted_weights):
    n_correct = n_extracted = n_expected = 0
    for html, expected in map(unseen_page, range(500)):
        blocks = extract_page_text(html, fitted_weights).split("\n\n")
        n_correct = n_correct + len(set(blocks) & set(expected))
        n_extracted = n_extracted + len(blocks)
        n_expected = n_expected + len(expected)
    assert n_correct / n_extracted >= 0.95 and n_correct / n_expected >= 0.98
    assert max(map(abs, fitted_weights)) <= MAX_WEIGHT


def test_fitting_on_ground_truth_adjusts_weights(table):
    rows = [
        (
            page_id,
            f'<article>{BODY}<div class="side-note"><p>{ASIDE}</p></div></article>',
            ARTICLE,
        )
        for page_id in range(9)
    ]
    weights = fit_block_weights(
        table(rows, "page_id long, html string, gold string"), known_text="gold"
    )
    assert (
        ASIDE in extract_page_text(rows[0][1])
        and extract_page_text(rows[0][1], weights) == ARTICLE
    )


def test_ambiguous_block_takes_label_of_neighbours():
    ambiguous_block = '<p>See <a href="/stock">our stock recipe</a></p>'
    assert "stock" in extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}</p>{ambiguous_block}<p>{LAST_PARAGRAPH}</p></article>"
    )
    assert "stock" not in extract_page_text(
        f"<article>{BODY}<div>{MENU}{ambiguous_block}{MENU}</div></article>"
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    html = '<P title="a>b">1 &lt; 2 &amp;amp; <b>bo</b>ld<BR>&#233;&nbsp;\n <i style="display: none">no</i>< 3 </p>'
    assert extract_page_text(html) == "1 < 2 &amp; bold é < 3"


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*"<>/\"'= a&#;9", *FRAGMENTS])))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_extract_main_text_handles_edge_cases_and_very_long_pages(table):
    expected = [
        *[
            (None, ""),
            ("", ""),
            (f"<nav>{MENU}</nav>", ""),
            (BODY, ARTICLE),
            (BODY, ARTICLE),
        ],
        (BODY * 5000, "\n\n".join([ARTICLE] * 5000)),
        ("<div>" * 50_000 + BODY, ARTICLE),
        (f"<p>😀 &#{'9' * 5000};", "😀 \ufffd"),
    ]
    pages_df = table(
        [(None, html, 0) for html, _ in expected], "page_id long, html string, text int"
    )
    assert_rows(
        extract_main_text(pages_df),
        [(None, html, text, len(text)) for html, text in expected],
    )
    assert (
        extract_main_text(pages_df.limit(0)).isEmpty()
        and fit_block_weights(pages_df) == PRIOR_WEIGHTS
    )
