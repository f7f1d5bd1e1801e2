"""Generate labelled training pages for the block classifier by filling random layouts with words from a crawl.

Crawled pages are unlabelled, whereas the main text of a synthetic page is known. Class names and ids are deliberately
misleading, as on real sites: a sidebar may have no descriptive name, a wrapper may be named after its sidebar, and a
section after its topic.
"""

import random
from collections.abc import Sequence
from html import escape

# Opening tags, ranging from explicit semantic markup to generic elements.
_MENU_TAGS = (
    "nav",
    'div class="menu"',
    'div id="topNav"',
    'div class="main-menu"',
    'div class="share-tools"',
    "div",
)
_PROMO_TAGS = (
    "aside",
    'div class="ad"',
    'div class="ad-slot"',
    'div class="promo-box"',
    'section id="newsletterBox"',
)
_NOTICE_TAGS = (
    *_PROMO_TAGS,
    "footer",
    'div role="alert"',
    'div class="cookie-bar"',
    'div class="side-col"',
    "div",
)
_WRAPPER_TAGS = ("div", "div", 'form id="page"', 'div class="right-sidebar-page"')
_ARTICLE_TAGS = (
    "article",
    "article",
    "main",
    'div class="post-body"',
    'div class="story social-ready"',
    "div",
    "div",
)
_SECTION_TAGS = (
    "div",
    "section",
    'div class="set-menu-note"',
    'div class="social-history"',
    'div class="side-effects"',
)


def generate_synthetic_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a random page built from ``words``."""
    generator = _PageGenerator(words, random.Random(seed))
    return generator.page(), "\n\n".join(generator.content)


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self.words, self.draw = words, rng
        self.content: list[str] = []

    def page(self) -> str:
        before, after = (
            self._some(3, self._menu, self._notice, self._form) for _ in range(2)
        )
        body = self._wrap(_ARTICLE_TAGS, self._article()) + self._some(
            2, self._comments, self._menu, self._notice
        )
        return before + self._wrap(_WRAPPER_TAGS, body) + after

    def _article(self) -> str:
        title = self._kept(self.draw.choice(["h1", "h1", "h2"]), 2, 9)
        if self.draw.random() < 0.3:
            title = f"<header>{title}{self._some(1, self._paragraph)}<div>{self._text(2, 5)}</div></header>"
        content_builders = (
            *[self._paragraph] * 5,
            self._line,
            self._line,
            self._list,
            self._section,
        )
        boilerplate_builders = (
            lambda: self._notice(_PROMO_TAGS),
            self._menu,
            self._form,
        )
        return (
            title
            + self._paragraph()
            + self._some(12, *content_builders, *boilerplate_builders)
            + self._some(1, self._comments)
        )

    def _paragraph(self) -> str:
        return self._kept(
            self.draw.choice([*["p"] * 6, "div", "blockquote"]), 12, 120, 0.9
        )

    def _line(self) -> str:
        return self._kept(self.draw.choice(["p", "p", "h2", "h2", "div"]), 1, 8, 0.3)

    def _list(self) -> str:
        return f"<ul>{self._some(5, lambda: self._kept('li', 1, 12, 0.2))}</ul>"

    def _section(self) -> str:
        return self._wrap(_SECTION_TAGS, self._some(3, self._paragraph, self._line))

    def _menu(self) -> str:
        return self._wrap(
            _MENU_TAGS,
            f"<ul>{self._some(5, lambda: f'<li><a href=/>{self._text(1, 6)}</a>')}</ul>",
        )

    def _notice(self, tags: Sequence[str] = _NOTICE_TAGS) -> str:
        heading = self._some(1, lambda: f"<h2>{self._text(1, 4)}</h2>")
        return self._wrap(
            tags, heading + self._wrap(["p", "div"], self._text(3, 50, 0.7))
        )

    def _form(self) -> str:
        return f"<form><p>{self._text(4, 25, 0.7)}</p><input><button>{self._text(1, 2)}</button></form>"

    def _comments(self) -> str:
        comments = self._some(
            4,
            lambda: f"<div><div>{self._text(1, 3)}</div><p>{self._text(3, 90, 0.8)}</p></div>",
        )
        if self.draw.random() < 0.5:
            return f"<section><h3>Comments</h3>{comments}</section>"
        return self._wrap(['div id="comments"', 'div class="comment-list"'], comments)

    def _kept(
        self, tag: str, min_words: int, max_words: int, period_prob: float = 0
    ) -> str:
        text = self._words(min_words, max_words, period_prob)
        self.content.append(text)
        first, space, rest = escape(text).partition(" ")
        first_html = (
            f"<a href=/>{first}</a>" if rest and self.draw.random() < 0.2 else first
        )
        return f"<{tag}>{first_html}{space}{rest}</{tag}>"

    def _text(self, min_words: int, max_words: int, period_prob: float = 0) -> str:
        return escape(self._words(min_words, max_words, period_prob))

    def _words(self, min_words: int, max_words: int, period_prob: float) -> str:
        count = round(min_words * (max_words / min_words) ** self.draw.random())
        return " ".join(self.draw.choices(self.words, k=count)) + "." * (
            self.draw.random() < period_prob
        )

    def _some(self, max_count: int, *builders) -> str:
        return "".join(
            self.draw.choice(builders)() for _ in range(self.draw.randint(0, max_count))
        )

    def _wrap(self, tags: Sequence[str], inner_html: str) -> str:
        tag = self.draw.choice(tags)
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"
