"""Derive each block's boilerplate level and location from the page's markup.

This module does not filter blocks. Both hints become features that the classifier combines with text features.
"""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum, auto
from functools import lru_cache
from typing import NamedTuple

from larder.llm.html_blocks import HEADINGS, AD_KEYWORDS, Block, Element, name_words

# Tags, keywords in element names, and headings that indicate non-article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav search".split()
)
_COMMENT_WORDS = frozenset("comment discussion disqus replies reply respond".split())
_STRONG_BOILERPLATE_WORDS = (
    AD_KEYWORDS
    | _COMMENT_WORDS
    | frozenset(
        "banner breadcrumb complementary consent contentinfo copyright dialog disclaimer footer gdpr header login masthead "
        "menubar modal nav navbar navigation newsletter pager pagination popup promo sidebar signup subscribe toolbar "
        "topbar widget".split()
    )
)
# These keywords are ambiguous: they also occur in topic and layout names.
_WEAK_BOILERPLATE_WORDS = frozenset(
    "alert cookie foot menu notice recommended related share sharing side social".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS
_BOILERPLATE_STEM = re.compile(
    "(banner|breadcrumb|comment(?!ary)|cookie|footer|newsletter|sidebar)s?"
)
_COMMENTS = "(comments?|replies|kommentare|commentaires|comentarios)"
_READERS = "readers?'?"
_BOILERPLATE_HEADING = re.compile(
    rf"(\d+ |{_READERS} |user )?{_COMMENTS}( \(\d+\))?:?"
    r"|leave a (comment|reply)|related (articles|posts|stories)|you (may|might) also like|advertisement",
    re.IGNORECASE,
)
_READER_COMMENT_PATTERN = re.compile(rf"\b({_COMMENTS}|{_READERS})\b", re.IGNORECASE)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_HEADER_CONTENT_TAGS = HEADINGS | {"tr", "th"}
_LINE_CHARS = 80


class BoilerplateLevel(IntEnum):
    """Boilerplate signal strength, in ascending order. A block inherits the highest level of its enclosing elements."""

    NONE = 0
    # Ambiguous partial match on an element name.
    FAINT = auto()
    # Inside the article's own header, which contains the byline but also the lead.
    ARTICLE_HEADER = auto()
    # Partial name match that is either unambiguous or on an element with links or controls.
    HINTED = auto()
    # Follows a heading such as "Comments", or is a nested article.
    APPENDED = auto()
    NAMED = auto()
    TAGGED = auto()


class BlockLocation(IntEnum):
    """A block's location relative to the article region.

    Blocks not in the region are ``OUTSIDE`` if it is explicit in the markup, or ``ELSEWHERE`` if it was inferred.
    """

    ELSEWHERE = 0
    ARTICLE = auto()
    OUTSIDE = auto()


class BlockHints(NamedTuple):
    """A block's boilerplate level, location and surrounding prose density, in characters per block."""

    mark: BoilerplateLevel
    place: BlockLocation
    density: float


def compute_block_hints(
    blocks: list[Block], elements: list[Element]
) -> list[BlockHints]:
    """Return the markup hints for each block of a page."""
    prose_chars = _count_subtree_prose_chars(blocks, elements)
    block_counts = _count_in_subtrees((block.element for block in blocks), elements)
    levels = _compute_boilerplate_levels(blocks, elements, prose_chars)
    region, is_explicit = _find_article_region(
        [block for block in blocks if levels[block.element] < BoilerplateLevel.HINTED],
        elements,
    )
    non_article_location = (
        BlockLocation.OUTSIDE if is_explicit else BlockLocation.ELSEWHERE
    )

    def build_hints(element: Element) -> BlockHints:
        container = element.parent or element
        return BlockHints(
            levels[element],
            BlockLocation.ARTICLE if element in region else non_article_location,
            prose_chars[container] / block_counts[container],
        )

    return [build_hints(block.element) for block in blocks]


def _compute_boilerplate_levels(
    blocks: list[Block], elements: list[Element], prose_chars: Counter
) -> dict[Element, BoilerplateLevel]:
    """Return each element's boilerplate level. Article wrappers, such as a page-wide form, do not propagate theirs."""
    base_levels = {
        element: _classify_element(element.tag, element.names) for element in elements
    }
    if ambiguous := [
        element
        for element in elements
        if base_levels[element] == BoilerplateLevel.FAINT
        and not _has_article_name(element)
    ]:
        link_chars = _count_in_subtrees(
            Counter({block.element: block.link_chars for block in blocks}), elements
        )
        control_counts = _count_in_subtrees(
            (element for element in elements if element.tag in ("button", "form")),
            elements,
        )
        base_levels |= {
            element: BoilerplateLevel.HINTED
            for element in ambiguous
            if control_counts[element] or 4 * link_chars[element] > prose_chars[element]
        }
    base_levels |= dict.fromkeys(_find_heading_anchors(blocks), BoilerplateLevel.NONE)
    appended_levels = dict.fromkeys(
        _find_boilerplate_sections(blocks, elements) | _find_nested_articles(elements),
        BoilerplateLevel.APPENDED,
    )

    levels = _propagate_boilerplate_levels(base_levels | appended_levels, elements)
    content_chars = sum(
        len(block.text) - block.link_chars
        for block in blocks
        if levels[block.element] < BoilerplateLevel.HINTED
    )

    def get_dominance_threshold(element: Element) -> int:
        return (
            content_chars / 2
            if base_levels[element] == BoilerplateLevel.HINTED
            else prose_chars[elements[0]] - prose_chars[element]
        )

    dominant = [
        element
        for element in prose_chars
        if base_levels[element]
        and prose_chars[element] > get_dominance_threshold(element)
    ]
    if not dominant:
        return levels
    levels = _propagate_boilerplate_levels(
        base_levels | dict.fromkeys(dominant, BoilerplateLevel.NONE) | appended_levels,
        elements,
    )
    wrappers = _find_article_wrappers(
        dominant,
        [block for block in blocks if levels[block.element] < BoilerplateLevel.HINTED],
        elements,
    )
    return (
        levels
        if wrappers == dominant
        else _propagate_boilerplate_levels(
            base_levels
            | dict.fromkeys(wrappers, BoilerplateLevel.NONE)
            | appended_levels,
            elements,
        )
    )


def _propagate_boilerplate_levels(
    base_levels: dict[Element, BoilerplateLevel], elements: list[Element]
) -> dict[Element, BoilerplateLevel]:
    levels, article_elements = {}, set()
    for element in elements:
        if element.parent in article_elements or _has_article_name(element):
            article_elements.add(element)
        level = base_levels[element]
        if (
            level
            and level != BoilerplateLevel.APPENDED
            and element in article_elements
            and _match_boilerplate_keywords(element.tag, element.names) == {"header"}
        ):
            level = BoilerplateLevel.ARTICLE_HEADER
        levels[element] = max(level, levels.get(element.parent, BoilerplateLevel.NONE))
    header_elements = (
        element
        for element, level in levels.items()
        if level == BoilerplateLevel.ARTICLE_HEADER
    )
    return levels | {
        element: BoilerplateLevel.NONE
        for element in header_elements
        if element.tag in _HEADER_CONTENT_TAGS
    }


def _find_article_wrappers(
    candidates: list[Element], content_blocks: list[Block], elements: list[Element]
) -> list[Element]:
    """Return the prose-heavy candidates that contain either the title or all of the article-like content."""
    body = elements[0]
    heading_parents = {
        block.element.parent
        for block in content_blocks
        if block.element.tag in HEADINGS
    }
    title_counts = _count_in_subtrees(
        (element.parent for element in elements if element.tag in ("h1", "main")),
        elements,
    )
    article_name_counts = _count_in_subtrees(
        (element.parent for element in elements if _has_article_name(element)), elements
    )
    paragraphs = [block for block in content_blocks if block.element.tag == "p"]
    titled_paragraph_counts = _count_in_subtrees(
        (
            block.element
            for block in paragraphs
            if block.element.parent in heading_parents
        ),
        elements,
    )
    paragraph_counts = titled_paragraph_counts + _count_in_subtrees(
        (block.element for block in paragraphs if len(block.text) >= _LINE_CHARS),
        elements,
    )

    def contains_article(element: Element) -> bool:
        is_container = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        can_be_wrapper = is_container and _COMMENT_WORDS.isdisjoint(
            _match_boilerplate_keywords(element.tag, element.names)
        )
        has_all_content = any(
            0 < counts[element] == counts[body]
            for counts in (
                article_name_counts,
                paragraph_counts,
                titled_paragraph_counts,
            )
        )
        return element.tag != "header" and (
            title_counts[element] > 0 or (can_be_wrapper and has_all_content)
        )

    return [element for element in candidates if contains_article(element)]


def _find_heading_anchors(blocks: list[Block]) -> set[Element]:
    """Find headings and sections whose id is a slug of the heading, like "side-dishes". Such ids only name a topic."""
    return {
        element
        for block in blocks
        if block.element.tag in HEADINGS and " " in block.text
        for element in (block.element, block.element.parent)
        if element.tag in (block.element.tag, "section") and element.names == element.id
        if name_words(element.id) == name_words(block.text)
    }


def _find_boilerplate_sections(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find subheadings like "3 comments" and their later siblings, up to the next heading of equal or higher rank."""
    headings = [block for block in blocks if block.element.tag in HEADINGS]
    boilerplate = set()
    for (text, _, element), previous in zip(headings, [None, *headings]):
        # A heading that only mentions readers or comments counts if it also skips a rank, as widget headings do.
        is_widget_heading = (
            previous
            and int(element.tag[1]) > int(previous.element.tag[1]) + 1
            and _READER_COMMENT_PATTERN.search(text)
        )
        if element.tag != "h1" and (
            is_widget_heading or _BOILERPLATE_HEADING.fullmatch(text)
        ):
            boilerplate.add(element)
    active_heading_tags: dict[Element, str] = {}
    for element in elements if boilerplate else ():
        if element.tag in HEADINGS and element.tag <= active_heading_tags.get(
            element.parent, ""
        ):
            del active_heading_tags[element.parent]
        if element.parent in active_heading_tags:
            boilerplate.add(element)
        elif element in boilerplate:
            active_heading_tags[element.parent] = element.tag
    return boilerplate


def _find_nested_articles(elements: list[Element]) -> set[Element]:
    """Find articles that follow an enclosing article's title and paragraphs, the HTML convention for comments."""
    nearest_article: dict[Element, Element | None] = {}
    seen, nested = set(), set()
    for element in elements:
        outer_article = nearest_article.get(element.parent)
        nearest_article[element] = (
            element if element.tag == "article" else outer_article
        )
        if outer_article:
            seen.add((outer_article, element.tag))
            if (
                element.tag == "article"
                and {(outer_article, "h1"), (outer_article, "p")} <= seen
            ):
                nested.add(element)
    return nested


def _find_article_region(
    blocks: list[Block], elements: list[Element]
) -> tuple[set[Element], bool]:
    """Return the article region's elements and whether it is explicit, rather than inferred from prose density."""
    prose_chars = _count_subtree_prose_chars(blocks, elements)
    title_counts = _count_in_subtrees(
        (block.element for block in blocks if block.element.tag == "h1"), elements
    )
    explicit_roots = _find_articles_by_tag(
        elements, prose_chars, title_counts
    ) or _find_articles_by_name(elements, prose_chars, title_counts)
    region = set(
        explicit_roots
        or [_find_densest_container(blocks, elements, prose_chars, title_counts)]
    )
    for element in elements:
        if element.parent in region:
            region.add(element)
    return region | _find_preceding_title(region, blocks, bool(explicit_roots)), bool(
        explicit_roots
    )


def _find_articles_by_tag(
    elements: list[Element], prose_chars: Counter, title_counts: Counter
) -> list[Element]:
    """Find ``article`` elements, excluding teasers.

    A teaser is much shorter than the longest article, or has no title while another article does.
    """
    articles = [
        element
        for element in elements
        if element.tag == "article" and prose_chars[element]
    ]
    max_chars = max((prose_chars[element] for element in articles), default=0)
    if 20 * max_chars < prose_chars[elements[0]]:
        return []
    candidates = [
        element for element in articles if 4 * prose_chars[element] >= max_chars
    ]
    return [element for element in candidates if title_counts[element]] or candidates


def _find_articles_by_name(
    elements: list[Element], prose_chars: Counter, title_counts: Counter
) -> list[Element]:
    """Find elements with an article-like name and at least a quarter of the prose.

    If any contain the title and most of the prose, return only the innermost of those.
    """
    total_chars = prose_chars[elements[0]]
    candidates = [
        element
        for element in elements
        if 4 * prose_chars[element] >= max(total_chars, 1)
        and _has_article_name(element)
    ]
    return [
        element
        for element in candidates
        if title_counts[element] and 2 * prose_chars[element] > total_chars
    ][-1:] or candidates


def _find_densest_container(
    blocks: list[Block],
    elements: list[Element],
    prose_chars: Counter,
    title_counts: Counter,
) -> Element:
    """Find the innermost element with multiple blocks and most of the prose, preferring one that has the title."""
    body = elements[0]
    block_counts = _count_in_subtrees((block.element for block in blocks), elements)
    candidates = [
        element
        for element in elements
        if block_counts[element] > 1 and 2 * prose_chars[element] > prose_chars[body]
    ]
    return (
        [
            element
            for element in candidates
            if title_counts[element] and element is not body
        ]
        or candidates
        or [body]
    )[-1]


def _find_preceding_title(
    region: set[Element], blocks: list[Block], is_explicit: bool
) -> set[Element]:
    """Find the ``h1`` and lead paragraphs that precede a region with no ``h1`` of its own.

    An ``h1`` with link text is assumed to be the site name and is ignored.
    """
    region_start = next(
        (index for index, block in enumerate(blocks) if block.element in region), 0
    )
    title_indices = [
        index
        for index in range(region_start)
        if blocks[index].element.tag == "h1" and not blocks[index].link_chars
    ]
    if not title_indices or any(
        block.element.tag == "h1"
        for block in blocks[region_start:]
        if block.element in region
    ):
        return set()
    title, *intervening_blocks = blocks[title_indices[-1] : region_start]
    lead_blocks = [
        block
        for block in intervening_blocks
        if block.element.parent is title.element.parent
    ]
    if not is_explicit and any(
        block.element.tag == "p" and block.text.endswith(".") for block in lead_blocks
    ):
        return {title.element, *(block.element for block in lead_blocks)}
    return (
        {title.element}
        if len(intervening_blocks) < 3
        and blocks[region_start].element.tag not in HEADINGS
        else set()
    )


def _count_subtree_prose_chars(blocks: list[Block], elements: list[Element]) -> Counter:
    """Count the non-link characters in each element's subtree."""
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.element] += len(block.text) - block.link_chars
    return _count_in_subtrees(prose_chars, elements)


def _count_in_subtrees(
    occurrences: Iterable[Element] | Counter, elements: list[Element]
) -> Counter:
    """Count the ``occurrences`` in each element's subtree, including the element itself."""
    counts = Counter(occurrences)
    for element in reversed(elements):
        if (count := counts.get(element)) and element.parent:
            counts[element.parent] += count
    return counts


def _has_article_name(element: Element) -> bool:
    return element.tag in _ARTICLE_WORDS or not _ARTICLE_WORDS.isdisjoint(
        name_words(element.names)
    )


@lru_cache(maxsize=4096)
def _match_boilerplate_keywords(tag: str, names: str) -> frozenset[str]:
    """Return the boilerplate keywords in an element's tag and names."""
    words = name_words(names)
    return (words & _BOILERPLATE_WORDS).union(
        _BOILERPLATE_STEM.findall(" ".join(words)), {tag} & _BOILERPLATE_TAGS
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str) -> BoilerplateLevel:
    keywords = _match_boilerplate_keywords(tag, names)
    if tag == "main" or not keywords:
        return BoilerplateLevel.NONE
    if tag in _BOILERPLATE_TAGS:
        return BoilerplateLevel.TAGGED
    matched_names = [
        name for name in names.split() if _match_boilerplate_keywords("", name)
    ]
    if any(
        all(not _BOILERPLATE_STEM.sub("", word) for word in name_words(name) - keywords)
        for name in matched_names
    ):
        return BoilerplateLevel.NAMED
    other_words = name_words(
        " ".join(name for name in names.split() if name not in matched_names)
    )
    has_article_signal = tag == "article" or not _ARTICLE_WORDS.isdisjoint(other_words)
    return (
        BoilerplateLevel.FAINT
        if has_article_signal or keywords <= _WEAK_BOILERPLATE_WORDS
        else BoilerplateLevel.HINTED
    )
