"""Parse HTML, including malformed markup, into text blocks and their enclosing block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup label legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
_NON_RENDERED_TAGS = "audio canvas datalist iframe noframes noscript object script select style svg template textarea title video"
_NESTABLE_NON_RENDERED_TAGS = ("object", "svg", "template")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the innermost open elements it implicitly closes. Any block-level tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in an element's names that identify it as an ad or decoration, even when it is inline.
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts decorative sponsor sponsored".split()
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    "^(has|with|no|tag|category)-|^comments-(open|closed)$|-(enabled|disabled)$"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_NON_RENDERED_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>|(<){tag}[\s>]", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS.split()
}
# A trailing slash directly after an unquoted attribute value is part of that value.
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])[^\s"'=/]*+/\Z""")
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level or hidden element. ``names`` holds its space-separated identifiers (class, id, role, etc.)."""

    tag: str
    parent: "Element | None"
    names: str = ""
    hidden: bool = False
    id: str = ""


class Block(NamedTuple):
    """The text between two block-level tags, with the number of characters inside links."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return blocks and elements in document order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, raw_attrs = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _NON_RENDERED_TAG_PATTERNS:
            parser.open(tag, raw_attrs)
        elif tag not in unclosed_tags and not _SELF_CLOSING.search(raw_attrs):
            if end := _find_non_rendered_end(tag, html, position):
                position = end
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks, parser.elements


@lru_cache(maxsize=4096)
def name_words(names: str) -> frozenset[str]:
    """Split element names into lowercase words on punctuation and camelCase boundaries, skipping modifier classes."""
    filtered_names = (
        name for name in names.split() if not _MODIFIER_CLASS_PATTERN.search(name)
    )
    return frozenset(
        word.lower()
        for name in filtered_names
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    )


def _find_non_rendered_end(tag: str, html: str, position: int) -> int | None:
    depth = 1
    for match in _NON_RENDERED_TAG_PATTERNS[tag].finditer(html, position):
        depth += (tag in _NESTABLE_NON_RENDERED_TAGS) if match[1] else -1
        if not depth:
            return match.end()
    return None


def _extract_element_names(tag: str, attrs: dict[str, str]) -> str:
    """Join the naming attributes, custom tag name and single-word ``aria-label``. Longer labels are skipped as titles."""
    names = [attrs[name] for name in _NAMING_ATTRIBUTES if name in attrs]
    if "-" in tag:
        names.append(tag)
    if attrs.get("aria-label", "").isalpha():
        names.append(attrs["aria-label"])
    # Treat aria-hidden only as a hint: a page saved with a dialog open has it set on the whole article.
    if attrs.get("aria-hidden", "").lower() == "true":
        names.append("decorative")
    return " ".join(names)


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("body", None)]
        self._current = self._owner = self.elements[0]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._has_text = False

    def add_text(self, raw: str) -> None:
        if raw and not self._current.hidden:
            self._parts.append(
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw
            )
            if not raw.isspace():
                self._has_text, self._owner = True, self._current
            if self._in_link:
                self._link_chars += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._owner)
            )
        self._parts, self._link_chars, self._has_text = [], 0, False

    def open(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            name.lower(): "".join(value_groups)
            for name, *value_groups in _ATTRIBUTE.findall(raw_attrs)
        }
        hidden = "hidden" in attrs or bool(
            "style" in attrs and _HIDING_STYLE.search(attrs["style"].lower())
        )
        names = _extract_element_names(tag, attrs)
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _BLOCK_TAGS or ("-" in tag and not self._is_in_text()):
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._enter(tag, names, hidden, attrs.get("id", ""))
        elif hidden or not AD_KEYWORDS.isdisjoint(name_words(names)):
            # Treat inline ads and decorations as hidden text so they don't split the surrounding block.
            if (
                tag not in _VOID_TAGS
                and tag not in ("html", "body")
                and not _SELF_CLOSING.search(raw_attrs)
            ):
                self._enter(tag, "", True)
        elif tag == "a":
            # A same-page anchor in a heading doesn't count as a link.
            is_anchor = self._current.tag in HEADINGS and attrs.get(
                "href", ""
            ).startswith("#")
            self._in_link = "href" in attrs and not is_anchor

    def close(self, tag: str) -> None:
        # Closing a custom element doesn't end the block, since it may wrap only the start of a sentence.
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass

    def _is_in_text(self) -> bool:
        """Whether a line of text is under way, in which a custom element is inline."""
        return (
            self._has_text
            or self._current.tag in ("p", "li")
            or self._current.tag in HEADINGS
        )

    def _enter(self, tag: str, names: str, hidden: bool, element_id: str = "") -> None:
        self._current = Element(
            tag, self._current, names, hidden or self._current.hidden, element_id
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open_tags[tag] -= 1
        return tag
