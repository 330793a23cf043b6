"""Lenient HTML parsing into a tree of block-level elements and text blocks."""

import html
import re
from typing import NamedTuple

MAX_DEPTH = 64

# Inline elements, void elements (no end tag), and elements whose content is not page text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q"
    " rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
SKIPPED_TAGS = "iframe noscript script style svg template textarea title".split()
# Elements implicitly closed by each start tag. Any block-level tag closes a paragraph or heading.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>[^<]+|<(?![a-z!?/]))
    |<!--.*?(?:-->|\Z)
    |<(?P<opaque>{"|".join(SKIPPED_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=opaque)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    |<[^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|["'])\s+hidden\b|display\s*:\s*none""", re.IGNORECASE
)


class TextBlock(NamedTuple):
    """Text between two block-level tags, with its position in the page and link character count."""

    place: int
    text: str
    link_chars: int


class Element(NamedTuple):
    """An HTML element whose ``label`` is its tag and class, id and role tokens joined by dots."""

    label: str
    children: list


def parse_html(page: str) -> Element:
    """Parse a page into a tree, stripping inline tags and dropping elements with no text.

    Missing end tags are inferred and unmatched ones ignored. Tags nested beyond ``MAX_DEPTH``
    still separate blocks but do not create elements.
    """
    root = Element("page", [])
    open_tags, stack = ["page"], [root]
    text_buffer: list[str] = []
    link_chars = position = 0
    in_link = False

    def flush_block() -> None:
        nonlocal link_chars, position
        if text := " ".join("".join(text_buffer).split()):
            stack[-1].children.append(
                TextBlock(position, text, min(link_chars, len(text)))
            )
            position += 1
        text_buffer.clear()
        link_chars = 0

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            open_tags.pop()
            if (element := stack.pop()).children:
                stack[-1].children.append(element)

    for text, _, is_end_tag, tag, attributes in _TOKEN_PATTERN.findall(page):
        tag = tag.lower()
        if text:
            text_buffer.append(html.unescape(text))
            link_chars += in_link * len(text_buffer[-1])
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag and tag not in INLINE_TAGS:
            flush_block()
            if is_end_tag:
                in_link = False
                if tag in open_tags[1:]:
                    close_to_depth(len(open_tags) - 1 - open_tags[::-1].index(tag))
            elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
                while open_tags[-1] in PARAGRAPH_TAGS or open_tags[
                    -1
                ] in IMPLIED_END_TAGS.get(tag, ()):
                    close_to_depth(len(open_tags) - 1)
                if len(open_tags) < MAX_DEPTH and not attributes.endswith("/"):
                    open_tags.append(tag)
                    stack.append(Element(_build_label(tag, attributes), []))
    flush_block()
    close_to_depth(1)
    return root


def _build_label(tag: str, attributes: str) -> str:
    """Build a label, omitting attribute digits, which identify instances, not template parts."""
    if not attributes:
        return tag
    names = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+", " ".join(_LABEL_ATTRIBUTE_PATTERN.findall(attributes))
    )
    hidden_marker = ["!hidden"] if _HIDDEN_ATTRIBUTE_PATTERN.search(attributes) else []
    return ".".join([tag, *sorted({name.lower() for name in names}), *hidden_marker])
