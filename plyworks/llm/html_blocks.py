"""Parse an HTML page into text blocks and their enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass

BLOCK_TAGS = """address article aside blockquote body button caption center dd details dialog div dl
    dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()

# Elements whose content is never rendered as page text.
_NON_CONTENT_TAGS = "audio|canvas|iframe|noscript|object|script|select|style|svg|template|textarea|title|video"

# Maps a start tag to the elements it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_NON_CONTENT_TAGS})(?![\w:-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `parent` is an index into `Page.elements`; the root is its own parent."""

    tag: str
    attributes: str
    parent: int


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with its link density in `link_share`."""

    text: str
    element: int
    link_share: float


@dataclass(slots=True)
class Page:
    """A page's elements and blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]


def _decode_references(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits; browsers treat them as out of range.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", text))


def parse_page(markup: str) -> Page:
    """Parse any HTML in one pass. Unmatched end tags are ignored, and missing ones are implied."""
    page = Page([Element("", "", 0)], [])
    stack, open_tags = [0], Counter()
    fragments, link_chars, in_link = [], 0, False

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            page.blocks.append(Block(text, stack[-1], min(link_chars / len(text), 1.0)))
        fragments.clear()
        link_chars = 0

    def close_element() -> str:
        tag = page.elements[stack.pop()].tag
        open_tags[tag] -= 1
        return tag

    parts = _MARKUP.split(markup) + [None] * 4
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            fragments.append(_decode_references(text))
            link_chars += in_link and len(text.strip())
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif tag == "br" or tag == "hr":
            flush_block()
        elif tag in _BLOCK_TAG_SET:
            if fragments:
                flush_block()
            if slash:
                while open_tags[tag] and close_element() != tag:
                    pass
                continue
            while page.elements[stack[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                close_element()
            open_tags[tag] += 1
            page.elements.append(Element(tag, attributes, stack[-1]))
            stack.append(len(page.elements) - 1)
    flush_block()
    return page
