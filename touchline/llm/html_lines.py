"""Strip HTML markup to one line per text block, recording the range of lines that each element spans."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags grouped by their effect on text extraction. All other tags are treated as inline.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article body center details div fieldset form main section td".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_OTHER_BLOCK_TAGS = "address blockquote caption dd dl dt figcaption figure li ol p pre summary table th tr ul".split()
_BLOCK_TAGS = HEADING_TAGS.union(CONTAINER_TAGS, BOILERPLATE_TAGS, _OTHER_BLOCK_TAGS)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# ARIA roles mapped to their equivalent HTML tags.
_TAG_BY_ARIA_ROLE = {
    "alertdialog": "dialog",
    "article": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "dialog",
    "main": "main",
    "navigation": "nav",
    "search": "form",
}

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python cannot parse integers with thousands of digits. Eight digits already exceed any code point, so truncate there.
_LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element with its tag (``kind``), class and id (``names``), and line range [``first``, ``end``)."""

    kind: str
    names: str
    parent: "Element | None"
    first: int
    end: int = 0


class Line(NamedTuple):
    """A block's text, its number of link characters and links, and its innermost enclosing element."""

    text: str
    link_chars: int
    links: int
    element: Element


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    block: Element
    is_unread: bool = False
    is_link: bool = False


class _MarkupStripper:
    """Processes tags and text in document order, tolerating malformed HTML as a browser does."""

    def __init__(self):
        self.lines: list[Line] = []
        self.elements = [Element("body", "", None, 0)]
        self._open = [_OpenElement("", "", self.elements[0])]
        self._open_tags = Counter([""])
        self._pieces = []
        self._link_chars = 0
        self._links = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        """Append visible text to the current line."""
        if raw and not self._open[-1].is_unread:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if text and not text.isspace():
                self._after_break = False
                self._link_chars += (
                    len(" ".join(text.split())) if self._open[-1].is_link else 0
                )

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._link_chars, self._links, self._open[-1].block)
            )
        self._pieces, self._link_chars, self._links = [], 0, 0

    def start(self, tag: str, attributes: str) -> None:
        """Handle a start tag. A single ``<br>`` becomes a space, and two in a row end the current line."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_line()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and not (
            tag in _SKIPPED_TAGS and attributes.endswith("/")
        ):
            enclosing_tag = self._open[-1].block_tag
            if tag in _BLOCK_TAGS and (
                enclosing_tag == "p" or enclosing_tag == tag in ("li", "dd", "dt", "td")
            ):
                self.end(enclosing_tag)
            self._push(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
                },
            )

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        _, block_tag, block, is_skipped, is_link = self._open[-1]
        if tag in _BLOCK_TAGS:
            self._end_line()
            class_and_id = " ".join(
                attributes[name] for name in ("class", "id") if name in attributes
            )
            block_tag = tag
            block = Element(
                _TAG_BY_ARIA_ROLE.get(attributes.get("role"), tag),
                class_and_id,
                block,
                len(self.lines),
            )
            self.elements.append(block)
        is_skipped |= (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        opens_link = tag == "a" and "href" in attributes
        self._links += opens_link and not is_skipped
        self._open.append(
            _OpenElement(tag, block_tag, block, is_skipped, is_link or opens_link)
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag == "p":
            self._end_line()
        while self._open_tags[tag]:
            closed = self._open[-1]
            if closed.tag == closed.block_tag:
                self._end_line()
                closed.block.end = len(self.lines)
            self._open_tags[self._open.pop().tag] -= 1
            if closed.tag == tag:
                return


def strip_markup(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's text lines and its block-level elements in document order.

    Character references are decoded and whitespace is collapsed. The first element is the root, covering the page.
    """
    stripper, position = _MarkupStripper(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        stripper.text(html[position : match.start()])
        position = match.end()
        if match["closes"]:
            stripper.end(match["tag"].lower())
        elif match["tag"]:
            stripper.start(match["tag"].lower(), match["attributes"])
    stripper.text(html[position:])
    stripper.end("")
    return stripper.lines, stripper.elements
