"""Conversion of a page to line-block distribution rows: weighted text lines, with blank rows at container boundaries.

Markup signals adjust each line's effective length. Text is down-weighted inside a container whose class or id suggests
boilerplate, and outside the *frame*, the main content element identified by a landmark or a title. A class or id alone
never removes text: the container must also have a high link density or a position typical of boilerplate.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, takewhile
from typing import NamedTuple

from touchline.llm.html_lines import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    strip_markup,
)

# Line lengths are capped at FULL_LINE, which titles always get. Lines of at least PARAGRAPH characters count as prose.
FULL_LINE, PARAGRAPH = 400, 80
# Multiplier applied to a line's length for each boilerplate signal.
BOILERPLATE_WEIGHT = 0.1
# A menu is this many consecutive lines with this link density, or one line with this many links and no other words.
MENU_LINES, MENU_LINK_SHARE = 3, 0.7
_SEPARATOR = re.compile(" ?[|·•/›»>] ?")
_COPYRIGHT_PATTERN = re.compile(
    r"©|^copyright\b.*[0-9]{4}|all rights reserved", re.IGNORECASE
)
_NAMED_LINK_SHARE = 1 / 3
_LEAST_FRAME_SHARE = 1 / 4
_LANDMARKS = ("article", "main")

# Class and id keywords for widgets embedded in an article, user comments, the surrounding page layout, and ambiguous
# containers that could also be article sections.
_WIDGET_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner consent cookie gdpr modal newsletter popup promo share sharing signup
    sponsor sponsored subscribe""".split()
)
_COMMENT_KEYWORDS = frozenset("comment comments replies reply".split())
_LAYOUT_KEYWORDS = frozenset(
    "breadcrumb breadcrumbs copyright footer masthead menu nav navbar pagination sidebar toolbar widget".split()
)
_AMBIGUOUS_KEYWORDS = frozenset(
    """advertising alert aside cookies disclaimer discussion header login navigation notice recommended related
    responses search social teaser""".split()
)
_BOILERPLATE_KEYWORDS = (
    _WIDGET_KEYWORDS | _COMMENT_KEYWORDS | _LAYOUT_KEYWORDS | _AMBIGUOUS_KEYWORDS
)
# Skip names such as "has-sidebar" or "tag-social", which describe what an element has rather than what it is.
_NAME_WORD = re.compile(
    r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)


class Row(NamedTuple):
    """A line's text and effective length. A blank row has empty text and zero length."""

    text: str = ""
    length: float = 0


class _PrefixSums:
    """Prefix sums of a per-line value. Index by an element to get the total over its lines."""

    def __init__(self, values: Iterable[float]):
        self._before = [0, *accumulate(values)]

    def __getitem__(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.first]


def _doubts(element: Element) -> frozenset[str]:
    if (
        not element.names
        or element.kind in HEADING_TAGS
        or element.kind in ("body", "main")
    ):
        return frozenset()
    return _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, _NAME_WORD.findall(element.names))
    )


def _is_menu_bar(line: Line) -> bool:
    if line.links < MENU_LINES:
        return False
    return len(_SEPARATOR.sub(" ", line.text)) <= line.link_chars + line.links


class Page:
    """A page's lines and elements with their boilerplate signals. Every step is linear in the number of both."""

    def __init__(self, html: str):
        self._lines, self._elements = strip_markup(html)
        self._page = self._elements[0]
        self._doubts = {element: _doubts(element) for element in self._elements}
        self._prose = [
            min(len(line.text) - line.link_chars, FULL_LINE) for line in self._lines
        ]
        self._is_heading = [line.element.kind in HEADING_TAGS for line in self._lines]
        self._is_paragraph = [
            n >= PARAGRAPH and not is_heading
            for n, is_heading in zip(self._prose, self._is_heading)
        ]
        self._in_menu = list(self._menus())
        self._menu_lines = _PrefixSums(self._in_menu)
        self._furniture, self._trust = self._surroundings()
        self._margins = set(self._closing_notices())
        self._titles = list(self._title_lines())
        if article_title := self._title_under_masthead():
            self._margins.update(range(article_title))
            self._titles = [article_title]

    def _menus(self) -> Iterator[bool]:
        for is_link, run in groupby(
            self._lines,
            lambda line: line.link_chars >= MENU_LINK_SHARE * len(line.text),
        ):
            run = list(run)
            is_menu = is_link and len(run) >= MENU_LINES
            yield from (
                (is_menu or _is_menu_bar(line)) and line.element.kind != "h1"
                for line in run
            )

    def _closing_notices(self) -> Iterator[int]:
        """Return the indices of the page's trailing menu lines and short copyright notices after its last landmark."""

        def is_notice(i: int) -> bool:
            return self._in_menu[i] or (
                not self._is_paragraph[i]
                and bool(_COPYRIGHT_PATTERN.search(self._lines[i].text))
            )

        start = max(
            (element.end for element in self._elements if element.kind in _LANDMARKS),
            default=0,
        )
        return takewhile(is_notice, reversed(range(start, len(self._lines))))

    def _surroundings(
        self,
    ) -> tuple[dict[Element, Element | None], dict[Element, float]]:
        """Map each element to its enclosing boilerplate element (nav, footer, etc.) and its class- and id-based weight.

        A form that wraps most of the page's prose is not boilerplate, because some frameworks build pages that way.
        """
        boilerplate_roots = {None: None}
        weights = {None: 1.0}
        prose = _PrefixSums(self._prose)
        paragraphs = _PrefixSums(self._is_paragraph)
        for element in self._elements:
            wraps_page = (
                element.kind == "form"
                and paragraphs[element]
                and 2 * prose[element] > prose[self._page]
            )
            inherited = (
                None if element.kind == "main" else boilerplate_roots[element.parent]
            )
            boilerplate_roots[element] = inherited or (
                element if element.kind in BOILERPLATE_TAGS and not wraps_page else None
            )
            weights[element] = weights[element.parent] * (
                BOILERPLATE_WEIGHT if self._doubts[element] else 1
            )
        return boilerplate_roots, weights

    def _is_readable(self, index: int) -> bool:
        """Return whether a line is outside menus and boilerplate.

        A header without a menu may belong to the article, so its headings and lead paragraphs are readable.
        """
        if index in self._margins:
            return False
        boilerplate_root = self._furniture[self._lines[index].element]
        if (
            boilerplate_root
            and boilerplate_root.kind == "header"
            and not self._menu_lines[boilerplate_root]
        ):
            return self._is_heading[index] or self._is_paragraph[index]
        return not boilerplate_root and not self._in_menu[index]

    def _title_lines(self) -> Iterator[int]:
        """Return the indices of ``h1`` lines, skipping a site name that is directly followed by the article's title."""
        readable = list(filter(self._is_readable, range(len(self._lines))))
        landmark_starts = {
            element.first for element in self._elements if element.kind in _LANDMARKS
        }
        h1_lines = {i for i in readable if self._lines[i].element.kind == "h1"}
        candidates = h1_lines.union(
            i for i in readable if self._is_heading[i] and i in landmark_starts
        )
        return (
            i
            for i, next_i in zip(readable, [*readable[1:], None])
            if i in h1_lines and next_i not in candidates
        )

    def _title_under_masthead(self) -> int | None:
        """Find the article's title when the only ``h1`` is the site name in the page header.

        The title must be the next readable line, and must open a container that holds most of the prose and has no
        other heading of the same level.
        """
        if len(self._titles) != 1:
            return None
        header = self._lines[self._titles[0]].element
        while header.parent.end - header.parent.first < len(self._lines):
            header = header.parent
        if header.parent.kind in _LANDMARKS or not {
            header.kind,
            *self._doubts[header],
        } & {"header", "masthead"}:
            return None
        index = next(
            filter(self._is_readable, range(header.end, len(self._lines))), None
        )
        containers = (
            e for e in self._elements if e.first == index and e.kind in ("div", "td")
        )
        prose = _PrefixSums(self._prose)
        container = next(
            (
                container
                for container in containers
                if 2 * prose[container] > prose[self._page]
            ),
            None,
        )
        if (
            not container
            or not self._is_heading[index]
            or any(self._is_paragraph[header.first : header.end])
        ):
            return None
        tags = [line.element.kind for line in self._lines[index : container.end]]
        return index if tags.count(tags[0]) == 1 else None

    def _frame(self) -> range | None:
        """Return the line range of the highest-scoring landmark, or of the smallest container with a title and prose."""
        weights = _PrefixSums(
            self._prose[i] * self._trust[line.element] * self._is_readable(i)
            for i, line in enumerate(self._lines)
        )
        paragraphs = _PrefixSums(self._is_paragraph)
        pending_titles = {self._lines[i].element: i for i in reversed(self._titles)}
        candidates = []
        for element in reversed(self._elements):
            title = pending_titles.pop(element, None)
            is_landmark = element.kind in _LANDMARKS
            has_min_weight = weights[element] > _LEAST_FRAME_SHARE * weights[self._page]
            has_body = (
                element.kind in CONTAINER_TAGS
                and has_min_weight
                and paragraphs[element] > 1
            )
            is_site_wrapper = (
                element.end - element.first == len(self._lines)
                and self._menu_lines[element]
            )
            if (is_landmark and has_min_weight) or (
                title is not None
                and (is_landmark or (has_body and not is_site_wrapper))
            ):
                n_signals = (title is not None) + (element.kind == "article")
                candidates.append(
                    (weights[element] / BOILERPLATE_WEIGHT**n_signals, element, title)
                )
            elif title is not None:
                pending_titles[element.parent] = title
        return (
            self._extent(
                *max(reversed(candidates), key=lambda candidate: candidate[0])[1:]
            )
            if candidates
            else None
        )

    def _extent(self, frame: Element, title: int | None) -> range:
        """Return the line range from the title to the frame's last sibling with the same tag, class and id.

        The title may directly precede the frame.
        """
        if frame.kind == "article" or title is None:
            return range(frame.first - (frame.first - 1 in self._titles), frame.end)
        signature = frame.parent, frame.kind, frame.names
        siblings = [
            e for e in self._elements if (e.parent, e.kind, e.names) == signature
        ]
        return range(
            title,
            siblings[-1].end if frame.names or frame.kind == "section" else frame.end,
        )

    def _named_boxes(self, frame: range) -> set[Element]:
        """Return the frame's boilerplate containers and their descendants.

        A container qualifies if its class or id suggests boilerplate and its link density or layout confirms it.
        """
        chars = _PrefixSums(len(line.text) for line in self._lines)
        link_chars = _PrefixSums(line.link_chars for line in self._lines)
        line_weights = {
            i: self._trust[self._lines[i].element]
            for i in frame
            if self._is_readable(i)
        }
        max_weight = max(line_weights.values(), default=0)
        total_chars = sum(len(self._lines[i].text) for i in line_weights)
        content_lines = [
            i for i, weight in line_weights.items() if weight == max_weight
        ]
        boilerplate = set()

        def is_confirmed_by_layout(
            container: Element, keywords: frozenset[str]
        ) -> bool:
            is_outside_content = (
                container.end <= content_lines[0] or container.first > content_lines[-1]
            )
            is_minor = (
                2 * chars[container] <= total_chars and container.kind != "section"
            )
            if keywords & _COMMENT_KEYWORDS or (
                keywords & _LAYOUT_KEYWORDS and is_minor
            ):
                return is_outside_content
            return bool(keywords & _WIDGET_KEYWORDS) and is_minor

        for element in self._elements if content_lines else ():
            is_flagged = (
                self._doubts[element]
                and element.first in frame
                and self._trust[element] < max_weight
            )
            is_link_dense = (
                link_chars[element] > _NAMED_LINK_SHARE * chars[element]
                and element.first not in self._titles[:1]
            )
            if element.parent in boilerplate or (
                is_flagged
                and (
                    is_link_dense
                    or is_confirmed_by_layout(element, self._doubts[element])
                )
            ):
                boilerplate.add(element)
        return boilerplate

    def rows(self, gap: int) -> list[Row]:
        """Return the readable lines as rows, with ``gap`` blank rows at each boundary.

        Boundaries are the edges of the frame and, outside it, of multi-block or suspected boilerplate containers.
        """
        frame = self._frame()
        boilerplate = self._named_boxes(frame or range(len(self._lines)))
        titles = set(self._titles)
        containers = [
            e
            for e in self._elements
            if self._doubts[e] or (e.kind in CONTAINER_TAGS and e.end - e.first > 1)
        ]
        boundaries = {
            edge
            for element in containers
            for edge in (element.first, element.end)
            if not frame or edge not in frame
        }
        boundaries |= {frame.start, frame.stop} if frame else set()
        rows = []
        for i, line in enumerate(self._lines):
            rows += [Row()] * (gap if i in boundaries else 0)
            if self._is_readable(i) and line.element not in boilerplate:
                length = FULL_LINE if i in titles else self._prose[i]
                if frame and i in frame:
                    rows.append(Row(line.text, max(length, 1)))
                elif not self._furniture[line.element]:
                    rows.append(
                        Row(
                            line.text,
                            length
                            * self._trust[line.element]
                            * (BOILERPLATE_WEIGHT if frame else 1),
                        )
                    )
        return rows
