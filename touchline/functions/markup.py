"""HTML parsers that extract search candidates and portrait URLs from stored pages of the profile site.

Pages are tokenized tag by tag without building a DOM tree, so malformed markup cannot raise: an unclosed element
simply ends with its row, its table or the page.
"""

import re
from collections.abc import Iterator
from html import unescape

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from touchline.functions.batched import map_texts, register_pickle_by_value

register_pickle_by_value(__name__)

# The profile site's layout: CSS classes, the zero-based cell index of each candidate field, and the profile URL path.
RESULT_TABLE_CLASS = "items"
RESULT_ROW_CLASSES = {"odd", "even"}
CANDIDATE_CELLS = {
    "site_name": 2,
    "site_club": 3,
    "position_detail": 4,
    "age_text": 6,
    "market_value": 8,
}
PROFILE_PATH = "/profil/spieler/"
PORTRAIT_CLASS = "data-header__profile-image"

CANDIDATE_FIELDS = (*CANDIDATE_CELLS, "profile_path")
_CANDIDATE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in CANDIDATE_FIELDS]
)
_SEARCH_RESULTS_SCHEMA = StructType(
    [
        StructField("result_rows", IntegerType()),
        StructField("candidates", ArrayType(_CANDIDATE_SCHEMA)),
    ]
)

_TOKEN_PATTERN = re.compile(
    r"""(?P<text>(?:[^<]++|<(?![a-z/!?]))*+)
        (?: <!--.*?(?:-->|\Z)
          | <(?P<opaque>script|style)(?=[\s/>]).*?(?:</(?P=opaque)\s*>|\Z)
          | <(?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
          | <[^>]*>?
          | \Z )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Java regex equivalent of the tokenizer above. Group 2 captures the attributes of an <img> tag.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_IMAGE_OR_OTHER_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
    rf"|img(?![^\s/>])({_ATTRIBUTES_PATTERN})|/?[a-z][^\s/>]*+{_ATTRIBUTES_PATTERN}|[/!?][^>]*+)"
)
_ATTRIBUTE_PAIR_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Named entities in attributes require a semicolon; otherwise '&copy=1' in a URL would be decoded to a symbol.
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&(?:#\w+;?|\w+;)")
# Numeric entities this long are not valid code points and can exceed Python's integer string conversion limit.
_OVERSIZED_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _iter_tags(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (preceding text, tag, raw attributes). Comments and scripts have an empty tag; end tags start with '/'."""
    for token in _TOKEN_PATTERN.finditer(html):
        text, _, tag, attributes = token.groups("")
        yield text, tag.lower(), attributes


def _attribute_text(value: str) -> str:
    return _ATTRIBUTE_ENTITY_PATTERN.sub(
        lambda entity: _decode_entities(entity[0]), value
    )


def _get_attribute(attributes: str, target_name: str) -> str:
    for name, *value_groups in _ATTRIBUTE_PAIR_PATTERN.findall(attributes):
        if name.lower() == target_name:
            return _attribute_text("".join(value_groups))
    return ""


def _get_classes(attributes: str) -> list[str]:
    return _get_attribute(attributes, "class").split() if attributes else []


def _parse_result_rows(
    tags: Iterator[tuple[str, str, str]],
) -> list[tuple[list[list[str]], list[str]]]:
    """Consume tags up to the end of the current table, returning (text nodes per cell, hrefs) for each result row."""
    rows = []
    # Track the open result row and cell at each table nesting depth.
    depth, open_rows, open_cells = 0, {}, {}
    for text, tag, attributes in tags:
        if text and open_cells:
            text_node = _decode_entities(text).strip()
            for cell in open_cells.values():
                cell.append(text_node)
        if tag == "td":
            open_cells[depth] = []
            for cells, _ in open_rows.values():
                cells.append(open_cells[depth])
        elif tag in ("/td", "th"):
            open_cells.pop(depth, None)
        elif tag in ("tr", "/tr", "/table"):
            open_cells.pop(depth, None)
            open_rows.pop(depth, None)
            if tag == "tr" and RESULT_ROW_CLASSES.intersection(
                _get_classes(attributes)
            ):
                open_rows[depth] = ([], [])
                rows.append(open_rows[depth])
            elif tag == "/table":
                if depth == 0:
                    break
                depth -= 1
        elif tag == "table":
            depth += 1
        elif tag == "a":
            for _, links in open_rows.values():
                links.append(_get_attribute(attributes, "href"))
    return rows


def read_search_page(html: str) -> dict | None:
    """Return the row count and the complete rows of the page's first result table, or None if there is no table."""
    tags = _iter_tags(html)
    if not any(
        tag == "table" and RESULT_TABLE_CLASS in _get_classes(attributes)
        for _, tag, attributes in tags
    ):
        return None
    rows = _parse_result_rows(tags)
    candidates = [
        {field: "".join(cells[index]) for field, index in CANDIDATE_CELLS.items()}
        | {"profile_path": next((link for link in links if PROFILE_PATH in link), None)}
        for cells, links in rows
        if len(cells) > max(CANDIDATE_CELLS.values())
    ]
    return {"result_rows": len(rows), "candidates": candidates}


def parse_search_results(html: Column | str) -> Column:
    """Apply ``read_search_page`` to an HTML column, returning a struct column."""
    return map_texts(read_search_page, _SEARCH_RESULTS_SCHEMA, html)


def _extract_raw_attribute(attributes: Column, name: str) -> Column:
    """Column version of ``_get_attribute`` without entity decoding. Skips preceding attributes and their values."""
    value = r"""(?:"[^"]*+"|'[^']*+'|\S*+)"""
    preceding = rf"(?:[\s/=]++|(?!{name}(?![^\s/=]))[^\s/=]++(?:\s*+=\s*+{value})?+)*+"
    raw_value = regexp_extract(
        attributes, rf"(?i)\A{preceding}{name}\s*+=\s*+({value})", 1
    )
    return regexp_replace(raw_value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def extract_raw_portrait_url(html: Column | str) -> Column:
    """Extract the page's portrait URL without decoding entities. Lazy-loaded images store it in ``data-src``."""

    def is_portrait(attributes: Column) -> Column:
        classes = split(_extract_raw_attribute(attributes, "class"), r"\s+")
        return (attributes != "") & array_contains(classes, PORTRAIT_CLASS)

    def extract_url(attributes: Column) -> Column:
        sources = array(
            _extract_raw_attribute(attributes, "src"),
            _extract_raw_attribute(attributes, "data-src"),
        )
        return get(array_remove(sources, ""), 0)

    images = regexp_extract_all(
        make_valid_utf8(html), lit(_IMAGE_OR_OTHER_MARKUP_PATTERN), 2
    )
    return get(transform(F.slice(F.filter(images, is_portrait), 1, 1), extract_url), 0)


def decode_url_entities(url: Column) -> Column:
    """Decode HTML entities in a URL. Only the few values that contain an ampersand are sent to the Python UDF."""
    return coalesce(
        map_texts(_attribute_text, StringType(), when(url.contains("&"), url)), url
    )
