"""Tests for parsing individual HTML pages. All markup is synthetic, and some is intentionally malformed."""

import random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.brute_force import site
from tests.support.made_up import render_result_row, render_search_page
from tests.support.memory import measure_peak_memory
from touchline.functions.batched import CHUNK_BYTES
from touchline.functions.markup import (
    extract_raw_portrait_url,
    read_search_page,
    parse_search_results,
    decode_url_entities,
)
from touchline.operators.frames import create_local_df


def test_nested_table_cells_are_indexed_in_document_order():
    page = render_search_page(
        render_result_row(
            "Kavo Ten", "Rusa City", "AM", "€800k", "/kavo/profil/spieler/7"
        )
    )
    assert read_search_page(page) == {
        "result_rows": 1,
        "candidates": [
            {
                "site_name": "Kavo Ten",
                "site_club": "Rusa City",
                "position_detail": "AM",
                "age_text": "19",
                "market_value": "€800k",
                "profile_path": "/kavo/profil/spieler/7",
            }
        ],
    }


def test_text_nodes_are_decoded_stripped_and_joined():
    page = render_search_page(render_result_row("NAME")).replace(
        "NAME", "&nbsp;Ka&#118;o <b> T&eacute;n </b><!-- x -->&ccaron;"
    )
    assert read_search_page(page)["candidates"][0]["site_name"] == "KavoTénč"


@pytest.mark.parametrize(
    "wrapper", ["<!-- {} -->", "<script>{}</script>", "<STYLE>{}</STYLE>"]
)
def test_ignores_tables_in_comments_scripts_and_styles(wrapper):
    assert (
        read_search_page(
            wrapper.format(render_search_page(render_result_row("Hidden")))
        )
        is None
    )


def test_class_must_match_whole_token():
    assert (
        read_search_page('<table class="items-old" data-class="items"></table>') is None
    )


def test_short_rows_are_counted_but_yield_no_candidate():
    page = render_search_page(
        f"<tr class='even'>{'<td>x</td>' * 8}</tr>", f"<tr>{'<td>x</td>' * 9}</tr>"
    )
    assert read_search_page(page) == {"result_rows": 1, "candidates": []}


def test_parses_only_first_result_table():
    result = read_search_page(
        render_search_page(render_result_row("First"))
        + render_search_page(render_result_row("Second"))
    )
    assert [candidate["site_name"] for candidate in result["candidates"]] == ["First"]


@pytest.mark.parametrize(
    ("attributes", "address"),
    [
        ('src="a.jpg?x=1&amp;y=2&copy=3"', "a.jpg?x=1&y=2&copy=3"),
        ("data-src='lazy.jpg' src=''", "lazy.jpg"),
        ('alt="a > b" SRC=bare.jpg', "bare.jpg"),
        ("alt='none'", None),
        ("alt='src=no.jpg' srcset=no.jpg src = 'yes.jpg' src=later.jpg", "yes.jpg"),
    ],
)
def test_extracts_portrait_url(spark, attributes, address):
    decoy = "<img class=data-header__profile-image src=decoy.jpg>"
    page = f'<!-- {decoy} --><script>{decoy * 5000}</script><a title="{decoy}"><img src="crest.png">'
    page += f'<img {attributes} class="big data-header__profile-image">{decoy}<a href=\'<!--'
    assert (
        spark.range(1)
        .select(decode_url_entities(extract_raw_portrait_url(lit(page))))
        .first()[0]
        == address
    )


def html_table_strategy(content: st.SearchStrategy[str]) -> st.SearchStrategy[str]:
    cells = st.lists(content.map("<td>{}</td>".format), min_size=2, max_size=11).map(
        "".join
    )
    rows = st.builds(
        "<tr class={}>{}</tr>".format,
        st.sampled_from(["odd", "'big even'", '"oddity"']),
        cells,
    )
    return (
        st.lists(rows, max_size=2)
        .map("".join)
        .map('<TABLE title="a>b" class="items">{}</TABLE>'.format)
    )


INLINE_FRAGMENTS = [
    "a",
    " 1 < 2 ",
    "&amp;&nbsp;",
    "<b> é </b>",
    "<br>",
    "<!-- <td> -->",
    "<a href='/c'>c</a>",
    "<a href='/profil/spieler/1?a&amp;b'></a>",
]
inline_html_strategy = st.lists(st.sampled_from(INLINE_FRAGMENTS), max_size=2).map(
    "".join
)


@settings(
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    html_table_strategy(
        inline_html_strategy
        | inline_html_strategy
        | html_table_strategy(inline_html_strategy)
    )
)
def test_nested_table_parsing_matches_tree_parser(page):
    assert read_search_page(page) == site.parse_search_page(page)


FRAGMENTS = [
    "<table class=items>",
    "</table>",
    "<tr class='odd'>",
    "</tr>",
    "<td>",
    "</td>",
    "<a href='",
    "<!--",
    "<script>",
    "<",
    ">",
    "&#99999999;",
    "&#" + "9" * 5000,
    "x",
]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_malformed_markup_never_raises(markup):
    page = f"<table class=items><tr class=odd><td>{markup}"
    result = read_search_page(page)
    assert len(result["candidates"]) <= result["result_rows"]


def test_malformed_markup_yields_null_portrait_url(spark):
    pages = [
        ("".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40)),)
        for seed in range(300)
    ]
    urls_df = create_local_df(spark, pages, "html STRING").select(
        extract_raw_portrait_url("html")
    )
    assert urls_df.distinct().collect() == [(None,)]


def test_parses_page_with_invalid_utf8(spark):
    page = render_search_page(render_result_row("Kavo Tén")).encode("cp1252")
    result = (
        spark.range(1)
        .select(parse_search_results(lit(page).cast("STRING")).alias("found"))
        .first()
        .found
    )
    assert result.candidates[0].site_name == "Kavo T\N{REPLACEMENT CHARACTER}n"


def test_peak_python_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda _: func)
    parse_batches = parse_search_results("html")
    peaks = []
    for batch_size in (200, 1600):
        pages = pa.array(
            render_search_page(render_result_row(f"Kavo {index}")).ljust(4000)
            for index in range(batch_size)
        )
        row_count, peak = measure_peak_memory(
            lambda pages=pages: sum(map(len, parse_batches(iter([pages]))))
        )
        assert row_count == batch_size
        peaks.append(peak)
    assert peaks[1] < 2 * peaks[0]


def test_results_stay_aligned_with_pages_across_chunks(spark):
    widths = [
        None,
        0,
        3 * CHUNK_BYTES,
        None,
        None,
        CHUNK_BYTES // 2,
        CHUNK_BYTES,
        0,
        CHUNK_BYTES,
        None,
    ]
    names = [
        None if width is None else f"Kavo {index}" for index, width in enumerate(widths)
    ]
    rows = [
        (name, name and render_search_page(render_result_row(name)).rjust(width))
        for name, width in zip(names, widths)
    ]
    pages_df = create_local_df(spark, rows, "name STRING, html STRING").coalesce(1)
    result_df = pages_df.select(
        "name", parse_search_results("html")["candidates"][0]["site_name"]
    )
    assert result_df.collect() == [(name, name) for name in names]
