"""Tests for main text extraction on synthetic HTML pages with a variety of layouts."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import generate_text, query_corpus, with_conflicting_columns
from tests.support.compare import assert_same_rows
from touchline.llm.main_text import LineBlockConfig, extract_main_text
from touchline.llm.page_rows import FULL_LINE
from touchline.llm.queries import page_texts

A, B, C, OTHER = (
    " ".join(generate_text(num_words, num_words).split())
    for num_words in (70, 50, 40, 55)
)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{seed}">{generate_text(seed, 6)}</a>' for seed in range(8)
    )
    + "</ul>"
)
NAVBAR_HTML = '<div><a href="/">Home</a> | <a href="/news">News</a> | <a href="/about">About us</a></div>'
COPYRIGHT_HTML = '<div>Copyright 2031 Site. <a href="/terms">Terms</a></div>'
PARAGRAPHS_HTML = f"<p>{A}</p><p>So.</p><p>{B}</p><p>{C}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav>{LINK_LIST_HTML}</nav><main><article>
        <header><h1>Title</h1><p>By somebody</p></header>{PARAGRAPHS_HTML}<footer>Filed under x</footer></article>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section></main><aside>{OTHER}</aside>""",
    "named": f"""<div class="cookieBar">{OTHER}</div><div class="wrap"><div class="post"><h1>Title</h1><p>{A}</p>
        <div class="ad-slot">{OTHER}</div><p>So.</p><form><p>{OTHER}</p></form><p>{B}</p><p>{C}</p></div>
        <div role="complementary">{OTHER * 5}</div></div>""",
    "nameless": f"""<div>{LINK_LIST_HTML}</div><div>{OTHER}</div><div><h1>Title</h1>{PARAGRAPHS_HTML}</div>
        <div><div><b>Reader</b><p>{OTHER * 4}</p></div><div><p>{OTHER}</p></div></div><div>© Site</div>""",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td><h1>Title</h1>{PARAGRAPHS_HTML}<td>{OTHER}</table>",
    "data table": f"""<div class="site-header"><h1>Site</h1></div><div><header><h1>Title</h1>2 May</header><p>{A}</p>
        <table><tr><th>So.<tr><td>{B}<td>{C}</table></div><table><tr><td>{OTHER[:90]}</table>""",
    "sections": f"""<div class="x1">{OTHER}</div><div><h1>Title</h1><section><p>{A}</p></section>
        <section><h2>So.</h2></section>{LINK_LIST_HTML}<section><p>{B}</p><p>{C}</p></section></div><div>{OTHER}</div>""",
    "divisions": f"""<div><h1>Title</h1><div>{A}</div><div>So.</div><div>{B}</div><div>{C}</div></div>
        <div><div>{OTHER[:90]}</div></div>""",
    "breaks": f"<div>{LINK_LIST_HTML}</div><div><h1>Title</h1>{A}<br><br>So.<BR/>\n<BR/>{B.replace(' ', '<br>')}<hr>{C}</div>",
    "unclosed": f"<ARTICLE><H1>Title</H1><p><b>{A}<br><p>So.<ul><li>{B}<li>{C}</ul></ARTICLE><footer>{OTHER}",
    "wrapped": f'<form><div>{LINK_LIST_HTML}</div><div><h1>Title</h1>{PARAGRAPHS_HTML}</div><div id="sidebar">{OTHER}</div></form>',
    "lead and body": f"""<div><h1>Title</h1><div class="lead">{A}</div>
        <div class="body"><p>So.</p><p>{B}</p><p>{C}</p></div></div>""",
    "head and body": f"""{LINK_LIST_HTML}<div><div class="entry-header"><h1>Title</h1><p>{A}</p></div>
        <div><div><p>So.</p><p>{B}</p></div><div><div><p>{C}</p></div></div></div></div><div>© Site</div>""",
    "parts": f"""<div>{LINK_LIST_HTML}</div><div class="part"><h1>Title</h1><p>{A}</p><p>So.</p><p>{B}</p></div>
        <div class="promo">{OTHER}</div><div class="part"><p>{C}</p></div><div>{OTHER}</div>""",
    "named wrapper": f"""<div class="content has-sidebar"><div class="sidebar-left"><article><h2>Title</h2>{PARAGRAPHS_HTML}
        </article></div><div class="sidebar">{OTHER}</div></div>""",
    "named article": f'<h1>Blog</h1><article class="post tag-social"><h2>Title</h2>{PARAGRAPHS_HTML}</article>',
    "named sections": f"""<article><h1>Title</h1><p class="notice">{A}</p><h2 id="related-work">So.</h2><p>{B}</p>
        <section id="discussion"><p>{C}</p></section><div class="related"><a href="/">{OTHER}</a></div>
        <div id="comments"><h2>Comments</h2><p>{OTHER * 9}</p></div></article>""",
    "no title": f"""<div><p>Site</p>{LINK_LIST_HTML}</div><div><h2>Title</h2><p>{A}</p></div><div><div><p>So.</p></div></div>
        <div><p>{B}</p><p>{C}</p></div><div><p>© Site</p><p>Imprint</p></div><div id="footer">{OTHER}</div>""",
    "masthead": f"<header><h1>Site</h1><p>Daily</p></header><div><h2>Title</h2>{PARAGRAPHS_HTML}</div><div>Imprint</div>",
    "named masthead": f"""<div><div id="header"><h1>Site</h1><p>Daily</p></div>{NAVBAR_HTML}
        <div><h2>Title</h2>{PARAGRAPHS_HTML}</div><div>{OTHER[:90]}</div></div>""",
    "bars": f"{NAVBAR_HTML}<h2>Title</h2>{PARAGRAPHS_HTML}{COPYRIGHT_HTML}{NAVBAR_HTML}",
    "hidden": f"""<head><title>{OTHER}</title><style>p {{}}</style></head><div><h1><a href="/">Title</a></h1>
        <p title="a > b">{A}<script>x = "</p>{OTHER}"</script></p><!-- <p>{OTHER}</p> --><p hidden>{OTHER}</p>
        <p>S<i>o</i>.<button>Like</button></p><p style="display: none">{OTHER}<p>{B}<svg><text>x</text></svg><p>{C}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    text = LineBlockConfig().extract(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
    assert text.split("\n\n") == ["Title", A, "So.", B, C]


def test_keeps_inline_text_regardless_of_class_name():
    page = '<p>We met <a class="social-link" href="/">Ada</a> today<pre>x <span class="hljs-comment"># why</span></pre>'
    assert LineBlockConfig().extract(page) == "We met Ada today\n\nx # why"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Title</h1></header><div><h2>One</h2><p>{A}</p><h2>Two</h2><p>{B}</p></div>",
        f"<header><h1>Title</h1><p>{C}</p></header><div><h2>One</h2><p>{A}</p><p>{B}</p></div>",
        f"<article><header><h1>Title</h1></header><div><h2>One</h2>{PARAGRAPHS_HTML}</div><p>Photo © Kavo</p></article>",
        f'<h1>Title</h1><p>{A}</p><p><a href="a">Ada</a>, <a href="b">Bo</a> and <a href="c">Cy</a>.</p><p>{B}</p>',
    ],
    ids=["sections", "lead", "landmark", "sentence of links"],
)
def test_keeps_content_that_resembles_boilerplate(page):
    blocks = re.split("<[^>]*>", re.sub(r"</?a\b.*?>", "", page))
    assert LineBlockConfig().extract(page) == "\n\n".join(filter(None, blocks))


def reference_line_block_text(page: str, window: int, threshold_ratio: float) -> str:
    """Extract text with the basic line-block algorithm. Only supports pages made of <div> and <p> elements."""
    lines = (
        re.sub("</?div>", "\n" * window, page)
        .replace("<p>", "")
        .replace("</p>", "\n")
        .split("\n")
    )
    window_sums = [
        sum(min(len(line), FULL_LINE) for line in lines[i : i + window])
        for i in range(len(lines))
    ]
    dense_indices = [
        i
        for i, total in enumerate(window_sums)
        if total >= threshold_ratio * max(window_sums)
    ]
    start, end = dense_indices[0], dense_indices[-1]
    while window_sums[start]:
        start -= 1
    while window_sums[end]:
        end += 1
    return "\n\n".join(filter(None, lines[start:end]))


@pytest.mark.parametrize(
    "method",
    [LineBlockConfig(), LineBlockConfig(1, 0.6), LineBlockConfig(5, 0.02)],
    ids=repr,
)
def test_matches_reference_on_pages_without_landmarks_or_class_names(method):
    rng, num_trimmed = random.Random(1), 0
    for _ in range(300):
        sizes = [rng.choice([3, 10, 40, 900]) for _ in range(rng.randint(1, 7))]
        divs = [
            [f"<p>{'x' * rng.randint(1, size)}</p>" for _ in range(rng.randint(2, 6))]
            for size in sizes
        ]
        page = "".join(f"<div>{''.join(paragraphs)}</div>" for paragraphs in divs)
        assert method.extract(page) == reference_line_block_text(
            page, method.window_lines, method.surge_share
        )
        num_trimmed += method.extract(page).count("x") < page.count("x")
    assert 50 < num_trimmed < 290


def test_surge_share_controls_article_boundaries():
    page = f'<div class="ad">{OTHER}</div><article><h1>Title</h1><p>{A}</p></article><div>{B}</div>'
    texts = [
        LineBlockConfig(surge_share=ratio).extract(page).split("\n\n")
        for ratio in (0, 0.02, 0.15, 1.01)
    ]
    assert texts == [[OTHER, "Title", A, B], ["Title", A, B], ["Title", A], [""]]


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = f"<p> a&amp;lt;b &lt;i&gt;\n\t&#233;&#xE9;&nbsp;1 < 2 &nosuch &#{'9' * 5000};</p>"
    assert LineBlockConfig().extract(page) == "a&lt;b <i> éé 1 < 2 &nosuch \ufffd"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"'& x", *re.findall("<[^>]*>", "".join(LAYOUTS.values())), A]
        ),
        max_size=40,
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(parts):
    text = LineBlockConfig().extract("".join(parts))
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n") if block
    )


def test_handles_edge_case_pages(frame_of):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINK_LIST_HTML}</nav>{LINK_LIST_HTML}": "",
        "just 🙂 words": "just 🙂 words",
        "<article><p>first</p></article><article><p>again</p></article>": "first",
        "<div><h1>a</h1><p>b</p>" * 20_000: "\n\n".join("ab" * 20_000),
        "<div>" * 30_000 + A: A,
        '<a b="' * 30_000: "",
        f"<p>{A}" * 3000: "\n\n".join([A] * 3000),
    }
    rows = [(None, page, "old") for page in [*cases, ""]]
    pages_df = with_conflicting_columns(
        frame_of(rows, "page_id BIGINT, html STRING, text STRING")
    )
    result_rows = extract_main_text(pages_df).collect()
    assert len(result_rows) == len(rows)
    assert all(
        (row.text, row.n_chars, row.key)
        == (cases[row.html], len(cases[row.html]), "mine")
        for row in result_rows
    )
    assert extract_main_text(frame_of([], "html STRING")).collect() == []


def test_query_extracts_article_element_from_sample_pages(spark, larger_dir):
    def build_expected_row(page: dict) -> dict:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(
        page_texts(spark, larger_dir),
        list(map(build_expected_row, query_corpus(larger_dir, "FROM pages"))),
    )
