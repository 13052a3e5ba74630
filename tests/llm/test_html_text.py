"""Tests for HTML text extraction. All pages defined here, valid or malformed, are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.html_text import extract_text, render
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.texts import with_conflicting_columns

VISIBLE_TAGS = "p div b a br ul ol li dl dd h1 h2 pre form option".split()
VISIBLE_TAGS += "table caption tbody tr td th".split()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<h1>One</h1> two\n <b>thr</b>ee<div>four</div><p>five",
            "One\n\ntwo three\nfour\n\nfive",
        ),
        ("a<br>b<br><br><br>c</p>d</br>e", "a\nb\n\nc\n\nd\ne"),
        ("&lt;a&gt;&nbsp;&amp &#x41; 1 < 2 <3", "<a> & A 1 < 2 <3"),
        (
            "<pre>\n a\r\n  <b>b</b></pre><textarea><i>&amp;</textarea>",
            " a\n  b\n\n<i>&",
        ),
        (
            "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
            "* a\n  9. b\n     c\n  10. d\n* e\n\nf",
        ),
        ("<ol reversed><li>a<li hidden>b<li>c</ol>", "2. a\n1. c"),
        ("<ol type=a start=26><li>a<li>b<li value=0>c</ol>", "z. a\naa. b\n0. c"),
        ("<ol type=I start=4><li>a<li value=1994>b</ol>", "IV. a\nMCMXCIV. b"),
        (
            "<style>b{display:block}</style>a<b>b</b>c<i style=display:flex>d</i>",
            "a\nb\nc\nd",
        ),
        ("<div style=white-space:pre-wrap>a\n  <b>b</b></div>c\n  d", "a\n  b\nc d"),
        (
            "<style>td{white-space:pre}</style><table><td>1<td>a:<tr><td>2<td>  b",
            "1  a:\n2    b",
        ),
        ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e", "a\n    b\nc\n\n    d\n    e"),
        ("<a title='>' href=x>a</a><!-- <p> --><?pi?><!DOCTYPE html>b<i", "ab"),
    ],
)
def test_renders_blocks_and_lists(html, text):
    assert render(html) == text


@pytest.mark.parametrize(
    "html",
    [
        "<head><title>no</title><style>p{}</style><meta charset=x>yes",
        "<script>var no = '</p><p>';</SCRIPT >yes<script>no",
        "<p hidden>no<b>no<p>yes",
        "<div style='color: red; DISPLAY : none !important'><div>no</div>no</div>yes",
        "<div style=visibility:hidden>no<b style='visibility: visible'>yes</b><i>no</i></div>",
        "<template><p>no</template><noscript>no</noscript><dialog>no</dialog><dialog open>yes",
        "<table><tr hidden><td>no<tr><td hidden>no<td>yes",
        "<svg><title/><path hidden/><text>yes</text></svg>",
        "<div>" * 500 + "<span hidden><b>no</b></span>yes",
    ],
    ids=range(9),
)
def test_only_visible_text_is_kept(html):
    assert render(html) == "yes"


@pytest.mark.parametrize(
    ("css", "attributes", "shown"),
    [
        (".x, .a { color: red; display: none }", "class='a b'", False),
        ("@import 'x'; /* } */ SPAN { visibility: hidden }", "", False),
        (".A { display: none }", "class=a", True),
        (".a { display: none } .b { display: inline }", "class='b a'", True),
        ("#a { display: none } .b { display: inline }", "id=a class=b", False),
        ("#a { display: none }", "id=a style=display:inline", True),
        (
            ".a { display: none !important; display: inline }",
            "class=a style=display:inline",
            False,
        ),
        (".a { display: inline }", "class=a hidden", True),
        (
            "@media print { .a { display: none } } nav .a { display: none }",
            "class=a",
            True,
        ),
        (".a { display: none } p > .a { display: inline }", "class=a", True),
        (
            r".a{display:none} @media (min-width:9em){.m\:b{display:inline}}",
            "class='a m:b'",
            True,
        ),
    ],
)
def test_stylesheet_hides_text_only_when_unambiguous(css, attributes, shown):
    html = f"<p>one <span {attributes}>two</span></p><style>{css}</style>"
    assert render(html) == ("one two" if shown else "one")


@pytest.mark.parametrize(
    "place",
    [
        "<!--<style>%s</style>-->",
        "<style media=print>%s</style>",
        "<template><style>%s</style>",
    ],
)
def test_inactive_stylesheet_is_ignored(place):
    assert render("<p>yes</p>" + place % "p { display: none }") == "yes"


@given(
    st.lists(
        st.sampled_from([*"{};,.#>@ \\p", "/*", "*/", "display:none", "display:block"])
    )
)
def test_render_handles_arbitrary_css(css_tokens):
    assert render(f"<style>{''.join(css_tokens)}</style>yes") == "yes"


def test_table_cells_respect_align_attribute():
    html = (
        "<table><tr><td>12345<td>abcde<tr><td align=RIGHT>7<td align=center>x</table>"
    )
    assert render(html) == "12345  abcde\n    7    x"


def test_table_columns_are_aligned():
    html = """<table><caption>Stock</caption>stray
        <th>Item<th>Count<th>Note
        <tr><td rowspan=2>Tea<td>7<td>green<br>loose
        <tr><td>1200000<td><table><td>x<td>y</table>
        <tr><td>緑茶葉<td><td>z
        <tr><td colspan=2>In all<td>ok</table>"""
    assert render(html).split("\n") == [
        "Stock",
        "stray",
        "Item    Count    Note",
        "Tea     7        green",
        "                 loose",
        "        1200000  x  y",
        "緑茶葉           z",
        "In all           ok",
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=60,
    )
)
def test_malformed_html_preserves_all_words(tags):
    html = "".join(f"<{slash}{tag}>w{i};" for i, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+);", render(html)))) == list(
        range(len(tags))
    )


@given(st.text("<>/!-='\"&#;ab1 \n"))
def test_render_handles_arbitrary_text(html):
    assert isinstance(render(html), str)


@pytest.mark.parametrize(
    "unit", ["<b>", "<ul><li>", "<table><td>", "<p></i>", "<td rowspan=9>"]
)
def test_deep_nesting_preserves_text_with_bounded_output_size(unit):
    text = render("<table>" + f"{unit}x " * 20_000 + f"&#{'9' * 5000};")
    assert text.count("x") == 20_000 and len(text) < 500 * 20_000


def test_padding_does_not_accumulate_across_nested_tables():
    text = render(f"<table><tr><td>{'w' * 400}<td>" * 40 + "x<br>" * 100)
    assert text.count("w") == 40 * 400
    assert text.split("\n")[1:] == [" " * 400 + "x"] * 99


def test_extract_text_handles_edge_case_rows(rows):
    long_text = "word " * 400_000
    pages = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>é")] * 2,
        (3, "u", long_text),
    ]
    pages_df = with_conflicting_columns(
        rows("page_id bigint, url string, html string", *pages)
    )
    texts = ["", "", "é", "é", long_text.strip()]
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert_rows_equal(extract_text(pages_df), expected)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_page_texts_keeps_paragraphs_and_strips_scripts(spark, medium_dir, corpus):
    result_df = queries.page_texts(spark, medium_dir)
    texts = {row.page_id: row.text for row in result_df.collect()}
    for page in corpus("pages").collect():
        assert "track(" not in texts[page.page_id]
        for paragraph in re.findall(r"<p>([^<&]*)</p>", page.html):
            assert " ".join(paragraph.split()) in texts[page.page_id]
    assert "Exchange" not in get_physical_plan(result_df)
