"""Tests for main text extraction. All HTML pages are synthetic."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbline.llm.main_text import composite_density, extract_main_text, main_text
from tests.llm.texts import generate_prose, make_df, with_conflicting_columns
from tests.support import assert_rows_equal

BLOCKS = ["The headline", generate_prose(1, 90), "Short.", generate_prose(2, 60)]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*BLOCKS)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
UNRELATED_TEXT = generate_prose(3, 400)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{UNRELATED_TEXT}</aside><footer>{UNRELATED_TEXT}</footer>",
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}Imprint</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}</table>",
    "bare": f"<title>Tab</title>{ARTICLE_HTML}{NAV_LINKS_HTML}",
    "long comments": f'<div>{ARTICLE_HTML}</div><div id="readerComments"><article><p>{UNRELATED_TEXT}</article>',
    "wrapped": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{NAV_LINKS_HTML}',
    "inserts": f'<article>{ARTICLE_HTML}<div class="ad">Buy</div><form>Mail <input></form>{NAV_LINKS_HTML}'
    f'<p hidden>{UNRELATED_TEXT}</p><script>var p = "</p>";</script><!-- note --></article>',
    "split": "<div><h1>{}</h1><div><p>{}<p>{}</div><div>Buy</div><div><p>{}</div>".format(
        *BLOCKS
    ),
    "own header": "<article><header><h1>{}</h1></header><p><b>{}<br><p>{}<p>{}".format(
        *BLOCKS
    ),
    "cut off": f'<![if old]><article>{ARTICLE_HTML}<a href="/next',
    "deep": "<div>" * 20_000 + ARTICLE_HTML,
    "odd attributes": f'<ARTICLE title="a > b" lang=en>{ARTICLE_HTML}<DIV CLASS = ad>Buy</DIV>'
    f"<p style='display: none' title=it's>{UNRELATED_TEXT}",
    "self-closed": f'<script src="a.js"/><svg/><article>{ARTICLE_HTML}<STYLE>p > a {{}}</Style >',
    "odd comments": f"<!--><?xml?><article>{ARTICLE_HTML}<!-- <p>{UNRELATED_TEXT}</p> --!></ ><!-- {UNRELATED_TEXT}",
    "endless script": f"{ARTICLE_HTML}<script>if (a <b) write('<p>{UNRELATED_TEXT}')",
    "endless tags": ARTICLE_HTML + "<a " * 200_000,
    "endless comments": ARTICLE_HTML + "<!-- " * 200_000,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_decodes_entities_and_does_not_split_on_inline_tags():
    html = '<article><p> A&amp;B\n\t&lt;i&gt; un<em>bro</em>ken <a href="/">&#233;</a></p><p> </p>'
    assert main_text(html) == "A&B <i> unbroken é"


def test_preserves_special_characters_outside_markup():
    assert main_text("<p>1 < 2 <3 & 5 > 4 <é <") == "1 < 2 <3 & 5 > 4 <é <"


def test_composite_density_matches_worked_example():
    log_base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(10, log_base)
    )
    assert (
        composite_density(40, 2, 40, 2, 0.25)
        == composite_density(0, 3, 0, 0, 0.25)
        == 0
    )


@given(
    st.lists(
        st.sampled_from(f"<p> </p> <a href> <li> <![ <!-- &#{'9' * 5000}; < x".split())
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_returns_text_for_every_row(spark):
    long_text = generate_prose(4, 200_000)
    pages = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}", ""),
        *[(f"<p>{long_text}", long_text)] * 2,
    ]
    df = with_conflicting_columns(
        make_df(spark, "html string, wanted string", pages), "text"
    )
    actual = extract_main_text(df)
    assert_rows_equal(
        actual.select("text", "`a.b`"), ((text, "mine") for _, text in pages)
    )
    assert_rows_equal(extract_main_text(df.limit(0)), [])
