from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremart.llm import queries
from hiremart.llm.main_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    classify_in_context,
    main_text,
    extract_page_text,
)
from tests.builders import create_df_from_ddl
from tests.comparison import assert_rows
from tests.llm.corpus import read_table_rows, add_clashing_columns

# All pages in this module are synthetic test data.
PROSE = " ".join(
    ["The river rose in the night and the people of the town went to the hill."] * 3
)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
KEYWORDS = " ".join(f"keyword{n}" for n in range(30))


def test_page_texts_matches_article_content(spark, larger_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        larger_dir, "pages", ["page_id", "url", "html"]
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, larger_dir), expected)


def test_block_rules_extract_text_without_semantic_markup():
    content = ["Flood", PROSE, "It went on.", PROSE]
    blocks = [
        "Log in",
        LINKS,
        "<h2>Flood</h2>",
        *content[1:],
        "Print",
        LINKS,
        KEYWORDS,
        f"© {PROSE}",
    ]
    assert extract_page_text(
        "".join(f"<div>{block}</div>" for block in blocks)
    ) == "\n\n".join(content)


@pytest.mark.parametrize(
    ("alone", "edge", "final"),
    [
        ([GOOD, SHORT, SHORT, GOOD, SHORT, BAD], BAD, [GOOD] * 4 + [BAD] * 2),
        ([GOOD, SHORT, NEAR_GOOD, SHORT, BAD, NEAR_GOOD], BAD, [GOOD] * 3 + [BAD] * 3),
        ([SHORT, BAD, SHORT, BAD, SHORT], GOOD, [GOOD, BAD, BAD, BAD, GOOD]),
        ([SHORT], BAD, [BAD]),
    ],
)
def test_ambiguous_blocks_inherit_class_from_neighbors(alone, edge, final):
    assert classify_in_context(alone, edge) == final


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{PROSE}</{tag}>"
            for tag in ("nav", "aside", "footer", "form", "noscript")
        ),
        f"<script>let end = '</p>{PROSE}';</script><style>p {{}}</style><!-- {PROSE} -->",
        f"<div class='box cookie-notice'>{PROSE}</div>",
        f"<section id=comments><article><p>{PROSE}</p></article></section>",
        f"<div role=banner>{PROSE}</div><div style='display: none'>{PROSE}</div>",
        f"<p class=ad>{PROSE}",
        LINKS,
    ],
    ids=lambda markup: markup[:12],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    page = (
        f"<article><header><h1>Title</h1></header>{furniture}<p>{PROSE}<p>End</article>"
    )
    page = (
        f"<body class=has-sidebar><header>{PROSE}</header>{furniture}{page}{furniture}"
    )
    assert extract_page_text(page) == f"Title\n\n{PROSE}\n\nEnd"


def test_normalizes_html_entities_whitespace_and_inline_markup():
    page = "<main> A&amp;B&nbsp;&#x41;\n un<b>broken<br>line<br> <br>&lt;p&gt;<i class=ad>Buy</i>"
    assert extract_page_text(page) == "A&B A unbroken line\n\n<p>"


def test_keeps_article_inside_wrapper_with_boilerplate_name():
    article = f"<article><h1>Title</h1><p>{PROSE}<aside>{PROSE}</aside></article>"
    page = f"<form><div class=content-sidebar-wrap>{article}<div>{PROSE}</div></div></form>"
    assert extract_page_text(page) == f"Title\n\n{PROSE}"


def test_removes_comments_without_class_name():
    article = f"<article><h1>Title</h1><p>{PROSE}<article>Inside.</article></article>"
    page = (
        f"<main>{article}<section><h2>Comments</h2><p>Beside. {PROSE}</section></main>"
    )
    assert extract_page_text(page) == f"Title\n\n{PROSE}"


def test_keeps_article_with_comments_open_class():
    assert extract_page_text(f"<article class='post comments-open'><p>{PROSE}") == PROSE


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (f"a &#{'9' * 5000}; b", "a \N{REPLACEMENT CHARACTER} b"),
        (f"a &#{'0' * 5000}65; b", "a A b"),
        (f"<p title='&#{'9' * 5000};'>a", "a"),
        ("<p title='1 > 0' lang=it's>a < b <3", "a < b <3"),
        ("a<!-->b<!-- > --!>c<![CDATA[x]]>d<?php ?>e", "abcde"),
        ("<svg/>a<SCRIPT>'<!--'</Script >b<textarea><p>c</textarea>", "ab"),
        ("a<p title='cut off", "a"),
    ],
    ids=lambda value: value[:12],
)
def test_html_parsing_matches_browser_behavior(source, text):
    assert extract_page_text(f"<article>{source}") == text


@pytest.mark.parametrize("unit", ["<a ", "<!--", "<a b='", "</", "<b><li></li>"])
def test_megabyte_of_unclosed_markup_does_not_hang(unit):
    assert (
        extract_page_text(
            f"<article><p>{PROSE}<li><table>{unit * (2**20 // len(unit))}"
        )
        == PROSE
    )


def test_teaser_article_does_not_replace_main_text():
    assert (
        extract_page_text(f"<div>{PROSE}</div>{LINKS}<article>Read on</article>")
        == PROSE
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("< > </ <![ <!-- &# & ; x ' = p li a td script article".split())
    )
)
def test_handles_arbitrary_malformed_markup(fragments):
    text = extract_page_text("<article>" + "".join(fragments))
    assert text == text.strip()


def test_main_text_handles_edge_cases(spark):
    long_page = "<div>" * 5000 + f"<p>{PROSE}" * 5000
    cases = [
        (None, ""),
        ("", ""),
        (LINKS, ""),
        *[(long_page, "\n\n".join([PROSE] * 5000))] * 2,
    ]
    pages_df = add_clashing_columns(
        create_df_from_ddl(spark, "html string", [case[:1] for case in cases])
    )
    assert_rows(pages_df.select("html", main_text("html")), cases)
    assert pages_df.limit(0).select(main_text("html")).collect() == []
