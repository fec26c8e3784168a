"""Tests that full articles are extracted free of boilerplate from synthetic pages, with or without semantic markup."""

import random

import numpy as np
import pytest

from quadrille.llm.html_extraction import (
    find_cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from quadrille.runtime import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

BLOCKS = [
    "A headline",
    make_text(60, 1),
    "Short.",
    "A subheading",
    make_text(45, 2),
    "one",
    "two",
    make_text(8, 3),
    "End.",
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><blockquote>{}</blockquote><p>{}".format(
    *BLOCKS
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(2, n)}</a></li>' for n in range(8))
    + "</ul>"
)
NOISE = make_text(14, "noise")
REPLIES = "".join(
    f'<div><a href="/u">user</a> <i>today</i><p>{make_text(25, n)}</p></div>'
    for n in range(10, 19)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article></main>"
    f"<aside><p>{make_text(300, 4)}</p></aside><footer>{NOISE}</footer>",
    "named": f'<div class="page has-sidebar"><div id="topNav">{LINKS}</div><div class="cookie-notice">{NOISE}</div>'
    f'<div class="post">{BODY}</div><div id="comments"><article><p>{make_text(400, 5)}</article></div></div>',
    "anonymous": f"<div>{NOISE}</div><div>{LINKS}</div><div>{BODY}</div><div>{REPLIES}</div><div>{NOISE}{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{NOISE}{LINKS}</table><p>{NOISE}",
    "furniture inside": f'<article><div class="share">{NOISE}</div>{BODY}<div class="ad">{NOISE}</div>'
    f"<form><p>{NOISE}<input></form><div><h3>More</h3>{LINKS}</div><p hidden>{NOISE}</p><footer>{NOISE}</footer>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><article>{BODY}</article></form>",
    "sections": f"<div>{LINKS}</div><div><section>{BODY.replace('<h2>', '</section><section><h2>')}</section></div>",
    "own header": f"<header>{NOISE}</header><article><header>{BODY.replace('</h1>', '</h1><p>By X</header>')}</article>",
    "divs as paragraphs": f"<div>{LINKS}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{NOISE}</div>",
    "flat": LINKS + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    head = "<head><title>Title</title><style>p {}</style><script>var a = '</p>';</script></head>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body><!-- note -->{LAYOUTS[layout]}"
        ).split("\n")
        == BLOCKS
    )


def test_decodes_entities_and_normalizes_whitespace():
    html = "<p> a&amp;b\n\t<b>c</b>d&nbsp;<a href='x'>&#233;</a> &lt;p&gt; &amp;amp; </p><p> </p><p>😀"
    assert extract_page_text(html) == "a&b cd é <p> &amp;\n😀"


def test_smoothing_and_threshold():
    assert gaussian_smooth(np.full(2, 5.0), 2.0) == pytest.approx([5, 5])
    assert gaussian_smooth(np.eye(21)[10], 1.0)[9:12] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert find_cluster_threshold(np.array([1.0, 90, 2, 70, 3, 0])) == 70


def test_malformed_html_does_not_raise():
    fragments = "<p> </p> <div> </div> </html> <body> <a href=x> <![x <!-- --> < > &#0; &# <td> <svg> <br/> </br> <li> text".split()
    rng = random.Random(0)
    for _ in range(3_000):
        text = extract_page_text(" ".join(rng.choices(fragments, k=rng.randrange(20))))
        assert all(line and line == line.strip() for line in text.splitlines())


def test_handles_edge_case_rows_and_empty_tables(spark, scattered):
    paragraphs = [make_text(20, n) for n in range(5_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav>", ""),
        ("bare text", "bare text"),
        ("bare text", "bare text"),
    ]
    cases += [("<div>" * 5_000 + "<p>".join(paragraphs), "\n".join(paragraphs))]
    pages = with_conflicting_columns(
        create_local_df(
            spark, [(html, "old") for html, _ in cases], "html string, text string"
        )
    )
    assert_same_rows(
        collect_tuples(extract_main_text(pages).select("html", "text")), cases
    )
    assert_conflicting_columns_preserved(extract_main_text(pages))
    assert collect_tuples(extract_main_text(pages.limit(0))) == []
