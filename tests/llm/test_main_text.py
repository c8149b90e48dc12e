"""Test article extraction on synthetic pages that were not used to train the decision tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_multiset
from tests.llm.corpus import table
from tillbook.llm.html_blocks import extract_text_blocks
from tillbook.llm.main_text import (
    Split,
    predict_tree,
    extract_main_text,
    fit_block_tree,
    build_decision_tree,
)
from tillbook.llm.page_examples import generate_labelled_pages

BODY = (
    "The river rose through the night and by morning it had reached the steps of the old mill. "
    * 3
    + "It fell."
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Shop</a></ul>'
PAGES = {
    f"""<!DOCTYPE html><head><title>Site</title><script>x = "</p><p>code";</script><style>p {{}}</style></head>
    <header><h2>Daily News</h2></header><nav>{MENU}</nav><!-- <p>hidden --><div class="ad">Buy our boots today.</div>
    <article><h1>Flood &amp; fire</h1><p><b>{BODY}<br>Then<p>Sh.</p><div class="share-bar">Share this story</div>
    <p>See <a href="/x" title="a>b">the report</a> for caf&eacute; &#x1F642; de<i>tail</i>s.</p></article>
    <section id="comments"><article><p>{BODY}</p></article></section><footer>&copy; Daily News""": (
        f"Flood & fire {BODY} Then Sh. See the report for café 🙂 details."
    ),
    f"""<form><div class="layout with-sidebar"><div id="mainContent"><h1>Flood</h1><p>{BODY}</p>
    <p style="display: none">Not shown</p><button>Like</button></div><div class="sidebar"><p>{BODY}</p></div></div>
    <div class="cookie-notice">We use cookies to make this site work for you.</div></form>""": f"Flood {BODY}",
    f"""<div>{MENU}</div><div><h1>A night by the river</h1><p>{BODY}</p><p>{BODY}</p></div>
    <div><p>All rights reserved.</p></div>""": f"A night by the river {BODY} {BODY}",
    f"""<div class="x1">{MENU}</div><div class="wrap has-sidebar"><div class="x2"><h1>A night by the river</h1>
    <div><p>{BODY}</p></div><div><p>So it goes.</p></div><div><p>{BODY}</p></div></div></div>
    <div class="x3"><article><h3>Next week</h3><p>A drought.</p></article></div>""": (
        f"A night by the river {BODY} So it goes. {BODY}"
    ),
    '<main><pre><code>x = 1 <span class="comment"># one</span></code></pre></main>': "x = 1 # one",
    f"<nav>{MENU}</nav>": "",
    "<article>" + f"<p>{BODY}" * 5000: " ".join([BODY] * 5000),
    "": "",
    None: "",
}
MALFORMED_FRAGMENTS = [
    "<a ",
    "<div>",
    "<div><h1></h1>",
    "</b>",
    "<!--",
    "<![x",
    '<p a="',
    "<script>",
    "<",
    "&#",
    "9",
]


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def test_extracts_full_articles_without_boilerplate(spark, block_tree):
    rows = [
        *((n, f"https://example.org/{n}", page) for n, page in enumerate(PAGES)),
        *[(None, None, "")] * 2,
    ]

    actual = extract_main_text(pages(spark, rows), block_tree)

    assert to_multiset(actual) == to_multiset(
        [(page_id, url, PAGES[page]) for page_id, url, page in rows]
    )


def test_decision_tree_accuracy_on_unseen_pages(spark, block_tree):
    is_correct = [
        predict_tree(block_tree, features) == (text in page.main_blocks)
        for page in generate_labelled_pages(spark, count=150, seed=1).collect()
        for text, features in extract_text_blocks(page.html)
    ]

    assert np.mean(is_correct) > 0.98


def test_block_features_include_neighbour_word_count_and_link_density():
    blocks = extract_text_blocks(
        '<p><a href="/">one two</a></p>a <a href="/">b</a> c d<p>x < y</p>'
    )

    assert [text for text, _ in blocks] == ["one two", "a b c d", "x < y"]
    assert blocks[1][1][:6] == (4, 0.25, 2, 1.0, 3, 0.0)


@pytest.mark.parametrize("piece", MALFORMED_FRAGMENTS)
def test_parses_malformed_html_in_linear_time(piece):
    assert extract_text_blocks("<p>start</p>&#" + piece * 30_000)[0][0] == "start"


def test_decision_tree_splits_at_class_boundary():
    features = np.array([[5, 1], [5, 2], [5, 6], [5, 8]], float)

    assert build_decision_tree(
        features, np.array([False, False, True, True]), 3, 1
    ) == Split(1, 4.0, False, True)


def test_empty_tables(spark):
    untrained_tree = fit_block_tree(generate_labelled_pages(spark, count=1).limit(0))

    assert untrained_tree is True
    assert extract_main_text(pages(spark, []), untrained_tree).collect() == []
