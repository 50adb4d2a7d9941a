"""Test the minimum cut against brute-force labelling, and main text extraction on synthetic pages."""

from __future__ import annotations

import html
import re
from itertools import combinations, product
from random import Random

import pytest

from indexmill.llm import queries
from indexmill.llm.main_text import main_text, extract_page_text
from indexmill.llm.min_cut import find_source_side
from tests.llm.corpus import documents
from tests.support import assert_rows, read_rows

FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs, and the first ferry left on time."
SECOND_PARAGRAPH = "Fares will stay as they are until the autumn, when the council is due to look at them again."
READER_COMMENT = (
    "I have taken this ferry for twenty years and I must say that it has never once been on time. "
    * 4
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>All of the latest news</a></ul>"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes</p><p>{SECOND_PARAGRAPH}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1></header><nav>{MENU}</nav><main><article><header><h1>Ferry</h1></header>
        {BODY}<footer>Filed under boats.</footer></article><aside><p>{READER_COMMENT}</aside></main>
        <footer>{READER_COMMENT}</footer>""",
    "comments inside": f"""<article><h1>Ferry</h1>{BODY}<section id=comments><h2>Replies</h2>
        <article><p>{READER_COMMENT}</p></article><form><label>Your name</label><button>Send</button></form></section>""",
    "adverts inside": f"""<article><h1>Ferry</h1><p>{FIRST_PARAGRAPH}<div class="adSlot">{READER_COMMENT}</div><p>Yes
        <span class=sponsored>Buy boats.</span><p hidden>{READER_COMMENT}<p>{SECOND_PARAGRAPH}{MENU}</article>""",
    "class names": f"""<div class="cookie-bar"><p>{READER_COMMENT}</div><div class="page has-sidebar"><h1>Ferry</h1>
        <div class="entry-content">{BODY}</div><div class="comment-body"><p>{READER_COMMENT}</div></div>""",
    "nested class names": f"""<div id=main><div class=post><h1>Ferry</h1>{BODY}</div><div><p>Who we are.</div></div>""",
    "no hints": f"""<div><div>The Gazette</div>{MENU}</div><div><div><h1>Ferry</h1>{BODY}</div>
        <div>{MENU}<p>Read us every day.</p>{MENU}</div></div><div>All rights reserved.</div>""",
    "unmarked comments": f"""<div class=k1>{READER_COMMENT[:150]}</div><div class=k2><div class=k3><h1>Ferry</h1>{BODY}</div>
        <div class=k4>{f"<div class=k5><b>Sam</b><p>{READER_COMMENT}</p></div>" * 5}</div></div>""",
    "worded furniture": f"""<div><h1>Ferry</h1>{BODY}<div><h3>2 Comments</h3><p>{READER_COMMENT}</p></div>
        <div>This site uses cookies.</div></div>""",
    "like sections": f"""{MENU}<div class=k1><h2>Ferry</h2><p>{FIRST_PARAGRAPH}<p>Yes</div><div class=k2>Boats for sale.</div>
        <div class=k1><p>{SECOND_PARAGRAPH}</div>""",
    "line breaks": f"<div>The Gazette</div><div>Ferry<br>{FIRST_PARAGRAPH}<br>Yes<br>{SECOND_PARAGRAPH}</div><div>Printed in 1999.</div>",
    "unclosed anchor": f"<a name=top><article><h1><a href=/ferry>Ferry</a></h1>{BODY}</article><p>Printed in 1999.",
    "bare": f"{MENU}<h1>Ferry</h1>{BODY}",
    "table": f"<table><tr><td>{MENU}<td><b>Ferry</b><br>{FIRST_PARAGRAPH}<br>Yes<br>{SECOND_PARAGRAPH}<tr><td>Printed in 1999</table>",
    "wrapped in a form": f"<form><div class=menu>{MENU}</div><div><h1>Ferry</h1>{BODY}</div></form>",
}
MARKUP_CASES = {
    "<p>a<b>b</b>c<br>d</p>\n<p> e\n\tf&nbsp;</p>": "abc d e f",
    "<p>&lt;p&gt; &amp;amp; &#x41;&#66; Q&<i>not</i>es 1 < 2": "<p> &amp; AB Q&notes 1 < 2",
    "<p>a<script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->b": "ab",
    "<P TITLE='>'>a<svg/>b <a href=x>link</a></P></div></b>c<!-- cut off": "ab link c",
    "<p>a</p><pre><span class=comment># b</span></pre><ul><li>c<li>d</ul><a href=": "a # b c d",
    "<p>a&#" + "9" * 5000 + ";": "a�",
    "": "",
}


def test_min_cut_matches_minimum_cost_labelling():
    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    rng = Random(1)
    for _ in range(150):
        node_scores = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (*pair, rng.randrange(7))
            for pair in rng.choices(list(combinations(range(7), 2)), k=9)
        ]
        assert tuple(find_source_side(node_scores, edges)) == min(
            product([False, True], repeat=7), key=cost
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<title>Ferry news</title><body>{LAYOUTS[layout]}")
        == f"Ferry {FIRST_PARAGRAPH} Yes {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("markup", MARKUP_CASES, ids=range(len(MARKUP_CASES)))
def test_strips_markup_and_preserves_text(markup):
    assert (
        extract_page_text(
            f"<nav>{MENU}</nav><footer>{READER_COMMENT}</footer><article>{markup}"
        )
        == MARKUP_CASES[markup]
    )


def test_smoothness_edges_keep_link_block_between_content_blocks(monkeypatch):
    page = f"<div><p>{FIRST_PARAGRAPH}<p><a href=/t>Timetable</a><p>{SECOND_PARAGRAPH}</div>"
    assert (
        extract_page_text(page.replace("Timetable", "See the new timetable"))
        == f"{FIRST_PARAGRAPH} See the new timetable {SECOND_PARAGRAPH}"
    )
    monkeypatch.setattr("indexmill.llm.main_text._smoothness_edges", lambda blocks: [])
    assert (
        extract_page_text(page.replace("Timetable", "See the new timetable"))
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_handles_random_malformed_html():
    rng = Random(2)
    fragments = re.findall(
        r"<[^>]*>|[^<]{1,9}", "".join([*LAYOUTS.values(), *list(MARKUP_CASES)[:5]])
    ) + list("<>\"'=/")
    for _ in range(500):
        text = extract_page_text("".join(rng.choices(fragments, k=40)))
        assert text == " ".join(text.split())


def test_handles_null_duplicate_long_and_deeply_nested_pages(spark):
    long_page = "<article>" + "<p>word" * 20_000
    nested_page = "<div>" * 20_000 + FIRST_PARAGRAPH
    rows = [(1, None), (2, MENU), (2, MENU), (3, long_page), (None, nested_page)]
    result_df = documents(spark, rows).select("doc_id", main_text("text"))
    assert_rows(
        result_df,
        [
            (1, ""),
            (2, ""),
            (2, ""),
            (3, " ".join(["word"] * 20_000)),
            (None, FIRST_PARAGRAPH),
        ],
    )
    assert_rows(documents(spark, []).select(main_text("text")), [])


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (*key, extract_article(page), len(extract_article(page)))
        for *key, page in read_rows(sample_dir, "pages")
    ]
    assert_rows(queries.extract_main_text(spark, sample_dir), expected)
