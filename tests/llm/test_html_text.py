"""Extracted texts of made-up pages, and accuracy on labelled pages that the model has not seen."""

from __future__ import annotations

import re

from tidepool.llm import html_text
from tidepool.llm.labelled_pages import labelled_pages

PAGE = """<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>Not this</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><div class="cookie-notice">We use cookies.</div><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad -->
<div class="ad">Buy now. Really, buy now.</div><article><h1>Fish &amp; chips&nbsp;&#8212; a
  history</h1><p><b>Bold start.<br><p>Second  <a href="x">linked</a> block<p>Unclosed.</p><ul><li>One<li>Two</ul>
<aside class="sidebar">See also this.</aside><p>End.</p></article><form><label>Name</label><input></form>
<section id="comments"><div class="comment"><p>First! A long comment of a reader, with quite a few words in it.</p></div></section>
<footer>&copy; example</footer>"""


def test_page(spark):
    """Character references, unclosed elements, and everything around and inside the article that is not its text."""
    rows = [(1, "u", PAGE), (2, None, None), (3, "", ""), (4, "u", "<p>" * 3000 + "x"), (5, "u", "<article><p>" + "long " * 200_000 + "</article>"), (6, "u", "<article>a<p>b</p>c</article></div></p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'own' AS text")
    got = {r.page_id: r for r in html_text.main_text(pages).collect()}
    assert got[1].text.split("\n") == ["Fish & chips — a history", "Bold start.", "Second linked block", "Unclosed.", "One", "Two", "End."]
    assert got[2].text == got[3].text == "" and got[2].n_chars == 0 and got[5].n_chars == 999_999 and got[6].text == "a\nb\nc"
    assert html_text.main_text(pages.limit(0)).collect() == []


def test_unclosed_unseen_element():
    """What a button or drawing without an end tag hides ends with the block around it."""
    for tag in ("button", "select", "svg", "object", "canvas", "noscript"):
        page = html_text.Page(f"<article><p>One<{tag}>hidden</p><p>Two</p><div><{tag}><p>hidden</p></{tag}>Three</div></article>")
        assert [text for _, text in page.segments] == ["One", "Two", "Three"]


def test_article_without_an_element_of_its_own():
    """Paragraphs of any length that stand in the body, between a menu and a footer."""
    text = ["Head line", "First paragraph of the text.", "Short.", "Words of a longer paragraph, again. " * 9]
    page = "<html><body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><h1>" + "</h1><p>".join(text[:2]) + "</p><p>" + "</p><p>".join(text[2:]) + "</p><footer>Copyright</footer></body></html>"
    assert html_text.default_model().extract(page).split("\n") == [t.strip() for t in text]


def test_held_out_accuracy():
    model = html_text.Model(labelled_pages(1200, seed=1))
    right = total = 0
    for html in labelled_pages(300, seed=2):
        labels = html_text.Page(html)
        plain = html_text.Page(re.sub(" data-main=[01]", "", html))
        for k, p in enumerate(model.marginals(plain)):
            if labels.main[k] is not None and plain.length[k]:
                total += 1
                right += (p > 0.5) == labels.main[k]
    assert right >= 0.95 * total
