"""Made-up web pages whose elements say whether they hold main text, for training the extractor.

``data-main`` is 1 on an element with main text and 0 on one without; what lies
inside inherits it.  The names are those that page templates commonly use.
"""

from __future__ import annotations

import random

MAIN = [*["article"] * 6, *["main"] * 3, "div class=content", "div class=post-content", "div class=entry-content", "div class=article-body", "div id=main-content",
        "div class=story", "section class=article-text", "div class=post", "div itemprop=articleBody", "div", "td class=content"]
BESIDE = ["nav", "header", "footer", "aside", "form", "div class=nav", "ul class=menu", "div class=navbar", "div class=breadcrumbs", "div class=header",
          "div class=site-header", "div class=footer", "div id=footer", "div class=copyright", "div class=sidebar", "div class=widget", "div class=ad",
          "div class=ads", "div class=advert", "div class=advertisement", "div class=sponsored", "div class=promo", "div class=banner", "div class=cookie-notice",
          "div class=notice", "div class=consent", "div class=newsletter", "div class=subscribe", "div class=signup", "div class=login", "div class=search",
          "div class=share", "div class=social", "div class=related", "div class=recommended", "div class=comments", "section id=comments", "div class=comment",
          "article class=comment", "div class=reply", "ol class=comment-list", "div class=discussion", "div class=pagination", "div class=popup", "div class=modal",
          "div class=tags", "div class=disclaimer", "div class=alert", "div role=navigation", "div role=complementary", "div role=contentinfo"]
LINKS = {"nav", "menu", "breadcrumbs", "navbar", "navigation", "related", "recommended", "pagination", "tags", "social", "share"}


def _words(rng: random.Random, most: int) -> str:
    return " ".join("word" for _ in range(rng.randint(1, most)))


def _element(rng: random.Random, start: str, main: int, inner: str) -> str:
    return f"<{start} data-main={main}>{inner}</{start.split()[0]}>"


def _beside(rng: random.Random, start: str) -> str:
    if LINKS & set(start.replace("=", " ").split()):
        inner = "<ul>" + "".join(f"<li><a>{_words(rng, 3)}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"
    else:
        inner = rng.choice([_words(rng, 12), f"<p>{_words(rng, 40)}</p>", f"<p>{_words(rng, 9)}</p><p>{_words(rng, 60)}</p>", f"<h3>{_words(rng, 4)}</h3><div><p>{_words(rng, 60)}</p></div>"])
    return _element(rng, start, 0, inner)


def labelled_pages(pages: int = 1500, seed: int = 17) -> list[str]:
    """Pages with one main element, several beside it, and sometimes one inside it; on some the article has no element of its own."""
    rng = random.Random(seed)
    out = []
    for _ in range(pages):
        blocks = [f"<h1>{_words(rng, 10)}</h1>"] * rng.randint(0, 1)
        for _ in range(rng.choice([1, 2, 4, 12])):
            kind = rng.choice(["p"] * 12 + ["h2", "h3", "blockquote", "pre", "ul", "ol", "table", "div", "section", "figure"])
            text = _words(rng, rng.choice([2, 6, 20, 120]))
            inner = {"ul": f"<li>{text}</li><li>{text}</li>", "ol": f"<li>{text}</li><li>{text}</li>", "table": f"<tr><td>{text}</td><td>{text}</td></tr>",
                     "div": f"<p>{text}</p>", "section": f"<h2>word</h2><p>{text}</p>", "figure": f"<figcaption>{text}</figcaption>"}.get(kind, text)
            blocks.append(f"<{kind}>{inner}</{kind}>")
        if rng.random() < 0.3:
            blocks.insert(rng.randrange(len(blocks) + 1), _beside(rng, rng.choice(BESIDE)))
        around = [_beside(rng, s) for s in rng.sample(BESIDE, rng.randint(2, 8))]
        cut = rng.randrange(len(around) + 1)
        bare = rng.random() < 0.16  # the page's body holds the article directly
        main = "".join(blocks) if bare else _element(rng, rng.choice(MAIN), 1, "".join(blocks))
        inside = "".join(around[:cut]) + main + "".join(around[cut:])
        if rng.random() < 0.5:
            inside = f"<div class={rng.choice(['wrapper', 'container', 'page', 'layout', 'row'])}>{inside}</div>"
        out.append(f"<html><body{' data-main=1' if bare else ''}>{inside}</body></html>")
    return out
