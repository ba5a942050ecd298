"""Main text of web pages from a tree-structured graphical model over their elements.

Each block element holds main text or not.  Its tag, its class and role words, the
amount of its text and the share of links speak for one or the other, and an element
tends to agree with its parent.  Both are counted on labelled pages.  Messages passed
from the leaves to the root and back give each element's marginal probability, and
text stays where that is above one half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled_pages import labelled_pages

BLOCKS = frozenset("""html body article main section nav header footer aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th
    blockquote pre figure figcaption address form fieldset details summary center hr""".split())
UNSEEN = frozenset("script style template noscript title textarea select button svg iframe object canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table".split())  # an item does not close one outside its own list
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """Block elements in page order with their parents and clues, and the text between block boundaries."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.clues, self.main = [-1], [{"root"}], [None]
        self.length, self.linked = [0], [0]
        self.segments: list[tuple[int, str]] = []
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, element, and the unseen elements around it
        self.unseen = self.links = 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            self.segments.append((self.open[-1][1], text))
        self.text = []

    def leave(self, k: int) -> None:
        """Close the open blocks from the k-th on, with any unseen element left open inside them."""
        self.unseen = min(self.unseen, self.open[k][2])
        del self.open[k:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self.unseen += 1
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        if tag not in BLOCKS:
            return
        self.flush()
        self.links = 0
        if tag in VOID:
            return
        if self.open[-1][0] == "p":
            self.leave(-1)
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in HOLDERS or tag not in CLOSED_BY:
                break
            if self.open[k][0] in CLOSED_BY[tag]:
                self.leave(k)
                if tag != "tr":
                    break
        given = dict(attrs)
        words = {w.lower() for a in ("class", "id", "role", "itemprop") if given.get(a) for w in _NAME.findall(given[a])}
        up = self.open[-1][1]
        self.parent.append(up)
        self.clues.append({f"<{tag}>", *words})
        self.main.append(int(given["data-main"]) if given.get("data-main") in ("0", "1") else self.main[up])
        self.length.append(0)
        self.linked.append(0)
        self.open.append((tag, len(self.parent) - 1, self.unseen))

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            self.unseen = max(0, self.unseen - 1)
        elif tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self.flush()
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == tag:
                    self.leave(k)
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            at, size = self.open[-1][1], len(data)
            self.length[at] += size
            if self.links:
                self.linked[at] += size

    def all_clues(self) -> Iterator[set[str]]:
        for clues, length, linked in zip(self.clues, self.length, self.linked):
            if length > 1:
                clues = clues | {f"{'short' if length < 25 else 'middle' if length < 200 else 'long'} text", "links" if 2 * linked > length else "no links"}
            yield clues


class Model:
    """Clue weights and parent-child potentials, counted with add-one smoothing."""

    def __init__(self, pages: list[str]):
        clues, sides, pairs = (Counter(), Counter()), [0, 0], [[1, 1], [1, 1]]
        for html in pages:
            page = Page(html)
            for k, (found, main) in enumerate(zip(page.all_clues(), page.main)):
                main = main or 0  # a wrapper around main and other text is not main text itself
                clues[main].update(found)
                sides[main] += 1
                if (up := page.parent[k]) >= 0:
                    pairs[page.main[up] or 0][main] += 1
        self.ratio = {c: (clues[1][c] + 1) / (sides[1] + 2) / ((clues[0][c] + 1) / (sides[0] + 2)) for c in clues[0] | clues[1]}
        self.agree = [[x / sum(row) for x in row] for row in pairs]

    def marginals(self, page: Page) -> list[float]:
        """Probability of main text for each element, by sum-product messages up and down the tree."""
        (aa, ab), (ba, bb) = self.agree
        n = len(page.parent)
        no, yes = [1.0] * n, [1.0] * n
        for k, clues in enumerate(page.all_clues()):
            for c in clues:
                yes[k] *= self.ratio.get(c, 1.0)
        up_no, up_yes = [1.0] * n, [1.0] * n
        for k in range(n - 1, 0, -1):
            total = no[k] + yes[k]
            no[k] /= total
            yes[k] /= total
            up_no[k], up_yes[k] = aa * no[k] + ab * yes[k], ba * no[k] + bb * yes[k]
            p = page.parent[k]
            no[p] *= up_no[k]
            yes[p] *= up_yes[k]
            if (top := max(no[p], yes[p])) < 1e-100:
                no[p] /= top
                yes[p] /= top
        out = [0.5] * n
        out[0] = yes[0] / (no[0] + yes[0])
        for k in range(1, n):
            above = out[page.parent[k]]
            down_no, down_yes = (1 - above) / up_no[k], above / up_yes[k]
            a, b = no[k] * (down_no * aa + down_yes * ba), yes[k] * (down_no * ab + down_yes * bb)
            out[k] = b / (a + b)
        return out

    def extract(self, html: str) -> str:
        """Blocks of main text in page order, one a line."""
        page = Page(html)
        main = self.marginals(page)
        return "\n".join(text for k, text in page.segments if main[k] > 0.5)


@lru_cache(maxsize=1)
def default_model() -> Model:
    """The model of the built-in labelled pages, trained once per process."""
    return Model(labelled_pages())


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of ``pages(page_id, url, html)``; null and empty pages have an empty text. Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                texts = [default_model().extract(h or "") for h in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
