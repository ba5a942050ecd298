"""Benchmark passages against a search of every window at every place."""

from __future__ import annotations

import random
import re

from tidepool.llm import decontaminate

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text: str | None, items: list[tuple]) -> tuple[int, list[int], list[str]]:
    doc, hits, found = words(text), set(), set()
    for item_id, passage in items:
        item = words(passage)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == item[i:i + size]:
                    hits |= set(range(at, at + size))
                    if item_id is not None:
                        found.add(str(item_id))
    return len(doc), sorted(hits), sorted(found)


def check(spark, docs: list[tuple], items: list[tuple]) -> None:
    got = decontaminate.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'k' AS key", "1 AS n", "0 AS tokens"),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS window", "2 AS owners")).collect()
    want = sorted((str(d[0]), *map(str, expected(d[1], items))) for d in docs)
    assert sorted((str(r.doc_id), str(r.n_words), str(r.hits), str(r["items"])) for r in got) == want


def test_matches_search_of_all_places(spark):
    """Passages whole, cut, overlapping and repeated, in few distinct words, with short items and odd rows."""
    rng = random.Random(3)
    vocabulary = ["a", "b", "The", "É", "é", "x1", "ñu"]
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([12, 15, 25])))) for i in range(20)]
    items += [(20, items[0][1]), (21, items[1][1] + " and more"), (22, "two  WORDS"), (23, "b a b the é b x1"), (24, None), (25, " .,"), (None, items[2][1])]
    docs = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(4)):
            passage = rng.choice(items)[1] or ""
            parts += [" ".join(rng.choices(vocabulary, k=rng.randrange(9))), passage[rng.randrange(5):]]
        docs.append((i, "\n".join(parts)))
    docs += [(60, None), (61, ""), (0, docs[5][1]), (None, docs[6][1]), (None, "none"),
             (62, "filler " * 30_000 + items[3][1]), (63, items[0][1] + " " + items[0][1]), docs[7]]
    check(spark, docs, items)


def test_without_items_or_documents(spark):
    check(spark, [(1, "some words")], [])
    check(spark, [(1, "some words")], [(1, "other words here")])
    check(spark, [], [(1, "a b c")])
