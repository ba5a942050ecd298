"""Weights, scores and ranks against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tidepool.llm import resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, n, len(found), weight, score))
    able = sorted((r for r in rows if r[1] >= 20 and r[4] is not None), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:25 * len(able) // 100])}
    return sorted(((*r, rank.get(r[0])) for r in rows), key=str)


def check(spark, docs: list[tuple], target: list[str | None]) -> None:
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS rank", "3 AS segment")
    got = resample.resample(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target)


def test_matches_plain_computation(spark):
    """Several segments, letters outside ASCII, words beyond the vectorised length, and odd rows."""
    rng = random.Random(2)
    vocabulary = ["A", "bee", "Cé,", "ñandú", "x" * 64, "Y" * 65, "z" * 3000, "1st"] + [f"w{i}-{i}" for i in range(50)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(700)]
    docs += [(1000, None), (1001, ""), (1002, " .,"), (None, docs[3][1]), (1003, "long text " * 200_000), (1004, docs[5][1])]
    check(spark, docs, [" ".join(rng.choices(vocabulary[:20], k=40)) for _ in range(9)] + [None, ""])


def test_few_rows(spark):
    check(spark, [(1, "one"), (2, None)], [])
    check(spark, [], ["one two"])


def test_ties_fall_into_one_order():
    splitters = np.array([[9, 4], [5, 1], [5, 7], [5, 7], [2, 0]])
    rows = [(9, 3), (9, 4), (5, 0), (5, 1), (5, 8), (4, 0), (1, 1)]
    want = [sum((-s, d) <= (-score, doc) for s, d in splitters) for score, doc in rows]
    assert resample._segment(*np.array(rows).T, splitters).tolist() == want
