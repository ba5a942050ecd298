"""Near words, forms and roots against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from tidepool.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(uses: dict[str, int]) -> list[tuple]:
    forms, rows = {}, []
    for word, n in uses.items():
        close = sorted((-m, w) for w, m in uses.items() if near(word, w))
        usual = bool(close) and -close[0][0] >= 5 * n
        forms[word] = close[0][1] if usual else None
        rows.append((word, n, len(close), -close[0][0] if usual else None))
    out = []
    for word, n, n_near, form_n in rows:
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, n_near, form_n))
    return sorted(out)


@pytest.mark.parametrize("box, leaf", [(spelling.BOX_WORDS, spelling.LEAF), (20, 4)])
def test_matches_all_pairs(spark, monkeypatch, box, leaf):
    """Words in few letters, so that many are near, with one tree box for each length and with many."""
    monkeypatch.setattr(spelling, "BOX_WORDS", box)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    rng = random.Random(4)
    uses = {"".join(rng.choices("abcéÿñ", k=rng.choice([1, 2, 5, 6, 6, 7, 8]))): int(5 ** rng.uniform(0, 5)) for _ in range(500)}
    uses |= {"a" * 3000: 5, "a" * 3001: 50, "😀bcd": 7, "😀bce": 70}
    frame = spark.createDataFrame([*uses.items(), ("", 5), (None, 5), ("gone", None)], "word string, n long").selectExpr("*", "1 AS root", "2 AS box")
    assert sorted(map(tuple, spelling.group_variants(frame).collect())) == expected(uses)


def test_counts_words(spark):
    """Slips follow from the document and the run; letters outside Latin-1 end a run."""
    rng = random.Random(5)
    vocabulary = ["Letter", "LETTERS", "séñora", "Österreich", "naïve×÷", "abcdefЖghijklm", "short", "x" * 200]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(40)))) for i in range(400)] + [(None, "Letter " * 9), (1000, None), (1001, "")]
    want: Counter = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            want[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    got = dict(spelling.count_words(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    assert len(got) > 7


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
