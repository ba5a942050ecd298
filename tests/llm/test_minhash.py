"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tidepool.llm import minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> frozenset:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def classes(rows: list[tuple], similarity: int = 85) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= similarity * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def edited(words: list[str], rng: random.Random, edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def run(spark, rows, **more) -> list:
    return minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), **more).collect()


@pytest.mark.parametrize("similarity", [85, 80])
@pytest.mark.parametrize("tile", [minhash.TILE_DOCS, 8])
def test_matches_all_pairs(spark, monkeypatch, tile, similarity):
    """Copies with few and many edits, chains of links and short texts; also with clusters cut into small tiles."""
    monkeypatch.setattr(minhash, "TILE_DOCS", tile)
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "A b  c\nd e", "É b c d e", "é b c d e"]
    for _ in range(4):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([40, 150, 300]))]
        texts += [edited(base, rng, rng.randrange(6)) for _ in range(12)]
    rng.shuffle(texts)
    rows = [(i * 7, t) for i, t in enumerate(texts)]
    want = classes(rows, similarity)
    got = run(spark, rows, similarity=similarity)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(dict(rows)[r.doc_id])) for r in got)


def test_odd_rows(spark):
    """No rows, null ids, rows repeated under one id, a very long text and clashing column names."""
    assert run(spark, []) == []
    long = " ".join(f"x{i % 70001}" for i in range(200_000))
    got = run(spark, [(None, "a b c"), (None, "a b c"), (3, long), (2, long.upper()), (9, "same text"), (9, "same text")])
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [
        (-1, -1, True), (-1, -1, True), (2, 2, True), (3, 2, False), (9, 9, True), (9, 9, True)]
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (2, "A b", 6, "y"), (1, "a b", 5, "x")], "doc_id long, text string, component_id int, cluster string")
    assert [tuple(r) for r in minhash.drop_near_duplicates(docs).collect()] == [(1, "a b", 5, "x")]


def test_corpus_drops_copies_from_80_percent(spark):
    """Of texts that share 80, 82 and 79 percent of their shingles with another, the last alone stays beside it."""
    rows = []
    for i, (shared, own) in enumerate([(80, 10), (82, 9), (79, 11)]):
        words = [f"t{i}w{j}" for j in range(shared + 4)]
        rows += [(2 * i + k, " ".join(words + [f"t{i}k{k}n{j}" for j in range(own)])) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert kept == {0, 2, 4, 5} == {i for i, c in classes(rows, 80).items() if i == c}


@pytest.mark.parametrize("similarity", [85, 80])
def test_similar_sets_share_a_band(similarity):
    """Sets at the threshold meet in a band nearly always, unrelated ones nearly never."""
    rng = np.random.default_rng(3)
    bands = minhash.BANDS[similarity]
    met = far = 0
    for _ in range(300):
        n = int(rng.integers(7, 400))
        x = rng.integers(0, 2 ** 64, 2 * n, np.uint64)
        k = int(np.floor(n * (100 - similarity) / (100 + similarity)))
        a, b = np.sort(x[:n]), np.sort(x[k:n + k])
        met += bool((minhash.signature(a, bands) == minhash.signature(b, bands)).any())
        far += bool((minhash.signature(a, bands) == minhash.signature(np.sort(x[n:]), bands)).any())
    assert met == 300 and far == 0
