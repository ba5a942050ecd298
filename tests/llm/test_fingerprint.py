"""Edited texts against plain string work, and estimates against whole shingle sets."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from tidepool.llm import fingerprint
from tidepool.llm.words import shingle_sets


def test_edits_and_estimates(spark):
    """Characters outside the basic plane, null and empty texts, a null id, equal texts."""
    rng = random.Random(3)
    words = [f"w{i}é🙂" for i in range(3000)]
    rows = [(i * 5, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 3, 900])))) for i in range(150)]
    rows += [(1, None), (2, "one two"), (3, "one two"), (None, "no id")]
    got = {r.doc_id: r for r in fingerprint.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after, r = text or "", after or "", got[i]
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = (set(s.tolist()) for s in shingle_sets(pa.array([text, edited])))
        if len(a | b) > 500:
            assert r.near_edited == pytest.approx(len(a & b) / len(a | b), abs=0.12)
        assert 0 <= r.near_next <= 1
    assert got[2].fingerprint == got[3].fingerprint != "" and got[3].near_next == 1


def test_containment_and_merge():
    """A short document inside a long one, and the fingerprint of both halves together."""
    long = [f"x{i}" for i in range(20_000)]
    whole, part, first, rest = fingerprint.sketches(pa.array([" ".join(long), " ".join(long[500:900]), " ".join(long[:9004]), " ".join(long[9000:])]))
    assert fingerprint.containment(part, whole) == 1 and fingerprint.containment(whole, part) < 0.05
    assert fingerprint.merged(first, rest).tolist() == whole.tolist()


def test_few_rows(spark):
    assert fingerprint.edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    alone = fingerprint.edited_fingerprints(spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")).collect()
    assert alone[0].edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()
