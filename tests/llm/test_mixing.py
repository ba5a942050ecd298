"""Targets against repeated resharing, and what the mix takes against the targets."""

from __future__ import annotations

import random

from tidepool.llm import mixing


def reshared(sizes: dict) -> dict:
    """Share by weight, stop full sources, reshare the rest until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in sizes if s not in full)
        target = {s: 2.0 * sizes[s] if s in full else left * weight[s] / open_ for s in sizes}
        if not (above := {s for s in sizes if s not in full and target[s] > 2 * sizes[s]}):
            return target
        full |= above


def test_mix_meets_targets(spark, monkeypatch):
    """A source with half of all rows, null and blank texts, null and empty sources, repeated rows; cells of 64 documents."""
    monkeypatch.setattr(mixing, "CELL", 64)
    rng = random.Random(2)
    rows = [(i, " w" * rng.randrange(1, 200), rng.choice(["hot", "hot", "hot", "b", "c", "", "é", "Z", None])) for i in range(3000)]
    rows += [(5000, None, "b"), (5001, " \n", "b"), (None, "x y", "c"), (7, "twice told", "c"), (7, "twice told", "c"), (8, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    assert sorted(tuple(r) for r in got if r.doc_id) == sorted(tuple(r) for r in mixing.mix(docs.repartition(3)).collect() if r.doc_id)
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = reshared(sizes)
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert abs(own[0].target - want[s]) < 1e-6 * max(1, want[s])
        assert abs(sum(r["size"] * r.copies for r in own) - want[s]) <= 60
    mixed = mixing.apply_mix(docs, mixing.mix(docs))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_no_rows(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
