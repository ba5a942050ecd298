"""Best products against a comparison with all vectors."""

from __future__ import annotations

import random

import pytest

from tidepool.llm import topk


@pytest.mark.parametrize("block", [topk.BLOCK, 16])
def test_matches_all_products(spark, monkeypatch, block):
    """Ties, equal and opposite vectors, zeros, lengths from tiny to huge, shorter vectors."""
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "QUERY_BLOCK", block)
    rng = random.Random(8)
    rows = [(i, [float(rng.randrange(-9, 10)) * 10 ** rng.randrange(3) for _ in range(6)]) for i in range(300)]
    rows += [(400 + i, [3.0, 0.0, -4.0, 0.0, 0.0, 1.0]) for i in range(60)]
    rows += [(500, [0.0] * 6), (501, [7.0]), (502, [-3.0, 0.0, 4.0, 0.0, 0.0, -1.0]), (503, [2.0 ** 31] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got: dict = {}
    for r in sorted(topk.top_products(vectors, vectors.filter("vec_id % 3 = 0"), 7).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for i, q in rows:
        if i % 3 == 0:
            scores = sorted((-sum(int(a) * int(b) for a, b in zip(q, v)), j) for j, v in rows if j != i)[:7]
            assert got.pop(i) == [(n + 1, j, -s) for n, (s, j) in enumerate(scores)]
    assert not got


def test_products_beyond_double_precision(spark):
    """Scores near 2^54 that differ by one."""
    rows = [(0, [2.0 ** 27 + 1, 1.0])] + [(i, [2.0 ** 27 - 1, float(i)]) for i in range(1, 40)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = topk.top_products(vectors, vectors.filter("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 2 ** 54 - 1 + i) for i in range(39, 34, -1)]


def test_odd_rows(spark, tmp_path):
    """Null vectors and components, NaN, infinity, repeated rows, fewer partners than asked for, no rows."""
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (20, None), (1, [None, 1.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]),
            (None, [1.0, 1.0]), (4, []), (5, [-0.001, 0.5]), (7, [1.0, 0.25])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", topk.F.lit("own")).write.parquet(f"{tmp_path}/a/embeddings.parquet")
    got = topk.embedding_neighbours(spark, f"{tmp_path}/a").orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 7, 64 * 64 + 128 * 16), (0, 2, 5, -64 + 128 * 32), (0, 3, 4, 0)]
    spark.createDataFrame([], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/b/embeddings.parquet")
    assert topk.embedding_neighbours(spark, f"{tmp_path}/b").collect() == []
