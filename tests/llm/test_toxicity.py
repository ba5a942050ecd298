"""Held-out accuracy on made-up texts, and odd inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidepool.llm import toxicity


def test_learns_marked_words(spark):
    """Texts are invented for this test: some words appear in toxic ones only."""
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 300))]
        if bad := i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grunk", "Blarg,", "zorp***"]))
        rows.append((i, " ".join(words), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.filter("doc_id % 4 > 0").select("doc_id", "toxic"))
    held = docs.filter("doc_id % 4 = 0").withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in held) >= 0.97 * len(held)
    odd = spark.createDataFrame([(None,), ("",), ("x " * 300_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity(F.col("text"), model)).collect())


def test_without_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    for labels in ([], [(1, 0), (None, 1), (2, None)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r[0] < 0.01 for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect())
