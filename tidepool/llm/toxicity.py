"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

The features of a text are its distinct words, word heads (so that endings and
attached punctuation do not hide a word), word pairs, and pairs with one word
skipped, each hashed to one of ``SLOTS`` coordinates.  FTRL keeps a learning
rate per coordinate and its L1 term leaves few weights above zero, so the model
that goes to the executors is a short list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import slices, windows, word_hashes

SLOTS = 1 << 24
HEAD = 4
TRAIN_ROWS = 12_000
LEAST_TEXTS = 5
POSITIVE = 3.0
ALPHA, BETA, L1, L2, EPOCHS = 0.5, 1.0, 12.0, 0.1, 5


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For row ranges of ``column``: start, end, and each feature's row (from start) and coordinate."""
    for a, b in slices(column):
        words, counts = word_hashes(column[a:b])
        heads, _ = word_hashes(column[a:b], HEAD)
        found = [windows(words, counts, (0,)), windows(heads ^ np.uint64(1), counts, (0,)),
                 windows(words, counts, (0, 1)), windows(words ^ np.uint64(2), counts, (0, 2))]
        yield (a, b, np.concatenate([np.repeat(np.arange(b - a), n) for _, n in found]),
               np.concatenate([(h >> np.uint64(40)).astype(np.int64) for h, _ in found]))


def train(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and weights of the fitted model; coordinate ``SLOTS`` is the intercept.

    Features of fewer than ``LEAST_TEXTS`` texts tell nothing about others and are left out.
    Without a toxic example every text scores about 0.
    """
    if not toxic.any():
        return np.array([SLOTS]), np.array([-30.0])
    uses = np.zeros(SLOTS, np.uint16)
    for a, b, row, slot in features(texts):
        used = np.unique(row * SLOTS + slot) % SLOTS
        np.add.at(uses, used, uses[used] < 60_000)
    rows: list[np.ndarray] = []
    for a, b, row, slot in features(texts):
        common = uses[slot] >= LEAST_TEXTS
        pairs = np.unique(row[common] * SLOTS + slot[common])
        rows += np.split((pairs % SLOTS).astype(np.int32), np.searchsorted(pairs, np.arange(1, b - a) * SLOTS))
    slots = np.append(np.flatnonzero(uses >= LEAST_TEXTS), SLOTS)
    for k, r in enumerate(rows):
        rows[k] = np.append(np.searchsorted(slots, r), len(slots) - 1).astype(np.int32)
    l1 = np.full(len(slots), L1)
    l1[-1] = 0
    z, n = np.zeros(len(slots)), np.zeros(len(slots))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for at, y in zip(rows, toxic):
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y) * (POSITIVE if y else 1)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    w = weights(slice(None))
    return slots[w != 0], w[w != 0]


@lru_cache(maxsize=1)
def scorer(model: bytes) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to probabilities; only features with a weight are looked at closely."""
    at, weight = np.frombuffer(model).reshape(2, -1)
    at, weight = at.astype(np.int64), weight.copy()
    listed = np.zeros(SLOTS + 1, bool)
    listed[at] = True

    def score(texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), weight[at == SLOTS].sum())
        for a, b, row, slot in features(texts):
            hit = listed[slot]
            pairs = np.unique(row[hit] * SLOTS + slot[hit])
            total[a:b] += np.bincount(pairs // SLOTS, weight[np.searchsorted(at, pairs % SLOTS)], b - a)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return score


def fit(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> bytes:
    """Train on at most ``train_rows`` labelled documents, drawn by a hash of their id.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic``.  Null ids
    and labels are ignored; a document labelled both ways counts as toxic.  The
    bounded sample is read by one task, and its few weights are the model.
    """
    sample = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")
            .dropDuplicates(["doc_id"]).repartition(1).sortWithinPartitions(F.xxhash64("doc_id")))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("toxic", pa.int32())])
                                      ) if (batches := list(batches)) else None
        if table is not None:
            at, weight = train(pa.concat_arrays(table["text"].chunks), table["toxic"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(weight, pa.float64())], ["at", "weight"])

    rows = rows.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("toxic").cast("int"))
    weights = sorted(rows.mapInArrow(learn, "at long, weight double").collect())
    return np.array([[w["at"] for w in weights] or [SLOTS], [w["weight"] for w in weights] or [-30.0]], np.float64).tobytes()


def toxicity(text: Column, model: bytes) -> Column:
    """Probability that ``text`` is toxic; null and empty texts get the model's prior."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scorer(model)(texts), pa.float64())
    return score(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring accuracy; rows without id belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), fit(docs, labels)).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
