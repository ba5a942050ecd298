"""Drawing the documents that look most like a target collection.

Every run of one or two words of a text is a feature, and features fall into
``BUCKETS`` buckets.  A bucket's gain says how much more often the target has it
than the documents; a document's weight is the mean gain of its features.
Adding random noise to the weights and taking the highest sums draws documents
without replacement, likelier ones more often (the Gumbel trick).

The highest scores are found by parallel sorting with regular sampling.  Each
partition is a sorted run and reports scores at a regular distance; these give
splitters, every run sends its rows to the segments between them, a segment
merges what arrives, and counts of the segments before it turn places into ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .stage import staged
from .words import slices, text_buffer, word_spans

BUCKETS, SCALE = 10_000, 1000
LEAST_WORDS, PERCENT, SEED = 20, 25, 7
SAMPLES = 1 << 16  # scores that reach the driver, besides one for each partition
LONG_WORD = 64  # bytes; longer words are hashed one by one

# Bytes as features see them: A-Z as a-z, and a space for all that is below 0x80 and neither digit nor letter.
_BYTES = np.array([b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256)], np.uint8)
_BYTES[ord("A"):ord("Z") + 1] += 32


@cache
def _crc_table() -> np.ndarray:
    """What one byte does to a CRC-32 without the final inversion."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def _extend(state: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC states after the bytes of each span; all spans advance together, a byte at a time."""
    table, state, size = _crc_table(), state.copy(), ends - starts
    for i in np.flatnonzero(size > LONG_WORD):
        state[i] = zlib.crc32(raw[starts[i]:ends[i]].tobytes(), int(~state[i])) ^ 0xFFFFFFFF
    size = np.where(size > LONG_WORD, 0, size).astype(np.uint8)
    order = np.argsort(size, kind="stable")
    begun = np.searchsorted(size[order], np.arange(LONG_WORD, dtype=np.uint8), "right")
    spans, now = starts[order], state[order]
    for k in range(LONG_WORD):
        a = begun[k]
        if a == len(now):
            break
        now[a:] = table[(now[a:] ^ raw[spans[a:] + k]) & np.uint32(0xFF)] ^ (now[a:] >> np.uint32(8))
    state[order] = now
    return state


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: the bucket of every feature, its row in the slice, and each row's number of words."""
    for a, b in slices(column):
        raw, offs = text_buffer(column[a:b])
        raw = _BYTES[raw]
        starts, ends, counts = word_spans(raw, offs)
        rows = np.repeat(np.arange(b - a), counts)
        one = _extend(np.full(len(starts), 0xFFFFFFFF, np.uint32), raw, starts, ends)
        pair = np.flatnonzero(rows[1:] == rows[:-1])
        spaced = _crc_table()[(one[pair] ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ (one[pair] >> np.uint32(8))
        two = _extend(spaced, raw, starts[pair + 1], ends[pair + 1])
        yield (~np.concatenate([one, two])) % np.uint32(BUCKETS), np.concatenate([rows, rows[pair]]), counts


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for buckets, _, _ in features(batch["text"]):
            total += np.bincount(buckets, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total), pa.int32()), pa.array(total[total > 0])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all ``texts(text)``; ``BUCKETS`` numbers, whatever the input's size."""
    parts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_bucket_counts, "bucket int, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """What each bucket adds to a weight: the scaled logarithm of its share in the target over that in the documents."""
    s, t = bucket_counts(docs), bucket_counts(target)
    ratio = (t + 1) * float(s.sum() + BUCKETS) / ((s + 1) * float(t.sum() + BUCKETS))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratio], np.int64)


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each row: the floored mean gain of its features, 0 without any."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
            for buckets, rows, counts in features(batch["text"]):
                words.append(counts)
                sums.append(np.bincount(rows, gain[buckets], minlength=len(counts)))
            n, total = np.concatenate(words), np.concatenate(sums).astype(np.int64)
            n_features = 2 * n - (n > 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), pa.array(n_features), pa.array(total // np.maximum(n_features, 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _segment(score: np.ndarray, doc_id: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """How many ``splitters`` (rows of score, doc_id in rank order) rank at or before each row."""
    low, high = np.zeros(len(score), np.int64), np.full(len(score), len(splitters))
    while (open_ := low < high).any():
        mid = np.minimum((low + high) // 2, len(splitters) - 1)
        s, d = splitters[mid, 0], splitters[mid, 1]
        before = open_ & ((s > score) | ((s == score) & (d <= doc_id)))
        low, high = np.where(before, mid + 1, low), np.where(open_ & ~before, mid, high)
    return low


def ranked(scored: DataFrame) -> DataFrame:
    """Add ``rank`` (1, 2, ...) by falling ``score``, then rising ``doc_id``, to a written table; neither column may hold nulls.

    The number of segments grows with the square root of the rows, so that
    both their number and their size stay small.
    """
    total = scored.count()
    gap = math.ceil(total / SAMPLES) or 1

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange((gap // 2 - seen) % gap, len(batch), gap)))
            seen += len(batch)

    runs = scored.select("score", "doc_id").sortWithinPartitions(F.desc("score"), "doc_id")
    samples = np.array(runs.mapInArrow(regular, "score long, doc_id long").collect(), np.int64).reshape(-1, 2)
    samples = samples[np.lexsort((samples[:, 1], -samples[:, 0]))]
    segments = min(math.ceil(math.sqrt(total) / 8), len(samples)) or 1
    splitters = samples[np.arange(1, segments) * len(samples) // segments]

    @F.pandas_udf("int")
    def segment(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series(_segment(score.to_numpy(), doc_id.to_numpy(), splitters))

    dealt = staged(scored.withColumn("segment", segment("score", "doc_id")), "segments")
    sizes = dict(dealt.groupBy("segment").count().collect())
    before = np.cumsum([0, *(sizes.get(k, 0) for k in range(segments))])
    offsets = dealt.sparkSession.createDataFrame([(k, int(before[k])) for k in range(segments)], "segment int, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id"))
    return (dealt.withColumn("place", place).join(F.broadcast(offsets), "segment")
            .withColumn("rank", F.col("before") + F.col("place")).drop("segment", "place", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` percent of ``docs(doc_id, text)`` to look like ``target(text)``.

    Returns one row for each row of ``docs``: ``doc_id, n_words, n_features, weight,
    score, rank``.  ``rank`` counts the drawn documents by falling score and is
    null for all others.  Texts with fewer than ``least_words`` words are never drawn;
    null and wordless texts have no features and weight 0.  A row without
    doc_id has no noise, so no score, and is never drawn.  Rows repeated under
    one doc_id are drawn on their own.  Other columns are ignored.
    """
    scored = weights(docs, gains(docs, target))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-SCALE * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = staged(scored.withColumn("score", F.col("weight") + noise), "scored")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = percent * scored.filter(able).count() // 100
    order = ranked(scored.filter(able)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(~able).withColumn("rank", F.lit(None).cast("long"))
    return order.unionByName(rest)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the ``documents``, drawn to look like the ``benchmark``."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
