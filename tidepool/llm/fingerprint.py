"""Document fingerprints as threshold-scaled sketches, and how texts change them.

A fingerprint keeps every 5-word shingle hash below a fixed fraction of the hash
range, so it grows with its document, and documents of very different lengths can
be compared: the share of a short document's hashes found in a long one estimates
how much of it the long one contains.  A text with no hash below the limit keeps
its smallest.  Fingerprints merge by union.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stage import staged
from .words import shingle_sets

FRACTION = 0.25
_FIRST = -(1 << 63)  # stands for a missing doc_id


def sketches(texts: pa.Array, fraction: float = FRACTION) -> list[np.ndarray]:
    """The sorted hashes that each text's fingerprint keeps; none for a text without words."""
    limit = np.uint64(int(fraction * 2 ** 64) - 1)
    return [s[:max(1, int(np.searchsorted(s, limit, "right")))].copy() for s in shingle_sets(texts)]


def merged(a: np.ndarray, b: np.ndarray, fraction: float = FRACTION) -> np.ndarray:
    """The fingerprint of two documents' shingles together."""
    both = np.union1d(a, b)
    return both[:max(1, int(np.searchsorted(both, np.uint64(int(fraction * 2 ** 64) - 1), "right")))]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate([a, b]))
    return int((both[1:] == both[:-1]).sum())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of both; two texts without words are alike."""
    common = _common(a, b)
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first document's shingles that the second has."""
    return _common(a, b) / len(a) if len(a) else 1.0


def text_form(sketch: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits for each hash."""
    return (sketch >> np.uint64(32)).astype(">u4").tobytes().hex()


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` laid out so that each row's successor in descending doc_id follows it.

    Rows fall into ranges of doc_id; ``tail`` marks a copy of the next range's
    first row at the end of each range, and after the last row comes the first.
    Equal ids are ordered by text; a missing id comes last.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    key = F.coalesce("doc_id", F.lit(_FIRST))
    place = F.size(F.filter(F.array(*(F.lit(int(c)) for c in cuts)).cast("array<bigint>"), lambda c: c < key))
    docs = docs.withColumn("place", place)
    firsts = docs.groupBy("place").agg(F.max(key).alias("first"))
    heads = staged(docs.join(F.broadcast(firsts), "place").filter(key == F.col("first"))  # at most one row for each range
                   .groupBy("place", "doc_id").agg(F.min("text").alias("text")), "range-heads")
    places = sorted(r.place for r in heads.select("place").collect())
    before = F.create_map(*(F.lit(x) for p, q in zip(places, [*places[1:], *places[:1]]) for x in (p, q))) if places else F.lit(None).cast("map<int,int>")
    tails = heads.select("doc_id", "text", before[F.col("place")].alias("place"), F.lit(True).alias("tail"))
    return (docs.withColumn("tail", F.lit(False)).unionByName(tails).repartition(ranges, "place")
            .sortWithinPartitions("place", "tail", F.col("doc_id").desc_nulls_last(), "text"))


def edited_fingerprints(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprints of all documents before and after an edit, and of each one's successor.

    The edit puts the beginning of the next document, in descending doc_id, in
    place of a text's last third.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next, in_next``.  A null
    text counts as empty.  Other columns are ignored.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "in_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, tails, prints = [], [], [], []
        for batch in batches:
            for a in range(0, len(batch), 512):
                part = batch.slice(a, 512)
                ids += part["doc_id"].to_pylist()
                texts += part["text"].to_pylist()
                tails += part["tail"].to_pylist()
                prints += sketches(part["text"], fraction)
                at = [i for i in range(len(ids) - 1) if not tails[i]]
                edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3] for i in at]
                after = sketches(pa.array(edited, pa.large_string()), fraction)
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[i] for i in at], pa.int64()), pa.array([len(texts[i]) for i in at], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array([text_form(prints[i]) for i in at], pa.string()), pa.array(map(text_form, after), pa.string()),
                    pa.array([likeness(prints[i], e) for i, e in zip(at, after)], pa.float64()),
                    pa.array([likeness(prints[i], prints[i + 1]) for i in at], pa.float64()),
                    pa.array([containment(prints[i], prints[i + 1]) for i in at], pa.float64())], names)
                ids, texts, tails, prints = ids[-1:], texts[-1:], tails[-1:], prints[-1:]

    return with_next(docs).select("doc_id", "text", "tail").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, in_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return edited_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
