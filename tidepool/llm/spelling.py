"""Grouping spelling variants of words with k-d trees over letter counts.

A word becomes a vector of letter counts.  One inserted, deleted or replaced
letter changes at most one count by +1 and one by -1, so near words lie within
an L1 distance of two.  For each word length a k-d tree cuts the vectors into
boxes.  A word is looked up among the words of its own length (replaced letters)
and of the next length (inserted letters), in every box that such a change can
reach and no other.  Within a box the tree goes on until few words are left;
their letters are then compared in order.

Spark carries words to boxes.  Each box returns counts and the best near word
for each word, never the pairs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stage import staged

LEAST_LENGTH, LEAST_USES, FORM_RATIO = 6, 5, 5
SLIP = 199  # one run in so many loses a letter
AXES = 32  # letters are counted by code point modulo this; a to z stay apart
BOX_WORDS, SAMPLE_WORDS = 8192, 200_000
LEAF = 48  # words compared letter by letter
KEPT_WORDS = 200_000  # distinct words counted in a task before they are handed on

_RUN = regex.compile(rb"[a-z\xC0-\xFF]{%d,}" % LEAST_LENGTH)  # whole runs; a slip makes none longer


def _slipped(run: bytes, start: int) -> bytes:
    """A Latin-1 run after the slip that its document and letters decide; ``start`` is the CRC of the document's prefix."""
    h = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
    if h % SLIP:
        return run
    at = h % len(run)
    return run[:at] + run[at + 1:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: Counter[bytes] = Counter()

    def handed_on() -> pa.RecordBatch:
        kept = {w: n for w, n in total.items() if len(w) >= LEAST_LENGTH}
        total.clear()
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in kept], pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            if not text.is_valid:
                continue
            start = zlib.crc32(f"{doc_id.as_py()}:".encode())
            runs = Counter(_RUN.findall(text.as_py().encode("latin-1", "replace").lower()))  # "?" stands for letters outside Latin-1
            for run, n in runs.items():
                total[_slipped(run, start)] += n
            if len(total) > KEPT_WORDS:
                yield handed_on()
    yield handed_on()


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the runs of Latin letters in ``docs(doc_id, text)`` with their uses, after made-up slips of the pen.

    Words of at least ``LEAST_LENGTH`` letters and ``LEAST_USES`` uses stay.
    Null texts have none; a missing doc_id reads as ``None``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_USES)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """One row of ``AXES`` counts for each row of code points; 0 is padding."""
    out = np.zeros((len(words), AXES), np.int32)
    rows, columns = np.nonzero(words)
    np.add.at(out, (rows, words[rows, columns] % AXES), 1)
    return out


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.array(words, dtype=f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


@dataclass
class Cut:
    """An inner node: vectors with a count of at most ``at`` on ``axis`` go to ``low``.  Boxes are plain numbers."""

    axis: int
    at: int
    low: Cut | int
    high: Cut | int


def best_cut(vectors: np.ndarray) -> tuple[int, int] | None:
    """The axis and count that halve the vectors best; None if all are equal."""
    best, found = 0, None
    for axis in range(AXES):
        below = np.cumsum(np.bincount(vectors[:, axis]))[:-1]
        even = np.minimum(below, len(vectors) - below)
        if len(even) and even.max() > best:
            best, found = even.max(), (axis, int(even.argmax()))
    return found


def plant(vectors: np.ndarray, depth: int, boxes: Iterator[int]) -> Cut | int:
    """A tree of at most ``depth`` cuts on each way down."""
    cut = best_cut(vectors) if depth > 0 else None
    if cut is None:
        return next(boxes)
    low = vectors[:, cut[0]] <= cut[1]
    return Cut(*cut, plant(vectors[low], depth - 1, boxes), plant(vectors[~low], depth - 1, boxes))


def sides(vectors: np.ndarray, more: np.ndarray, fewer: np.ndarray, axis: int, at: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Who may have near words at or below, then above a cut: row numbers, and the changes by +1 and -1 that they have left."""
    count = vectors[:, axis]
    above = count > at
    low = np.flatnonzero(~above | ((count == at + 1) & (fewer > 0)))
    yield low, more[low], fewer[low] - above[low]
    high = np.flatnonzero(above | ((count == at) & (more > 0)))
    yield high, more[high] - ~above[high], fewer[high]


def reach(tree: Cut | int, vectors: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each box with the rows whose vector, changed by up to ``more`` and ``fewer`` steps, can lie in it."""
    stack = [(tree, np.arange(len(vectors)), np.full(len(vectors), more), np.full(len(vectors), fewer))]
    while stack:
        node, rows, up, down = stack.pop()
        if not len(rows):
            continue
        if not isinstance(node, Cut):
            yield node, rows
            continue
        for child, (kept, u, d) in zip((node.low, node.high), sides(vectors[rows], up, down, node.axis, node.at)):
            stack.append((child, rows[kept], u, d))


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of ``a`` and ``b`` that are one edit apart; ``b`` has as many letters as ``a`` or one more."""
    shape, length = (len(a), len(b)), a.shape[1]
    if length == b.shape[1]:
        other = np.zeros(shape, np.int32)
        for k in range(length):
            other += a[:, k, None] != b[:, k]
        return np.nonzero(other == 1)
    same = np.zeros(shape, np.int32)  # letters that agree from the start, then those from the end
    for order, shift in ((range(length), 0), (range(length - 1, -1, -1), 1)):
        going = np.ones(shape, bool)
        for k in order:
            going &= a[:, k, None] == b[:, k + shift]
            same += going
    return np.nonzero(same >= length)


def near_pairs(seekers: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``seekers`` and ``words`` that are one edit apart, each pair once, by a k-d tree over ``words``."""
    of_seekers, of_words = letter_counts(seekers), letter_counts(words)
    fewer = int(seekers.shape[1] == words.shape[1])
    stack = [(np.arange(len(seekers)), np.full(len(seekers), 1), np.full(len(seekers), fewer), np.arange(len(words)))]
    while stack:
        s, up, down, w = stack.pop()
        if not (len(s) and len(w)):
            continue
        cut = best_cut(of_words[w]) if len(w) > LEAF else None
        if cut:
            low = of_words[w, cut[0]] <= cut[1]
            for (kept, u, d), side in zip(sides(of_seekers[s], up, down, *cut), (low, ~low)):
                stack.append((s[kept], u, d, w[side]))
            continue
        block = max(1, (1 << 22) // len(w))
        for i in range(0, len(s), block):
            a, b = one_letter_apart(seekers[s[i:i + block]], words[w])
            yield s[i + a], w[b]


def _box(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a box and each that looks into it: its number of near words there, and the best of them."""
    here = rows[rows.own]
    found = []
    for _, seekers in rows.groupby(rows.word.str.len()):
        if not len(here):
            break
        pairs = list(near_pairs(code_points(seekers.word.tolist()), code_points(here.word.tolist())))
        a, b = (np.concatenate([np.zeros(0, np.int64), *(p[k] for p in pairs)]) for k in (0, 1))
        ways = [(seekers, a, here, b)]
        if len(seekers.word.iloc[0]) < len(here.word.iloc[0]):  # a longer word does not look for shorter ones itself
            ways.append((here, b, seekers, a))
        for left, i, right, j in ways:
            found.append(pd.DataFrame({"word": left.word.to_numpy()[i], "near": right.word.to_numpy()[j], "near_n": right.n.to_numpy()[j]}))
    if not found:
        return pd.DataFrame({"word": [], "n_near": [], "near": [], "near_n": []})
    found = pd.concat(found).sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    return found.groupby("word", as_index=False).agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for each word of a written table ``words(word, n)`` with near words.

    ``near`` is the near word of most uses, the smallest in code-point order
    on a tie.  A sample of at most about ``SAMPLE_WORDS`` words places the
    boxes' borders; it has no influence on the result.
    """
    sizes = dict(words.groupBy(F.length("word")).count().collect())  # one row for each length
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    sample: dict[int, list[str]] = {}
    for (word,) in words.select("word").sample(share, seed=1).collect():
        sample.setdefault(len(word), []).append(word)
    numbers = iter(range(1 << 62))
    trees = {length: plant(letter_counts(code_points(sample[length])) if length in sample else np.zeros((0, AXES), np.int32),
                           int(np.ceil(np.log2(max(1, n / BOX_WORDS)))), numbers) for length, n in sizes.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for length, rows in frame.groupby(frame.word.str.len()):
                vectors = letter_counts(code_points(rows.word.tolist()))
                own = {box: set(at.tolist()) for box, at in reach(trees[length], vectors, 0, 0)}
                into = [reach(trees[length], vectors, 1, 1), reach(trees[length + 1], vectors, 1, 0) if length + 1 in trees else ()]
                for box, at in chain(*into):
                    part = rows.iloc[at]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), box)), pa.array(part.word, pa.string()), pa.array(part.n, pa.int64()),
                                                      pa.array([i in own.get(box, ()) for i in at.tolist()])], ["box", "word", "n", "own"])

    dealt = words.select("word", "n").mapInArrow(deal, "box long, word string, n long, own boolean")
    found = dealt.groupBy("box").applyInPandas(lambda rows: _box(rows), "word string, n_near long, near string, near_n long")
    best = F.struct((-F.col("near_n")).alias("n"), F.col("near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("b")).select("word", "n_near", "b.near", (-F.col("b.n")).alias("near_n"))


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The usual form of each word of ``words(word, n)``; a word may stand there once, and other columns are ignored.

    Words are near if one inserted, deleted or replaced letter turns one into
    the other.  Returns ``word, form, root, n, n_near, form_n``: ``form`` is the
    near word with most uses, if it has at least ``ratio`` times as many, and
    ``root`` the end of the chain of forms, or the word itself.  Rows with a
    null or empty word or a null ``n`` are left out.
    """
    words = staged(words.select("word", "n").filter("word <> '' AND n IS NOT NULL"), "words")
    near = words.join(near_words(words), "word", "left")
    usual = F.col("near_n") >= ratio * F.col("n")
    out = staged(near.select("word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                             F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    steps = out.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each time twice as far; uses grow ``ratio``-fold on every step, so chains are short
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = staged(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = jumped.select("word", "root")
        if jumped.filter("moved").isEmpty():
            break
    return out.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``."""
    return group_variants(count_words(spark.read.parquet(f"{data_dir}/documents.parquet")))
