"""Exact top-k inner products by norm buckets.

Vectors are sorted by length and packed into blocks, so a block knows its longest
vector.  For a query whose k-th best product so far is t, a vector of the block can
only do as well if its cosine with the query is at least t over both lengths.  Above
1 the whole block is skipped (length pruning).  A high bound leaves narrow ranges for
the vector's coordinates where the query is largest, and only vectors within them are
multiplied (coordinate pruning).  Otherwise all products of the block are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .stage import staged

BLOCK, QUERY_BLOCK, BLOCKS_PER_TASK = 2048, 2048, 4
NARROW, FOCUS = 0.8, 4  # cosine from which coordinates prune, and how many of them are looked at
_PACKED = "block long, longest double, ids binary, width int, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch], size: int, ordinal: int) -> Iterator[pa.RecordBatch]:
    ids: list[int] = []
    rows: list[np.ndarray] = []

    def block() -> pa.RecordBatch:
        width = max(map(len, rows))
        m = np.zeros((len(rows), width))
        for r, v in enumerate(rows):
            m[r, :len(v)] = v
        order = np.argsort(ids)
        longest = float(np.sqrt((m * m).sum(axis=1)).max())
        return pa.RecordBatch.from_arrays([pa.array([ordinal + count]), pa.array([longest]), pa.array([np.array(ids, np.int64)[order].tobytes()], pa.binary()),
                                           pa.array([width], pa.int32()), pa.array([m[order].tobytes()], pa.binary())], ["block", "longest", "ids", "width", "vectors"])

    count = 0
    for batch in batches:
        for i, v in zip(batch["vec_id"].to_pylist(), batch["vector"]):
            ids.append(i)
            rows.append(v.values.to_numpy(zero_copy_only=False))
            if len(ids) == size:
                yield block()
                ids, rows, count = [], [], count + 1
    if ids:
        yield block()


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors(vec_id, vector)`` in blocks of similar length, numbered without gaps from 0."""
    order = [F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)").desc(), F.col("vec_id")]
    blocks = staged(vectors.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "vector")
                    .mapInArrow(lambda b: _pack(b, size, TaskContext.get().partitionId() << 32), _PACKED), "vector-blocks")
    numbers = blocks.select("block", (F.row_number().over(Window.orderBy(F.desc("longest"), "block")) - 1).alias("n"))
    return staged(blocks.join(numbers, "block").drop("block"), "vector-blocks")


def _matrix(row: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    m = np.frombuffer(row.vectors).reshape(-1, row.width)
    return np.frombuffer(row.ids, np.int64), np.pad(m, ((0, 0), (0, width - row.width)))


_integers = np.frompyfunc(int, 1, 1)  # Python's integers, exact at any size


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number rows, in the smallest type that holds them."""
    bound = np.sqrt((a * a).sum(axis=1).max() * (b * b).sum(axis=1).max())
    if bound < 1 << 24:
        return a.astype(np.float32) @ b.astype(np.float32).T
    return a @ b.T if bound < 1 << 53 else _integers(a).dot(_integers(b).T)


def search(queries: pd.DataFrame, blocks: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of some blocks for each query, ties to smaller ids."""
    width = max([*queries.width, *blocks.width])
    found = []
    for _, packed_queries in queries.iterrows():
        query_ids, q = _matrix(packed_queries, width)
        q_length = np.sqrt((q * q).sum(axis=1))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q)
        least = np.full(len(q), -np.inf)
        for _, block in blocks.sort_values("longest", ascending=False).iterrows():
            ids, v = _matrix(block, width)
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = np.nan_to_num(least / (q_length * block.longest), nan=-1.0, neginf=-1.0)
            open_ = cosine <= 1 + 1e-9
            narrow = np.flatnonzero(open_ & (cosine >= NARROW))
            wide = np.flatnonzero(open_ & (cosine < NARROW))
            hits = []
            if len(narrow):
                length = np.sqrt((v * v).sum(axis=1))
                unit = v / np.where(length, length, 1)[:, None]
                for i in narrow:
                    keep, u, c = np.ones(len(v), bool), q[i] / q_length[i], min(1.0, cosine[i])
                    for f in np.argsort(-np.abs(u))[:FOCUS]:
                        spread = np.sqrt((1 - c * c) * max(0.0, 1 - u[f] * u[f])) + 1e-6
                        keep &= (unit[:, f] >= u[f] * c - spread) if u[f] >= 0 else (unit[:, f] <= u[f] * c + spread)
                    at = np.flatnonzero(keep)
                    if len(at):
                        hits.append((i, at, _products(q[i:i + 1], v[at])[0]))
            for a in range(0, len(wide), 256):
                rows = wide[a:a + 256]
                products = _products(q[rows], v)
                hits += [(i, at, p[at]) for i, p in zip(rows, products) for at in (np.flatnonzero(p >= least[i]),)]
            for i, at, score in hits:
                other = ids[at] != query_ids[i]
                score = np.concatenate([best[i][0], score[other].astype(np.int64)])
                near = np.concatenate([best[i][1], ids[at][other]])
                top = np.lexsort((near, -score))[:k]
                best[i] = score[top], near[top]
                if len(top) == k:
                    least[i] = np.nextafter(float(best[i][0][-1]), -np.inf)  # not above the score, which may have more digits
        counts = [len(b[0]) for b in best]
        found.append(pd.DataFrame({"query_id": np.repeat(query_ids, counts), "vec_id": np.concatenate([b[1] for b in best]), "score": np.concatenate([b[0] for b in best])}))
    return pd.concat(found)


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, itself left out.

    Both have ``vec_id, vector`` with whole numbers in ``vector`` (array<double>).
    Returns ``query_id, rank, vec_id, score``; equal scores go to smaller ids.
    Shorter vectors count as padded with zeros.
    """
    asked, blocks = packed(queries, QUERY_BLOCK), packed(vectors, BLOCK)
    groups = -(-blocks.count() // BLOCKS_PER_TASK)
    n_asked = asked.count()
    if not groups or not n_asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Every block of queries meets every group of blocks: the stated queries against all vectors.
    left = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumnRenamed("n", "asked")
    right = blocks.withColumn("part", F.pmod("n", F.lit(groups))).withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1)))).drop("n")
    tops = (left.groupBy("asked", "part").cogroup(right.groupBy("asked", "part"))
            .applyInPandas(lambda q, b: search(q, b, k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return tops.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` best partners of each embedding whose id ``every`` divides, by products of coordinates in 64ths.

    Vectors with missing or non-finite components, or without id, take no part;
    of several under one id the smallest counts.  An empty vector counts as zero.
    """
    vectors = (spark.read.parquet(f"{data_dir}/embeddings.parquet").filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
               .select("vec_id", F.expr("if(size(embedding) = 0, array(0D), cast(embedding AS array<double>))").alias("e"))
               .filter("forall(e, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
               .select(F.col("vec_id").cast("long").alias("vec_id"), F.expr("transform(e, x -> double(floor(64 * x)))").alias("vector"))
               .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    vectors = staged(vectors, "vectors")
    return top_products(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
