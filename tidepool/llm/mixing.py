"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target divided by its size says how often each of its documents is
wanted, say 1.3 times: once for certain and once more with probability 0.3.
The cube method settles these probabilities.  It takes three undecided documents
at a time and moves their probabilities along the direction that leaves the
expected words and the expected number of documents unchanged, until one of
them reaches 0 or 1.  Cells of documents run side by side and leave two
undecided each, which meet in larger cells.  In a source's last cell some
documents, from long to short, balance words alone, and only the last one is settled
without balance (landing), so the source misses its target by a few words.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .stage import staged
from .words import word_counts

WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2
CELL = 4096


@F.arrow_udf(LongType())
def text_words(texts: pa.Array) -> pa.Array:
    """Number of words in each text; null has none."""
    return pa.array(word_counts(texts), pa.int64())


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source, documents, source_size, target`` from ``sizes(source, size)``.

    Sources in order of their code points, null last, take the weights in turn
    and divide ``share`` times the total size.  No target exceeds ``most``
    times its source; what a full source leaves goes to the others by weight.
    """
    per = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    per = per.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    # With sources ordered by when they fill up, the common level is the first that its own source does not reach.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = per.select("source_size", "weight", level.alias("level")).filter(most * F.col("source_size") / F.col("weight") > F.col("level"))
    reached = levels.agg(F.max("level")).first()[0]
    return per.select("source", "documents", "source_size",
                      F.least(most * F.col("source_size").cast("double"), F.lit(math.inf if reached is None else reached) * F.col("weight")).alias("target"))


def fly(p: np.ndarray, size: np.ndarray, random: np.random.Generator, land: bool) -> np.ndarray:
    """Move probabilities to 0 or 1 keeping the sums of ``p * size`` and of ``p``.

    At most two stay open.  With ``land`` none does: the last 512 at most keep only the sum of ``p * size``,
    and the shortest of them is drawn.
    """
    p = p.astype(float).tolist()
    size = size.astype(float).tolist()
    open_, draws = [], iter(random.random(2 * len(p) + 3).tolist())

    def move(units: list[int], way: tuple[float, ...]) -> list[int]:
        up = min((1 - p[i]) / u if u > 0 else -p[i] / u for i, u in zip(units, way) if u)
        down = min(p[i] / u if u > 0 else (p[i] - 1) / u for i, u in zip(units, way) if u)
        step = up if next(draws) * (up + down) < down else -down
        for i, u in zip(units, way):
            p[i] += step * u
            p[i] = 0.0 if p[i] < 1e-9 else 1.0 if p[i] > 1 - 1e-9 else p[i]
        return [i for i in units if 0 < p[i] < 1]

    spared = len(p) - min(len(p) // 3, 512) if land else len(p)
    for i in range(spared):
        if 0 < p[i] < 1:
            open_.append(i)
        if len(open_) == 3:
            a, b, c = (size[j] for j in open_)
            top = max(a, b, c, 1.0)
            open_ = move(open_, ((b - c) / top, (c - a) / top, (a - b) / top) if a != b or b != c else (1.0, -1.0, 0.0))
    rest, open_ = sorted([*open_, *range(spared, len(p))], key=lambda i: -size[i]) if land else [], [] if land else open_
    for i in rest:
        if 0 < p[i] < 1:
            open_.append(i)
        while len(open_) > 1:
            a, b = (size[j] for j in open_[-2:])
            open_ = open_[:-2] + move(open_[-2:], (b / max(a, b), -a / max(a, b)) if a or b else (1.0, -1.0))
    if land:
        for i in open_:
            p[i] = float(next(draws) < p[i])
    return np.array(p)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, text, source)``.

    Returns ``doc_id, tag, source, size, source_size, target, copies``, where
    ``tag`` is a hash of id and text.  Null and blank texts have size 0.  The
    draw depends on the documents alone, so reruns agree.  Other columns are ignored.
    """
    sizes = staged(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("tag"), "source", text_words(F.col("text").cast("string")).alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, share, most), "targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rows = (sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .drop("s").withColumn("copies", F.floor(wanted).cast("int")).withColumn("p", wanted - F.floor(wanted)))
    most_documents = targets.agg(F.max("documents")).first()[0] or 0
    cells, done = F.ceil(F.col("documents") / CELL), None
    level = 0
    while True:
        land = most_documents <= CELL
        step = staged(_flight(rows.withColumn("cell", F.pmod(F.xxhash64("tag", F.lit(level)), cells)), land, level), "flight")
        settled = step.filter("p IN (0, 1)").withColumn("copies", F.col("copies") + F.col("p").cast("int"))
        done = settled if done is None else done.union(settled)
        if land:
            return done.drop("p", "documents")
        rows = step.filter("p NOT IN (0, 1)")
        most_documents, cells, level = 2 * math.ceil(most_documents / CELL), F.ceil(2 * cells / CELL), level + 1


def _flight(rows: DataFrame, land: bool, level: int) -> DataFrame:
    def cell(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tag", "size"])
        seed = int(group.tag.iloc[0]) & 0xFFFFFFFF
        return group.assign(p=fly(group.p.to_numpy(), group["size"].to_numpy(), np.random.default_rng([seed, level]), land)).drop(columns="cell")
    schema = rows.drop("cell").schema
    return rows.select(*schema.names, "cell").groupBy("source", "cell").applyInPandas(cell, schema)


def apply_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with their own columns."""
    copies = mixed.groupBy("doc_id", "tag").agg(F.sum("copies").cast("int").alias("_copies")).filter("_copies > 0")
    copies = copies.select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "_copies")
    tagged = docs.withColumn("_own", F.xxhash64("doc_id", "text"))
    joined = tagged.join(copies, (F.col("_own") == F.col("_tag")) & F.col("doc_id").eqNullSafe(F.col("_id"))).dropDuplicates(["_tag", "_id"])
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's size and target."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
