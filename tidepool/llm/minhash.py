"""Near-duplicate documents by one-permutation MinHash.

Every 5-word shingle of a document is hashed once.  The hash range is cut into
``ROWS`` bins for each band, each holding its smallest hash; an empty bin borrows from
a full one that a fixed random probe sequence picks (optimal densification).
Documents that agree on a band of bins share a bucket, and a bucket yields a
star of candidate edges around its smallest member, never all its pairs.

Candidate stars connect into clusters.  Within a cluster the full shingle sets
are compared, in tiles of bounded size, and only a spanning forest of the
confirmed links leaves a tile.  So no link between different texts is lost to a
star's centre, and the links' components are exact for all candidates.  At the
similarity threshold a pair misses every band with a probability of about 2e-6.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stage import components, staged
from .words import mix, shingle_sets

ROWS = 6
BANDS = {85: 30, 80: 45}  # by the lowest similarity in percent that they find
SIMILARITY = 85  # percent
TILE_DOCS, TILE_SHINGLES = 768, 4 << 20
_SLOTS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


@cache
def _bins(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower edges of ``n`` bins of the hash range, and the bins that each one probes when it is empty."""
    edges = np.array([(i << 64) // n for i in range(n)], np.uint64)
    return edges, (mix(np.arange(512 * n, dtype=np.uint64)) % np.uint64(n)).astype(np.int64).reshape(512, n)


def signature(hashes: np.ndarray, bands: int = BANDS[SIMILARITY]) -> np.ndarray:
    """Band keys of one sorted, distinct, non-empty shingle set."""
    edges, probes = _bins(bands * ROWS)
    at = np.searchsorted(hashes, edges)
    full = at < np.append(at[1:], len(hashes))
    bins = np.where(full, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
    for rows in (slice(0, 16), slice(16, 512)):
        if (empty := np.flatnonzero(~full)).size:
            source = probes[rows, empty]
            hit = (at < np.append(at[1:], len(hashes)))[source]
            first = hit.argmax(axis=0)
            found = hit[first, np.arange(len(empty))]
            bins[empty[found]] = bins[source[first, np.arange(len(empty))][found]]
            full[empty[found]] = True
    bins[~full] = hashes[0]
    keys = (bins.reshape(bands, ROWS) * _SLOTS).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], least: int, n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for s in shingle_sets(batch["text"]):
            sizes.append(len(s))
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
            bands.append(signature(s, n_bands) if len(s) >= least else None)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                          pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list = []
        for i, s in enumerate(shingle_sets(batch["text"])):
            rows.append(s.view(np.int64))
            if len(rows) == 256 or i == len(batch) - 1:
                part = batch.slice(i + 1 - len(rows), len(rows))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["cluster"], pa.array(map(len, rows), pa.int64()),
                                                  pa.array(rows, pa.list_(pa.int64()))], ["doc_id", "cluster", "size", "hashes"])
                rows = []


def linked(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among some documents; ``sides`` 0 and 1 meet each other only, 2 meets all."""
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[column] > 1
    row, column = row[shared], np.cumsum(uses > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, (lo, lo + 8192))
        m = np.zeros((len(sets), int(column[b - 1]) - lo + 1), np.float32)
        m[row[a:b], column[a:b] - lo] = 1
        common += m @ m.T
    common = common.astype(np.int64)
    link = 100 * common >= similarity * (sizes[:, None] + sizes[None, :] - common)
    link &= (sides[:, None] != sides[None, :]) | (sides[:, None] == 2)
    left, out = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if left[root]:
            left[root], reached = False, [root]
            while reached:
                new = np.flatnonzero(link[reached.pop()] & left)
                left[new] = False
                reached.extend(new)
                out.extend((int(ids[root]), int(ids[x])) for x in new)
    return out


def _links(batches: Iterator[pd.DataFrame], similarity: int) -> Iterator[pd.DataFrame]:
    """Compare the documents of each tile; the rows come sorted by tile, and a tile may span batches."""
    def compare(rows: list[pd.DataFrame]) -> pd.DataFrame:
        tile = pd.concat(rows)
        edges = linked(tile.doc_id.to_numpy(), tile.side.to_numpy(), list(tile.hashes), similarity) if len(tile) > 1 else []
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    kept: list[pd.DataFrame] = []
    for batch in batches:
        out = []
        for tile, rows in batch.groupby("tile", sort=False):
            if kept and kept[0].tile.iloc[0] != tile:
                out.append(compare(kept))
                kept = []
            kept.append(rows)
        if out:
            yield pd.concat(out)
    if kept:
        yield compare(kept)


def _tiles(members: DataFrame, similarity: int) -> DataFrame:
    """Give each member its tiles: every pair of a cluster whose sizes allow a link meets in one of them.

    A cluster that fits is one tile.  A larger one is cut by set size into
    classes, of which only equal and adjacent ones can hold links, and a class
    into chunks by a hash.
    """
    cls = F.floor(F.log(F.col("size").cast("double")) / -math.log(similarity / 100 - 0.01)).cast("int")
    totals = (members.groupBy("cluster", cls.alias("cls")).agg(F.count("*").alias("n"), F.sum("size").alias("s")))
    whole = totals.groupBy("cluster").agg((F.sum("n") <= TILE_DOCS).alias("a"), (F.sum("s") <= TILE_SHINGLES).alias("b"))
    chunks = (totals.join(whole, "cluster")
              .select("cluster", "cls", (F.col("a") & F.col("b")).alias("whole"),
                      F.ceil(F.greatest(2 * F.col("n") / TILE_DOCS, 2 * F.col("s") / TILE_SHINGLES)).cast("int").alias("own")))
    above = chunks.select("cluster", (F.col("cls") - 1).alias("cls"), F.col("own").alias("up"))
    below = chunks.select("cluster", (F.col("cls") + 1).alias("cls"), F.col("own").alias("down"))
    plan = chunks.join(above, ["cluster", "cls"], "left").join(below, ["cluster", "cls"], "left")
    tile = """CASE WHEN whole THEN array(struct(cast(cluster as string) AS tile, 2 AS side)) ELSE concat(
        transform(sequence(0, own - 1), j -> struct(concat_ws(':', cluster, cls, least(c, j), cls, greatest(c, j)) AS tile,
            CASE WHEN c = j THEN 2 WHEN c < j THEN 0 ELSE 1 END AS side)),
        transform(filter(sequence(0, coalesce(up, 0)), j -> j > 0), j -> struct(concat_ws(':', cluster, cls, c, cls + 1, j - 1) AS tile, 0 AS side)),
        transform(filter(sequence(0, coalesce(down, 0)), j -> j > 0), j -> struct(concat_ws(':', cluster, cls - 1, j - 1, cls, c) AS tile, 1 AS side))) END"""
    return (members.withColumn("cls", cls).join(plan, ["cluster", "cls"])
            .withColumn("c", F.pmod(F.xxhash64("doc_id"), F.col("own")).cast("int"))
            .select("doc_id", "hashes", F.explode(F.expr(tile)).alias("t"))
            .select("t.tile", "t.side", "doc_id", "hashes"))


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Near-duplicate class of every document of ``docs(doc_id, text)``.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the shingle
    set, the smallest doc_id that links of at least ``similarity`` percent
    reach, and whether that is the document itself.  Null, empty and blank
    texts have no shingles and stand alone; equal sets always link.  Rows
    repeated under one doc_id belong to one class.  A row without doc_id
    stands alone, with a null component, and is kept.  Other columns are ignored.
    """
    if not min(BANDS) <= similarity <= 100:
        raise ValueError(f"the bands are laid out for similarities of {min(BANDS)} to 100 percent")
    n_bands = BANDS[max(least for least in BANDS if least <= similarity)]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    least = math.ceil(similarity / (100 - similarity)) if similarity < 100 else 1 << 62  # smaller sets link only if equal
    sketches = staged(docs.mapInArrow(lambda b: _sketches(b, least, n_bands), "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    named = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = staged(named.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "firsts")

    keyed = (named.filter("bands IS NOT NULL").join(firsts.withColumnRenamed("first_id", "doc_id"), ["digest", "doc_id"], "left_semi")
             .select("doc_id", F.explode("bands").alias("bucket")))
    stars = keyed.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("other")).filter("centre < other")
    clusters = components(keyed.join(stars, "bucket").filter("doc_id > centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")))

    members = staged(docs.join(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
                     .select("doc_id", "text", "cluster").mapInArrow(_sets, "doc_id long, cluster long, size long, hashes array<long>"), "sets")
    tiles = _tiles(members, similarity).repartition("tile").sortWithinPartitions("tile")
    links = tiles.mapInPandas(lambda b: _links(b, similarity), "a long, b long")
    classes = components(links)

    by_text = firsts.join(classes, firsts.first_id == classes.node, "left").select("digest", F.coalesce("component", "first_id").alias("component"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(by_text, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component"))
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
                    F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each near-duplicate class, with all its columns; rows without doc_id all stay."""
    dropped = near_duplicates(docs, similarity).filter("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    named = docs.join(dropped, docs.doc_id == F.col("_dropped"), "left_anti").filter("doc_id IS NOT NULL")
    return named.dropDuplicates(["doc_id"]).union(docs.filter("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
