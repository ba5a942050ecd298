"""Idempotent appends and merges for tables kept as plain Parquet folders.

Plain Parquet has no UPDATE or MERGE, so appends are anti-joins against the
keys already stored, and merges produce a new version of a (small) dimension
table.  The anti-join only needs the stored partitions the batch touches: the
event store is partitioned by block bucket, and the batch's buckets are listed
first, so that the folders of all others are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BLOCKS = 100_000  # blocks per stored partition (about two weeks of chain time)


def block_bucket(block_number) -> F.Column:
    return (F.col(block_number) / BUCKET_BLOCKS).cast("long") if isinstance(block_number, str) else \
        (block_number / BUCKET_BLOCKS).cast("long")


def first_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of every key within a batch, by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def new_rows(existing: DataFrame | None, batch: DataFrame, keys: list[str], order: list[str],
             unique: bool = False) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet, one per key.

    With ``unique`` the batch is known to hold one row per key already.
    """
    first = batch if unique else first_per_key(batch, keys, order)
    if existing is None:
        return first
    return first.join(in_touched_buckets(existing, batch).select(*keys), keys, "left_anti")


def in_touched_buckets(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows of the block buckets that ``batch`` has rows in.

    A join would send all rows of a bucket to one task.  There is one bucket
    for each ``BUCKET_BLOCKS`` blocks of the chain, so their numbers are listed.
    """
    if "block_bucket" in existing.columns and "block_bucket" in batch.columns:
        touched = [r.block_bucket for r in batch.select("block_bucket").distinct().collect()]
        return existing.filter(F.col("block_bucket").isin(touched))
    return existing


def row_digest(columns: list[str]) -> Column:
    """32 bytes that stand for the values of all ``columns``, nulls included."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


def new_whole_rows(existing: DataFrame | None, batch: DataFrame, columns: list[str]) -> DataFrame:
    """One of each row of ``batch`` whose ``columns`` are not stored yet with the same values.

    For keys as wide as the rows themselves: only digests of the stored rows
    are shuffled, not their payloads.
    """
    batch = batch.withColumn("_digest", row_digest(columns))
    if existing is not None:
        stored = in_touched_buckets(existing, batch).select(row_digest(columns).alias("_digest"))
        batch = batch.join(stored, "_digest", "left_anti")
    return batch.dropDuplicates(["_digest"]).drop("_digest")
