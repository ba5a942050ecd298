"""A folder of Parquet tables that jobs append to idempotently.

Two kinds of table live under ``<root>``:

* event tables, ``<root>/<name>``, append-only and partitioned by
  ``block_bucket``.  Every append carries a ``batch_id`` so the number of rows
  a batch added can be read back from what was actually written.
* versioned tables (dimensions, summaries, enriched copies),
  ``<root>/<name>/v=<version>``, replaced as a whole.  A new version is written
  beside the current one and only then made current by adding a numbered line to
  the small ``_current`` folder, so a plan never overwrites a path it is reading
  and a reader always sees a whole version.

One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators.route import emitter_column
from ..operators.store import block_bucket, new_rows, new_whole_rows

T = TypeVar("T")


NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")  # no folder yet, or one without data files


def _if_written(read: Callable[[], T]) -> T | None:
    """What ``read`` returns, or None when there is nothing to read yet; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in NOT_WRITTEN:
            raise
        return None


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """An append-only table, or None when nothing was written yet."""
        return _if_written(lambda: self.spark.read.parquet(self.path(name)))

    def append_new(self, name: str, batch: DataFrame, keys: list[str], order: list[str] | None = None,
                   block_col: str | None = "block_number", unique: bool = False, count: bool = True,
                   whole_rows: bool = False) -> int | None:
        """Append rows whose key is not stored yet; returns how many were added (0 for a replay).

        ``unique`` says the batch already has one row per key, which saves the
        in-batch de-duplication shuffle.  With ``count=False`` the read-back
        count job is skipped and None is returned.  ``whole_rows`` is for keys
        that make up the whole row: they are compared by digest.
        """
        batch_id = uuid.uuid4().hex
        if block_col is not None and "block_bucket" not in batch.columns:
            batch = batch.withColumn("block_bucket", block_bucket(block_col))
        existing = self.read(name)
        if existing is not None:
            existing = existing.drop("batch_id")
        rows = (new_whole_rows(existing, batch, keys) if whole_rows else
                new_rows(existing, batch, keys, order or keys, unique=unique)).withColumn("batch_id", F.lit(batch_id))
        if block_col is not None:  # a bucket's rows meet before the write, or every task would add a file to every bucket
            rows = rows.hint("rebalance", F.col("block_bucket"))
        writer = rows.write.mode("append")
        if block_col is not None:
            writer = writer.partitionBy("block_bucket")
        writer.parquet(self.path(name))
        if not count:
            return None
        written = self.read(name)
        # batch_id is constant per file, so the filter skips every older file by its statistics
        return 0 if written is None else written.filter(F.col("batch_id") == batch_id).count()

    # -- versioned tables ---------------------------------------------------

    def _pointer(self, name: str) -> str:
        return f"{self.path(name)}/_current"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it, read back."""
        number = int((self.current_version(name) or "0").split("-")[0]) + 1
        version = f"{number:012d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(f"{self.path(name)}/v={version}")
        (self.spark.createDataFrame([(version,)], "version string").coalesce(1)
         .write.mode("append").text(self._pointer(name)))
        return self.current(name)

    def current_version(self, name: str) -> str | None:
        newest = _if_written(lambda: self.spark.read.text(self._pointer(name)).agg(F.max("value")).first())
        return None if newest is None else newest[0]

    def current(self, name: str) -> DataFrame | None:
        """The current version of a versioned table, or None."""
        v = self.current_version(name)
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/v={v}")


SUPERSEDED = "superseded"  # stored events that lost their log key to another stored event


def read_events(store: TableStore, name: str) -> DataFrame | None:
    """An event table without the events that lost their key, or None when nothing was written yet."""
    df, lost = store.read(name), store.read(SUPERSEDED)
    if df is None or lost is None:
        return df
    keys = ["transaction_hash", "log_index", "block_number", emitter_column(name)]
    lost = lost.filter(F.col("event_table") == name).withColumnRenamed("emitter", emitter_column(name))
    return df.join(lost.select(*keys), keys, "left_anti")


def stored_table(store: TableStore, name: str, template: DataFrame) -> DataFrame:
    """An event table as stored, or an empty frame shaped like ``template`` when none was written."""
    df = read_events(store, name)
    if df is None:
        return template.limit(0)
    return df.select(*template.columns)
