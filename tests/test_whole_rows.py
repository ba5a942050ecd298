"""Appends whose key is the whole row.  All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators.store import BUCKET_BLOCKS, block_bucket, in_touched_buckets
from tidepool.plans.store import TableStore
from tidepool.session import scratch_dir

COLUMNS = ["transaction_hash", "block_number", "topics", "data"]
SCHEMA = "transaction_hash string, block_number long, topics array<string>, data string"


def test_whole_rows_are_stored_once_and_compared_by_digest(spark):
    store = TableStore(spark, scratch_dir(spark, "whole-rows"))
    first = [("0xa", 1, ["x", "y"], "0x1"), ("0xa", 1, ["x", "y"], "0x1"), ("0xa", 1, ["x,y"], "0x1"), ("0xb", 1, None, "")]
    later = [*first, ("0xb", 1, None, None), ("0xc", 900_000, ["x"], "0x1")]
    added = [store.append_new("logs", spark.createDataFrame(rows, SCHEMA), COLUMNS, whole_rows=True) for rows in (first, later, later)]
    assert added == [3, 2, 0]
    stored = [tuple(r) for r in store.read("logs").select(*COLUMNS).collect()]
    assert sorted(stored, key=str) == sorted(later[1:], key=str)


def test_an_append_writes_few_files_and_reads_only_its_buckets(spark):
    """The files of an append grow with the buckets, not with buckets times tasks; stored rows are not shuffled by bucket."""
    store = TableStore(spark, scratch_dir(spark, "few-files"))
    logs = spark.range(0, 4_000, 1, 20).select(F.col("id").cast("string").alias("transaction_hash"),
                                               (F.col("id") % 5 * BUCKET_BLOCKS).alias("block_number"))
    assert store.append_new("logs", logs, ["transaction_hash"], unique=True) == 4_000
    assert len(store.read("logs").inputFiles()) <= 10
    one = logs.filter("block_number = 0").withColumn("block_bucket", block_bucket("block_number"))
    read = in_touched_buckets(store.read("logs"), one)
    assert read.count() == 800 and "Exchange" not in read._jdf.queryExecution().executedPlan().toString()
