"""Completeness and bookkeeping jobs: table counts, missing blocks, scan coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import route as R
from ..session import scratch_dir
from .store import TableStore
from .warehouse import Warehouse

SPAN_START_BLOCK = 22_400_000
SPAN_END_BLOCK = 22_615_999
CHUNK_BLOCKS = 10_000


# Reference SQL (DuckDB, raw tables as views) for the list form of missing_blocks.
MISSING_BLOCKS_SQL = """
SELECT DISTINCT l.block_number
FROM chain_logs l
WHERE NOT l.removed
  AND NOT EXISTS (SELECT 1 FROM chain_blocks b WHERE b.block_number = l.block_number)
"""


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event table and their total, completed ranges, pools and blocks, as (name, value)."""
    w = Warehouse.open(spark, data_dir)
    names = R.POOL_TABLES + R.PAIR_TABLES
    counts = (w.stored.filter(F.col("event_table").isin(*names)).groupBy(F.col("event_table").alias("name"))
              .agg(F.count("*").alias("value")))
    all_names = spark.createDataFrame([(n,) for n in names], "name string")
    per_table = all_names.join(counts, "name", "left").select("name", F.coalesce("value", F.lit(0)).alias("value"))
    total = per_table.agg(F.lit("total_events").alias("name"), F.sum("value").alias("value"))
    ranges = w.raw.scan_ranges.filter(F.col("status") == "completed").agg(
        F.lit("completed_ranges").alias("name"), F.count("*").alias("value"))
    pools = w.pool_metadata.agg(F.lit("pools").alias("name"), F.count("*").alias("value"))
    blocks = w.raw.chain_blocks.agg(F.lit("blocks").alias("name"), F.count("*").alias("value"))
    out = per_table
    for part in (total, ranges, pools, blocks):
        out = out.unionByName(part)
    return out.select("name", F.col("value").cast("long").alias("value"))


def missing_blocks(spark: SparkSession, data_dir: str, start: int | None = None,
                   end: int | None = None) -> DataFrame:
    """Blocks that logs refer to (or, with a range, every block in it) that have no header."""
    w = Warehouse.open(spark, data_dir)
    if start is not None and end is not None:
        wanted = spark.range(start, end + 1).select(F.col("id").alias("block_number"))
    else:
        wanted = (w.raw.chain_logs.filter(~F.coalesce(F.col("removed"), F.lit(False)))
                  .select("block_number").distinct())
    return wanted.join(w.raw.chain_blocks.select("block_number"), "block_number", "left_anti")


def chunk_grid(pools: DataFrame, first: F.Column, last_block: F.Column | int, start: int = SPAN_START_BLOCK,
               chunk: int = CHUNK_BLOCKS) -> DataFrame:
    """One row per (pool, chunk) from the pool's first chunk to the chunk holding ``last_block``.

    ``first`` is the first block to cover for the pool; chunk ends are clipped
    to ``last_block``.  Each pool's chunks come from ``sequence``, not a join.
    """
    last = last_block if isinstance(last_block, F.Column) else F.lit(last_block)
    first_chunk = F.lit(start) + F.floor((first - F.lit(start)) / chunk) * chunk
    df = pools.withColumn("start_block", F.explode(F.sequence(first_chunk.cast("long"), last.cast("long"),
                                                              F.lit(chunk).cast("long"))))
    return df.withColumn("end_block", F.least(F.col("start_block") + (chunk - 1), last.cast("long")))


def coverage_gaps(spark: SparkSession, data_dir: str, start: int = SPAN_START_BLOCK, end: int = SPAN_END_BLOCK,
                  chunk: int = CHUNK_BLOCKS) -> DataFrame:
    """Chunks in which some active pool has no exactly matching completed scan, with those pools sorted."""
    from .ingest import active_pools
    w = Warehouse.open(spark, data_dir)
    grid = chunk_grid(active_pools(spark, data_dir), F.lit(start), end, start, chunk)
    done = (w.raw.scan_ranges.filter(F.col("status") == "completed")
            .select(F.lower("pair_address").alias("pair_address"), "start_block", "end_block").distinct())
    missing = grid.join(done, ["pair_address", "start_block", "end_block"], "left_anti")
    return (missing.groupBy("start_block", "end_block")
            .agg(F.array_sort(F.collect_list("pair_address")).alias("pools")))


def coverage_ledger(w: Warehouse, start: int = SPAN_START_BLOCK, chunk: int = CHUNK_BLOCKS,
                    logs: DataFrame | None = None) -> DataFrame:
    """Events found per (pool, chunk) from each pool's first event to the head, zeros included.

    ``logs`` are the warehouse's unique logs where a job has already written them down.
    """
    head = w.raw.chain_logs.agg(F.max("block_number")).scalar()
    pools = w.contracts.select(F.col("address").alias("pair_address"))
    ev = ((w.unique_logs if logs is None else logs).filter(F.col("decoded"))
          .join(pools.withColumnRenamed("pair_address", "address"), "address", "left_semi")
          .select(F.col("address").alias("pair_address"), "block_number", "transaction_hash", "log_index"))
    firsts = ev.groupBy("pair_address").agg(F.min("block_number").alias("first"))
    grid = chunk_grid(firsts, F.col("first"), head, start, chunk).drop("first")
    counted = (ev.withColumn("start_block", F.lit(start) + F.floor((F.col("block_number") - start) / chunk) * chunk)
               .groupBy("pair_address", "start_block").agg(F.count("*").alias("events_found")))
    return (grid.join(counted, ["pair_address", "start_block"], "left")
            .select("pair_address", "start_block", "end_block", F.lit("completed").alias("status"),
                    F.coalesce("events_found", F.lit(0)).cast("long").alias("events_found")))



def empty_runs(ledger: DataFrame) -> DataFrame:
    """Runs of consecutive chunks without events that lie between two chunks with events, per pool.

    Only chunks with events enter the window, and a pool has at most
    (chain length / chunk size) of them, so a busy pool does not widen it.
    A run spans from the block after one active chunk to the block before the
    next; ``empty_chunks`` counts the chunks in it.
    """
    active = ledger.filter(F.col("events_found") > 0).select("pair_address", "start_block", "end_block")
    order = Window.partitionBy("pair_address").orderBy("start_block")
    size = F.col("end_block") - F.col("start_block") + 1
    return (active.select("pair_address", "end_block", size.alias("size"),
                          F.lead("start_block").over(order).alias("next_start"))
            .filter(F.col("next_start") > F.col("end_block") + 1)
            .select("pair_address", (F.col("end_block") + 1).alias("gap_start"),
                    (F.col("next_start") - 1).alias("gap_end"),
                    ((F.col("next_start") - F.col("end_block") - 1) / F.col("size")).cast("long").alias("empty_chunks")))


def pool_event_gaps(spark: SparkSession, data_dir: str, start: int = SPAN_START_BLOCK,
                    chunk: int = CHUNK_BLOCKS) -> DataFrame:
    """Stretches of empty chunks between active chunks of each pool, where a rescan is worth aiming."""
    return empty_runs(coverage_ledger(Warehouse.open(spark, data_dir), start, chunk))

def merge_coverage(ledger: DataFrame, scans: DataFrame) -> DataFrame:
    """New coverage rows replace the ledger's rows of the same range; other rows stay, repeats collapsed."""
    keys = ["pair_address", "start_block", "end_block"]
    old = (scans.withColumn("pair_address", F.lower("pair_address")).groupBy(*keys)
           .agg(F.max("status").alias("status"), F.max("events_found").alias("events_found")))
    return old.join(ledger.select(*keys), keys, "left_anti").unionByName(ledger.select(*keys, "status",
                                                                                       "events_found"))


def coverage_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record events per pool and chunk, merged into the scan-progress ledger.

    The ledger is written as ``scan_ranges`` in ``out_dir`` (by default a new
    scratch folder) and returned as stored.
    """
    w = Warehouse.open(spark, data_dir)
    store = TableStore(spark, out_dir or scratch_dir(spark, "coverage"))
    return store.replace("scan_ranges", merge_coverage(coverage_ledger(w), w.raw.scan_ranges))
