"""The oldest exchange design: crawl ingest, liquidity book, share ledger and their analyses.

Its crawl stores decoded events as JSON lines without a log index; re-read
ranges repeat lines, so events are de-duplicated on their full content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hexwords import ZERO_ADDRESS
from .liquidity import forward_fill, running_sum

KNOWN_EVENTS = ["AddLiquidity", "RemoveLiquidity", "Transfer", "TokenPurchase", "EthPurchase", "Approval"]
ROUNDING = 1e-14  # of all amounts moved so far; double sums are no more exact
_ADDRESS = r"^0[xX][0-9a-fA-F]{40}$"


def crawl_events(parsed: DataFrame) -> DataFrame:
    """Distinct events of a parsed crawl, addresses lower-cased (argument values included)."""
    args = F.transform_values("args", lambda k, v: F.when(v.rlike(_ADDRESS), F.lower(v)).otherwise(v))
    df = parsed.select("transaction_hash", "block_number", F.lower("address").alias("address"), "event",
                       args.alias("args"))
    key = ["transaction_hash", "address", "event", "_args_key"]
    return (df.withColumn("_args_key", F.array_sort(F.map_entries("args")))
            .groupBy(*key).agg(F.min("block_number").alias("block_number"), F.first("args").alias("args"))
            .select("transaction_hash", "block_number", "address", "event", "args"))


def event_census(events: DataFrame) -> DataFrame:
    """Events read, distinct providers who added liquidity, events outside the known kinds."""
    return events.agg(F.count("*").alias("events"),
                      F.countDistinct(F.when(F.col("event") == "AddLiquidity",
                                             F.lower(F.col("args")["provider"]))).alias("adding_providers"),
                      F.count_if(~F.col("event").isin(*KNOWN_EVENTS) | F.col("event").isNull()).alias("other_events"))


def _wei(name: str):
    return F.col("args")[name].try_cast("double") / 1e18


def liquidity_book(events: DataFrame) -> DataFrame:
    """Additions positive, removals negative; token and ether amounts in units of 10^18."""
    sign = F.when(F.col("event") == "AddLiquidity", F.lit(1.0)).otherwise(F.lit(-1.0))
    return (events.filter(F.col("event").isin("AddLiquidity", "RemoveLiquidity"))
            .select("transaction_hash", F.col("block_number").alias("block"), "address", "event",
                    F.lower(F.col("args")["provider"]).alias("provider"),
                    (sign * _wei("token_amount")).alias("token_amount"), (sign * _wei("eth_amount")).alias("eth_amount")))


def share_ledger(events: DataFrame) -> DataFrame:
    """Mints credit the receiver, burns debit the sender; holder-to-holder transfers give no row."""
    t = events.filter(F.col("event") == "Transfer")
    frm, to, v = F.lower(F.col("args")["_from"]), F.lower(F.col("args")["_to"]), _wei("_value")
    legs = F.array(F.struct(to.alias("provider"), v.alias("value"), (frm == ZERO_ADDRESS).alias("keep")),
                   F.struct(frm.alias("provider"), (-v).alias("value"), (to == ZERO_ADDRESS).alias("keep")))
    return (t.select("transaction_hash", F.col("block_number").alias("block"), "address", F.inline(legs))
            .filter("keep").drop("keep"))


def combined_ledger(book: DataFrame, ledger: DataFrame) -> DataFrame:
    """Book and ledger stacked by name; amounts missing on one side are 0."""
    b = book.withColumn("source", F.lit("liquidity_book")).withColumn("value", F.lit(0.0))
    s = (ledger.withColumn("source", F.lit("share_ledger")).withColumn("event", F.lit("Transfer"))
         .withColumn("token_amount", F.lit(0.0)).withColumn("eth_amount", F.lit(0.0)))
    cols = ["source", "transaction_hash", "block", "address", "event", "provider", "token_amount", "eth_amount",
            "value"]
    return b.select(cols).unionByName(s.select(cols))


def event_time_shares(ledger: DataFrame) -> DataFrame:
    """Share at a provider's own entry blocks against the exchange's signed running total, unclipped.

    What rounding leaves of a total that comes to nothing counts as 0, which has no share.
    """
    prov = running_sum(ledger.groupBy("address", "provider", "block").agg(F.sum("value").alias("d")),
                       ["address", "provider"], "d", "balance")
    pool = ledger.groupBy("address", "block").agg(F.sum("value").alias("d"), F.sum(F.abs("value")).alias("size"))
    pool = running_sum(running_sum(pool, ["address"], "d", "pool_total"), ["address"], "size", "moved")
    nothing = F.abs("pool_total") <= ROUNDING * F.col("moved")
    pool = pool.select("address", "block", F.when(nothing, 0.0).otherwise(F.col("pool_total")).alias("pool_total"))
    df = prov.join(pool, ["address", "block"])
    share = F.when(F.col("pool_total") != 0, F.col("balance") / F.col("pool_total") * 100.0)
    return df.select("address", "provider", "block", "balance", "pool_total", share.alias("share"))


def provider_delta_map(ledger: DataFrame) -> DataFrame:
    """Per (block, exchange): provider -> summed delta."""
    per = ledger.groupBy("block", "address", "provider").agg(F.sum("value").alias("v"))
    return (per.groupBy("block", "address")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("provider", "v")))).alias("deltas")))


def liquidity_matrix(book: DataFrame, n: int = 3) -> DataFrame:
    """One row per block of the n busiest exchanges: ``x{i}_delta`` and ``x{i}_liquidity`` per exchange."""
    top = (book.groupBy("address").count().orderBy(F.desc("count"), "address").limit(n)
           .withColumn("i", F.row_number().over(Window.orderBy(F.desc("count"), "address"))).select("address", "i"))
    rows = book.join(top, "address")
    per = rows.groupBy("i", "block").agg(F.sum("eth_amount").alias("delta"))
    blocks = rows.select("block").distinct()
    grid = blocks.select("block", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i"))
    g = running_sum(grid.join(per, ["i", "block"], "left").withColumn("delta", F.coalesce("delta", F.lit(0.0))),
                    ["i"], "delta", "liquidity")
    wide = g.groupBy("block").pivot("i", list(range(1, n + 1))).agg(F.first("delta").alias("delta"),
                                                                   F.first("liquidity").alias("liquidity"))
    cols = ["block"]
    for i in range(1, n + 1):
        cols += [F.coalesce(F.col(f"{i}_delta"), F.lit(0.0)).alias(f"x{i}_delta"),
                 F.coalesce(F.col(f"{i}_liquidity"), F.lit(0.0)).alias(f"x{i}_liquidity")]
    return wide.select(*cols)


def neighborhood_fill(ledger: DataFrame, step: int = 100, bucket_blocks: int = 10_000) -> DataFrame:
    """Copy each row to blocks -step..+step around it (null before it), forward-fill per exchange, then 0.

    Copies are ordered by block, source block, provider and transaction hash;
    overlapping copies are all kept.
    """
    offs = F.sequence(F.lit(-step), F.lit(step))
    copies = ledger.select("address", F.col("block").alias("source_block"), "provider", "transaction_hash",
                           "value", F.explode(offs).alias("o"))
    copies = copies.select("address", (F.col("source_block") + F.col("o")).alias("block"), "source_block",
                           "provider", "transaction_hash",
                           F.when(F.col("o") >= 0, F.col("value")).alias("value"))
    copies = copies.withColumn("_bkt", F.floor(F.col("block") / bucket_blocks))
    filled = forward_fill(copies, ["address"], ["block", "source_block", "provider", "transaction_hash"], "value",
                          "_bkt")
    return filled.select("address", "block", "source_block", "provider", "transaction_hash",
                         F.coalesce("value", F.lit(0.0)).alias("value"))


def exchange_symbols(events: DataFrame, names: DataFrame) -> DataFrame:
    """Exchange -> token (earliest NewExchange wins) -> the token's symbol and name."""
    ne = events.filter(F.col("event") == "NewExchange").select(
        F.lower(F.col("args")["exchange"]).alias("exchange"), F.lower(F.col("args")["token"]).alias("token"),
        "block_number", "transaction_hash")
    first = (ne.filter(F.col("exchange").isNotNull()).groupBy("exchange")
             .agg(F.min_by("token", F.struct("block_number", "transaction_hash", "token")).alias("token")))
    piv = (names.groupBy(F.col("target").alias("token"))
           .agg(F.max(F.when(F.col("method") == "symbol", F.col("text_value"))).alias("symbol"),
                F.max(F.when(F.col("method") == "name", F.col("text_value"))).alias("name")))
    return first.join(piv, "token", "left").select("exchange", "token", "symbol", "name")
