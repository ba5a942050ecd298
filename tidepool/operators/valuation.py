"""Worth in one common token: token prices, what pools hold and trade, traders, and liquidity providers' returns.

Amounts are raw integers of a token's smallest unit.  They are added up exactly
where they are of one token, and as doubles once they are priced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bigsum
from .graph import staged
from .reserves import POOL_FLOWS, chain_order, net_flows

PRICE_SCHEMA = "token string, hops int, via_pool string, price_raw double"


def last_roots(swaps: DataFrame) -> DataFrame:
    """``pair_address, root``: square root of the raw token1 per raw token0, from each pool's last swap that has one."""
    roots = swaps.withColumn("root", F.col("sqrt_price_x96").cast("double") / F.lit(2.0 ** 96)).filter("root > 0")
    return roots.groupBy("pair_address").agg(F.max_by("root", chain_order()).alias("root"))


def pool_rates(swaps: DataFrame, syncs: DataFrame) -> DataFrame:
    """``pair_address, rate``: the last raw token1 per raw token0 of pools (by swaps) and pairs (by reserves)."""
    held = [F.col(f"reserve{i}").cast("double") for i in (0, 1)]
    pairs = (syncs.filter((held[0] > 0) & (held[1] > 0)).groupBy("pair_address")
             .agg(F.max_by(held[1] / held[0], chain_order()).alias("rate")))
    return last_roots(swaps).select("pair_address", (F.col("root") * F.col("root")).alias("rate")).unionByName(pairs)


def pool_tokens(meta: DataFrame) -> DataFrame:
    """``pair_address, token, decimals``: one row for each known token of a pool."""
    tokens = F.array(*[F.struct(F.col(f"token{i}_address").alias("token"), F.col(f"token{i}_decimals").alias("decimals")) for i in (0, 1)])
    return meta.select("pair_address", F.inline(tokens)).filter("token IS NOT NULL").distinct()


def commonest_token(meta: DataFrame) -> str | None:
    """The token that most pools trade; the smallest address on a tie."""
    pools = pool_tokens(meta).groupBy("token").agg(F.countDistinct("pair_address").alias("pools"))
    top = pools.orderBy(F.desc("pools"), "token").first()
    return top.token if top else None


def token_prices(meta: DataFrame, table: Callable[[str], DataFrame], quote_token: str | None = None) -> DataFrame:
    """What each token is worth in ``quote_token``, through the fewest pools between them.

    Without ``quote_token`` it is the commonest token.  Among pools equally near,
    the one with most swaps gives the price.  One step is run for each further
    hop, over tokens priced in the step before; what is priced is written out
    between steps.  Tokens without a way to the common one have no row.
    """
    spark = meta.sparkSession
    quote = quote_token.lower() if quote_token else commonest_token(meta)
    if quote is None:
        return spark.createDataFrame([], PRICE_SCHEMA + ", price double")
    swaps = table("pool_swap").select("pair_address").union(table("pair_swap").select("pair_address"))
    ends = F.array(F.struct(F.col("token0_address").alias("token"), F.col("token1_address").alias("other"), F.col("rate").alias("worth")),
                   F.struct(F.col("token1_address").alias("token"), F.col("token0_address").alias("other"), (1 / F.col("rate")).alias("worth")))
    links = staged(meta.join(pool_rates(table("pool_swap"), table("pair_sync")), "pair_address")
                   .join(swaps.groupBy("pair_address").agg(F.count("*").alias("swaps")), "pair_address", "left").fillna(0, ["swaps"])
                   .select("pair_address", "swaps", F.inline(ends)).filter("token <> other"), "token-links")

    priced = spark.createDataFrame([(quote, 0, None, 1.0)], PRICE_SCHEMA)
    hops, found = 0, True
    while found:
        near = priced.filter(F.col("hops") == hops).select(F.col("token").alias("other"), F.col("price_raw").alias("_price"))
        hops += 1
        best = F.min_by(F.struct(F.col("pair_address").alias("via_pool"), (F.col("worth") * F.col("_price")).alias("price_raw")),
                        F.struct(-F.col("swaps"), "pair_address"))
        step = (links.join(near, "other").join(priced, "token", "left_anti").groupBy("token").agg(best.alias("b"))
                .select("token", F.lit(hops).alias("hops"), "b.via_pool", "b.price_raw"))
        priced = staged(priced.unionByName(step), "token-prices")
        found = not priced.filter(F.col("hops") == hops).isEmpty()

    decimals = pool_tokens(meta).groupBy("token").agg(F.max("decimals").alias("decimals"))
    common = decimals.filter(F.col("token") == quote).first()
    shift = F.col("decimals") - F.lit(common.decimals if common else None).cast("int")
    return priced.join(decimals, "token", "left").select(*priced.columns, (F.col("price_raw") * F.pow(F.lit(10.0), shift)).alias("price"))


def pool_prices(meta: DataFrame, prices: DataFrame) -> DataFrame:
    """``pair_address, price0, price1``: the prices of each pool's tokens, null where there is none."""
    out = meta.select("pair_address", "token0_address", "token1_address")
    for i in (0, 1):
        out = out.join(prices.select(F.col("token").alias(f"token{i}_address"), F.col("price_raw").alias(f"price{i}")), f"token{i}_address", "left")
    return out.select("pair_address", "price0", "price1")


def paid_in(pool_swaps: DataFrame, pair_swaps: DataFrame) -> DataFrame:
    """Every swap of both designs with the raw amounts that the trader paid in, ``in0`` and ``in1``."""
    columns = ["transaction_hash", "block_number", "pair_address"]
    signed = [F.when(F.col(f"amount{i}_raw").startswith("-"), "0").otherwise(F.coalesce(f"amount{i}_raw", F.lit("0"))).alias(f"in{i}") for i in (0, 1)]
    return pool_swaps.select(*columns, *signed).union(pair_swaps.select(*columns, "amount0_in", "amount1_in"))


def _worth(amount0: str, amount1: str) -> Column:
    return F.col(amount0).cast("double") * F.col("price0") + F.col(amount1).cast("double") * F.col("price1")


def ranked(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: each row's place in ``order``, from 1; sorted in ranges, so no task holds all rows."""
    parts = staged(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    offsets = parts.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parts.withColumn("_place", place).join(offsets, "_part").withColumn(out, F.col("_before") + F.col("_place")).drop("_part", "_place", "_before")


def pool_value_report(meta: DataFrame, table: Callable[[str], DataFrame], prices: DataFrame) -> DataFrame:
    """Per pool, the worth of what it holds and of what was traded there, ranked by the first.

    Pools hold the balance of their events, at least 0; pairs hold their last
    reserves.  Pools with a token that has no price are listed without values.
    """
    left = [F.when(F.col(f"amount{i}").startswith("-"), "0").otherwise(F.col(f"amount{i}")).alias(f"held{i}") for i in (0, 1)]
    last = table("pair_sync").groupBy("pair_address").agg(F.max_by(F.struct("reserve0", "reserve1"), chain_order()).alias("r"))
    held = net_flows(table, POOL_FLOWS).select("pair_address", *left).union(last.select("pair_address", "r.reserve0", "r.reserve1"))
    traded = bigsum.exact_sums(paid_in(table("pool_swap"), table("pair_swap")), ["pair_address"], {"in0": "in0", "in1": "in1"})
    values = (pool_prices(meta, prices).join(held, "pair_address", "left").join(traded, "pair_address", "left")
              .fillna("0", ["held0", "held1", "in0", "in1"])
              .select("pair_address", _worth("held0", "held1").alias("value_held"), _worth("in0", "in1").alias("value_traded")))
    placed = ranked(values, [F.desc_nulls_last("value_held"), F.asc("pair_address")], "value_rank")
    return placed.withColumn("value_rank", F.when(F.col("value_held").isNotNull(), F.col("value_rank")))


def trader_report(meta: DataFrame, swaps: DataFrame, prices: DataFrame, txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per sender of transactions with swaps: how much they traded, where, and what they paid for gas.

    ``swaps`` is ``paid_in`` of both designs.  They are first added up for each
    transaction, so its gas counts once.
    """
    priced = swaps.join(pool_prices(meta, prices), "pair_address", "left")
    amounts = [F.col(f"in{i}").cast("double") for i in (0, 1)]
    value = sum(F.coalesce(amounts[i] * F.col(f"price{i}"), F.lit(0.0)) for i in (0, 1))
    unpriced = ((amounts[0] > 0) & F.col("price0").isNull()) | ((amounts[1] > 0) & F.col("price1").isNull())
    by_tx = priced.groupBy("transaction_hash").agg(
        F.count("*").alias("n"), F.min("block_number").alias("first"), F.max("block_number").alias("last"), F.sum(value).alias("value"),
        F.count_if(unpriced).alias("unpriced"), F.collect_set("pair_address").alias("pools"))
    gas = (F.col("gas_used").cast("decimal(19,0)") * F.col("effective_gas_price").cast("decimal(19,0)")).cast("string")
    sent = staged(by_tx.join(txs.select(F.col("hash").alias("transaction_hash"), F.lower("from_address").alias("trader")), "transaction_hash")
                  .join(receipts.select("transaction_hash", gas.alias("gas"), F.lit(True).alias("receipt")), "transaction_hash", "left"), "trades")
    totals = bigsum.exact_sums(sent, ["trader"], {"gas_wei": "gas"}, F.count("*").alias("transactions"), F.sum("n").alias("swaps"),
                               F.min("first").alias("first_block"), F.max("last").alias("last_block"), F.sum("value").alias("value_traded"),
                               F.sum("unpriced").alias("unpriced_swaps"), F.count_if(F.col("receipt").isNull()).alias("missing_receipts"))
    pools = sent.select("trader", F.explode("pools").alias("pool")).distinct().groupBy("trader").agg(F.count("*").alias("pools"))
    return totals.join(pools, "trader").select("trader", "transactions", "swaps", "pools", "first_block", "last_block", "value_traded",
                                               "unpriced_swaps", "gas_wei", "missing_receipts")


def provider_returns(positions: DataFrame, swaps: DataFrame) -> DataFrame:
    """Per pool and owner, the worth of their positions and withdrawals now against that of the tokens they deposited.

    Worth is in raw token1 at the pool's last price.  ``positions`` is
    ``liquidity_positions``.  Positions with negative liquidity (their start
    is missing) or without ticks between their borders are only counted.
    """
    root, liquidity = F.col("root"), F.col("liquidity").cast("double")
    low, high = [F.pow(F.lit(1.0001), F.col(c) / 2) for c in ("tick_lower", "tick_upper")]
    inside = F.least(F.greatest(root, low), high)
    out = [F.greatest(F.col(f"collected{i}").cast("double"), F.col(f"withdrawn{i}").cast("double")) for i in (0, 1)]
    price = root * root
    now = (liquidity * (1 / inside - 1 / high) + out[0]) * price + liquidity * (inside - low) + out[1]
    kept = F.col("deposited0").cast("double") * price + F.col("deposited1").cast("double")
    sound = ~F.col("liquidity").startswith("-") & (F.col("tick_lower") < F.col("tick_upper"))

    def total(value: Column) -> Column:
        return F.when(F.max("root").isNotNull(), F.coalesce(F.sum(F.when(F.col("sound"), value)), F.lit(0.0)))

    sums = (positions.withColumn("sound", F.coalesce(sound, F.lit(False))).join(last_roots(swaps), "pair_address", "left")
            .groupBy("pair_address", "owner").agg(F.count_if("sound").alias("positions"), F.count_if(~F.col("sound")).alias("skipped"),
                                                  total(now).alias("value_now"), total(kept).alias("value_if_kept")))
    return sums.withColumn("ratio", F.when(F.col("value_if_kept") != 0, F.col("value_now") / F.col("value_if_kept")))
