"""Enrichment and market analytics: scaling, block times, symbols, volume, price, state.

Each fact table is aggregated on its own before any join, so a pool's volume
is never multiplied by its number of mints or burns, and the joins that
follow are between per-pool rows.  Dimension joins (metadata per pool) are
left to AQE, which broadcasts them when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import hexwords as hx
from ..functions.text import fee_percent, pair_name, pair_name_per_side
from .route import DEFAULT_DECIMALS

# Amount columns scaled per table: (raw column, scaled column, token side or
# None for LP shares, which always have 18 decimals, absolute-value column).
SCALED_COLUMNS = {
    "pool_swap": [("amount0_raw", "amount0", 0, "abs_amount0"), ("amount1_raw", "amount1", 1, "abs_amount1")],
    "pool_mint": [("amount0_raw", "amount0", 0, "abs_amount0"), ("amount1_raw", "amount1", 1, "abs_amount1")],
    "pool_burn": [("amount0_raw", "amount0", 0, "abs_amount0"), ("amount1_raw", "amount1", 1, "abs_amount1")],
    "pool_collect": [("amount0_raw", "amount0", 0, "abs_amount0"), ("amount1_raw", "amount1", 1, "abs_amount1")],
    "pool_flash": [("amount0_raw", "amount0", 0, None), ("amount1_raw", "amount1", 1, None),
                   ("paid0_raw", "paid0", 0, None), ("paid1_raw", "paid1", 1, None)],
    "pool_transfer": [("value_raw", "value", None, "abs_value")],
    "pair_transfer": [("value", "value_normalized", None, None)],
    "pair_swap": [("amount0_in", "amount0_in_normalized", 0, None), ("amount1_in", "amount1_in_normalized", 1, None),
                  ("amount0_out", "amount0_out_normalized", 0, None),
                  ("amount1_out", "amount1_out_normalized", 1, None)],
    "pair_mint": [("amount0", "amount0_normalized", 0, None), ("amount1", "amount1_normalized", 1, None)],
    "pair_burn": [("amount0", "amount0_normalized", 0, None), ("amount1", "amount1_normalized", 1, None)],
    "pair_sync": [("reserve0", "reserve0_normalized", 0, None), ("reserve1", "reserve1_normalized", 1, None)],
}


def _decimals(meta: DataFrame) -> DataFrame:
    return meta.select("pair_address", F.col("token0_decimals").alias("_d0"), F.col("token1_decimals").alias("_d1"))


def normalize_amounts(facts: DataFrame, meta: DataFrame, table: str) -> DataFrame:
    """Scale a fact table's raw amounts by its pool's real token decimals.

    Applies only where both decimals are known; other rows keep their ingest
    values, or where ingest left none (pairs) get the default of 18 decimals.
    LP-share amounts use 18.  Adds ``normalized``.
    """
    spec = SCALED_COLUMNS[table]
    df = facts.join(_decimals(meta), "pair_address", "left")
    known = F.col("_d0").isNotNull() & F.col("_d1").isNotNull()
    for raw, out, side, abs_col in spec:
        d = F.lit(18) if side is None else F.col(f"_d{side}")
        new = hx.scaled(F.col(raw), d)
        if table.startswith("pool_"):
            new = F.coalesce(new, F.lit(0.0))
        df = df.withColumn(out, F.when(known, new).otherwise(
            F.coalesce(F.col(out), hx.scaled(F.col(raw), DEFAULT_DECIMALS))))
        if abs_col:
            df = df.withColumn(abs_col, F.abs(F.col(out)))
    return df.withColumn("normalized", known).drop("_d0", "_d1")


def attach_block_time(facts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Fill null ``block_timestamp`` from block headers; unmatched rows stay null."""
    b = blocks.select("block_number", F.col("block_timestamp").alias("_ts"))
    df = facts.join(b, "block_number", "left")
    return df.withColumn("block_timestamp", F.coalesce("block_timestamp", "_ts")).drop("_ts")


def attach_symbols(swaps: DataFrame, meta: DataFrame) -> DataFrame:
    """Where both symbols are missing and the pool is known, set both from the metadata."""
    m = meta.select("pair_address", F.col("token0_symbol").alias("_s0"), F.col("token1_symbol").alias("_s1"),
                    F.lit(True).alias("_known"))
    df = swaps.join(m, "pair_address", "left")
    fill = F.col("_known") & F.col("token0_symbol").isNull() & F.col("token1_symbol").isNull()
    # one projection: the condition must see both symbols as they came
    return df.withColumns({f"token{i}_symbol": F.when(fill, F.col(f"_s{i}")).otherwise(F.col(f"token{i}_symbol")) for i in (0, 1)}
                          ).drop("_s0", "_s1", "_known")


def pair_swap_volumes(pair_swaps: DataFrame) -> DataFrame:
    """Pair swaps as (pair_address, block_number, abs_amount0, abs_amount1): in + out per side."""
    v0 = F.abs(F.col("amount0_in_normalized")) + F.abs(F.col("amount0_out_normalized"))
    v1 = F.abs(F.col("amount1_in_normalized")) + F.abs(F.col("amount1_out_normalized"))
    return pair_swaps.select("pair_address", "transaction_hash", "block_number",
                             v0.alias("abs_amount0"), v1.alias("abs_amount1"))


def pool_summary(meta: DataFrame, swaps: DataFrame, activity: DataFrame) -> DataFrame:
    """Per metadata row: symbols, decimals, fee, distinct active transactions, volumes, swap block span.

    ``swaps``: (pair_address, block_number, abs_amount0, abs_amount1) of both
    designs; ``activity``: (pair_address, transaction_hash) of swaps, mints and
    burns.  Each is aggregated on its own before the join.
    """
    vol = (swaps.groupBy("pair_address")
           .agg(F.sum("abs_amount0").alias("volume_token0"), F.sum("abs_amount1").alias("volume_token1"),
                F.min("block_number").alias("first_swap_block"), F.max("block_number").alias("last_swap_block")))
    txs = activity.groupBy("pair_address").agg(F.countDistinct("transaction_hash").alias("total_swaps"))
    df = meta.join(txs, "pair_address", "left").join(vol, "pair_address", "left")
    return df.select("pair_address", "token0_symbol", "token1_symbol", "token0_decimals", "token1_decimals",
                     "fee_tier", F.coalesce("total_swaps", F.lit(0)).cast("long").alias("total_swaps"),
                     "volume_token0", "volume_token1", "first_swap_block", "last_swap_block")


def pool_current_state(swaps: DataFrame) -> DataFrame:
    """Per pool with swaps: the last swap's root price, tick, liquidity and block; row count; volumes."""
    last = F.max_by(F.struct("sqrt_price_x96", "tick", "liquidity", "block_number"),
                    F.struct("block_number", "log_index"))
    return (swaps.groupBy("pair_address")
            .agg(last.alias("l"), F.count("*").alias("total_swaps"),
                 F.sum("abs_amount0").alias("volume_token0"), F.sum("abs_amount1").alias("volume_token1"))
            .select("pair_address", "l.sqrt_price_x96", "l.tick", "l.liquidity",
                    F.col("l.block_number").alias("last_block"), "total_swaps", "volume_token0", "volume_token1"))


def utc_day(timestamp: str) -> Column:
    """UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def daily_volume(swaps: DataFrame) -> DataFrame:
    """Token0 volume and swap count per pool and UTC day (null day for untimed swaps)."""
    return (swaps.groupBy("pair_address", utc_day("block_timestamp").alias("day"))
            .agg(F.sum("abs_amount0").alias("volume"), F.count("*").alias("swaps")))


def fee_income(swaps: DataFrame, flashes: DataFrame, meta: DataFrame) -> DataFrame:
    """Fees that providers earned per pool, UTC day and token, from scaled and timed swaps and flash loans.

    A swap pays ``fee_tier`` millionths of the token that comes in; a flash loan
    pays what is returned on top.  Both fees are null while the pool's tier is unknown.
    """
    day = utc_day("block_timestamp").alias("day")
    zero, one = F.lit(0.0), F.lit(1)
    events = (swaps.select("pair_address", day, F.greatest("amount0", zero).alias("in0"), F.greatest("amount1", zero).alias("in1"),
                           zero.alias("paid0"), zero.alias("paid1"), one.alias("swap"))
              .union(flashes.select("pair_address", day, zero, zero, "paid0", "paid1", F.lit(0))))
    sums = events.groupBy("pair_address", "day").agg(*[F.sum(c).alias(c) for c in ("in0", "in1", "paid0", "paid1")],
                                                     F.sum("swap").alias("swaps"), F.sum(1 - F.col("swap")).alias("flashes"))
    fees = [(F.col(f"in{i}") * F.col("fee_tier") / 1_000_000 + F.col(f"paid{i}")).alias(f"fees_token{i}") for i in (0, 1)]
    return (sums.join(meta.select("pair_address", "fee_tier"), "pair_address", "left")
            .select("pair_address", "day", *fees, "swaps", "flashes"))


def price_candles(swaps: DataFrame) -> DataFrame:
    """First, highest, lowest and last price per pool and UTC hour, with swap count and volume, from scaled and timed swaps."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("block_timestamp") / 3600) * 3600)
    order = F.struct("block_number", "log_index", "transaction_hash")
    priced = swaps.withColumn("price", hx.price_from_sqrt(F.col("sqrt_price_x96"))).filter("price IS NOT NULL")
    return priced.groupBy("pair_address", hour.alias("hour")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count("*").alias("swaps"), F.sum("abs_amount0").alias("volume"))


def price_series(swaps: DataFrame, meta: DataFrame) -> DataFrame:
    """Per swap: time, raw price from the square root, and a decimal-adjusted price."""
    m = _decimals(meta)
    df = swaps.join(m, "pair_address", "left")
    adj = F.col("price") * F.pow(F.lit(10.0), (F.col("_d0") - F.col("_d1")).cast("double"))
    return df.select("transaction_hash", "log_index", "pair_address", "block_number", "block_timestamp",
                     hx.price_from_sqrt(F.col("sqrt_price_x96")).alias("price"),
                     "_d0", "_d1").select(
        "transaction_hash", "log_index", "pair_address", "block_number", "block_timestamp", "price",
        F.when(F.col("_d0").isNotNull() & F.col("_d1").isNotNull(), adj).alias("price_adjusted"))


def top_pools_by_volume(summary: DataFrame, k: int = 20) -> DataFrame:
    """Top-k pools by token0 volume with rank, pair name and fee percent."""
    top = (summary.filter((F.col("volume_token0") > 0) & F.col("token0_symbol").isNotNull())
           .orderBy(F.desc("volume_token0"), "pair_address").limit(k))
    w = Window.orderBy(F.desc("volume_token0"), "pair_address")
    return top.select(F.row_number().over(w).alias("rank"), "pair_address",
                      pair_name_per_side(F.col("token0_symbol"), F.col("token1_symbol")).alias("pair_name"),
                      fee_percent(F.col("fee_tier")).alias("fee_pct"), "volume_token0", "total_swaps")


def top_pairs_by_volume(swaps: DataFrame, meta: DataFrame, k: int = 100) -> DataFrame:
    """Top-k symbol pairs by token0 volume; pools of the same symbols merge across fee tiers."""
    per_pool = swaps.groupBy("pair_address").agg(F.sum("abs_amount0").alias("v"))
    df = per_pool.join(meta.select("pair_address", "token0_symbol", "token1_symbol"), "pair_address")
    return (df.groupBy("token0_symbol", "token1_symbol")
            .agg(F.sum("v").alias("volume"), F.countDistinct("pair_address").alias("pools"))
            .orderBy(F.desc("volume"), "token0_symbol", "token1_symbol").limit(k))


def most_active_pairs(swaps: DataFrame, meta: DataFrame, k: int = 10) -> DataFrame:
    """Top-k pools by swap count with ``SYM0/SYM1`` names (Unknown when incomplete)."""
    cnt = swaps.groupBy("pair_address").agg(F.count("*").alias("swaps"))
    top = cnt.orderBy(F.desc("swaps"), "pair_address").limit(k)
    m = meta.select("pair_address", "token0_symbol", "token1_symbol")
    return (top.join(m, "pair_address", "left")
            .select("pair_address", pair_name(F.col("token0_symbol"), F.col("token1_symbol")).alias("name"),
                    "swaps"))


def recent_swaps(swaps: DataFrame, k: int = 1000) -> DataFrame:
    """The newest k swaps that have a block timestamp."""
    return (swaps.filter(F.col("block_timestamp").isNotNull())
            .orderBy(F.desc("block_number"), F.desc("log_index")).limit(k)
            .select("transaction_hash", "log_index", "block_number", "block_timestamp", "pair_address",
                    "amount0_raw", "amount1_raw"))


def column_completeness(swaps: DataFrame) -> DataFrame:
    """Row count and non-null counts of the swap table's raw, scaled, absolute and price columns."""
    return swaps.agg(F.count("*").alias("rows"), F.count("amount0_raw").alias("amount0_raw"),
                     F.count("amount0").alias("amount0"), F.count("abs_amount0").alias("abs_amount0"),
                     F.count("price_token0_token1").alias("price_token0_token1"))
