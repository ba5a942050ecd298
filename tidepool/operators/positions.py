"""Liquidity of the current pool design: depth by tick, and the positions that provide it.

Liquidity is a 128-bit integer and its sums can exceed 38 digits, so it is
added up in limbs (``functions.bigsum``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bigsum
from .liquidity import next_value

TICKS = 50_000  # ticks in one window; a busy pool is spread over a task for each
AMOUNTS = ["liquidity", "deposited0", "deposited1", "withdrawn0", "withdrawn1", "collected0", "collected1"]


def last_ticks(swaps: DataFrame) -> DataFrame:
    """``pair_address, tick``: the tick of each pool's last swap in chain order."""
    return swaps.groupBy("pair_address").agg(F.max_by("tick", F.struct("block_number", "log_index", "transaction_hash")).alias("tick"))


def liquidity_profile(mints: DataFrame, burns: DataFrame, swaps: DataFrame) -> DataFrame:
    """Each pool's runs of ticks with the same non-zero liquidity, and whether the current price lies there.

    A position changes the liquidity at its two border ticks only, so the sums are taken
    over borders.  Borders where the changes cancel out are dropped first, which
    joins equal neighbours.
    """
    columns = ["pair_address", "tick_lower", "tick_upper"]
    changes = (mints.select(*columns, F.col("amount_raw").alias("up"), bigsum.minus(F.col("amount_raw")).alias("down"))
               .union(burns.select(*columns, bigsum.minus(F.col("amount_raw")), "amount_raw")).filter("tick_lower < tick_upper"))
    sides = [F.struct(F.col(tick).alias("tick"), F.col(change).alias("change")) for tick, change in (("tick_lower", "up"), ("tick_upper", "down"))]
    borders = changes.select("pair_address", F.inline(F.array(*sides)))
    steps = bigsum.exact_sums(borders, ["pair_address", "tick"], {"change": "change"}).filter("change <> '0'")
    runs = next_value(bigsum.running_text(steps, ["pair_address"], "tick", TICKS, "change", "liquidity"), ["pair_address"], "tick", "tick_to", order="tick", span=TICKS)
    price = last_ticks(swaps).withColumnRenamed("tick", "_price")
    holds = (F.col("tick") <= F.col("_price")) & (F.col("_price") < F.col("tick_to"))
    return (runs.filter("liquidity <> '0'").join(price, "pair_address", "left")
            .select("pair_address", F.col("tick").alias("tick_from"), "tick_to", "liquidity", holds.alias("holds_price")))


def liquidity_positions(mints: DataFrame, burns: DataFrame, collects: DataFrame, swaps: DataFrame) -> DataFrame:
    """Liquidity, deposits, withdrawals and collections of every position, and its share of the liquidity in range."""
    position = ["pair_address", "owner", "tick_lower", "tick_upper"]

    def rows(df: DataFrame, **amounts: F.Column) -> DataFrame:
        return df.select(*position, *[amounts.get(name, F.lit("0")).alias(name) for name in AMOUNTS])

    raw0, raw1 = F.col("amount0_raw"), F.col("amount1_raw")
    events = (rows(mints, liquidity=F.col("amount_raw"), deposited0=raw0, deposited1=raw1)
              .union(rows(burns, liquidity=bigsum.minus(F.col("amount_raw")), withdrawn0=raw0, withdrawn1=raw1))
              .union(rows(collects, collected0=raw0, collected1=raw1)))
    held = bigsum.exact_sums(events, position, {name: name for name in AMOUNTS}).join(last_ticks(swaps), "pair_address", "left")
    held = held.withColumn("in_range", (F.col("tick_lower") <= F.col("tick")) & (F.col("tick") < F.col("tick_upper")))
    active = F.col("in_range") & ~F.col("liquidity").startswith("-") & (F.col("liquidity") != "0")
    totals = bigsum.exact_sums(held.filter(active), ["pair_address"], {"total": "liquidity"})
    share = F.when(active, F.col("liquidity").cast("double") / F.col("total").cast("double") * 100)
    return held.join(totals, "pair_address", "left").select(*position, *AMOUNTS, "in_range", share.alias("share_pct"))
