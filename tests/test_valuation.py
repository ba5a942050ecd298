"""Reserves, prices, values, traders and returns against plain computations on made-up events."""

from __future__ import annotations

import random

import pytest
from tidepool.operators import liquidity, valuation

BIG = 2 ** 200
ENVELOPE = "transaction_hash string, log_index int, block_number long, pair_address string, "
SCHEMAS = {
    "pool_mint": "amount0_raw string, amount1_raw string", "pool_collect": "amount0_raw string, amount1_raw string",
    "pool_swap": "amount0_raw string, amount1_raw string, sqrt_price_x96 string", "pool_flash": "paid0_raw string, paid1_raw string",
    "pair_mint": "amount0 string, amount1 string", "pair_burn": "amount0 string, amount1 string", "pair_sync": "reserve0 string, reserve1 string",
    "pair_swap": "amount0_in string, amount1_in string, amount0_out string, amount1_out string",
}
META = "pair_address string, token0_address string, token1_address string, token0_decimals int, token1_decimals int"


def tables(spark, **rows):
    """Event tables by name; a row is (transaction, log index, block, pool, amounts...)."""
    frames = {name: spark.createDataFrame([(*r[:4], *map(str, r[4:])) for r in rows.get(name, [])], ENVELOPE + columns)
              for name, columns in SCHEMAS.items()}
    return frames.__getitem__


def market(spark):
    """Pool p (a, b), pairs q (b, c) and r (b, c), pool s (x, y) apart from the others, and pool t without events."""
    meta = spark.createDataFrame([("p", "a", "b", 6, 8), ("q", "b", "c", 8, None), ("r", "c", "b", None, 8), ("s", "x", "y", 1, 1), ("t", "b", None, 8, None)], META)
    return meta, tables(
        spark,
        pool_mint=[("m", 0, 1, "p", 10, BIG)],
        pool_swap=[("u", 1, 5, "p", -4, 9, 2 ** 97), ("u", 2, 5, "p", 3, -1, 0), ("v", 0, 4, "p", 1, 0, 2 ** 96), ("w", 0, 4, "s", 1, -1, 2 ** 96)],
        pool_flash=[("f", 0, 6, "p", 2, 0)], pool_collect=[("k", 0, 7, "p", 20, 5)],
        pair_mint=[("m", 5, 1, "q", 100, 50)], pair_burn=[("n", 5, 9, "q", 7, 0)],
        pair_swap=[("v", 3, 4, "q", 5, 0, 0, 2), ("z", 0, 8, "q", 0, 6, 1, 0), ("z", 1, 8, "r", 0, 6, 1, 0)],
        pair_sync=[("m", 4, 1, "q", 100, 50), ("z", 0, 8, "q", 100, 400), ("z", 1, 8, "q", 0, 7), ("z", 2, 8, "r", 1, 1)])


def test_prices_by_fewest_pools(spark):
    meta, table = market(spark)
    got = {r.token: tuple(r)[1:] for r in valuation.token_prices(meta, table).collect()}
    # b is in four pools; p gives 4 b for an a; q has more swaps than r and gives 4 c for a b
    assert got == {"b": (0, None, 1.0, 1.0), "a": (1, "p", 4.0, pytest.approx(0.04)), "c": (1, "q", 0.25, None)}
    far = {r.token: tuple(r)[1:4] for r in valuation.token_prices(meta, table, "A").collect()}
    assert far == {"a": (0, None, 1.0), "b": (1, "p", 0.25), "c": (2, "q", 0.0625)}
    assert [tuple(r) for r in valuation.token_prices(meta, table, "unknown").collect()] == [("unknown", 0, None, 1.0, None)]
    assert valuation.token_prices(meta.limit(0), table).count() == 0


def test_values_and_ranks(spark):
    meta, table = market(spark)
    got = {r.pair_address: tuple(r)[1:] for r in valuation.pool_value_report(meta, table, valuation.token_prices(meta, table)).collect()}
    assert got == {"p": (float(BIG), 4 * 4.0 + 9.0, 1), "q": (7 * 0.25, 5.0 + 6 * 0.25, 2), "r": (1.25, 6.0, 3), "s": (None, None, None), "t": (None, None, None)}


def test_ranks_over_ranges(spark):
    values = [random.Random(3).choice([None, 1.0, 2.0, 5.5]) for _ in range(300)]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double").repartition(7)
    from pyspark.sql import functions as F
    got = {r.id: r.place for r in valuation.ranked(frame, [F.desc_nulls_last("v"), F.asc("id")], "place").collect()}
    order = sorted(range(300), key=lambda i: (values[i] is None, -(values[i] or 0), i))
    assert got == {i: n for n, i in enumerate(order, 1)}


def test_traders(spark):
    meta, table = market(spark)
    txs = spark.createDataFrame([("u", "0xA"), ("v", "0xa"), ("w", "0xb"), ("idle", "0xc")], "hash string, from_address string")
    gas = 2 ** 62
    receipts = spark.createDataFrame([("u", gas, gas), ("v", gas, gas), ("idle", 1, 1)], "transaction_hash string, gas_used long, effective_gas_price long")
    swaps = valuation.paid_in(table("pool_swap"), table("pair_swap"))
    got = {r.trader: tuple(r)[1:] for r in valuation.trader_report(meta, swaps, valuation.token_prices(meta, table), txs, receipts).collect()}
    assert got == {"0xa": (2, 4, 2, 4, 5, 9 + 3 * 4.0 + 4.0 + 5, 0, str(2 * gas * gas), 0), "0xb": (1, 1, 1, 4, 4, 0.0, 1, "0", 1)}


def test_returns_of_providers(spark):
    columns = ["liquidity", "deposited0", "deposited1", "withdrawn0", "withdrawn1", "collected0", "collected1"]
    rows = [("p", "o", -100, 100, 1000, 5, 5, 1, 0, 0, 2), ("p", "o", 200, 300, 1000, 5, 0, 0, 0, 0, 0), ("p", "o", 9, 9, 10, 9, 9, 9, 9, 9, 9),
            ("p", "n", 0, 10, -1, 9, 9, 9, 9, 9, 9), ("idle", "o", 0, 10, 1, 1, 1, 0, 0, 0, 0)]
    positions = spark.createDataFrame([(*r[:4], *map(str, r[4:])) for r in rows], "pair_address string, owner string, tick_lower int, tick_upper int, " +
                                      ", ".join(f"{c} string" for c in columns))
    swaps = tables(spark, pool_swap=[("a", 0, 1, "p", 1, 1, 2 ** 97), ("a", 0, 2, "p", 1, 1, 2 ** 96), ("a", 0, 3, "p", 1, 1, 0)])("pool_swap")
    a, b, c, d = (1.0001 ** (t / 2) for t in (-100, 100, 200, 300))
    now, kept = 1000 * (1 - 1 / b) + 1000 * (1 - a) + 1 + 2 + 1000 * (1 / c - 1 / d), 15.0
    got = {(r.pair_address, r.owner): tuple(r)[2:] for r in valuation.provider_returns(positions, swaps).collect()}
    assert got == {("p", "o"): (2, 1, pytest.approx(now), kept, pytest.approx(now / kept)), ("p", "n"): (0, 1, 0.0, 0.0, None),
                   ("idle", "o"): (1, 0, None, None, None)}
