"""Positions, depth, fees, candles and owner groups against plain computations on made-up events."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from tidepool.functions.hexwords import ZERO_ADDRESS
from tidepool.operators import market as M
from tidepool.operators import owners, positions

BIG = 2 ** 128 - 1


def events(spark, seed: int):
    """Mints, burns and collects of two pools; three swaps of one of them."""
    rng = random.Random(seed)
    rows = {"mint": [], "burn": [], "collect": []}
    for _ in range(120):
        low, high = rng.choice([-60, -20, 0, 20, 60]), rng.choice([-40, -20, 0, 20, 60])
        amount = rng.choice([0, 1, 5, BIG, BIG, 10 ** 38])
        rows[rng.choice(list(rows))].append((rng.choice("pq"), rng.choice("ab"), low, high, str(amount), str(amount * 2), str(3)))
    schema = "pair_address string, owner string, tick_lower int, tick_upper int, amount_raw string, amount0_raw string, amount1_raw string"
    swaps = [("p", 5, 1, "x", 20), ("p", 5, 1, "y", 0), ("p", 4, 9, "z", 60)]
    return rows, [spark.createDataFrame(r, schema) for r in rows.values()], spark.createDataFrame(
        swaps, "pair_address string, block_number long, log_index int, transaction_hash string, tick int")


@pytest.mark.parametrize("span", [positions.TICKS, 30])
def test_profile_by_tick(spark, monkeypatch, span):
    monkeypatch.setattr(positions, "TICKS", span)
    rows, (mints, burns, _), swaps = events(spark, 1)
    depth: dict[tuple, int] = defaultdict(int)
    for sign, name in ((1, "mint"), (-1, "burn")):
        for pool, _, low, high, amount, *_ in rows[name]:
            for tick in range(low, high):
                depth[pool, tick] += sign * int(amount)
    got = positions.liquidity_profile(mints, burns, swaps).collect()
    assert {(r.pair_address, t): int(r.liquidity) for r in got for t in range(r.tick_from, r.tick_to)} == {k: v for k, v in depth.items() if v}
    ends = {(r.pair_address, r.tick_to): r.liquidity for r in got}
    assert all(ends.get((r.pair_address, r.tick_from)) != r.liquidity for r in got)
    assert all(r.holds_price == (r.tick_from <= 0 < r.tick_to if r.pair_address == "p" else None) for r in got)
    assert max(len(r.liquidity) for r in got) > 38


def test_positions(spark):
    rows, (mints, burns, collects), swaps = events(spark, 2)
    want: dict[tuple, list[int]] = defaultdict(lambda: [0] * 7)
    for name, places in (("mint", (0, 1, 2)), ("burn", (0, 3, 4)), ("collect", (None, 5, 6))):
        for *key, amount, amount0, amount1 in rows[name]:
            for place, v in zip(places, (amount, amount0, amount1)):
                if place is not None:
                    want[tuple(key)][place] += int(v) * (-1 if name == "burn" and place == 0 else 1)
    got = positions.liquidity_positions(mints, burns, collects, swaps).collect()
    assert {tuple(r[:4]): [int(v) for v in r[4:11]] for r in got} == want
    total = sum(v[0] for k, v in want.items() if k[0] == "p" and k[2] <= 0 < k[3] and v[0] > 0)
    for r in got:
        inside = r.tick_lower <= 0 < r.tick_upper if r.pair_address == "p" else None
        assert r.in_range == inside
        assert r.share_pct == (pytest.approx(100 * int(r.liquidity) / total) if inside and int(r.liquidity) > 0 else None)


def test_owner_groups(spark):
    """Chains of transfers in both directions, across pairs; contracts, the zero address and empty transfers link nobody."""
    transfers = [("p", ZERO_ADDRESS, a, str(BIG ** 2)) for a in "abcdefgh"] + [("q", ZERO_ADDRESS, "d", "7"), ("q", ZERO_ADDRESS, "z", "21")]
    transfers += [("p", "b", "a", "1"), ("q", "c", "b", "2"), ("q", "b", "c", "2"), ("p", "d", "pool", "5"), ("p", "pool", "e", "5"), ("p", "f", "g", "0"),
                  ("p", "h", ZERO_ADDRESS, str(BIG ** 2)), ("p", "g", "g", "3")]
    frame = spark.createDataFrame(transfers, "pair_address string, from_address string, to_address string, value string")
    got = {(r.pair_address, r.owner_group): (r.members, int(r.balance), r.share_pct)
           for r in owners.linked_ownership(frame, spark.createDataFrame([("pool",)], "address string")).collect()}
    part = pytest.approx(100 / 7)
    assert got == {("p", "a"): (3, 3 * BIG ** 2, pytest.approx(300 / 7)), ("p", "d"): (1, BIG ** 2 - 5, part), ("p", "e"): (1, BIG ** 2 + 5, part),
                   ("p", "f"): (1, BIG ** 2, part), ("p", "g"): (1, BIG ** 2, part), ("q", "d"): (1, 7, 25.0), ("q", "z"): (1, 21, 75.0)}


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_fees_and_candles(spark, zone):
    at = lambda h, m: int(datetime(2026, 3, 2, h, m, tzinfo=timezone.utc).timestamp())
    swaps = [("p", 3, 0, "c", at(23, 59), 10.0, -4.0, 2 ** 97), ("p", 1, 5, "a", at(23, 1), -2.0, 8.0, 2 ** 96), ("p", 1, 7, "b", at(23, 1), 1.0, 0.0, 2 ** 98),
             ("p", 9, 0, "d", None, 1.0, 0.0, 2 ** 96), ("p", 9, 1, "e", None, 1.0, 0.0, 0), ("q", 1, 1, "a", at(0, 0), 5.0, -1.0, None)]
    frame = spark.createDataFrame([(*s[:4], s[4], s[5], s[6], abs(s[5]), None if s[7] is None else str(s[7])) for s in swaps],
                                  "pair_address string, block_number long, log_index int, transaction_hash string, s long, amount0 double, amount1 double, "
                                  "abs_amount0 double, sqrt_price_x96 string").selectExpr("*", "timestamp_seconds(s) AS block_timestamp")
    flashes = spark.createDataFrame([("p", at(0, 0), 0.5, 0.0)], "pair_address string, s long, paid0 double, paid1 double").selectExpr("*", "timestamp_seconds(s) AS block_timestamp")
    meta = spark.createDataFrame([("p", 3000), ("q", None)], "pair_address string, fee_tier int")
    fees = {(r.pair_address, str(r.day)): r[2:] for r in M.fee_income(frame, flashes, meta).collect()}
    assert fees == {("p", "2026-03-02"): (pytest.approx(0.533), pytest.approx(0.024), 3, 1), ("p", "None"): (pytest.approx(0.006), 0.0, 2, 0),
                    ("q", "2026-03-02"): (None, None, 1, 0)}
    candles = {(r.pair_address, r.s): r[2:8] for r in M.price_candles(frame).selectExpr("pair_address", "unix_seconds(hour) AS s", "open", "high", "low", "close", "swaps", "volume").collect()}
    assert candles == {("p", at(23, 0)): (1.0, 16.0, 1.0, 4.0, 3, 13.0), ("p", None): (1.0, 1.0, 1.0, 1.0, 1, 1.0)}
