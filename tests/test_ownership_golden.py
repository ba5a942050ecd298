"""The worked ownership ledger: one pair, five blocks of share transfers (made-up addresses)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions.hexwords import ZERO_ADDRESS
from tidepool.operators import liquidity as L

PAIR = "0x" + "ab" * 20
A, B, C, D = ("0x" + c * 40 for c in "abcd")
TRANSFERS = [  # block, from, to, raw shares
    (100, ZERO_ADDRESS, ZERO_ADDRESS, 1000), (100, ZERO_ADDRESS, A, 600_000),
    (110, ZERO_ADDRESS, B, 400_000),
    (120, A, C, 100_000),
    (130, B, D, 500),
    (140, B, ZERO_ADDRESS, 399_500),
]


@pytest.fixture(scope="module")
def transfer(spark):
    rows = [(f"0x{i:064x}", i, b, PAIR, f, t, str(v)) for i, (b, f, t, v) in enumerate(TRANSFERS)]
    return spark.createDataFrame(rows, "transaction_hash string, log_index int, block_number long, "
                                       "pair_address string, from_address string, to_address string, value string")


@pytest.fixture(scope="module")
def shares(transfer):
    return L.ownership_shares(L.provider_balances(L.transfer_deltas(transfer)), 0.1)


def test_shares(shares):
    rows = {(r.block, r.provider): r.share_pct for r in shares.collect()}
    assert len(rows) == 11
    assert rows[(100, A)] == pytest.approx(100)
    assert rows[(110, A)] == pytest.approx(60) and rows[(110, B)] == pytest.approx(40)
    assert rows[(130, B)] == pytest.approx(39.95) and rows[(130, C)] == pytest.approx(10)
    assert rows[(140, A)] == pytest.approx(83.263947, abs=1e-6)
    assert rows[(140, C)] == pytest.approx(16.652789, abs=1e-6)
    assert not any(p == D for _, p in rows)
    totals = {r.block: int(r.cum_pool) for r in shares.collect()}
    assert totals == {100: 600_000, 110: 1_000_000, 120: 1_000_000, 130: 1_000_000, 140: 600_500}


def test_hhi_and_summary(shares):
    hhi = L.concentration_hhi(shares)
    by_block = {r.block: r.hhi for r in hhi.collect()}
    assert by_block[120] == pytest.approx(4200)
    assert by_block[130] == pytest.approx(4196.0025)
    assert by_block[140] == pytest.approx(7210.200215, abs=1e-5)
    s = L.concentration_summary(hhi).first()
    assert s.mean_hhi == pytest.approx(6161.240543, abs=1e-5)
    assert (s.peak_providers, s.latest_providers, s.band) == (3, 2, "highly concentrated")


def test_holders(shares):
    h = {r.provider: r for r in L.holder_summary(shares).collect()}
    assert h[B].status == "exited" and int(h[B].last_balance) == 399_500
    assert h[A].status == "held"


def test_supply(transfer):
    v = L.supply_validation(L.supply_series(transfer)).first()
    assert (int(v.minted), int(v.burned), int(v.supply), v.event_blocks) == (1_001_000, 400_500, 600_500, 3)


def test_liquidity_at_block(spark, transfer):
    series = L.pool_cumulative_liquidity(L.transfer_deltas(transfer))
    probes = spark.createDataFrame([(PAIR, 99), (PAIR, 109), (PAIR, 110)], "pair_address string, probe_block long")
    got = {r.probe_block: int(r.liquidity) for r in L.liquidity_at_block(series, probes).collect()}
    assert got == {99: 0, 109: 600_000, 110: 1_000_000}


def test_floored_balances(spark):
    deltas = spark.createDataFrame([(PAIR, A, 1, 5), (PAIR, A, 2, -8), (PAIR, A, 3, 4)],
                                   "pair_address string, provider string, block long, delta long")
    bal = L.provider_balances(deltas.withColumn("delta", F.col("delta").cast(L.RAW)))
    got = [int(r.floored) for r in L.floored_balances(bal).orderBy("block").collect()]
    assert got == [5, 0, 4]


def test_shares_match_brute_force_on_random_ledger(spark):
    """Against a direct per-block computation over every (block, provider) pair."""
    import random
    rnd = random.Random(7)
    provs = ["0x" + f"{i:040x}" for i in range(1, 30)]
    rows, bal = [], {}
    for i in range(400):
        blk = 1000 + i // 3
        src = ZERO_ADDRESS if rnd.random() < 0.4 or not bal else rnd.choice(list(bal))
        dst = ZERO_ADDRESS if rnd.random() < 0.15 else rnd.choice(provs)
        amt = rnd.randint(1, 5000)
        if src != ZERO_ADDRESS:
            amt = min(amt, bal.get(src, 0)) or 1
            bal[src] = bal.get(src, 0) - amt
        if dst != ZERO_ADDRESS:
            bal[dst] = bal.get(dst, 0) + amt
        rows.append((f"0x{i:064x}", 0, blk, PAIR, src, dst, str(amt)))
    t = spark.createDataFrame(rows, "transaction_hash string, log_index int, block_number long, "
                                    "pair_address string, from_address string, to_address string, value string")
    got = {(r.block, r.provider): r.share_pct for r in
           L.ownership_shares(L.provider_balances(L.transfer_deltas(t)), 0.1).collect()}
    running, expect = {}, {}
    # event blocks are blocks with at least one non-zero-address leg
    blocks = sorted({r[2] for r in rows if r[4] != ZERO_ADDRESS or r[5] != ZERO_ADDRESS})
    for blk in blocks:
        for _, _, b, _, f, to, v in rows:
            if b == blk:
                if f != ZERO_ADDRESS:
                    running[f] = running.get(f, 0) - int(v)
                if to != ZERO_ADDRESS:
                    running[to] = running.get(to, 0) + int(v)
        total = sum(x for x in running.values() if x > 0)
        for p, x in running.items():
            if x > 0 and total >= 1e-10:
                pct = min(100.0, max(0.0, x / total * 100))
                if pct >= 0.1:
                    expect[(blk, p)] = pct
    assert set(got) == set(expect)
    for k, v in expect.items():
        assert got[k] == pytest.approx(v)
