"""Running totals, ordinals and next rows split by block span equal the single-window results."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators import liquidity as L
from tidepool.plans import ownership


@pytest.fixture(scope="module")
def ledger(spark):
    """Made-up per-block rows: one hot pool with most rows, a few small ones, a null provider, gaps and negatives."""
    rng = random.Random(7)
    rows = []
    for pool, n in [("hot", 400), ("a", 12), ("b", 1), (None, 5)]:
        for provider in ["p1", "p2", None]:
            blocks = sorted(rng.sample(range(0, 5_000), n))
            rows += [(pool, provider, b, Decimal(rng.randint(-10**20, 10**20))) for b in blocks]
    return spark.createDataFrame(rows, "pool string, provider string, block long, delta decimal(38,0)")


def _as_set(df, cols):
    return sorted((tuple((r[c] is None, r[c]) for c in cols) for r in df.collect()),
                  key=lambda t: tuple((n, "" if v is None else v) for n, v in t))


@pytest.mark.parametrize("span", [1, 7, 250, 10**12])
def test_running_sum_matches_window(ledger, span):
    got = L.running_sum(ledger, ["pool", "provider"], "delta", "balance", span=span, out_type=L.RAW)
    want = ledger.withColumn("balance", F.sum("delta").over(L.running(["pool", "provider"])).cast(L.RAW))
    cols = ["pool", "provider", "block", "delta", "balance"]
    assert got.columns == cols
    assert _as_set(got, cols) == _as_set(want, cols)


@pytest.mark.parametrize("span", [1, 7, 250, 10**12])
def test_next_value_matches_lead(ledger, span):
    got = L.next_value(ledger, ["pool", "provider"], "block", "nxt", span=span)
    want = ledger.withColumn("nxt", F.lead("block").over(Window.partitionBy("pool", "provider").orderBy("block")))
    cols = ["pool", "provider", "block", "nxt"]
    assert _as_set(got, cols) == _as_set(want, cols)


def test_ownership_same_for_any_span(spark, sf_mid, monkeypatch):
    cols = ["pair_address", "block", "provider", "cum_provider", "cum_pool", "share_pct"]
    monkeypatch.setattr(L, "SPAN", 10**12)
    whole = _as_set(ownership.ownership_shares(spark, sf_mid), cols)
    monkeypatch.setattr(L, "SPAN", 997)
    split = _as_set(ownership.ownership_shares(spark, sf_mid), cols)
    assert len(whole) > 500 and split == whole


def test_labels_rank_in_address_order(spark):
    """Made-up providers of one pool spread over many address prefixes; labels follow address order."""
    rng = random.Random(3)
    providers = sorted({"0x" + "".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(700)})
    rows = [("pool", p, 1, Decimal(1)) for p in providers]
    deltas = spark.createDataFrame(rows, "pair_address string, provider string, block long, delta decimal(38,0)")
    got = {r.provider: r.provider_label for r in L.provider_labels(deltas).collect()}
    letters = ["".join(t) for t in [(chr(65 + i),) for i in range(26)]]
    letters += [chr(65 + i) + chr(65 + j) for i in range(26) for j in range(26)]
    for i, p in enumerate(providers):
        assert got[p] == f"Provider {letters[i]} ({p[:6]}...{p[-4:]})"


def test_liquidity_at_block_matches_brute_force(spark, monkeypatch):
    """Made-up running totals and probes before, on, between and after events, over many small spans."""
    rng = random.Random(11)
    series, probes = [], []
    for pool in ["hot", "cold"]:
        blocks = sorted(rng.sample(range(100, 3_000), 300 if pool == "hot" else 3))
        total = 0
        for b in blocks:
            total += rng.randint(-50, 100)
            series.append((pool, b, Decimal(total)))
        probes += [(pool, b) for b in [0, 99, blocks[0], blocks[-1], 5_000] + rng.sample(range(0, 3_100), 60)]
    monkeypatch.setattr(L, "SPAN", 37)
    s = spark.createDataFrame(series, "pair_address string, block long, cumulative decimal(38,0)")
    p = spark.createDataFrame(probes, "pair_address string, probe_block long")
    got = sorted((r.pair_address, r.probe_block, int(r.liquidity)) for r in L.liquidity_at_block(s, p).collect())

    def asof(pool, probe):
        before = [v for q, b, v in series if q == pool and b <= probe]
        return int(before[-1]) if before else 0

    assert got == sorted((q, b, asof(q, b)) for q, b in probes)


@pytest.fixture(scope="module")
def gappy(ledger):
    """The ledger with about a fifth of the values blanked, so span edges can hold nulls."""
    return ledger.withColumn("delta", F.when(F.xxhash64("block", "pool", "provider") % 5 == 0, None)
                             .otherwise(F.col("delta")))


@pytest.mark.parametrize("span", [1, 7, 250, 10**12])
def test_neighbours_and_min_match_windows(gappy, span):
    w = Window.partitionBy("pool", "provider").orderBy("block")
    cols = ["pool", "provider", "block", "out"]
    cases = [
        (L.next_value(gappy, ["pool", "provider"], "delta", "out", span=span), F.lead("delta").over(w)),
        (L.previous_value(gappy, ["pool", "provider"], "delta", "out", span=span), F.lag("delta").over(w)),
        (L.running_min(gappy, ["pool", "provider"], "delta", "out", span=span),
         F.min("delta").over(L.running(["pool", "provider"]))),
    ]
    for got, want in cases:
        assert _as_set(got, cols) == _as_set(gappy.withColumn("out", want), cols)


def test_panel_rows_are_made_after_the_shuffle(spark):
    """Only balances cross the shuffle, and intervals cut at any list length give the same panel."""
    rows = [("p", "a", 1, 5, 5), ("p", "b", 2, 7, 7), ("p", "a", 3, -5, 0), ("p", "c", 4, 1, 1), ("p", "b", 5, 1, 8), ("q", "a", 9, 2, 2)]
    balances = spark.createDataFrame([(*r[:3], *map(Decimal, r[3:])) for r in rows],
                                     "pair_address string, provider string, block long, delta decimal(38,0), balance decimal(38,0)")
    want = {("p", 1, "a", 5), ("p", 2, "a", 5), *[("p", b, "b", 7) for b in (2, 3, 4)], ("p", 5, "b", 8), ("p", 4, "c", 1), ("p", 5, "c", 1), ("q", 9, "a", 2)}
    for bucket in (2, 512):
        got = [(r.pair_address, r.block, r.provider, int(r.cum_provider)) for r in L.provider_panel(balances, bucket=bucket).collect()]
        assert len(got) == len(want) and set(got) == want
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = L.provider_panel(balances)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange" not in plan[:plan.index("Generate")]
