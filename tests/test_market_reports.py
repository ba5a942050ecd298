"""Market and pair reports on a few made-up events, with their rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from tidepool.operators import market as M

META = "pair_address string, token0_symbol string, token1_symbol string, token0_decimals int, token1_decimals int, fee_tier int"
SWAPS = ("pair_address string, transaction_hash string, log_index int, block_number long, block_timestamp timestamp, "
         "abs_amount0 double, abs_amount1 double, sqrt_price_x96 string")


def at(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 5, day, hour, minute, tzinfo=timezone.utc)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def meta(spark):
    return spark.createDataFrame([("p", "AAA", "BBB", 6, 18, 500), ("q", "AAA", "BBB", 6, 18, 3000), ("r", None, "CCC", 18, None, 3000),
                                  ("s", "DDD", "EEE", 18, 18, None)], META)


@pytest.fixture(scope="module")
def swaps(spark):
    one, two = str(2 ** 96), str(2 ** 97)
    return spark.createDataFrame([("p", "t1", 0, 10, at(1, 23, 59), 5.0, 1.0, one), ("p", "t1", 1, 10, at(1, 23, 59), 7.0, 1.0, two),
                                  ("p", "t2", 0, 11, at(2, 0), 1.5, 1.0, one), ("q", "t3", 0, 12, at(2, 5), 20.0, 1.0, "0"),
                                  ("r", "t4", 0, 13, None, 900.0, 1.0, one), ("x", "t5", 0, 14, at(2, 6), 4.0, 1.0, None)], SWAPS)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_daily_volume(spark, swaps, zone):
    """Days are those of UTC in any session time zone; swaps without a time share a null day."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows(M.daily_volume(swaps))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("p", date(2025, 5, 1), 12.0, 2), ("p", date(2025, 5, 2), 1.5, 1), ("q", date(2025, 5, 2), 20.0, 1),
                   ("r", None, 900.0, 1), ("x", date(2025, 5, 2), 4.0, 1)]


def test_price_series(swaps, meta):
    """Adjusted prices need both tokens' decimals; a zero or missing root has no price."""
    got = {(r.transaction_hash, r.log_index): (r.price, r.price_adjusted) for r in M.price_series(swaps, meta).collect()}
    assert got["t1", 0] == (1.0, pytest.approx(1e-12)) and got["t1", 1] == (4.0, pytest.approx(4e-12))
    assert got["t3", 0] == got["t5", 0] == (None, None) and got["t4", 0] == (1.0, None)
    assert len(got) == 6


def test_top_reports(spark, swaps, meta):
    """Pools of the same symbols add up; a pool without metadata is in no symbol pair."""
    assert [tuple(r) for r in M.top_pairs_by_volume(swaps, meta).collect()] == [(None, "CCC", 900.0, 1), ("AAA", "BBB", 33.5, 2)]
    assert [tuple(r) for r in M.top_pairs_by_volume(swaps, meta, 1).collect()] == [(None, "CCC", 900.0, 1)]
    assert [(r.pair_address, r.name, r.swaps) for r in M.most_active_pairs(swaps, meta, 3).collect()] == [
        ("p", "AAA/BBB", 3), ("q", "AAA/BBB", 1), ("r", "Unknown", 1)]
    summary = M.pool_summary(meta, swaps, swaps.select("pair_address", "transaction_hash"))
    assert [(r.pair_address, r.total_swaps, r.volume_token0, r.first_swap_block, r.last_swap_block) for r in summary.orderBy("pair_address").collect()] == [
        ("p", 2, 13.5, 10, 11), ("q", 1, 20.0, 12, 12), ("r", 1, 900.0, 13, 13), ("s", 0, None, None, None)]
    top = M.top_pools_by_volume(summary).collect()
    assert [(r["rank"], r.pair_address, r.volume_token0, r.total_swaps) for r in top] == [(1, "q", 20.0, 1), (2, "p", 13.5, 2)]


def test_recent_swaps(swaps):
    """Newest first, only those with a time."""
    raw = swaps.selectExpr("*", "'1' AS amount0_raw", "'2' AS amount1_raw")
    assert [(r.transaction_hash, r.log_index) for r in M.recent_swaps(raw, 4).collect()] == [("t5", 0), ("t3", 0), ("t2", 0), ("t1", 1)]


def test_times_and_symbols(spark, meta):
    """A stored time or symbol stays; unknown blocks and pools leave nulls."""
    facts = spark.createDataFrame([("p", 1, None, None, None), ("p", 2, at(1, 1), "X", None), ("x", 3, None, None, None)],
                                  "pair_address string, block_number long, block_timestamp timestamp, token0_symbol string, token1_symbol string")
    blocks = spark.createDataFrame([(1, at(3, 1)), (2, at(3, 2))], "block_number long, block_timestamp timestamp")
    timed = M.attach_block_time(facts, blocks).selectExpr("block_number", "unix_seconds(block_timestamp)")
    assert rows(timed) == [(1, int(at(3, 1).timestamp())), (2, int(at(1, 1).timestamp())), (3, None)]
    named = M.attach_symbols(facts, meta).select("block_number", "token0_symbol", "token1_symbol")
    assert rows(named) == [(1, "AAA", "BBB"), (2, "X", None), (3, None, None)]


def test_column_completeness(spark):
    df = spark.createDataFrame([("1", 1.0, None, None), (None, 2.0, 2.0, None)],
                               "amount0_raw string, amount0 double, abs_amount0 double, price_token0_token1 double")
    assert tuple(M.column_completeness(df).first()) == (2, 1, 2, 1, 0)
