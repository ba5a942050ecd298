"""Metadata, ABI and oldest-design jobs on made-up rows, with their results worked out by hand."""

from __future__ import annotations

import json

from tidepool.operators import legacy, metadata

CALLS = "target string, method string, success boolean, data string"
POOL, PAIR, T0, T1 = ("0x" + c * 40 for c in "abcd")


def word(n: int) -> str:
    return f"{n:064x}"


def text(s: str) -> str:
    """A name as a 32-byte answer."""
    return "0x" + s.encode().hex().ljust(64, "0")


def address(a: str) -> str:
    return "0x" + a[2:].rjust(64, "0")


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_pair_metadata_from_calls(spark):
    """Failed and empty answers count for nothing; a contract without fee and spacing still is a pair."""
    calls = spark.createDataFrame([
        (POOL.upper().replace("0X", "0x"), "token0", True, address(T0)), (POOL, "token1", True, address(T1)), (POOL, "fee", True, "0x" + word(500)),
        (POOL, "tickSpacing", True, "0x" + word(10)), (PAIR, "token0", True, address(T1)), (PAIR, "token1", False, address(T0)),
        (T0, "symbol", True, text("AAA")), (T0, "decimals", True, "0x" + word(6)), (T1, "symbol", True, "0x"), (T1, "decimals", True, None)], CALLS)
    assert rows(metadata.assemble_pair_metadata(calls)) == [
        (POOL, T0, T1, 500, 10, "AAA", None, 6, None, True), (PAIR, T1, None, None, None, None, None, None, None, False)]


def test_merge_token_lookups(spark):
    """Only a token with all three answers is a success; a failed one keeps its fields and is no longer valid."""
    stored = spark.createDataFrame([("0x1", "OLD", "Old", 18, True), ("0x2", "KEEP", "Keep", 8, True), ("0x3", "REST", "Rest", None, True)],
                                   "token_address string, symbol string, name string, decimals int, is_valid boolean")
    full = [("symbol", text("NEW")), ("name", text("New")), ("decimals", "0x" + word(6))]
    calls = spark.createDataFrame([*(("0x1", m, True, d) for m, d in full), ("0x2", "symbol", True, text("NO")), ("0x2", "decimals", False, None),
                                   *(("0x4", m, True, d) for m, d in full), ("0x5", "name", False, None)], CALLS)
    assert rows(metadata.merge_token_lookups(stored, calls)) == [
        ("0x1", "NEW", "New", 6, True, True), ("0x2", "KEEP", "Keep", 8, False, False), ("0x3", "REST", "Rest", None, True, False),
        ("0x4", "NEW", "New", 6, True, True), ("0x5", None, None, None, False, False)]


def test_discover_and_enrich_pools(spark):
    """The earliest creation of a pool wins; tokens without a name get the defaults."""
    events = spark.createDataFrame([("factory_pool_created", "p", "a", "b", 500, 10, 7, 2, "t2"), ("factory_pool_created", "p", "a", "c", 100, 1, 7, 1, "t3"),
                                    ("factory_pair_created", "q", "b", "c", None, None, 3, 0, "t1")],
                                   "event_table string, pair_address string, token0 string, token1 string, fee int, tick_spacing int, block_number long, log_index int, transaction_hash string")
    pools = metadata.discover_pools(events)
    assert rows(pools) == [("p", "pool", "a", "c", 100, 1, 7), ("q", "pair", "b", "c", None, None, 3)]
    names = spark.createDataFrame([("a", "name", "Alpha"), ("a", "symbol", "A"), ("c", "symbol", "")], "target string, method string, text_value string")
    assert rows(metadata.enrich_pools(pools, names)) == [
        ("p", "a", "c", "Alpha", "A", "Unknown", "", 100, 1, 7), ("q", "b", "c", "Unknown", "UNKNOWN", "Unknown", "", None, None, 3)]


def test_backfill_pool_symbols(spark):
    """Only pools that lack a symbol change, unless all shall; an empty look-up replaces nothing."""
    pools = spark.createDataFrame([("p", "a", "b", None, "OLD"), ("q", "a", "b", "UNKNOWN", "OLD"), ("r", "b", "c", "", "C")],
                                  "pool_address string, token0 string, token1 string, token0_symbol string, token1_symbol string")
    symbols = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "")], "token_address string, symbol string")
    assert rows(metadata.backfill_pool_symbols(pools, symbols)) == [("p", "A", "B"), ("q", "UNKNOWN", "OLD"), ("r", "B", "C")]
    assert rows(metadata.backfill_pool_symbols(pools, symbols, skip_existing=False)) == [("p", "A", "B"), ("q", "A", "B"), ("r", "B", "C")]


def test_oldest_design(spark):
    """The exchange's token by its earliest creation, and liquidity of the busiest exchanges side by side."""
    events = spark.createDataFrame([("NewExchange", {"exchange": "0xE", "token": "0xT"}, 5, "t2"), ("NewExchange", {"exchange": "0xe", "token": "0xU"}, 4, "t1"),
                                    ("Transfer", {"exchange": "0xF", "token": "0xT"}, 1, "t0")],
                                   "event string, args map<string,string>, block_number long, transaction_hash string")
    names = spark.createDataFrame([("0xu", "symbol", "U")], "target string, method string, text_value string")
    assert rows(legacy.exchange_symbols(events, names)) == [("0xe", "0xu", "U", None)]
    book = spark.createDataFrame([("a", 1, 2.0), ("a", 3, -0.5), ("a", 3, 1.0), ("b", 2, 4.0), ("b", 3, -4.0), ("c", 9, 7.0)], "address string, block long, eth_amount double")
    assert rows(legacy.liquidity_matrix(book, n=2)) == [(1, 2.0, 2.0, 0.0, 0.0), (2, 0.0, 2.0, 4.0, 4.0), (3, 0.5, 2.5, -4.0, 0.0)]


def test_share_of_an_emptied_exchange(spark):
    """After 0.1 and 0.2 came in and 0.3 went out nothing is left, so there is no share."""
    ledger = spark.createDataFrame([("e", "a", 1, 0.1), ("e", "b", 2, 0.2), ("e", "a", 3, -0.3)], "address string, provider string, block long, value double")
    got = {r.block: r for r in legacy.event_time_shares(ledger).collect()}
    assert got[1].share == 100.0 and abs(got[2].share - 200 / 3) < 1e-9
    assert got[3].pool_total == 0 and got[3].share is None
