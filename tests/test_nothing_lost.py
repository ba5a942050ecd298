"""Odd inputs that must not be lost, cut or stop a job, and the tables that jobs write.

All addresses, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidepool.functions.hexwords import ZERO_ADDRESS
from tidepool.operators import liquidity as L
from tidepool.operators import market as M
from tidepool.operators import metadata as MD
from tidepool.operators import route as R
from tidepool.plans import ingest, markets, ownership, quality
from tidepool.plans.store import TableStore, _if_written
from tidepool.session import scratch_dir


def _word(n: int) -> str:
    return f"{n:064x}"


def _abi_string(raw: bytes) -> str:
    return "0x" + _word(32) + _word(len(raw)) + raw.hex() + "00" * (-len(raw) % 32)


def test_names_are_whole(spark):
    cases = {
        "0xlong": (_abi_string(b"n" * ((1 << 20) + 10)), "n" * ((1 << 20) + 10)),
        "0xoffset": ("0x" + _word(2**31 - 1) + _word(3) + b"abc".hex().ljust(64, "0"), ""),
        "0xhuge": ("0x" + _word(2**255) + _word(3) + b"abc".hex().ljust(64, "0"), ""),
        "0xmark": (_abi_string("a�b﷐".encode() + b"\xff\xe2\x82c\x00"), "a�b﷐c"),
        "0xword": ("0x" + b"UNI-V1".hex().ljust(64, "0"), "UNI-V1"),
    }
    calls = spark.createDataFrame([(t, "name", True, data) for t, (data, _) in cases.items()],
                                  "target string, method string, success boolean, data string")
    got = {r.target: r.text_value for r in MD.clean_token_names(calls).collect()}
    assert got == {t: text for t, (_, text) in cases.items()}


def test_oversized_transfer_is_set_aside(spark):
    rows = [("0xp", "0x1", 0, 1, ZERO_ADDRESS, "0xa", "5"), ("0xp", "0x2", 0, 2, ZERO_ADDRESS, "0xb", "9" * 60)]
    transfers = spark.createDataFrame(rows, "pair_address string, transaction_hash string, log_index int, "
                                      "block_number long, from_address string, to_address string, value string")
    kept, oversized = L.split_transfers(transfers)
    assert [(r.provider, int(r.delta)) for r in L.transfer_deltas(kept).collect()] == [("0xa", 5)]
    assert [r.transaction_hash for r in oversized.collect()] == ["0x2"]


def test_pairs_with_unknown_decimals_have_volume(spark):
    facts = spark.createDataFrame([("0xp", "2000000000000000000", None)], "pair_address string, amount0 string, amount0_normalized double")
    facts = facts.withColumn("amount1", F.col("amount0")).withColumn("amount1_normalized", F.col("amount0_normalized"))
    meta = spark.createDataFrame([("0xp", None, 6)], "pair_address string, token0_decimals int, token1_decimals int")
    row = M.normalize_amounts(facts, meta, "pair_mint").first()
    assert (row.amount0_normalized, row.amount1_normalized, row.normalized) == (2.0, 2.0, False)


def test_fee_alone_makes_a_pool(spark):
    answers = [("0xpool", "token0", 1), ("0xpool", "fee", 500), ("0xpair", "token0", 1), ("0xhalf", "token1", 1)]
    calls = spark.createDataFrame([(t, m, True, "0x" + _word(v)) for t, m, v in answers],
                                  "target string, method string, success boolean, data string")
    registry = spark.createDataFrame([], "pool_address string, design string")
    known = R.contract_registry(registry, MD.pool_fields(calls))
    assert {r.address: r.design for r in known.collect()} == {"0xpool": "pool", "0xpair": "pair"}


def test_every_pair_has_liquidity_rows(spark, sf_mid):
    from tidepool.plans.warehouse import Warehouse
    assert ownership.liquidity_at_block(spark, sf_mid).count() == 30 * Warehouse.open(spark, sf_mid).pair_ids.count()


def _count(store: TableStore, name: str) -> int:
    table = store.read(name)
    return 0 if table is None else table.count()


def test_jobs_write_their_tables(spark, sf_small):
    """Each job leaves its tables behind, and a rerun into the same folder adds nothing."""
    out = scratch_dir(spark, "written")
    store = TableStore(spark, out)
    for _ in range(2):
        swaps = ingest.route_v3_events(spark, sf_small, out)
        pair_swaps = ingest.route_v2_events(spark, sf_small, out)
        counts = {n: _count(store, n) for n in R.POOL_TABLES + R.PAIR_TABLES}
        stored = ingest.stored_events(ingest.Warehouse.open(spark, sf_small)).groupBy("event_table").count()
        want = {r.event_table: r["count"] for r in stored.collect()}
        assert counts == {n: want.get(n, 0) for n in counts}
        assert (swaps.count(), pair_swaps.count()) == (counts["pool_swap"], counts["pair_swap"])

    checks = scratch_dir(spark, "checked")
    checked = ingest.quarantine_rows(spark, sf_small, checks)
    store = TableStore(spark, checks)
    assert _count(store, "pool_swap") == checked.filter("accepted").count() > 0
    assert "sqrt_price_x96" in store.read("pool_swap").columns
    assert _count(store, "quarantine") == checked.filter("NOT accepted").count()

    other = scratch_dir(spark, "others")
    store = TableStore(spark, other)
    assert ingest.refresh_pool_metadata(spark, sf_small, other).count() == store.current("pair_metadata").count() > 0
    assert "is_valid" in store.current("token_metadata").columns
    assert quality.coverage_refresh(spark, sf_small, other).count() == store.current("scan_ranges").count() > 0
    assert markets.normalize_amounts(spark, sf_small, other).count() == swaps.count()
    assert all(store.current(n) is not None for n in M.SCALED_COLUMNS)
    ownership.ownership_analysis(spark, sf_small, other)
    for name in ("supply_validation", "ownership_shares", "concentration_hhi"):
        assert spark.read.parquet(f"{other}/{name}").count() > 0


def test_only_missing_tables_read_as_none(spark):
    store = TableStore(spark, scratch_dir(spark, "unreadable"))
    assert store.read("t") is None and store.current("t") is None
    with pytest.raises(AnalysisException):
        _if_written(lambda: spark.range(1).select("missing"))
