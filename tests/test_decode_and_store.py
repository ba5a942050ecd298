"""Log decoding on hand-made logs, the JSON-lines reader, market edge cases and idempotent appends.

All addresses, hashes and amounts here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions.keccak import keccak_hex
from tidepool.operators import decode as D
from tidepool.operators import market as M
from tidepool.plans.store import TableStore
from tidepool.session import scratch_dir

TRANSFER = keccak_hex("Transfer(address,address,uint256)")
TOKEN = "0x" + "12" * 20
TO = "0x3de8c28084fd46f3c47d2ba16784a95e647f25b6"
LOG_SCHEMA = ("address string, topics array<string>, data string, block_number long, transaction_hash string, "
              "transaction_index int, log_index int, removed boolean")


def word(n: int) -> str:
    return f"{n:064x}"


def topic_addr(a: str) -> str:
    return "0x" + a[2:].rjust(64, "0")


@pytest.fixture(scope="module")
def logs(spark):
    zero = topic_addr("0x" + "0" * 40)
    rows = [
        (TOKEN.upper().replace("0X", "0x"), [TRANSFER, zero, topic_addr(TO)], "0x" + word(10 ** 18), 5, "0xaa", 0, 3,
         False),
        (TOKEN, [TRANSFER, zero, topic_addr(TO)], "0x" + word(2 ** 200), 5, "0xab", 0, None, False),
        (TOKEN, [], "0x", 6, "0xac", 0, 1, False),
        (TOKEN, ["0x" + "99" * 32], "0x" + word(1), 6, "0xad", 0, 2, False),
        (TOKEN, [TRANSFER, zero, topic_addr(TO)], "0x" + word(1)[:30], 6, "0xae", 0, 3, False),
        (TOKEN, [TRANSFER, zero, topic_addr(TO)], "0x" + word(7), 7, "0xaf", 0, 4, True),
        (TOKEN, None, "0x", 7, "0xb0", 0, 5, False),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_decode_keeps_undecodable_rows(spark, logs):
    out = {r.transaction_hash: r for r in D.decode_logs(logs, D.event_specs(spark)).collect()}
    assert "0xaf" not in out  # reorged log dropped
    assert out["0xaa"].event == "Transfer"
    assert out["0xaa"].address == TOKEN
    assert out["0xaa"].args["value"] == str(10 ** 18)
    assert out["0xaa"].args["to"] == TO
    assert out["0xab"].args["value"] == str(2 ** 200) and out["0xab"].log_index == 0
    for h in ("0xac", "0xad", "0xae", "0xb0"):
        assert out[h].event is None


def test_unique_logs_prefers_decodable_copy(spark, logs):
    good = logs.filter(F.col("transaction_hash") == "0xaa")
    cut = good.withColumn("data", F.lit("0x" + word(1)[:10]))
    out = D.unique_logs(cut.unionByName(good).unionByName(good), D.event_specs(spark)).collect()
    assert len(out) == 1 and out[0].event == "Transfer"


def test_arguments_are_read_only_for_logs_with_a_table(spark, logs):
    """With the known contracts given, a token transfer keeps its event but its words are not turned into text."""
    two = logs.filter("transaction_hash = '0xaa'")
    two = two.unionByName(two.withColumn("address", F.lit(TO)).withColumn("transaction_hash", F.lit("0xba")))
    pools = spark.createDataFrame([(TO, "pool")], "address string, design string")
    out = {r.transaction_hash: r for r in D.unique_logs(two, D.event_specs(spark), pools).collect()}
    assert {r.event for r in out.values()} == {"Transfer"}
    assert out["0xaa"].args is None and out["0xba"].args["value"] == str(10 ** 18)


def test_summary_does_not_fan_out(spark):
    """Swaps +10 and -5 in one transaction, 2 mints and 3 burns: volume 15, one transaction, two swap rows."""
    pool = "0x" + "aa" * 20
    meta = spark.createDataFrame([(pool, "A", "B", 18, 18, 3000)],
                                 "pair_address string, token0_symbol string, token1_symbol string, "
                                 "token0_decimals int, token1_decimals int, fee_tier int")
    swaps = spark.createDataFrame([(pool, "0x1", 10, 10.0, 1.0, "5", 0, "7"), (pool, "0x1", 10, 5.0, 1.0, "6", 1, "8")],
                                  "pair_address string, transaction_hash string, block_number long, "
                                  "abs_amount0 double, abs_amount1 double, sqrt_price_x96 string, log_index int, "
                                  "liquidity string")
    swaps = swaps.withColumn("tick", F.lit(1))
    activity = swaps.select("pair_address", "transaction_hash").unionByName(
        spark.createDataFrame([(pool, "0x1")] * 5, "pair_address string, transaction_hash string"))
    s = M.pool_summary(meta, swaps, activity).first()
    assert (s.volume_token0, s.total_swaps) == (15.0, 1)
    st = M.pool_current_state(swaps).first()
    assert (st.total_swaps, st.volume_token0, st.sqrt_price_x96) == (2, 15.0, "6")


def test_append_twice_adds_nothing(spark):
    store = TableStore(spark, scratch_dir(spark, "test-store"))
    batch = spark.createDataFrame([("0x1", 0, 5, "a"), ("0x1", 0, 5, "b"), ("0x2", 1, 6, "c")],
                                  "transaction_hash string, log_index int, block_number long, address string")
    assert store.append_new("logs", batch, ["transaction_hash", "log_index"], ["address"]) == 2
    assert store.append_new("logs", batch, ["transaction_hash", "log_index"], ["address"]) == 0
    assert sorted(r.address for r in store.read("logs").collect()) == ["a", "c"]


def test_versioned_replace(spark):
    store = TableStore(spark, scratch_dir(spark, "test-versions"))
    assert store.current("t") is None
    store.replace("t", spark.range(3))
    store.replace("t", spark.range(5))
    assert store.current("t").count() == 5
    assert TableStore(spark, store.root).current("t").count() == 5
