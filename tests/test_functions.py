"""Column expressions: Keccak, 256-bit words, scaling, price, text helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.functions import hexwords as hx
from tidepool.functions.keccak import keccak_hex, selector_hex
from tidepool.operators.decode import slot_values
from tidepool.operators.metadata import decode_text

ONES = "f" * 64


def test_keccak_vectors():
    assert keccak_hex("Transfer(address,address,uint256)") == \
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    assert keccak_hex("") == "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert selector_hex("transfer(address,uint256)") == "0xa9059cbb"


def test_word_extremes(spark):
    rows = [(ONES,), ("0" * 46 + "0000000000000000000000000000000000000000000000000000000000000001"[-18:],),
            ("f" * 58 + "f27618",), ("0" * 47 + "118427b3b4a050000",)]
    df = spark.createDataFrame(rows, "w string")
    out = df.select(hx.word_text(F.col("w"), False).alias("u"), hx.word_text(F.col("w"), True).alias("s")).collect()
    assert out[0]["u"] == str(2 ** 256 - 1)
    assert out[0]["s"] == "-1"
    assert out[1]["u"] == "1"
    assert out[2]["s"] == "-887272"
    assert out[3]["u"] == str(int("118427b3b4a050000", 16))  # 20.2 * 10^18, above 2^64


def test_price_and_scaling(spark):
    df = spark.createDataFrame([(str(2 ** 96),), (str(2 ** 97),), ("0",), (None,)], "r string")
    prices = [r[0] for r in df.select(hx.price_from_sqrt(F.col("r"))).collect()]
    assert prices == [1.0, 4.0, None, None]
    scaled = spark.createDataFrame([("1500000",)], "r string").select(hx.scaled(F.col("r"), 6)).first()[0]
    assert scaled == 1.5


def test_bytes32_and_dynamic_text(spark):
    # bytes32 "UNI-V1" padded with NULs, and an ABI dynamic string "WETH"
    b32 = "0x" + "UNI-V1".encode().hex().ljust(64, "0")
    dyn = "0x" + hex(32)[2:].rjust(64, "0") + hex(4)[2:].rjust(64, "0") + "WETH".encode().hex().ljust(64, "0")
    bad = "0x" + "41ff42".ljust(64, "0")  # made up: an invalid UTF-8 byte inside a bytes32 name
    df = spark.createDataFrame([(b32,), (dyn,), (bad,)], "d string")
    out = [r[0] for r in df.select(decode_text(F.col("d"))).collect()]
    assert out[0] == "UNI-V1"
    assert out[1] == "WETH"
    assert out[2].startswith("A") and out[2].endswith("B") and "\x00" not in out[2]


def test_slots_share_one_expression_for_wide_integers(spark):
    """Integers of every width are exact in each slot, and the long arithmetic is planned once, not for each slot."""
    values = [0, 2**64 - 1, 2**64, 2**127 + 1, 10**38, -1, -2**56, -2**56 - 1, -2**64, -2**130]
    words = [f"{v % 2**256:064x}" for v in values]
    rows = [("0x" + a + b, i) for i, (a, b) in enumerate(zip(words, reversed(words)))]
    df = (spark.createDataFrame(rows, "data string, i int")
          .selectExpr("data", "i", "array('0x') AS topics", "true AS decoded", "array(null, null, null, 'a', 'b') AS slot_names",
                      "array(null, null, null, 'int', 'int') AS slot_kinds", "array(4, 3) AS arg_order"))
    out = slot_values(df).select("i", "args")
    assert [r.args for r in out.orderBy("i").collect()] == [
        {"a": str(a), "b": str(b)} for a, b in zip(values, reversed(values))]
    assert out._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") <= 4  # each sign, tested for zero and returned
