"""Checking decoded swaps against the stored column types before they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import hexwords as hx
from ..functions.events import STANDARD_EVENTS, signature
from ..functions.keccak import keccak_hex
from .decode import clean_logs, unique_logs

MAX_TICK = 887272
_POOL_SWAP = next(args for d, n, args in STANDARD_EVENTS if d == "pool" and n == "Swap")
POOL_SWAP_TOPIC = keccak_hex(signature("Swap", _POOL_SWAP))
POOL_SWAP_WORDS = sum(1 for _, _, indexed in _POOL_SWAP if not indexed)


def split_swaps(logs: DataFrame, contracts: DataFrame, specs: DataFrame) -> DataFrame:
    """Pool Swap logs (one per key) flagged accepted, or rejected with the first failing reason.

    Reasons, in order: ``amount_overflow`` (an amount does not fit
    decimal(38,0)), ``short_data`` (fewer payload words than the event has),
    ``tick_range`` (tick outside -887272..887272).
    """
    pools = contracts.filter(F.col("design") == "pool").select("address")
    # swaps are picked before the key is made unique, so that no other log takes their place
    swaps = clean_logs(logs.filter(F.lower(F.get("topics", 0)) == POOL_SWAP_TOPIC)).join(pools, "address", "left_semi")
    swaps = unique_logs(swaps, specs)
    body_words = ((F.length("data") - 2) / hx.WORD).cast("int")
    w0, w1, w4 = (hx.data_word(F.col("data"), i) for i in (0, 1, 4))

    def overflow(w):
        return (F.length(w) == hx.WORD) & hx.int_decimal(w).isNull()

    tick = hx.int_decimal(w4)
    reason = (F.when(overflow(w0) | overflow(w1), F.lit("amount_overflow"))
              .when(body_words < POOL_SWAP_WORDS, F.lit("short_data"))
              .when(tick.isNull() | (F.abs(tick) > MAX_TICK), F.lit("tick_range")))
    return swaps.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
