"""Ownership jobs: who holds each pair's LP shares over time, and how concentrated.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame built
from the raw tables in ``data_dir``.  The chain is
transfer -> deltas -> balances -> panel -> shares -> HHI -> summary, one plan
for all pairs with nothing collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import liquidity as L
from ..operators import owners as O
from ..session import scratch_dir
from .warehouse import Warehouse

DEFAULT_MIN_SHARE = 0.1


def _pair_transfers(spark, data_dir) -> DataFrame:
    """Share transfers whose value fits the exact type; ``ownership_analysis`` writes down the others."""
    return L.split_transfers(Warehouse.open(spark, data_dir).table("pair_transfer"))[0]


def _deltas(spark, data_dir) -> DataFrame:
    return L.transfer_deltas(_pair_transfers(spark, data_dir))


def transfer_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deltas(spark, data_dir)


def provider_balances(spark: SparkSession, data_dir: str, start: int | None = None) -> DataFrame:
    return L.provider_balances(_deltas(spark, data_dir), start)


def supply_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.supply_series(_pair_transfers(spark, data_dir))


def supply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.supply_validation(L.supply_series(_pair_transfers(spark, data_dir)))


def pool_cumulative_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.pool_cumulative_liquidity(_deltas(spark, data_dir))


def provider_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.provider_panel(L.provider_balances(_deltas(spark, data_dir)))


def _labelled(shares: DataFrame, deltas: DataFrame) -> DataFrame:
    return shares.join(L.provider_labels(deltas), ["pair_address", "provider"], "left")


def shares_with_labels(spark: SparkSession, data_dir: str, min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    d = _deltas(spark, data_dir)
    shares = L.ownership_shares(L.provider_balances(d), min_share)
    return _labelled(shares, d).select("pair_address", "block", "provider", "cum_provider", "cum_pool",
                                       "share_pct", "provider_label")


def ownership_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: each provider's percent of its pair at every event block (>= 0.1%), labelled."""
    return shares_with_labels(spark, data_dir)


def _shares(spark, data_dir) -> DataFrame:
    return L.ownership_shares(L.provider_balances(_deltas(spark, data_dir)), DEFAULT_MIN_SHARE)


def concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.concentration_hhi(_shares(spark, data_dir))


def concentration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.concentration_summary(L.concentration_hhi(_shares(spark, data_dir)))


def provider_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.provider_labels(_deltas(spark, data_dir))


def holder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.holder_summary(_shares(spark, data_dir))


def ownership_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ownership_overview(_shares(spark, data_dir))


def ownership_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _deltas(spark, data_dir)
    snap = L.ownership_snapshot(L.ownership_shares(L.provider_balances(d), DEFAULT_MIN_SHARE))
    return _labelled(snap, d).select("pair_address", F.col("position").cast("int").alias("position"),
                                     "provider", "provider_label", "share_pct")


def share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.share_change(_shares(spark, data_dir))


def floored_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.floored_balances(L.provider_balances(_deltas(spark, data_dir)))


def liquidity_at_block(spark: SparkSession, data_dir: str, first_probe: int = 22_400_000,
                       probe_step: int = 7_200, n_probes: int = 30) -> DataFrame:
    """Each pair's cumulative net share supply at daily probe blocks (7,200 blocks = one day)."""
    w = Warehouse.open(spark, data_dir)
    series = L.pool_cumulative_liquidity(_deltas(spark, data_dir))
    last = first_probe + probe_step * (n_probes - 1)
    probes = w.pair_ids.select(
        "pair_address", F.explode(F.sequence(F.lit(first_probe).cast("long"), F.lit(last).cast("long"),
                                             F.lit(probe_step).cast("long"))).alias("probe_block"))
    return L.liquidity_at_block(series, probes)


def ownership_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild ownership for every pair, validate supply and summarise concentration.

    The supply check, share table and per-block HHI table are written as
    Parquet to ``out_dir`` (by default a new scratch folder), and the summary is
    computed from what was written.  Transfers too large for exact arithmetic
    are set aside in ``oversized_transfers``.
    """
    out_dir = out_dir or scratch_dir(spark, "ownership-analysis")
    transfers, oversized = L.split_transfers(Warehouse.open(spark, data_dir).table("pair_transfer"))
    oversized.write.mode("overwrite").parquet(f"{out_dir}/oversized_transfers")
    d = L.transfer_deltas(transfers)
    shares = _labelled(L.ownership_shares(L.provider_balances(d), DEFAULT_MIN_SHARE), d)
    L.supply_validation(L.supply_series(transfers)).write.mode("overwrite").parquet(f"{out_dir}/supply_validation")
    shares.write.mode("overwrite").parquet(f"{out_dir}/ownership_shares")
    stored = spark.read.parquet(f"{out_dir}/ownership_shares")
    L.concentration_hhi(stored).write.mode("overwrite").parquet(f"{out_dir}/concentration_hhi")
    return L.concentration_summary(spark.read.parquet(f"{out_dir}/concentration_hhi"))


def linked_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who owns each pair when addresses that passed shares among themselves count as one owner."""
    w = Warehouse.open(spark, data_dir)
    return O.linked_ownership(w.table("pair_transfer"), w.contracts)
