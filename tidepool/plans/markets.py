"""Market jobs: scaling, timestamps, symbols, summaries, volume, price and top-k reports.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode as D
from ..operators import market as M
from ..operators import pairs as P
from ..operators import positions as PO
from ..operators import reserves as RE
from ..operators import valuation as V
from ..session import scratch_dir
from .store import TableStore
from .warehouse import Warehouse


def normalize_amounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scale every event table by its tokens' real decimals where both are known; returns the pool swaps.

    Each table is written as a new version to ``out_dir`` (by default a new scratch folder).
    """
    w = Warehouse.open(spark, data_dir)
    store = TableStore(spark, out_dir or scratch_dir(spark, "normalized"))
    for name in M.SCALED_COLUMNS:
        store.replace(name, w.normalized(name))
    return store.current("pool_swap").select("transaction_hash", "log_index", "pair_address", "amount0", "amount1",
                                             "abs_amount0", "abs_amount1", "normalized")


def attach_block_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool swaps, mints and burns with their block's timestamp (null when the header is missing)."""
    w = Warehouse.open(spark, data_dir)
    cols = ["transaction_hash", "log_index", "block_number", "block_timestamp"]
    facts = (w.table("pool_swap").select(cols).unionByName(w.table("pool_mint").select(cols))
             .unionByName(w.table("pool_burn").select(cols)))
    return M.attach_block_time(facts, w.raw.chain_blocks).select(cols)


def attach_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return M.attach_symbols(w.table("pool_swap"), w.pool_metadata).select(
        "transaction_hash", "log_index", "pair_address", "token0_symbol", "token1_symbol")


def swap_volumes(w: Warehouse) -> DataFrame:
    """Scaled absolute swap amounts of both designs."""
    cols = ["pair_address", "transaction_hash", "block_number", "abs_amount0", "abs_amount1"]
    return (w.normalized("pool_swap").select(cols)
            .unionByName(M.pair_swap_volumes(w.normalized("pair_swap")).select(cols)))


def activity_txs(w: Warehouse) -> DataFrame:
    """(pair_address, transaction_hash) of every swap, mint and burn of either design."""
    tables = ["pool_swap", "pool_mint", "pool_burn", "pair_swap", "pair_mint", "pair_burn"]
    return w.stored.filter(F.col("event_table").isin(*tables)).select("pair_address", "transaction_hash")


def pool_summary_of(w: Warehouse) -> DataFrame:
    return M.pool_summary(w.pool_metadata, swap_volumes(w), activity_txs(w))


def pool_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_summary_of(Warehouse.open(spark, data_dir))


def pool_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pool_current_state(Warehouse.open(spark, data_dir).normalized("pool_swap"))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_volume(Warehouse.open(spark, data_dir).timed("pool_swap"))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return M.price_series(w.timed("pool_swap"), w.pool_metadata)


def top_pools_by_volume(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return M.top_pools_by_volume(pool_summary(spark, data_dir), k)


def top_pairs_by_volume(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return M.top_pairs_by_volume(w.normalized("pool_swap"), w.pool_metadata, k)


def most_active_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    swaps = w.stored.filter(F.col("event_table").isin("pool_swap", "pair_swap")).select("pair_address")
    return M.most_active_pairs(swaps, w.pool_metadata, k)


def recent_swaps(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    return M.recent_swaps(Warehouse.open(spark, data_dir).timed("pool_swap"), k)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.column_completeness(Warehouse.open(spark, data_dir).table("pool_swap"))


def pair_info(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return P.pair_info(w.pool_metadata, w.pair_ids, w.table("pair_transfer"), w.table("pair_swap"),
                       w.table("pair_mint"), w.table("pair_burn"), w.table("pair_sync"))


def pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return P.pair_activity(w.table("pair_transfer"), w.table("pair_swap"))


def mint_burn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return P.mint_burn_summary(w.pair_ids, w.table("pair_transfer"), w.table("pair_mint"), w.table("pair_burn"))


def pair_transfers(spark: SparkSession, data_dir: str, start: int | None = None,
                   end: int | None = None) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return P.pair_transfers(w.table("pair_transfer"), w.pool_metadata, start, end)


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return P.metadata_coverage(w.table("pair_transfer"), w.pool_metadata)


def fee_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """What liquidity providers earned per pool, day and token."""
    w = Warehouse.open(spark, data_dir)
    return M.fee_income(w.timed("pool_swap"), w.timed("pool_flash"), w.pool_metadata)


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price per pool and hour."""
    return M.price_candles(Warehouse.open(spark, data_dir).timed("pool_swap"))


def liquidity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market depth: how much liquidity stands at each stretch of ticks."""
    w = Warehouse.open(spark, data_dir)
    return PO.liquidity_profile(*[w.table(f"pool_{name}") for name in ("mint", "burn", "swap")])


def liquidity_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position with its deposits, withdrawals and share of the liquidity in use."""
    w = Warehouse.open(spark, data_dir)
    return PO.liquidity_positions(*[w.table(f"pool_{name}") for name in ("mint", "burn", "collect", "swap")])


def reserve_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pool's books by its own events against the token transfers that reached it."""
    w = Warehouse.open(spark, data_dir)
    transfers = D.decode_logs(w.raw.chain_logs, w.specs.filter("event = 'Transfer'")).filter("event = 'Transfer'")
    return RE.reserve_audit(w.pool_metadata, w.table, transfers)


def pool_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserves and share supply of each pair, block by block."""
    w = Warehouse.open(spark, data_dir)
    return RE.pool_state_snapshots(w.table("pair_sync"), w.table("pair_transfer"), w.pool_metadata)


def token_prices(spark: SparkSession, data_dir: str, quote_token: str | None = None) -> DataFrame:
    """What each token is worth in one common token."""
    w = Warehouse.open(spark, data_dir)
    return V.token_prices(w.pool_metadata, w.table, quote_token)


def pool_value_report(spark: SparkSession, data_dir: str, quote_token: str | None = None) -> DataFrame:
    """All pools ranked by the worth of what they hold, with the worth of what they trade."""
    w = Warehouse.open(spark, data_dir)
    return V.pool_value_report(w.pool_metadata, w.table, token_prices(spark, data_dir, quote_token))


def trader_report(spark: SparkSession, data_dir: str, quote_token: str | None = None) -> DataFrame:
    """Who trades, how much and where, and what they spend on gas."""
    w = Warehouse.open(spark, data_dir)
    return V.trader_report(w.pool_metadata, V.paid_in(w.table("pool_swap"), w.table("pair_swap")), token_prices(spark, data_dir, quote_token),
                           w.raw.chain_txs, w.raw.tx_receipts)


def provider_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether liquidity providers are better off than if they had kept their tokens."""
    return V.provider_returns(liquidity_positions(spark, data_dir), Warehouse.open(spark, data_dir).table("pool_swap"))
