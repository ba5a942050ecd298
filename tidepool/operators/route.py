"""Routing decoded logs into typed event tables.

Which table a log goes to depends on the emitter as well as the event name:
the pool (current) and pair (older) designs share the names Swap, Mint and
Burn with different layouts, and Transfer/Approval are only pool or pair
events when a pool or pair emitted them.  The emitter's design comes from the
pool registry (factory logs plus metadata answers), a small dimension joined
by address; AQE broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import hexwords as hx

DEFAULT_DECIMALS = 18

POOL_TABLES = ["pool_transfer", "pool_swap", "pool_mint", "pool_burn", "pool_collect", "pool_flash",
               "pool_approval"]
PAIR_TABLES = ["pair_transfer", "pair_swap", "pair_mint", "pair_burn", "pair_sync", "pair_approval"]
FACTORY_TABLES = ["factory_pool_created", "factory_pair_created"]

_POOL_EVENTS = {"Swap": "pool_swap", "Mint": "pool_mint", "Burn": "pool_burn", "Collect": "pool_collect",
                "Flash": "pool_flash"}
_PAIR_EVENTS = {"Swap": "pair_swap", "Mint": "pair_mint", "Burn": "pair_burn", "Sync": "pair_sync"}
ENVELOPE = ["transaction_hash", "log_index", "block_number", "pair_address"]
FACTORY_COLUMNS = ["event_table", *ENVELOPE, "factory_address", "token0", "token1", "fee", "tick_spacing"]


def arg(name: str) -> Column:
    return F.col("args").getItem(name)


def contract_registry(factory_pools: DataFrame, call_pools: DataFrame) -> DataFrame:
    """(address, design) for every known pool and pair.

    ``factory_pools`` has ``pool_address, design`` from creation logs and wins;
    ``call_pools`` has ``pair_address, design, token0_address`` from metadata
    answers and counts where token0 answered.
    """
    f = factory_pools.select(F.col("pool_address").alias("address"), F.col("design").alias("f_design"))
    c = call_pools.filter(F.col("token0_address").isNotNull()).select(F.col("pair_address").alias("address"), F.col("design").alias("c_design"))
    return (f.join(c, "address", "full_outer")
            .select("address", F.coalesce("f_design", "c_design").alias("design")))


def event_table_name() -> Column:
    """The table that a classified log with its emitter's ``design`` belongs to; null when it is not stored."""
    ev, design, spec = F.col("event"), F.col("design"), F.col("spec_design")
    pool_case = F.when(spec == "token", F.concat(F.lit("pool_"), F.lower(ev)))
    for name, table in _POOL_EVENTS.items():
        pool_case = pool_case.when((spec == "pool") & (ev == name), F.lit(table))
    pair_case = F.when(spec == "token", F.concat(F.lit("pair_"), F.lower(ev)))
    for name, table in _PAIR_EVENTS.items():
        pair_case = pair_case.when((spec == "pair") & (ev == name), F.lit(table))
    return (F.when(ev == "PoolCreated", F.lit("factory_pool_created"))
            .when(ev == "PairCreated", F.lit("factory_pair_created"))
            .when(design == "pool", pool_case)
            .when(design == "pair", pair_case))


def assign_tables(unique: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``event_table`` (null when the log is not stored) and ``design``."""
    pool = (F.when(F.col("event") == "PoolCreated", arg("pool"))
            .when(F.col("event") == "PairCreated", arg("pair"))
            .otherwise(F.col("address")))
    return (unique.join(registry, "address", "left").withColumn("event_table", event_table_name())
            .withColumn("pair_address", pool))


def creation_events(unique: DataFrame) -> DataFrame:
    """Decoded factory logs with their table name and the created address as pool."""
    df = unique.filter(F.col("event").isin("PoolCreated", "PairCreated"))
    return (df.withColumn("event_table", F.when(F.col("event") == "PoolCreated", F.lit("factory_pool_created"))
                          .otherwise(F.lit("factory_pair_created")))
            .withColumn("pair_address", F.when(F.col("event") == "PoolCreated", arg("pool")).otherwise(arg("pair"))))


def quarantine_reason() -> Column:
    """Why a log was not stored: its shape, or an emitter that is not a pool or pair."""
    return (F.when(F.col("topics").isNull() | (F.size("topics") == 0), F.lit("no_topics"))
            .when(~F.col("decoded") & F.col("topic_known"), F.lit("bad_payload"))
            .when(~F.col("decoded"), F.lit("unknown_topic"))
            .otherwise(F.lit("not_pool_event")))


def _amount(raw: Column, decimals=DEFAULT_DECIMALS) -> Column:
    return F.coalesce(hx.scaled(raw, decimals), F.lit(0.0))


def _rows(stored: DataFrame, table: str) -> DataFrame:
    return stored.filter(F.col("event_table") == table)


def pool_table(stored: DataFrame, table: str) -> DataFrame:
    """One typed table of the pool (current) design, amounts scaled by 18 decimals.

    Raw amounts are kept as exact base-10 text; ``amount*`` are the ingest
    default (raw / 10^18, 0.0 when missing) until ``normalize_amounts`` applies
    the tokens' real decimals.
    """
    df = _rows(stored, table)
    env = [F.col(c) for c in ENVELOPE]
    ts = F.lit(None).cast("timestamp").alias("block_timestamp")
    if table == "pool_swap":
        a0, a1 = arg("amount0"), arg("amount1")
        cols = [arg("sender").alias("sender"), arg("recipient").alias("recipient"),
                a0.alias("amount0_raw"), a1.alias("amount1_raw"),
                _amount(a0).alias("amount0"), _amount(a1).alias("amount1"),
                F.abs(_amount(a0)).alias("abs_amount0"), F.abs(_amount(a1)).alias("abs_amount1"),
                arg("sqrtPriceX96").alias("sqrt_price_x96"), arg("liquidity").alias("liquidity"),
                hx.try_cast(arg("tick"), "int").alias("tick"),
                hx.price_from_sqrt(arg("sqrtPriceX96")).alias("price_token0_token1"),
                F.lit(None).cast("string").alias("token0_symbol"), F.lit(None).cast("string").alias("token1_symbol"),
                ts]
    elif table in ("pool_mint", "pool_burn"):
        a0, a1, amt = arg("amount0"), arg("amount1"), arg("amount")
        cols = [arg("owner").alias("owner")]
        if table == "pool_mint":
            cols.append(arg("sender").alias("sender"))
        cols += [hx.try_cast(arg("tickLower"), "int").alias("tick_lower"),
                 hx.try_cast(arg("tickUpper"), "int").alias("tick_upper"),
                 amt.alias("amount_raw"), a0.alias("amount0_raw"), a1.alias("amount1_raw"),
                 _amount(amt).alias("amount"), _amount(a0).alias("amount0"), _amount(a1).alias("amount1"),
                 F.abs(_amount(a0)).alias("abs_amount0"), F.abs(_amount(a1)).alias("abs_amount1"), ts]
    elif table == "pool_collect":
        a0, a1 = arg("amount0"), arg("amount1")
        cols = [arg("owner").alias("owner"), arg("recipient").alias("recipient"),
                hx.try_cast(arg("tickLower"), "int").alias("tick_lower"),
                hx.try_cast(arg("tickUpper"), "int").alias("tick_upper"),
                a0.alias("amount0_raw"), a1.alias("amount1_raw"),
                _amount(a0).alias("amount0"), _amount(a1).alias("amount1"),
                F.abs(_amount(a0)).alias("abs_amount0"), F.abs(_amount(a1)).alias("abs_amount1"), ts]
    elif table == "pool_flash":
        cols = [arg("sender").alias("sender"), arg("recipient").alias("recipient"),
                arg("amount0").alias("amount0_raw"), arg("amount1").alias("amount1_raw"),
                arg("paid0").alias("paid0_raw"), arg("paid1").alias("paid1_raw"),
                _amount(arg("amount0")).alias("amount0"), _amount(arg("amount1")).alias("amount1"),
                _amount(arg("paid0")).alias("paid0"), _amount(arg("paid1")).alias("paid1"), ts]
    elif table == "pool_transfer":
        v = arg("value")
        cols = [arg("from").alias("from_address"), arg("to").alias("to_address"), v.alias("value_raw"),
                _amount(v).alias("value"), F.abs(_amount(v)).alias("abs_value"),
                F.lit(None).cast("string").alias("token0_symbol"), F.lit(None).cast("string").alias("token1_symbol"),
                ts]
    elif table == "pool_approval":
        cols = [arg("owner").alias("owner"), arg("spender").alias("spender"), arg("value").alias("value"), ts]
    else:
        raise ValueError(table)
    return df.select(*env, *cols)


def pair_table(stored: DataFrame, table: str) -> DataFrame:
    """One typed table of the pair (older) design, amounts as exact text.

    A missing address is empty text and a missing amount ``0``.  The
    ``*_normalized`` columns stay null until ``normalize_amounts`` fills them.
    """
    df = _rows(stored, table)
    env = [F.col(c) for c in ENVELOPE]

    def addr(name):
        return F.coalesce(arg(name), F.lit(""))

    def amt(name):
        return F.coalesce(arg(name), F.lit("0"))

    def norm(alias):
        return F.lit(None).cast("double").alias(alias)

    if table == "pair_transfer":
        cols = [addr("from").alias("from_address"), addr("to").alias("to_address"), amt("value").alias("value"),
                norm("value_normalized")]
    elif table == "pair_swap":
        cols = [addr("sender").alias("sender"), addr("to").alias("to_address"),
                amt("amount0In").alias("amount0_in"), amt("amount1In").alias("amount1_in"),
                amt("amount0Out").alias("amount0_out"), amt("amount1Out").alias("amount1_out"),
                norm("amount0_in_normalized"), norm("amount1_in_normalized"),
                norm("amount0_out_normalized"), norm("amount1_out_normalized")]
    elif table in ("pair_mint", "pair_burn"):
        cols = [addr("sender").alias("sender"), amt("amount0").alias("amount0"), amt("amount1").alias("amount1"),
                norm("amount0_normalized"), norm("amount1_normalized")]
        if table == "pair_burn":
            cols.insert(1, addr("to").alias("to_address"))
    elif table == "pair_sync":
        cols = [amt("reserve0").alias("reserve0"), amt("reserve1").alias("reserve1"),
                norm("reserve0_normalized"), norm("reserve1_normalized")]
    elif table == "pair_approval":
        cols = [addr("owner").alias("owner"), addr("spender").alias("spender"), amt("value").alias("value")]
    else:
        raise ValueError(table)
    return df.select(*env, *cols)


def factory_table(stored: DataFrame, table: str) -> DataFrame:
    """Creation events: the new pool or pair, its tokens, fee and tick spacing."""
    df = _rows(stored, table)
    pool = table == "factory_pool_created"
    return df.select("event_table", *[F.col(c) for c in ENVELOPE], F.col("address").alias("factory_address"),
                     arg("token0").alias("token0"), arg("token1").alias("token1"),
                     (hx.try_cast(arg("fee"), "int") if pool else F.lit(None).cast("int")).alias("fee"),
                     (hx.try_cast(arg("tickSpacing"), "int") if pool else F.lit(None).cast("int")).alias("tick_spacing"))


def factory_events(created: DataFrame) -> DataFrame:
    """Both creation tables in one projection (rows of ``factory_table`` for each, stacked).

    One select instead of a union of two filtered branches, so the logs behind
    ``created`` are scanned and decoded once.
    """
    pool = F.col("event_table") == "factory_pool_created"
    return created.select("event_table", *[F.col(c) for c in ENVELOPE], F.col("address").alias("factory_address"),
                          arg("token0").alias("token0"), arg("token1").alias("token1"),
                          F.when(pool, hx.try_cast(arg("fee"), "int")).alias("fee"),
                          F.when(pool, hx.try_cast(arg("tickSpacing"), "int")).alias("tick_spacing"))


def emitter_column(table: str) -> str:
    """The column of an event table that holds the contract which emitted the log."""
    return "factory_address" if table in FACTORY_TABLES else "pair_address"


def event_table(stored: DataFrame, table: str) -> DataFrame:
    """Any stored table by name."""
    if table in POOL_TABLES:
        return pool_table(stored, table)
    if table in PAIR_TABLES:
        return pair_table(stored, table)
    return factory_table(stored, table)
