"""Migration of the pool event tables from the legacy integer layout.

The legacy layout stores amounts as integers (``decimal(38,0)``) with a
``*_normalized`` double beside transfer values and token amounts (not on
flash) and has no raw-text, absolute-value or price columns.  The current
layout keeps the exact integer as text, a scaled double, its absolute value
and, for swaps, the price from the square root.

Scaled columns follow ingest: the stored normalized value when there is one,
otherwise raw / 10^18; a missing amount scales to 0.0.  The new tables are
published only when ``reconcile_migration`` finds every table's row count
unchanged and its key unique.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import hexwords as hx
from ..operators.route import DEFAULT_DECIMALS
from .store import TableStore

KEY = ["transaction_hash", "log_index"]
ENVELOPE = ["transaction_hash", "log_index", "block_number", "pair_address", "block_timestamp"]


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _scaled(raw: str, normalized: str | None) -> Column:
    ingest = hx.scaled(_text(raw), DEFAULT_DECIMALS)
    value = F.coalesce(F.col(normalized), ingest) if normalized else ingest
    return F.coalesce(value, F.lit(0.0))


def _amounts(pairs: list[tuple[str, str | None]], with_abs: bool = True) -> list[Column]:
    """For each legacy amount column: ``<c>_raw`` text, ``<c>`` double and optionally ``abs_<c>``."""
    raw, scaled, absolute = [], [], []
    for c, norm in pairs:
        raw.append(_text(c).alias(f"{c}_raw"))
        scaled.append(_scaled(c, norm).alias(c))
        if with_abs:
            absolute.append(F.abs(_scaled(c, norm)).alias(f"abs_{c}"))
    return raw + scaled + absolute


def migrate_table(name: str, legacy: DataFrame) -> DataFrame:
    """One legacy table in the current layout."""
    env = [F.col(c) for c in ENVELOPE]
    if name == "swap":
        cols = [F.col("sender"), F.col("recipient"),
                *_amounts([("amount0", "amount0_normalized"), ("amount1", "amount1_normalized")]),
                _text("sqrt_price_x96").alias("sqrt_price_x96"), _text("liquidity").alias("liquidity"),
                F.col("tick").cast("int").alias("tick"),
                hx.price_from_sqrt(_text("sqrt_price_x96")).alias("price_token0_token1"),
                F.col("token0_symbol"), F.col("token1_symbol")]
    elif name in ("mint", "burn"):
        cols = [F.col("owner")] + ([F.col("sender")] if name == "mint" else [])
        cols += [F.col("tick_lower").cast("int").alias("tick_lower"),
                 F.col("tick_upper").cast("int").alias("tick_upper"),
                 _text("amount").alias("amount_raw"),
                 *_amounts([("amount0", "amount0_normalized"), ("amount1", "amount1_normalized")], with_abs=False),
                 _scaled("amount", None).alias("amount"),
                 F.abs(_scaled("amount0", "amount0_normalized")).alias("abs_amount0"),
                 F.abs(_scaled("amount1", "amount1_normalized")).alias("abs_amount1")]
    elif name == "collect":
        cols = [F.col("owner"), F.col("recipient"), F.col("tick_lower").cast("int").alias("tick_lower"),
                F.col("tick_upper").cast("int").alias("tick_upper"),
                *_amounts([("amount0", "amount0_normalized"), ("amount1", "amount1_normalized")])]
    elif name == "flash":
        cols = [F.col("sender"), F.col("recipient"),
                *_amounts([("amount0", None), ("amount1", None), ("paid0", None), ("paid1", None)],
                          with_abs=False)]
    elif name == "transfer":
        cols = [F.col("from_address"), F.col("to_address"), _text("value").alias("value_raw"),
                _scaled("value", "value_normalized").alias("value"),
                F.abs(_scaled("value", "value_normalized")).alias("abs_value"),
                F.col("token0_symbol"), F.col("token1_symbol")]
    elif name == "approval":
        return legacy.select(*env, F.col("owner"), F.col("spender"), _text("value").alias("value"))
    else:
        raise ValueError(name)
    return legacy.select(*env, *cols)


def migrate_event_tables(legacy: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every legacy table in the current layout (lazy; nothing is written)."""
    return {name: migrate_table(name, df) for name, df in legacy.items()}


def reconcile_migration(before: dict[str, DataFrame], after: dict[str, DataFrame],
                        keys: list[str] = KEY) -> DataFrame:
    """Per table: rows before and after, whether they match, and whether the key is unique after.

    One aggregate per side and table; the results are small (one row per table).
    """
    rows = None
    for name in sorted(before):
        any_null = reduce(lambda x, y: x | y, [F.col(k).isNull() for k in keys])
        b = before[name].agg(F.count("*").alias("rows_before")).withColumn("table_name", F.lit(name))
        a = (after[name].agg(F.count("*").alias("rows_after"),
                             F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
                             F.count_if(any_null).alias("null_keys"))
             .withColumn("table_name", F.lit(name)))
        r = b.join(a, "table_name").select("table_name", "rows_before", "rows_after",
                                  (F.col("rows_before") == F.col("rows_after")).alias("counts_match"),
                                  ((F.col("distinct_keys") == F.col("rows_after")) & (F.col("null_keys") == 0))
                                  .alias("keys_unique"))
        rows = r if rows is None else rows.unionByName(r)
    return rows.withColumn("ok", F.col("counts_match") & F.col("keys_unique"))


class MigrationBlocked(RuntimeError):
    """Raised when reconciliation fails; nothing is published."""


def publish_migration(store: TableStore, migrated: dict[str, DataFrame], report: DataFrame) -> DataFrame:
    """Write the migrated tables as new versions only if every table reconciles; returns the report."""
    report = store.replace("migration_report", report)
    failed = report.filter(~F.col("ok")).select("table_name").collect()
    if failed:
        raise MigrationBlocked("migration does not reconcile: " + ", ".join(r[0] for r in failed))
    for name, df in migrated.items():
        store.replace(f"pool_{name}", df)
    return report
