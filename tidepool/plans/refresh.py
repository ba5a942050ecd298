"""End-to-end refresh jobs over a table store.

``full_refresh`` is the batch pipeline: ingest every log into the event
tables, rebuild pool and token metadata, write enriched (scaled, timed,
labelled) copies of the facts, then publish ``pool_summary`` and
``pool_current_state``.  ``daily_refresh`` reruns it on the last day of blocks
and recomputes only the pools those blocks touched.  All writes are either
idempotent appends or whole new versions, so a rerun over the same input
leaves every table's content unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import market as M
from ..operators import metadata as MD
from ..operators import route as R
from ..session import scratch_dir
from .ingest import EVENT_TABLES, ingest_into
from .store import TableStore, read_events, stored_table
from .warehouse import Warehouse

BLOCKS_PER_DAY = 7_200  # 24 hours of 12-second blocks
TIMED_TABLES = ["pool_swap", "pool_mint", "pool_burn"]
ACTIVITY_TABLES = ["pool_swap", "pool_mint", "pool_burn", "pair_swap", "pair_mint", "pair_burn"]
REGISTRY_HEAD_MARGIN = 10  # a registry this close to the head is current


# -- reading the store --------------------------------------------------------

def stored_factory_events(store: TableStore) -> DataFrame | None:
    """Creation events already in the store, shaped like ``Warehouse.factory_events``."""
    parts = [read_events(store, n) for n in R.FACTORY_TABLES]
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0].select(*R.FACTORY_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*R.FACTORY_COLUMNS))
    return out


def windowed_warehouse(spark: SparkSession, data_dir: str, store: TableStore,
                       start: int | None = None, end: int | None = None) -> Warehouse:
    """A warehouse over the logs of ``[start, end]`` that also knows the pools already stored."""
    probe = Warehouse.open(spark, data_dir)
    logs = probe.raw.chain_logs
    if start is not None:
        logs = logs.filter(F.col("block_number") >= start)
    if end is not None:
        logs = logs.filter(F.col("block_number") <= end)
    return Warehouse(spark, data_dir, logs=logs, known_factory_events=stored_factory_events(store))


def _template(w: Warehouse, name: str) -> DataFrame:
    return R.event_table(w.stored_plan, name)


# -- steps ----------------------------------------------------------------------

def refresh_metadata(w: Warehouse, store: TableStore, pools: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge fresh metadata of all pools (or ``pools``) and token lookups into the stored versions; returns both, read back."""
    fresh = w.pool_metadata if pools is None else w.pool_metadata.join(pools, "pair_address", "left_semi")
    old = store.current("pair_metadata")
    meta = store.replace("pair_metadata", fresh if old is None else MD.upsert_replace(old, fresh, ["pair_address"]))
    calls = w.raw.metadata_calls
    old_tokens = store.current("token_metadata")
    base = MD.stored_tokens(calls) if old_tokens is None else old_tokens.drop("usable")
    tokens = store.replace("token_metadata", MD.merge_token_lookups(base, calls))
    return meta, tokens


def enrich_table(df: DataFrame, name: str, meta: DataFrame, blocks: DataFrame) -> DataFrame:
    """Scale by real decimals, attach block times and (swaps) symbols."""
    if name in M.SCALED_COLUMNS:
        df = M.normalize_amounts(df, meta, name).drop("normalized")
    if name in TIMED_TABLES:
        df = M.attach_block_time(df, blocks)
    if name == "pool_swap":
        df = M.attach_symbols(df, meta)
    return df


def swap_volumes(pool_swap: DataFrame, pair_swap: DataFrame) -> DataFrame:
    cols = ["pair_address", "transaction_hash", "block_number", "abs_amount0", "abs_amount1"]
    return pool_swap.select(cols).unionByName(M.pair_swap_volumes(pair_swap).select(cols))


def activity(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in ACTIVITY_TABLES:
        df = tables[name].select("pair_address", "transaction_hash")
        out = df if out is None else out.unionByName(df)
    return out


def _enriched(store: TableStore, w: Warehouse, meta: DataFrame, names, touched: DataFrame | None = None):
    blocks = w.raw.chain_blocks
    out = {}
    for name in names:
        df = stored_table(store, name, _template(w, name))
        if touched is not None:
            df = df.join(touched, "pair_address", "left_semi")
        out[name] = enrich_table(df, name, meta, blocks)
    return out


def refresh_enriched(store: TableStore, w: Warehouse, meta: DataFrame, names: list[str], pools: DataFrame) -> dict[str, DataFrame]:
    """New versions of the enriched tables in which the events of ``pools`` are made anew; all others stay."""
    out = {}
    for name, fresh in _enriched(store, w, meta, names, pools).items():
        old = store.current(f"{name}_enriched")
        if old is not None:
            fresh = old.join(pools, "pair_address", "left_anti").unionByName(fresh)
        out[name] = store.replace(f"{name}_enriched", fresh)
    return out


# -- jobs -----------------------------------------------------------------------

def run_full_refresh(spark: SparkSession, data_dir: str, store_dir: str, start: int | None = None,
                     end: int | None = None) -> dict[str, int]:
    """Ingest, metadata, enrichment and the two published tables; returns rows added per event table."""
    store = TableStore(spark, store_dir)
    w = windowed_warehouse(spark, data_dir, store, start, end)
    added = ingest_into(w, store)
    meta, _ = refresh_metadata(w, store)
    enriched = {}
    for name in EVENT_TABLES:
        if name.startswith("factory_"):
            continue
        enriched[name] = store.replace(f"{name}_enriched",
                                       _enriched(store, w, meta, [name])[name])
    store.replace("pool_summary", M.pool_summary(meta, swap_volumes(enriched["pool_swap"], enriched["pair_swap"]),
                                                 activity(enriched)))
    store.replace("pool_current_state", M.pool_current_state(enriched["pool_swap"]))
    return added


def full_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None, start: int | None = None,
                 end: int | None = None) -> DataFrame:
    """End-to-end batch run; returns the published pool summary, read back from the store."""
    store_dir = store_dir or scratch_dir(spark, "refresh-store")
    run_full_refresh(spark, data_dir, store_dir, start, end)
    return TableStore(spark, store_dir).current("pool_summary")


def chain_head(w: Warehouse) -> int:
    return w.raw.chain_logs.agg(F.max("block_number")).first()[0]


def daily_refresh(spark: SparkSession, data_dir: str, store_dir: str, blocks: int = BLOCKS_PER_DAY) -> DataFrame:
    """Ingest the last ``blocks`` blocks into an existing store and recompute only the pools they touch.

    The window's logs are appended idempotently.  ``pool_summary`` and
    ``pool_current_state`` keep their rows for untouched pools; touched pools
    are recomputed over all of their stored events, not only the window's.
    Returns the current state of the pools with a swap in the window.
    """
    store = TableStore(spark, store_dir)
    head = chain_head(Warehouse.open(spark, data_dir))
    start = head - blocks + 1
    w = windowed_warehouse(spark, data_dir, store, start, head)
    ingest_into(w, store, count=False)
    meta, _ = refresh_metadata(w, store)

    in_window = None
    for name in EVENT_TABLES:
        if name.startswith("factory_"):
            continue
        df = stored_table(store, name, _template(w, name)).filter(F.col("block_number") >= start)
        df = df.select("pair_address", F.lit(name == "pool_swap").alias("swap"))
        in_window = df if in_window is None else in_window.unionByName(df)
    touched_all = in_window.groupBy("pair_address").agg(F.max("swap").alias("swapped"))
    touched_all = store.replace("touched_pools", touched_all)
    touched = touched_all.select("pair_address")

    names = [name for name in EVENT_TABLES if not name.startswith("factory_")]
    enriched = {name: df.join(touched, "pair_address", "left_semi")
                for name, df in refresh_enriched(store, w, meta, names, touched).items()}
    old_summary, old_state = store.current("pool_summary"), store.current("pool_current_state")
    due = touched  # and pools that have no summary row yet, such as new ones without events
    if old_summary is not None:
        due = due.union(meta.select("pair_address").join(old_summary, "pair_address", "left_anti")).distinct()
    summary = M.pool_summary(meta.join(due, "pair_address", "left_semi"),
                             swap_volumes(enriched["pool_swap"], enriched["pair_swap"]), activity(enriched))
    state = M.pool_current_state(enriched["pool_swap"])
    if old_summary is not None:
        summary = MD.upsert_replace(old_summary.join(meta.select("pair_address"), "pair_address", "left_semi"),
                                    summary, ["pair_address"])
    store.replace("pool_summary", summary)
    if old_state is not None:
        state = MD.upsert_replace(old_state, state, ["pair_address"])
    state = store.replace("pool_current_state", state)
    swapped = touched_all.filter("swapped").select("pair_address")
    return state.join(swapped, "pair_address", "left_semi")


def export_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 1000) -> DataFrame:
    """Write the newest ``k`` timed swaps and the volume-ordered pool summary as Parquet.

    Returns one row per written output with the number of rows read back from
    the written files.  The summary's part files, read by name, are in order.
    """
    from .markets import pool_summary_of
    out_dir = out_dir or scratch_dir(spark, "export")
    w = Warehouse.open(spark, data_dir)
    swaps = M.recent_swaps(w.timed("pool_swap"), k)
    summary = pool_summary_of(w).orderBy(F.desc_nulls_last("volume_token0"), "pair_address")
    swaps.write.mode("overwrite").parquet(f"{out_dir}/recent_swaps")
    summary.write.mode("overwrite").parquet(f"{out_dir}/pool_summary")
    counts = [(name, spark.read.parquet(f"{out_dir}/{name}").count()) for name in ("recent_swaps", "pool_summary")]
    return spark.createDataFrame(counts, "output_name string, rows_written bigint")


def new_registry_pools(registry: DataFrame, discovered: DataFrame, head: int,
                       margin: int = REGISTRY_HEAD_MARGIN) -> DataFrame:
    """Pools of ``discovered`` created after the registry's high-water mark.

    Empty when the mark is within ``margin`` blocks of ``head``.  The mark is a
    single aggregate value; the pools themselves stay distributed.
    """
    mark = registry.agg(F.max("created_block")).first()[0]
    if mark is not None and head - mark <= margin:
        return discovered.limit(0)
    if mark is None:
        return discovered
    return discovered.filter(F.col("created_block") > F.lit(mark))


def refresh_pool_registry(spark: SparkSession, data_dir: str, registry: DataFrame,
                          store_dir: str | None = None) -> DataFrame:
    """Add pools created after the stored registry's high-water mark; returns the added pools.

    The stored registry (``registry``) is merged with the new pools by
    replacement and written as a new version of ``pools`` in ``store_dir`` (by
    default a new scratch folder).
    """
    w = Warehouse.open(spark, data_dir)
    added = new_registry_pools(registry, w.registry, chain_head(w))
    store = TableStore(spark, store_dir or scratch_dir(spark, "pool-registry"))
    store.replace("pools", MD.upsert_replace(registry, added, ["pool_address"]))
    return added
