"""Ingest and metadata jobs: decode, route, store, and the pool and token dimensions.

Every public function takes ``(spark, data_dir)`` (plus optional parameters)
and returns a lazy DataFrame built from the raw tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import abi_decode as AD
from ..operators import catalog as C
from ..operators import decode as D
from ..operators import metadata as MD
from ..operators import route as R
from ..session import scratch_dir
from .store import SUPERSEDED, TableStore, read_events, stored_table
from .warehouse import Warehouse

KEY = D.KEY
EVENT_TABLES = R.POOL_TABLES + R.PAIR_TABLES + R.FACTORY_TABLES
SWAP_COLUMNS = ["transaction_hash", "log_index", "block_number", "pair_address", "sender", "recipient",
                "amount0_raw", "amount1_raw", "amount0", "amount1", "abs_amount0", "abs_amount1",
                "sqrt_price_x96", "liquidity", "tick", "price_token0_token1"]
STORED_COLUMNS = ["event_table", "transaction_hash", "log_index", "block_number", "pair_address"]


def scan_logs(spark: SparkSession, data_dir: str, pools: list[str] | DataFrame | None = None,
              start: int | None = None, end: int | None = None) -> DataFrame:
    """Raw logs of the given contracts in the closed block range ``[start, end]``.

    ``pools`` is a list of addresses (any case) or a one-column DataFrame;
    by default every pool and pair of the registry.  The block bounds are
    plain comparisons on ``block_number``, which Parquet pushes into the scan,
    so row groups outside the range are never read; the contract list is a
    semi-join that AQE broadcasts when it is small.
    """
    w = Warehouse.open(spark, data_dir)
    logs = w.raw.chain_logs
    if start is not None:
        logs = logs.filter(F.col("block_number") >= start)
    if end is not None:
        logs = logs.filter(F.col("block_number") <= end)
    if pools is None:
        allow = w.contracts.select("address")
    elif isinstance(pools, list):
        allow = spark.createDataFrame([(p.lower(),) for p in pools], "address string")
    else:
        allow = pools.select(F.lower(F.col(pools.columns[0])).alias("address"))
    return (logs.withColumn("_address", F.lower("address"))
            .join(allow.withColumnRenamed("address", "_address"), "_address", "left_semi").drop("_address"))


def decode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return D.decode_logs(w.raw.chain_logs, w.specs)


def decode_logs_by_abi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log, read with the ABI stored for its own contract."""
    raw = Warehouse.open(spark, data_dir).raw
    return AD.decode_logs_by_abi(raw.chain_logs, raw.contract_abis)


def event_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.event_signatures(Warehouse.open(spark, data_dir).raw.contract_abis)


def abi_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.abi_catalog(Warehouse.open(spark, data_dir).raw.contract_abis)


# Reference SQL (DuckDB, raw tables as views) for abi_catalog.
ABI_CATALOG_SQL = """
WITH t AS (
  SELECT lower(contract_address) AS contract_address, abi_json,
         CASE WHEN abi_json IS NOT NULL AND json_valid(abi_json) THEN json_type(abi_json) = 'ARRAY' ELSE false END
           AS readable
  FROM contract_abis
), s AS (
  SELECT contract_address, abi_json, readable,
         CASE WHEN readable THEN json_array_length(abi_json) > 0 ELSE false END AS verified
  FROM t
)
SELECT contract_address, readable, verified,
       CASE WHEN readable
            THEN CAST(len(list_filter(json_extract_string(abi_json, '$[*].type'), lambda x: x = 'event')) AS INTEGER)
            ELSE 0 END AS n_events,
       CASE WHEN readable THEN CAST(octet_length(encode(abi_json)) AS BIGINT) ELSE 0 END AS file_size,
       verified AS stored
FROM s
"""


def discover_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.open(spark, data_dir).registry


def clean_token_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.open(spark, data_dir).token_names


def assemble_pair_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.assemble_pair_metadata(Warehouse.open(spark, data_dir).raw.metadata_calls)


def refresh_pool_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pool metadata from read calls and factory logs, merged into the stored pool table; also writes the token table.

    Both are kept in ``out_dir``, by default a new scratch folder.
    """
    w = Warehouse.open(spark, data_dir)
    meta = w.pool_metadata
    store = TableStore(spark, out_dir or scratch_dir(spark, "metadata"))
    tokens = MD.merge_token_lookups(MD.stored_tokens(w.raw.metadata_calls), w.raw.metadata_calls)
    existing = store.current("pair_metadata")
    merged = meta if existing is None else MD.upsert_replace(existing, meta, ["pair_address"])
    store.replace("token_metadata", tokens)
    return store.replace("pair_metadata", merged)


def merge_token_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = Warehouse.open(spark, data_dir).raw.metadata_calls
    return MD.merge_token_lookups(MD.stored_tokens(calls), calls)


def enrich_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return MD.enrich_pools(w.registry, w.token_names)


def stored_events(w: Warehouse) -> DataFrame:
    return w.stored.select(*STORED_COLUMNS)


STAGE_COLUMNS = ["transaction_hash", "log_index", "block_number", "address", "topics", "data", "event", "args",
                 "spec_design", "decoded", "topic_known", "event_table", "pair_address"]


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: every table routed from the staged rows reads the
    written files instead of re-running the decode plan, and a lost executor
    re-reads files rather than recomputing the whole batch.
    """
    path = scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def route_batch(w: Warehouse) -> DataFrame:
    """Decode, de-duplicate and route the warehouse's logs, written once with a folder for each event table."""
    path = scratch_dir(w.spark, "routed-batch")
    routed = w.assigned.select(*STAGE_COLUMNS)
    routed.write.partitionBy("event_table").parquet(path)
    return w.spark.read.schema(routed.schema).parquet(path)


def store_routed(staged: DataFrame, store: TableStore, count: bool = True) -> dict[str, int | None]:
    """Append staged rows to their event tables and the rest to ``quarantine``; rows added per table.

    An append adds each log once, so replaying the same logs adds nothing, and
    a key first set aside can still be stored when a decodable copy arrives
    later.  Where the batch and earlier ones hold different logs under one key,
    the losers are noted and no longer read (``settle_shared_keys``).
    ``count=False`` skips counting what each append added (the counts are then None).
    """
    stored = staged.filter(F.col("event_table").isNotNull())
    filled = any(store.read(name) is not None for name in EVENT_TABLES)
    present = {r.event_table for r in stored.select("event_table").distinct().collect()}
    added = dict.fromkeys(EVENT_TABLES, 0 if count else None)
    for name in filter(present.__contains__, EVENT_TABLES):
        added[name] = store.append_new(name, R.event_table(stored, name), [*KEY, "block_number", R.emitter_column(name)],
                                       unique=True, count=count)
    if filled and present:  # a batch alone has one log for each key
        settle_shared_keys(store, stored.select(*KEY))
    rejected = (staged.filter(F.col("event_table").isNull())
                .select(*KEY, "block_number", "address", "topics", "data", R.quarantine_reason().alias("reason")))
    added["quarantine"] = store.append_new("quarantine", rejected, KEY, unique=True, count=count)
    return added


def settle_shared_keys(store: TableStore, keys: DataFrame) -> None:
    """Note which stored events lose their key to another stored event, among ``keys``.

    The order is that of ``unique_logs``: smallest emitter, then block, then
    event name.  It does not depend on arrival, so batches in any order leave
    the same events.  Only keys are read, and only keys with several events are written.
    """
    logs = None
    for name in EVENT_TABLES:
        df = store.read(name)
        if df is not None:
            df = df.select(*KEY, F.col(R.emitter_column(name)).alias("emitter"), "block_number",
                           F.lit(name.partition("_")[2]).alias("event"), F.lit(name).alias("event_table"))
            logs = df if logs is None else logs.unionByName(df)
    if logs is None:
        return
    rank = F.struct("emitter", "block_number", "event", "event_table")
    shared = (logs.join(keys, KEY, "left_semi").groupBy(*KEY).agg(F.collect_set(rank).alias("logs"))
              .filter(F.size("logs") > 1).select(*KEY, F.explode(F.slice(F.array_sort("logs"), 2, F.size("logs"))).alias("l"))
              .select(*KEY, "l.event_table", "l.emitter", "l.block_number"))
    store.append_new(SUPERSEDED, shared, [*KEY, "event_table", "emitter", "block_number"], block_col=None, unique=True,
                     count=False)


def ingest_into(w: Warehouse, store: TableStore, count: bool = True) -> dict[str, int | None]:
    """Route the warehouse's logs into the store's event tables; returns rows added per table."""
    return store_routed(route_batch(w), store, count)


def read_stored(store: TableStore) -> DataFrame:
    """All stored events as (event_table, key, block, pool)."""
    out = None
    for name in EVENT_TABLES:
        df = read_events(store, name)
        if df is None:
            continue
        df = df.select(F.lit(name).alias("event_table"), "transaction_hash", "log_index", "block_number",
                       "pair_address")
        out = df if out is None else out.unionByName(df)
    return out


def ingest_pool_events(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Decode, route and store all logs; returns one row per stored event read back from the store.

    Also records per-pool chunk coverage beside the event tables.
    """
    from .quality import coverage_ledger
    w = Warehouse.open(spark, data_dir)
    store = TableStore(spark, store_dir or scratch_dir(spark, "event-store"))
    routed = route_batch(w)
    store_routed(routed, store, count=False)
    store.replace("coverage", coverage_ledger(w, logs=routed))
    return read_stored(store)


def _write_tables(w: Warehouse, names: list[str], out_dir: str | None) -> TableStore:
    """Append the named event tables to ``out_dir``, by default a new scratch folder."""
    store = TableStore(w.spark, out_dir or scratch_dir(w.spark, "event-tables"))
    for name in names:
        store.append_new(name, w.table(name), ["transaction_hash", "log_index"], unique=True, count=False)
    return store


def route_v3_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pool design's seven tables; returns the swap table as stored."""
    w = Warehouse.open(spark, data_dir)
    store = _write_tables(w, R.POOL_TABLES, out_dir)
    # the routed swap columns; symbols and block times are filled by the enrichment jobs
    return stored_table(store, "pool_swap", w.table("pool_swap").select(*SWAP_COLUMNS))


def route_v2_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pair design's six tables; returns the swap table as stored."""
    w = Warehouse.open(spark, data_dir)
    store = _write_tables(w, R.PAIR_TABLES, out_dir)
    return stored_table(store, "pair_swap", w.table("pair_swap").select(
        "transaction_hash", "log_index", "block_number", "pair_address", "sender", "to_address", "amount0_in",
        "amount1_in", "amount0_out", "amount1_out"))


def active_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    return (w.stored.filter(~F.col("event_table").startswith("factory_") & F.col("pair_address").isNotNull())
            .select("pair_address").distinct())


def pools_missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    complete = w.pool_metadata.filter(F.col("token0_decimals").isNotNull() & F.col("token1_decimals").isNotNull())
    return active_pools(spark, data_dir).join(complete.select("pair_address"), "pair_address", "left_anti")


def pools_to_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pools with both decimals known and any amount row still at the 18-decimal ingest default."""
    w = Warehouse.open(spark, data_dir)
    tables = ["pool_transfer", "pool_swap", "pool_mint", "pool_burn", "pool_collect",
              "pair_transfer", "pair_swap", "pair_mint", "pair_burn", "pair_sync"]
    facts = w.stored.filter(F.col("event_table").isin(*tables)).select("pair_address").distinct()
    usable = w.pool_metadata.filter("usable").select("pair_address")
    return facts.join(usable, "pair_address", "left_semi")


def tokens_to_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    tokens = (w.registry.select(F.explode(F.array("token0", "token1")).alias("token_address"))
              .filter(F.col("token_address").isNotNull()).distinct())
    usable = merge_token_lookups(spark, data_dir).filter("usable").select("token_address")
    return tokens.join(usable, "token_address", "left_anti")


def lookup_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every emitter address, its pool metadata record and a found flag (one join, not one lookup per key)."""
    w = Warehouse.open(spark, data_dir)
    keys = w.raw.chain_logs.select(F.lower("address").alias("key_address")).distinct()
    m = w.pool_metadata.select(F.col("pair_address").alias("key_address"), "token0_address", "token1_address",
                               "token0_decimals", "token1_decimals", F.lit(True).alias("found"))
    return keys.join(m, "key_address", "left").select(
        "key_address", F.coalesce("found", F.lit(False)).alias("found"), "token0_address", "token1_address",
        "token0_decimals", "token1_decimals")


def _pool_events(w: Warehouse) -> DataFrame:
    return (w.stored.filter(~F.col("event_table").startswith("factory_"))
            .select("transaction_hash", "log_index", "block_number", "pair_address", "event"))


def filter_events(spark: SparkSession, data_dir: str, pools: DataFrame | list[str] | None = None,
                  start: int | None = 22_450_000, end: int | None = None) -> DataFrame:
    """Pool events of an allow-list intersected with the registry, within inclusive block bounds.

    ``pools`` may be a list of addresses (case-insensitive; empty means every
    registry pool) or a one-column DataFrame.  By default it is the three
    registry pools with the most decoded events.
    """
    w = Warehouse.open(spark, data_dir)
    events = _pool_events(w)
    registry = w.registry.select(F.col("pool_address").alias("pair_address"))
    if pools is None:
        counts = events.join(registry, "pair_address", "left_semi").groupBy("pair_address").count()
        allow = counts.orderBy(F.desc("count"), "pair_address").limit(3).select("pair_address")
    elif isinstance(pools, list):
        allow = (registry if not pools else
                 spark.createDataFrame([(p.lower(),) for p in pools], "pair_address string"))
    else:
        allow = pools.select(F.lower(F.col(pools.columns[0])).alias("pair_address"))
    allow = allow.join(registry, "pair_address", "left_semi")
    out = events.join(allow, "pair_address", "left_semi")
    if start is not None:
        out = out.filter(F.col("block_number") >= start)
    if end is not None:
        out = out.filter(F.col("block_number") <= end)
    return out.select("transaction_hash", "log_index", "block_number", "pair_address", "event")


def recent_events(spark: SparkSession, data_dir: str, hours: float = 1) -> DataFrame:
    """Pool events of the last ``hours`` before the head, at 300 blocks per hour."""
    events = _pool_events(Warehouse.open(spark, data_dir))
    head = events.agg(F.max("block_number")).scalar()
    return events.filter((F.col("block_number") >= head - int(300 * hours)) & (F.col("block_number") <= head))


def quarantine_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split pool Swap logs into rows that fit the stored types and rows set aside with a reason.

    Accepted rows go to the typed ``pool_swap`` table and the others, as raw
    logs, to ``quarantine``, both in ``out_dir`` (by default a new scratch folder).
    """
    from ..operators.quarantine import split_swaps
    w = Warehouse.open(spark, data_dir)
    checked = stage(spark, split_swaps(w.logs, w.contracts, w.specs), "checked-swaps")
    store = TableStore(spark, out_dir or scratch_dir(spark, "swaps"))
    keys = ["transaction_hash", "log_index"]
    swaps = (checked.filter("accepted").withColumn("event_table", F.lit("pool_swap"))
             .withColumn("pair_address", F.col("address")))
    store.append_new("pool_swap", R.event_table(swaps, "pool_swap"), keys, unique=True, count=False)
    rejected = checked.filter("NOT accepted").select(*keys, "block_number", "address", "topics", "data", "reason")
    store.append_new("quarantine", rejected, keys, unique=True, count=False)
    return checked.select(*keys, "accepted", "reason")


def contract_kinds(w: Warehouse) -> DataFrame:
    """Kind of every contract the data names: pool, pair, factory, token or unknown."""
    answers = MD.call_answers(w.raw.metadata_calls)
    methods = answers.groupBy(F.col("target").alias("contract_address")).agg(
        F.max((F.col("method") == "tickSpacing").cast("int")).alias("tick"),
        F.max((F.col("method") == "token0").cast("int")).alias("t0"),
        F.max(F.col("method").isin("decimals", "symbol").cast("int")).alias("tok"))
    created = w.factory_events.select(F.col("pair_address").alias("contract_address"),
                                      F.col("event_table").alias("created_by"))
    created = created.groupBy("contract_address").agg(F.min("created_by").alias("created_by"))
    factories = (w.factory_events.select(F.col("factory_address").alias("contract_address")).distinct()
                 .withColumn("is_factory", F.lit(1)))
    df = methods.join(created, "contract_address", "full_outer").join(factories, "contract_address", "full_outer")
    kind = (F.when((F.col("created_by") == "factory_pool_created") | (F.col("tick") == 1), F.lit("pool"))
            .when((F.col("created_by") == "factory_pair_created") | (F.col("t0") == 1), F.lit("pair"))
            .when(F.col("is_factory") == 1, F.lit("factory"))
            .when(F.col("tok") == 1, F.lit("token")))
    return df.select("contract_address", kind.alias("kind")).filter(F.col("kind").isNotNull())


def resolve_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    addrs = w.raw.chain_logs.select(F.lower("address").alias("contract_address")).distinct()
    abis = w.raw.contract_abis
    cat = C.abi_catalog(abis).join(
        abis.select(F.lower("contract_address").alias("contract_address"),
                    F.json_array_length("abi_json").alias("n_entries")), "contract_address")
    return C.resolve_abis(addrs, contract_kinds(w), cat)


# Reference SQL (DuckDB, raw tables as views) for canonicalize_addresses.
CANONICAL_ADDRESSES_SQL = """
WITH spellings AS (
    SELECT address AS spelling FROM chain_logs
    UNION SELECT from_address FROM chain_txs
    UNION SELECT to_address FROM chain_txs
)
SELECT spelling,
       CASE WHEN regexp_full_match(spelling, '0[xX][0-9a-fA-F]{40}') THEN lower(spelling) END AS canonical,
       regexp_full_match(spelling, '0[xX][0-9a-fA-F]{40}') AS valid
FROM spellings
WHERE spelling IS NOT NULL
"""


def canonicalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse.open(spark, data_dir)
    txs = w.raw.chain_txs
    spell = (w.raw.chain_logs.select(F.col("address").alias("spelling"))
             .unionByName(txs.select(F.col("from_address").alias("spelling")))
             .unionByName(txs.select(F.col("to_address").alias("spelling"))))
    return C.canonicalize_addresses(spell)


def catalog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified and unverified ABIs, valid and failed token lookups, in one row."""
    w = Warehouse.open(spark, data_dir)
    abis = C.abi_catalog(w.raw.contract_abis).select(F.lit("abi").alias("kind"), F.col("verified").alias("ok"))
    toks = merge_token_lookups(spark, data_dir).select(F.lit("token").alias("kind"), F.col("is_valid").alias("ok"))
    both = abis.unionByName(toks)
    is_abi = F.col("kind") == "abi"
    return both.agg(F.count_if(is_abi & F.col("ok")).alias("verified_abis"),
                    F.count_if(is_abi & ~F.col("ok")).alias("unverified_abis"),
                    F.count_if(~is_abi & F.col("ok")).alias("valid_tokens"),
                    F.count_if(~is_abi & ~F.col("ok")).alias("failed_tokens"))
