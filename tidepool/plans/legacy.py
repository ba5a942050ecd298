"""Jobs for the oldest exchange design, read from its JSON-lines crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import legacy as V1
from ..operators import liquidity as L
from ..operators import metadata as MD
from ..session import scratch_dir
from ..sources import jsonl
from ..sources.tables import ChainData
from .store import TableStore

# The crawl's distinct events in DuckDB SQL (a common table named crawl): object lines with a block number,
# one row per (transaction, lower-cased contract, event, args), at the smallest block they were read at.
CRAWL_EVENTS_SQL = """
WITH objects AS (
  SELECT trim(line)::JSON AS j
  FROM v1_event_lines
  WHERE trim(line) <> '' AND json_valid(trim(line)) AND json_type(trim(line)::JSON) = 'OBJECT'
), crawl AS (
  SELECT j->>'transactionHash' AS transaction_hash, lower(j->>'address') AS address, j->>'event' AS event,
         json(j->'args') AS args, min((j->>'blockNumber')::BIGINT) AS block
  FROM objects
  WHERE j->>'blockNumber' IS NOT NULL
  GROUP BY ALL
)"""

# Census of the crawl: distinct events, providers of AddLiquidity, events of other kinds.
V1_EVENT_CENSUS_SQL = CRAWL_EVENTS_SQL + """
SELECT count(*) AS events,
       count(DISTINCT CASE WHEN event = 'AddLiquidity' THEN lower(args->>'provider') END) AS adding_providers,
       count(*) FILTER (WHERE event IS NULL OR event NOT IN
         ('AddLiquidity', 'RemoveLiquidity', 'Transfer', 'TokenPurchase', 'EthPurchase', 'Approval')) AS other_events
FROM crawl
"""

# Liquidity book: additions positive, removals negative, amounts in units of 10^18.
_BOOK_SELECT = """
SELECT transaction_hash, block, address, event, lower(args->>'provider') AS provider,
       (CASE WHEN event = 'AddLiquidity' THEN 1.0 ELSE -1.0 END)
         * (TRY_CAST(args->>'token_amount' AS DOUBLE) / 1e18) AS token_amount,
       (CASE WHEN event = 'AddLiquidity' THEN 1.0 ELSE -1.0 END)
         * (TRY_CAST(args->>'eth_amount' AS DOUBLE) / 1e18) AS eth_amount
FROM crawl
WHERE event IN ('AddLiquidity', 'RemoveLiquidity')
"""

# Share ledger: a mint credits the receiver, a burn debits the sender, in units of 10^18.
_TRANSFERS_CTE = """
, transfers AS (
  SELECT transaction_hash, block, address, lower(args->>'_from') AS from_addr, lower(args->>'_to') AS to_addr,
         TRY_CAST(args->>'_value' AS DOUBLE) / 1e18 AS v
  FROM crawl
  WHERE event = 'Transfer'
)"""
_LEDGER_SELECT = """
SELECT transaction_hash, block, address, to_addr AS provider, v AS value
FROM transfers WHERE from_addr = '0x0000000000000000000000000000000000000000'
UNION ALL
SELECT transaction_hash, block, address, from_addr AS provider, -v AS value
FROM transfers WHERE to_addr = '0x0000000000000000000000000000000000000000'
"""

V1_LIQUIDITY_BOOK_SQL = CRAWL_EVENTS_SQL + _BOOK_SELECT
V1_SHARE_LEDGER_SQL = CRAWL_EVENTS_SQL + _TRANSFERS_CTE + _LEDGER_SELECT

# Book and ledger stacked by column name; amounts a side lacks are 0, ledger rows have event Transfer.
V1_COMBINED_LEDGER_SQL = CRAWL_EVENTS_SQL + _TRANSFERS_CTE + f"""
, book AS ({_BOOK_SELECT}), ledger AS ({_LEDGER_SELECT})
SELECT 'liquidity_book' AS source, transaction_hash, block, address, event, provider, token_amount, eth_amount,
       0.0::DOUBLE AS value
FROM book
UNION ALL
SELECT 'share_ledger' AS source, transaction_hash, block, address, 'Transfer' AS event, provider,
       0.0::DOUBLE AS token_amount, 0.0::DOUBLE AS eth_amount, value
FROM ledger
"""

# Per block and exchange: each provider's summed share delta, as a map.
PROVIDER_DELTA_MAP_SQL = CRAWL_EVENTS_SQL + _TRANSFERS_CTE + f"""
, ledger AS ({_LEDGER_SELECT}), per_provider AS (
  SELECT block, address, provider, sum(value) AS delta
  FROM ledger
  GROUP BY ALL
)
SELECT block, address, map_from_entries(list((provider, delta))) AS deltas
FROM per_provider
GROUP BY ALL
"""

# Every object line with a block number, repeats kept; args as a map from each key to its text.
READ_EVENT_JSONL_SQL = """
WITH objects AS (
  SELECT file_name, trim(line)::JSON AS j
  FROM v1_event_lines
  WHERE trim(line) <> '' AND json_valid(trim(line)) AND json_type(trim(line)::JSON) = 'OBJECT'
)
SELECT file_name, j->>'transactionHash' AS transaction_hash, (j->>'blockNumber')::BIGINT AS block_number,
       j->>'address' AS address, j->>'data' AS data, j->>'event' AS event,
       (SELECT map_from_entries(list((k, j->'args'->>k))) FROM unnest(json_keys(j->'args')) AS u(k)) AS args
FROM objects
WHERE j->>'blockNumber' IS NOT NULL
"""

# The ingested crawl: distinct (transaction, lower-cased contract, event, args) at their smallest block, with
# address-valued arguments lower-cased before comparing.
V1_CRAWL_INGEST_SQL = """
WITH objects AS (
  SELECT trim(line)::JSON AS j
  FROM v1_event_lines
  WHERE trim(line) <> '' AND json_valid(trim(line)) AND json_type(trim(line)::JSON) = 'OBJECT'
), events AS (
  SELECT j->>'transactionHash' AS transaction_hash, (j->>'blockNumber')::BIGINT AS block_number,
         lower(j->>'address') AS address, j->>'event' AS event,
         (SELECT map_from_entries(list((k, CASE WHEN regexp_full_match(j->'args'->>k, '0[xX][0-9a-fA-F]{40}')
                                                THEN lower(j->'args'->>k) ELSE j->'args'->>k END) ORDER BY k))
          FROM unnest(json_keys(j->'args')) AS u(k)) AS args
  FROM objects
  WHERE j->>'blockNumber' IS NOT NULL
)
SELECT transaction_hash, min(block_number) AS block_number, address, event, args
FROM events
GROUP BY transaction_hash, address, event, args
"""

# Written lines parsed back: the same rows as the reader, as a multiset.
WRITE_EVENT_JSONL_SQL = f"""
SELECT transaction_hash, block_number, address, event, args
FROM ({READ_EVENT_JSONL_SQL})
"""

# Each ledger row copied to the 100 blocks on either side (null before it), forward-filled per exchange in
# (block, source block, provider, transaction) order, then 0.
NEIGHBORHOOD_FILL_SQL = CRAWL_EVENTS_SQL + _TRANSFERS_CTE + f"""
, ledger AS ({_LEDGER_SELECT}), copies AS (
  SELECT address, block + o AS block, block AS source_block, provider, transaction_hash,
         CASE WHEN o >= 0 THEN value END AS value
  FROM ledger, range(-100, 101) AS offsets(o)
)
SELECT address, block, source_block, provider, transaction_hash,
       coalesce(last_value(value IGNORE NULLS) OVER (
         PARTITION BY address ORDER BY block, source_block, provider, transaction_hash
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS value
FROM copies
"""


def _lines(spark, data_dir) -> DataFrame:
    return ChainData(spark, data_dir).v1_event_lines


def read_event_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed crawl lines (repeats kept), skipping blank, malformed and block-less lines."""
    return jsonl.parse_event_lines(_lines(spark, data_dir))


def crawl_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return V1.crawl_events(jsonl.parse_event_lines(_lines(spark, data_dir)))


def v1_crawl_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """De-duplicated crawl events appended to an event table; a re-read range adds nothing.

    Skipped lines are counted per reason into ``skipped_lines`` beside it.
    """
    lines = _lines(spark, data_dir)
    events = V1.crawl_events(jsonl.parse_event_lines(lines))
    store = TableStore(spark, store_dir or scratch_dir(spark, "crawl-store"))
    keyed = events.withColumn("event_key", F.sha2(F.to_json(F.struct(
        "transaction_hash", "address", "event", F.array_sort(F.map_entries("args")).alias("a"))), 256))
    store.append_new("v1_events", keyed, ["event_key"], block_col="block_number")
    store.replace("skipped_lines", jsonl.skipped_line_reasons(lines))
    return store.read("v1_events").select("transaction_hash", "block_number", "address", "event", "args")


def v1_event_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return V1.event_census(crawl_events(spark, data_dir))


def v1_liquidity_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return V1.liquidity_book(crawl_events(spark, data_dir))


def v1_share_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return V1.share_ledger(crawl_events(spark, data_dir))


def v1_combined_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = crawl_events(spark, data_dir)
    return V1.combined_ledger(V1.liquidity_book(ev), V1.share_ledger(ev))


def v1_ownership_shares(spark: SparkSession, data_dir: str, min_share: float = 0.1) -> DataFrame:
    """Ownership percent per exchange at every event block from the share ledger (units of 10^18)."""
    ledger = v1_share_ledger(spark, data_dir).select("address", "provider", "block", F.col("value").alias("delta"))
    bal = L.provider_balances(ledger, pool="address", out_type="double")
    return L.ownership_shares(bal, min_share, pool="address", threshold=1e-8, out_type="double")


def event_time_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return V1.event_time_shares(v1_share_ledger(spark, data_dir))


def neighborhood_fill(spark: SparkSession, data_dir: str, step: int = 100) -> DataFrame:
    return V1.neighborhood_fill(v1_share_ledger(spark, data_dir), step)


def provider_delta_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return V1.provider_delta_map(v1_share_ledger(spark, data_dir))


def liquidity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return V1.liquidity_matrix(v1_liquidity_book(spark, data_dir))


def exchange_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    names = MD.clean_token_names(ChainData(spark, data_dir).metadata_calls)
    return V1.exchange_symbols(crawl_events(spark, data_dir), names)


def write_event_jsonl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the parsed crawl to a folder as JSON lines and return the lines parsed back."""
    path = out_dir or scratch_dir(spark, "event-jsonl")
    events = read_event_jsonl(spark, data_dir)
    jsonl.write_event_jsonl(events, path)
    back = jsonl.parse_event_lines(spark.read.text(path).withColumnRenamed("value", "line"))
    return back.select("transaction_hash", "block_number", "address", "event", "args")
