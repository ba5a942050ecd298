"""tidepool: liquidity-pool event analytics on Apache Spark.

Raw contract logs, transactions, traces and metadata read-call results go in;
typed, de-duplicated event tables, pool metadata, volumes, prices, pool state,
LP-share ownership and concentration come out, for all pools at once.

Sub-packages:
    sources    readers and writers for chain tables, JSON-lines crawls, ABIs
    functions  column expressions (hex words, 256-bit integers, Keccak, text)
    operators  DataFrame -> DataFrame jobs (decode, route, enrich, market, ...)
    plans      end-to-end batch jobs over a data folder
    streaming  Structured Streaming versions of ingest and pool state
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
