"""scan_logs: block range pushed into the scan, contract list compared case-insensitively."""

from __future__ import annotations

import os

import duckdb

from tidepool.plans import ingest


def test_scan_logs_range_and_list(spark, sf_small):
    path = os.path.join(sf_small, "chain_logs.parquet")
    top = duckdb.sql(f"SELECT lower(address) a, count(*) n FROM read_parquet('{path}') "
                     "GROUP BY 1 ORDER BY n DESC, a LIMIT 2").fetchall()
    pools = [top[0][0].upper().replace("0X", "0x"), top[1][0]]
    lo, hi = duckdb.sql(f"SELECT quantile_disc(block_number, 0.25), quantile_disc(block_number, 0.75) "
                        f"FROM read_parquet('{path}')").fetchall()[0]
    got = ingest.scan_logs(spark, sf_small, pools, lo, hi)
    want = duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}') WHERE lower(address) IN "
                      f"('{top[0][0]}', '{top[1][0]}') AND block_number BETWEEN {lo} AND {hi}").fetchall()[0][0]
    assert got.count() == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "block_number" in plan


def test_scan_logs_defaults_to_registry(spark, sf_small):
    registry = ingest.discover_pools(spark, sf_small).select("pool_address")
    scanned = ingest.scan_logs(spark, sf_small).select("address").distinct()
    assert scanned.count() >= registry.join(scanned.withColumnRenamed("address", "pool_address"),
                                            "pool_address", "left_semi").count() > 0
