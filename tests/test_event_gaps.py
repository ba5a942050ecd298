"""Empty-chunk runs between active chunks, checked against a plain scan of each pool's chunks."""

from __future__ import annotations

from tidepool.plans.quality import coverage_ledger, empty_runs
from tidepool.plans.warehouse import Warehouse


def _scan(rows):
    """Walk each pool's chunks in order; a run of zeros closed by an active chunk is a gap."""
    out = []
    by_pool = {}
    for pool, start, end, found in rows:
        by_pool.setdefault(pool, []).append((start, end, found))
    for pool, chunks in by_pool.items():
        chunks.sort()
        seen_active, run = False, []
        for start, end, found in chunks:
            if found > 0:
                if seen_active and run:
                    out.append((pool, run[0][0], run[-1][1], len(run)))
                seen_active, run = True, []
            elif seen_active:
                run.append((start, end))
    return sorted(out)


def test_made_up_ledger(spark):
    chunk = 10
    # made-up ledger: leading and trailing zeros, one active chunk only, adjacent active chunks
    counts = {"0xa": [0, 3, 0, 0, 1, 2, 0, 5, 0, 0], "0xb": [4], "0xc": [1, 1, 0, 1], "0xd": [0, 0]}
    rows = [(p, 100 + i * chunk, 100 + i * chunk + chunk - 1, n) for p, ns in counts.items() for i, n in enumerate(ns)]
    ledger = spark.createDataFrame(rows, "pair_address string, start_block long, end_block long, events_found long")
    got = sorted(tuple(r) for r in empty_runs(ledger).collect())
    assert got == _scan(rows) == [("0xa", 120, 139, 2), ("0xa", 160, 169, 1), ("0xc", 120, 129, 1)]


def test_ledger_of_the_tables(spark, sf_mid):
    ledger = coverage_ledger(Warehouse.open(spark, sf_mid))
    rows = [tuple(r) for r in ledger.select("pair_address", "start_block", "end_block", "events_found").collect()]
    got = sorted(tuple(r) for r in empty_runs(ledger).collect())
    assert got == _scan(rows)
    assert got
