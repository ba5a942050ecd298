"""Logs that share a key: a stored event always wins, whatever arrives first.

The logs and addresses are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidepool.operators import decode as D
from tidepool.operators import route as R
from tidepool.plans.warehouse import Warehouse

EVENTS = {s[3]: s[0] for s in D.spec_rows()}
TRANSFER, APPROVAL = EVENTS["Transfer(address,address,uint256)"], EVENTS["Approval(address,address,uint256)"]
SYNC, BURN = EVENTS["Sync(uint112,uint112)"], EVENTS["Burn(address,int24,int24,uint128,uint256,uint256)"]
W = "0x" + f"{7:064x}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_event_is_lost(spark, data_root, folder):
    """Every key with a log that belongs into a table has a stored event; the rest of the row is the smallest such log."""
    w = Warehouse.open(spark, os.path.join(data_root, folder))
    design = {r.address: r.design for r in w.contracts.collect()}
    pool = {s.lower() for s in R._POOL_EVENTS} | {"transfer", "approval"}
    pair = {s.lower() for s in R._PAIR_EVENTS} | {"transfer", "approval"}
    kinds = {"pool": ({"pool", "token"}, pool), "pair": ({"pair", "token"}, pair)}
    want: dict[tuple, tuple] = {}
    for r in D.classify_logs(D.clean_logs(w.logs), w.specs).filter("decoded").collect():
        specs, events = kinds.get(design.get(r.address), ((), ()))
        if r.spec_design == "factory" or (r.spec_design in specs and r.event.lower() in events):
            key, rank = (r.transaction_hash, r.log_index), (r.address, r.block_number, r.event)
            want[key] = min(want.get(key, rank), rank)
    got = {(r.transaction_hash, r.log_index): (r.address, r.block_number, r.event) for r in w.stored.collect()}
    assert got == want
