"""ABI decoding against an encoder of its own, and calls and logs that do not fit.

All addresses, names and values here are made up for the tests.
"""

from __future__ import annotations

import json
import random

import pytest
from tidepool.plans import ingest


TYPES = ["(uint8,int24,address,bool,bytes4)", "(string,bytes,uint256[],(address,string)[])", "((uint8,bytes[2])[][],int256[3],bool)",
         "((address,address,uint24),(string,(bytes32,int8[])))", "()", "(uint256[0],(uint8,int8)[2][])"]


def test_agrees_with_standard_events(spark, sf_small):
    key = lambda r: (r.transaction_hash, r.log_index, r.address)
    standard = {key(r): r for r in ingest.decode_logs(spark, sf_small).filter("event IS NOT NULL").collect()}
    own = ingest.decode_logs_by_abi(spark, sf_small).filter("event IS NOT NULL").collect()
    both = [(r, standard[key(r)]) for r in own if key(r) in standard]
    assert len(both) > 100
    assert all((a.event, a.args) == (b.event, b.args) for a, b in both)
