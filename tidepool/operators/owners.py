"""Owners behind several addresses: addresses that passed shares among themselves count as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bigsum
from ..functions.hexwords import ZERO_ADDRESS
from .graph import components


def owner_groups(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """``address, owner_group`` of every address linked to another; the group is named by its smallest address.

    A transfer of more than 0 shares links its two sides, unless one is the zero
    address or in ``contracts(address)``: a pool or pair deals with everybody.
    """
    links = (transfers.filter((F.col("value") != "0") & (F.col("from_address") != ZERO_ADDRESS) & (F.col("to_address") != ZERO_ADDRESS))
             .select(F.col("from_address").alias("a"), F.col("to_address").alias("b")).filter("a != b").distinct())
    for side in ("a", "b"):
        links = links.join(contracts.select(F.col("address").alias(side)), side, "left_anti")
    return components(links).select(F.col("node").alias("address"), F.col("component").alias("owner_group"))


def linked_ownership(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Share balance and percentage of each owner group in each pair, over all ``transfers``; exact at any size."""
    signed = transfers.select("pair_address", F.explode(F.array(
        F.struct(F.col("to_address").alias("address"), F.col("value").alias("v")),
        F.struct(F.col("from_address").alias("address"), F.concat(F.lit("-"), F.col("value")).alias("v")))).alias("d"))
    deltas = signed.select("pair_address", "d.address", "d.v").filter(F.col("address") != ZERO_ADDRESS)
    held = bigsum.exact_sums(deltas, ["pair_address", "address"], {"balance": "v"}).filter(~F.col("balance").startswith("-") & (F.col("balance") != "0"))
    grouped = (held.join(owner_groups(transfers, contracts), "address", "left")
               .select("pair_address", F.coalesce("owner_group", "address").alias("owner_group"), "balance"))
    owners = bigsum.exact_sums(grouped, ["pair_address", "owner_group"], {"balance": "balance"}, F.count("*").alias("members"))
    totals = bigsum.exact_sums(owners, ["pair_address"], {"total": "balance"})
    share = F.col("balance").cast("double") / F.col("total").cast("double") * 100
    return owners.join(totals, "pair_address").select("pair_address", "owner_group", "members", "balance", share.alias("share_pct"))
