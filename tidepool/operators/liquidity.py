"""LP-share ownership: ledgers, balances, panels, shares and concentration.

All pools are handled in one plan.  Inputs are first summed to one row per
key and block, and running totals, ordinals and next rows are computed per
span of blocks (``running_sum``, ``next_value``), so a window holds at most
one span of one pool or provider: a pool holding a large share of the logs
is spread over many tasks instead of one.  Exact raw integers use decimal(38,0);
an amount that does not fit makes the cast fail (ANSI mode) instead of
silently turning into a null that a sum would skip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hexwords import ZERO_ADDRESS
from ..functions.text import concentration_band, provider_label

RAW = "decimal(38,0)"
_UNBOUNDED = (Window.unboundedPreceding, Window.currentRow)
# Blocks per span of the split running windows (about a week of blocks).
SPAN = 50_000


def running(part: list[str], order: str = "block") -> Window:
    return Window.partitionBy(*part).orderBy(order).rowsBetween(*_UNBOUNDED)


def _keyed_join(df: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null keys match each other, keeping ``df``'s key columns."""
    renamed = side.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                          *[c for c in side.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return df.join(renamed, cond).drop(*[f"_k_{k}" for k in keys])


def running_sum(df: DataFrame, part: list[str], value: str, out: str, order: str = "block",
                span: int | None = None, out_type: str | None = None,
                segment: Column | None = None) -> DataFrame:
    """Add ``out``: the running total of ``value`` per ``part`` in ``order`` (one row per key and order value).

    A window over a whole pool sends all of that pool's rows to one task, and
    one pool can hold a large part of all events.  Here each window covers one
    span of blocks of one key; the totals of the earlier spans come from a
    grouped pre-aggregate and a window over spans (at most chain length / span
    rows per key), joined back on (key, span).  Decimal sums are exact, so the
    result equals the single-window total.  ``segment`` replaces the block
    span for other orders; it must never decrease as ``order`` increases.
    """
    if segment is None:
        segment = F.floor(F.col(order) / F.lit(span or SPAN))
    df = df.withColumn("_seg", segment)
    keys = [*part, "_seg"]
    earlier = Window.partitionBy(*part).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.sum(value).alias("_seg_total"))
               .select(*keys, F.coalesce(F.sum("_seg_total").over(earlier), F.lit(0)).alias("_offset")))
    within = F.sum(value).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(*_UNBOUNDED))
    res = _keyed_join(df.withColumn("_within", within), offsets, keys).withColumn(
        out, F.col("_offset") + F.col("_within"))
    if out_type is not None:
        res = res.withColumn(out, F.col(out).cast(out_type))
    return res.select(*[c for c in df.columns if c != "_seg"], out)


def next_value(df: DataFrame, part: list[str], value: str, out: str, order: str = "block",
               span: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``part`` in ``order`` (null on the last row).

    Split by block span like ``running_sum``: the next row inside a span comes
    from a window over (key, span); the last row of a span takes the first
    value of the key's next non-empty span.
    """
    return _neighbour(df, part, value, out, order, span, following=True)


def previous_value(df: DataFrame, part: list[str], value: str, out: str, order: str = "block",
                   span: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``part`` in ``order`` (null on the first row)."""
    return _neighbour(df, part, value, out, order, span, following=False)


def _neighbour(df: DataFrame, part: list[str], value: str, out: str, order: str, span: int | None,
               following: bool) -> DataFrame:
    df = df.withColumn("_seg", F.floor(F.col(order) / F.lit(span or SPAN)))
    keys = [*part, "_seg"]
    shift = F.lead if following else F.lag
    # the edge row of a span, next to the neighbouring span: its first row (going forward) or last row
    edge = F.min_by(value, order) if following else F.max_by(value, order)
    edges = (df.groupBy(*keys).agg(edge.alias("_edge"))
             .select(*keys, shift("_edge").over(Window.partitionBy(*part).orderBy("_seg")).alias("_across")))
    in_span = Window.partitionBy(*keys).orderBy(order)
    df2 = df.withColumn("_inside", shift(value).over(in_span)).withColumn("_at_edge", shift(order).over(in_span).isNull())
    res = _keyed_join(df2, edges, keys).withColumn(
        out, F.when(F.col("_at_edge"), F.col("_across")).otherwise(F.col("_inside")))
    return res.select(*[c for c in df.columns if c != "_seg"], out)


def running_min(df: DataFrame, part: list[str], value: str, out: str, order: str = "block",
                span: int | None = None) -> DataFrame:
    """Add ``out``: the running minimum of ``value`` per ``part`` in ``order``, split by block span like ``running_sum``."""
    df = df.withColumn("_seg", F.floor(F.col(order) / F.lit(span or SPAN)))
    keys = [*part, "_seg"]
    earlier = Window.partitionBy(*part).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.min(value).alias("_seg_min"))
               .select(*keys, F.min("_seg_min").over(earlier).alias("_before")))
    within = F.min(value).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(*_UNBOUNDED))
    # least() skips nulls: no earlier span, or none with a value, leaves the span's own minimum
    res = _keyed_join(df.withColumn("_within", within), offsets, keys).withColumn(
        out, F.least(F.col("_before"), F.col("_within")))
    return res.select(*[c for c in df.columns if c != "_seg"], out)


def raw_amount(text: Column) -> Column:
    """Exact base-10 text -> decimal(38,0); raises when it does not fit."""
    return text.cast(RAW)


def split_transfers(transfer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transfers whose value fits decimal(38,0), and the others, which no exact balance can hold."""
    fits = F.col("value").try_cast(RAW).isNotNull()
    return transfer.filter(fits), transfer.filter(~fits)


def transfer_deltas(transfer: DataFrame) -> DataFrame:
    """Double entry: -value for the sender, +value for the receiver, no zero-address legs."""
    v = raw_amount(F.col("value"))
    legs = F.array(F.struct(F.col("from_address").alias("provider"), (-v).alias("delta")),
                   F.struct(F.col("to_address").alias("provider"), v.alias("delta")))
    return (transfer.select("pair_address", "transaction_hash", "log_index",
                            F.col("block_number").alias("block"), F.inline(legs))
            .filter(F.col("provider") != ZERO_ADDRESS))


def provider_balances(deltas: DataFrame, start: int | None = None, pool: str = "pair_address",
                      out_type: str = RAW) -> DataFrame:
    """Net change per (pair, provider, block) and the running balance.

    With ``start``, deltas before it are dropped before summing, so opening
    balances are lost (the historical behaviour of a start-block filter).
    """
    if start is not None:
        deltas = deltas.filter(F.col("block") >= start)
    per_block = deltas.groupBy(pool, "provider", "block").agg(F.sum("delta").cast(out_type).alias("delta"))
    return running_sum(per_block, [pool, "provider"], "delta", "balance", out_type=out_type)


def supply_series(transfer: DataFrame) -> DataFrame:
    """Per (pair, block) with a share mint or burn: minted, burned and running supply.

    Zero-to-zero transfers count as both, so locked units net to 0.
    """
    v = raw_amount(F.col("value"))
    mint = F.col("from_address") == ZERO_ADDRESS
    burn = F.col("to_address") == ZERO_ADDRESS
    per_block = (transfer.filter(mint | burn)
                 .groupBy("pair_address", F.col("block_number").alias("block"))
                 .agg(F.coalesce(F.sum(F.when(mint, v)), F.lit(0)).cast(RAW).alias("minted"),
                      F.coalesce(F.sum(F.when(burn, v)), F.lit(0)).cast(RAW).alias("burned")))
    net = per_block.withColumn("_net", F.col("minted") - F.col("burned"))
    return running_sum(net, ["pair_address"], "_net", "supply", out_type=RAW).drop("_net")


def supply_validation(series: DataFrame) -> DataFrame:
    """Per pair: totals, final supply, block span, event blocks, low-supply flag."""
    return (series.groupBy("pair_address")
            .agg(F.sum("minted").cast(RAW).alias("minted"), F.sum("burned").cast(RAW).alias("burned"),
                 F.min("block").alias("first_block"), F.max("block").alias("last_block"),
                 F.count("*").alias("event_blocks"))
            .withColumn("supply", (F.col("minted") - F.col("burned")).cast(RAW))
            .withColumn("low_supply", F.col("supply") < 1000)
            .select("pair_address", "minted", "burned", "supply", "first_block", "last_block", "event_blocks",
                    "low_supply"))


def pool_cumulative_liquidity(deltas: DataFrame, value: str = "delta", pool: str = "pair_address",
                              out_type: str = RAW) -> DataFrame:
    """Net change per (pool, block) and its running total."""
    per_block = deltas.groupBy(pool, "block").agg(F.sum(value).cast(out_type).alias("net"))
    return running_sum(per_block, [pool], "net", "cumulative", out_type=out_type)


def event_blocks(balances: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Each pool's event blocks numbered 1..n in block order, with n."""
    blocks = balances.select(pool, "block").distinct().withColumn("_one", F.lit(1))
    numbered = running_sum(blocks, [pool], "_one", "ordinal", out_type="int").drop("_one")
    counts = blocks.groupBy(pool).agg(F.count(F.lit(1)).cast("int").alias("n_blocks"))
    return _keyed_join(numbered, counts, [pool])


def pool_totals(balances: DataFrame, pool: str = "pair_address", out_type: str = RAW) -> DataFrame:
    """Sum of positive balances per (pool, event block), without building the panel.

    Each (provider, block) row changes the positive part of the pool total by
    max(bal, 0) - max(bal - delta, 0); their running sum is the total.
    """
    prev = F.col("balance") - F.col("delta")
    change = F.greatest(F.col("balance"), F.lit(0)) - F.greatest(prev, F.lit(0))
    per_block = balances.groupBy(pool, "block").agg(F.sum(change).alias("chg"))
    return (per_block.withColumn("cum_pool", F.sum("chg").over(running([pool])).cast(out_type))
            .drop("chg"))


def _intervals(balances: DataFrame, blocks: DataFrame, pool: str, keep: Column) -> DataFrame:
    """Balance rows with the ordinal interval during which each balance is the latest."""
    b = next_value(balances.join(blocks, [pool, "block"]), [pool, "provider"], "ordinal", "_next_ordinal")
    # the next row is taken before dropping non-positive balances, so a provider
    # who left does not linger past the block where its balance fell to zero
    return (b.withColumn("end_ordinal", F.coalesce(F.col("_next_ordinal") - 1, F.col("n_blocks")))
            .drop("_next_ordinal").filter(keep))


def provider_panel(balances: DataFrame, pool: str = "pair_address", threshold=0, bucket: int = 512) -> DataFrame:
    """At every event block of a pool, each provider's latest balance, kept when above ``threshold``.

    The panel is providers x event blocks, far more rows than the balances.
    Event blocks are therefore kept as lists of up to ``bucket`` blocks, and
    each balance interval is cut at the same places.  Only these pieces and
    lists are shuffled and sorted; the panel's rows are made after the join.
    """
    blocks = event_blocks(balances, pool)
    lists = (blocks.groupBy(pool, F.floor((F.col("ordinal") - 1) / bucket).alias("bkt"))
             .agg(F.array_sort(F.collect_list("block")).alias("blocks")))
    iv = _intervals(balances, blocks, pool, F.col("balance") > threshold)
    pieces = iv.select(pool, "provider", F.col("balance").alias("cum_provider"), "ordinal", "end_ordinal",
                       F.explode(F.sequence(F.floor((F.col("ordinal") - 1) / bucket),
                                            F.floor((F.col("end_ordinal") - 1) / bucket))).alias("bkt"))
    # a fixed number of tasks: small pieces grow into many rows, which merging tasks by size would not see;
    # pieces of the same blocks side by side also make the written panel small
    tasks = int(balances.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.repartition(tasks, pool, "bkt").sortWithinPartitions(pool, "bkt")
    before = F.col("bkt") * bucket
    first = F.greatest(F.col("ordinal") - before, F.lit(1)).cast("int")
    last = F.least(F.col("end_ordinal") - before, F.lit(bucket)).cast("int")
    return (pieces.join(lists, [pool, "bkt"])
            .select(pool, F.explode(F.slice("blocks", first, last - first + 1)).alias("block"), "provider", "cum_provider"))


def _share(cum_provider: Column, cum_pool: Column) -> Column:
    pct = F.try_divide(cum_provider.cast("double"), cum_pool.cast("double")) * 100.0
    pct = F.when(cum_pool.cast("double") < 1e-10, F.lit(0.0)).otherwise(pct)
    return F.least(F.greatest(pct, F.lit(0.0)), F.lit(100.0))


def ownership_shares(balances: DataFrame, min_share: float = 0.1, pool: str = "pair_address",
                     threshold=0, out_type: str = RAW, bucket: int = 512) -> DataFrame:
    """Each provider's percent of its pool at every event block, kept when >= ``min_share``.

    ``cum_pool`` is the sum of the pool's positive balances at the block;
    ``share_pct`` is 0 when that is under 1e-10 and is clipped to 0..100.

    The panel is providers x event blocks.  Before exploding it, each balance
    interval is cut into ordinal buckets and a piece is dropped when its
    balance is below ``min_share`` percent of the smallest pool total in that
    bucket: no block of such a piece could reach the cut, so the result is
    exact while small holders of long-lived pools never get exploded.
    """
    blocks = event_blocks(balances, pool)
    totals = pool_totals(balances, pool, out_type).join(blocks, [pool, "block"])
    bucket_min = (totals.groupBy(pool, (F.col("ordinal") / bucket).cast("long").alias("bkt"))
                  .agg(F.min("cum_pool").alias("bkt_min_pool")))
    iv = _intervals(balances, blocks, pool, F.col("balance") > threshold)
    pieces = iv.select(pool, "provider", "balance", "ordinal", "end_ordinal",
                       F.explode(F.sequence((F.col("ordinal") / bucket).cast("long"),
                                            (F.col("end_ordinal") / bucket).cast("long"))).alias("bkt"))
    pieces = pieces.join(bucket_min, [pool, "bkt"])
    # tiny slack so that floating-point rounding can never drop a kept row
    small_pool = F.col("bkt_min_pool").cast("double") < 1e-10
    reachable = (F.col("balance").cast("double") * 100.0
                 >= F.lit(min_share) * F.col("bkt_min_pool").cast("double") * (1 - 1e-9))
    pieces = pieces.filter(small_pool | reachable)
    lo = F.greatest(F.col("ordinal"), F.col("bkt") * bucket)
    hi = F.least(F.col("end_ordinal"), F.col("bkt") * bucket + (bucket - 1))
    exploded = pieces.select(pool, "provider", F.col("balance").alias("cum_provider"),
                             F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("ordinal"))
    shares = (exploded.join(totals.select(pool, "ordinal", "block", "cum_pool"), [pool, "ordinal"])
              .withColumn("share_pct", _share(F.col("cum_provider"), F.col("cum_pool")))
              .filter(F.col("share_pct") >= min_share))
    return shares.select(pool, "block", "provider", "cum_provider", "cum_pool", "share_pct")


def provider_labels(deltas: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Label per (pool, provider): letters in address order within the pool plus the short address."""
    prov = deltas.select(pool, "provider").distinct().withColumn("_one", F.lit(1))
    # ranks are counted per address prefix ("0x" and three hex digits), so a pool
    # with very many providers is numbered in many tasks; prefixes keep address order
    ranked = running_sum(prov, [pool], "_one", "_rank", order="provider",
                         segment=F.substring("provider", 1, 5))
    return ranked.select(pool, "provider", provider_label(F.col("_rank"), F.col("provider")).alias("provider_label"))


def concentration_hhi(shares: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Per (pool, block): Herfindahl index of the kept shares and providers above 0.01%."""
    s = F.col("share_pct")
    s = F.when(F.isnan(s) | (F.abs(s) == float("inf")), F.lit(0.0)).otherwise(s)
    return (shares.groupBy(pool, "block")
            .agg(F.sum(s * s).alias("hhi"), F.count_if(s > 0.01).alias("providers")))


def concentration_summary(hhi: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Per pool: mean and latest HHI, peak and latest provider count, band."""
    return (hhi.groupBy(pool)
            .agg(F.avg("hhi").alias("mean_hhi"), F.max_by("hhi", "block").alias("latest_hhi"),
                 F.max("providers").alias("peak_providers"),
                 F.max_by("providers", "block").alias("latest_providers"))
            .withColumn("band", concentration_band(F.col("latest_hhi"))))


def holder_summary(shares: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Per (pool, provider): last listed balance, and share at the pool's last block or exited."""
    last_block = shares.groupBy(pool).agg(F.max("block").alias("pool_last"))
    per = (shares.groupBy(pool, "provider")
           .agg(F.max_by("cum_provider", "block").alias("last_balance"), F.max("block").alias("prov_last"),
                F.max_by("share_pct", "block").alias("last_share")))
    df = per.join(last_block, pool)
    held = F.col("prov_last") == F.col("pool_last")
    return df.select(pool, "provider", "last_balance",
                     F.when(held, F.lit("held")).otherwise(F.lit("exited")).alias("status"),
                     F.when(held, F.col("last_share")).alias("share_pct"))


def ownership_overview(shares: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Per pool: share rows, first and last block, distinct providers."""
    return shares.groupBy(pool).agg(F.count("*").alias("rows"), F.min("block").alias("first_block"),
                                    F.max("block").alias("last_block"),
                                    F.countDistinct("provider").alias("providers"))


def latest_rows(shares: DataFrame, pool: str = "pair_address") -> DataFrame:
    last = shares.groupBy(pool).agg(F.max("block").alias("block"))
    return shares.join(last, [pool, "block"])


def ownership_snapshot(shares: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Providers at each pool's latest block, positioned by share descending, ties by address."""
    w = Window.partitionBy(pool).orderBy(F.desc("share_pct"), "provider")
    return latest_rows(shares, pool).withColumn("position", F.row_number().over(w))


def share_change(shares: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Providers at the latest block with their share then and at the previous event block (0 if none)."""
    # latest and previous block per pool as grouped maxima (partial per task), not a window over all blocks
    last = shares.groupBy(pool).agg(F.max("block").alias("L"))
    prev = (shares.join(last, pool).filter(F.col("block") < F.col("L"))
            .groupBy(pool).agg(F.max("block").alias("P")))
    now = shares.join(last, pool).filter(F.col("block") == F.col("L")).join(prev, pool, "left")
    before = shares.select(pool, "provider", F.col("block").alias("P"), F.col("share_pct").alias("share_before"))
    return (now.join(before, [pool, "provider", "P"], "left")
            .select(pool, "provider", F.col("share_pct").alias("share_now"),
                    F.coalesce("share_before", F.lit(0.0)).alias("share_before")))


def floored_balances(balances: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Running balance floored at zero, ``b = max(0, b_prev + delta)``, and its share of the pool's floored total.

    With S the running sum, the floored balance is S - min(0, running min of S).
    """
    df = running_min(balances, [pool, "provider"], "balance", "_low")
    df = df.withColumn("floored", (F.col("balance") - F.least(F.lit(0), F.col("_low"))).cast(RAW)).drop("_low")
    df = previous_value(df, [pool, "provider"], "floored", "_prev")
    df = df.withColumn("chg", F.col("floored") - F.coalesce(F.col("_prev"), F.lit(0))).drop("_prev")
    totals = running_sum(df.groupBy(pool, "block").agg(F.sum("chg").alias("chg")), [pool], "chg", "total").drop("chg")
    return (df.drop("chg").join(totals, [pool, "block"])
            .select(pool, "provider", "block", "floored",
                    F.when(F.col("total") != 0, F.col("floored").cast("double") / F.col("total").cast("double")
                           * 100.0).alias("share")))


def forward_fill(df: DataFrame, part: list[str], order: list[str], value: str, bucket: str) -> DataFrame:
    """Replace nulls in ``value`` with the last non-null before them in ``order`` within ``part``.

    Two phases so that no single window holds a whole partition: the fill runs
    within (part, bucket) groups, and each group's missing start comes from
    the last non-null value of earlier buckets, found on one small row per group.
    """
    run = (Window.unboundedPreceding, Window.currentRow)
    w_in = Window.partitionBy(*part, bucket).orderBy(*order).rowsBetween(*run)
    df = df.withColumn("_local", F.last(value, ignorenulls=True).over(w_in))
    ends = (df.groupBy(*part, bucket)
            .agg(F.max_by("_local", F.struct(*order)).alias("_end")))
    w_b = Window.partitionBy(*part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.withColumn("_carry", F.last("_end", ignorenulls=True).over(w_b)).drop("_end")
    return (df.join(carry, part + [bucket], "left")
            .withColumn(value, F.coalesce("_local", "_carry")).drop("_local", "_carry"))


def liquidity_at_block(series: DataFrame, probes: DataFrame, pool: str = "pair_address") -> DataFrame:
    """Backward as-of join: the running value at the pool's last event block <= probe, 0 before the first.

    ``series``: (pool, block, cumulative); ``probes``: (pool, probe_block).
    Probes and events are interleaved in block order (an event before a probe
    of the same block) and each probe takes the last event value before it,
    filled per span of blocks with ``forward_fill``.
    """
    ev = series.select(pool, "block", F.col("cumulative").alias("v"), F.lit(0).alias("is_probe"))
    pr = probes.select(pool, F.col("probe_block").alias("block"), F.lit(None).cast(series.schema["cumulative"]
                                                                                   .dataType).alias("v"),
                       F.lit(1).alias("is_probe"))
    both = ev.unionByName(pr).withColumn("_bkt", F.floor(F.col("block") / F.lit(SPAN)))
    both = forward_fill(both.withColumn("asof", F.col("v")), [pool], ["block", "is_probe"], "asof", "_bkt")
    return (both.filter(F.col("is_probe") == 1)
            .select(pool, F.col("block").alias("probe_block"),
                    F.coalesce("asof", F.lit(0)).cast(series.schema["cumulative"].dataType).alias("liquidity")))
