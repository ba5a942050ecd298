"""Pool, pair and token metadata from read-call results and factory logs.

Read calls arrive as a table ``(target, method, success, data)`` with the
ABI-encoded answer in ``data``.  Everything is decoded with column
expressions, then pivoted per target with a grouped aggregate over a fixed
list of methods, so each target is one row and no target's rows are ever
gathered into one place beyond that aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import hexwords as hx

POOL_METHODS = ["token0", "token1", "fee", "tickSpacing"]
TOKEN_METHODS = ["symbol", "name", "decimals"]


_REPLACEMENT, _ESCAPE = "\ufffd", "\ufdd0"


def _bytes_text(hex_digits: Column) -> Column:
    """UTF-8 text of hex bytes: invalid sequences dropped, trailing NULs removed.

    Spark turns invalid sequences into U+FFFD, so a genuine U+FFFD is spelled
    with an escape character meanwhile.
    """
    def swap(c: Column, old: str, new: str) -> Column:
        return F.replace(c, F.lit(old), F.lit(new))

    raw = F.unhex(hex_digits).cast("string")
    text = F.make_valid_utf8(swap(swap(raw, _ESCAPE, _ESCAPE + "e"), _REPLACEMENT, _ESCAPE + "r"))
    text = swap(swap(swap(text, _REPLACEMENT, ""), _ESCAPE + "r", _REPLACEMENT), _ESCAPE + "e", _ESCAPE)
    return F.regexp_replace(text, "\u0000+$", "")


def decode_text(data: Column) -> Column:
    """Symbol or name answer -> text.

    One 32-byte word is a NUL-padded ``bytes32``; anything longer is an ABI
    string (offset word, length word, bytes).  Empty answers, and offsets that
    point outside the answer, give empty text.
    """
    body = hx.strip0x(data)
    n_bytes = F.floor(F.length(body) / 2).cast("int")

    def word_value(at: Column | int) -> Column:
        """The low 8 bytes of the word at ``at``, at most the answer's own length."""
        value = hx.try_cast(F.conv(body.substr(F.lit(48) + at, F.lit(16)), 16, 10), "int")
        return F.least(F.coalesce(value, F.lit(0)), n_bytes)

    len_pos = word_value(F.lit(1)) * 2 + 1
    string_hex = body.substr(len_pos + 64, word_value(len_pos) * 2)
    return (F.when(F.length(body) == hx.WORD, _bytes_text(body))
            .otherwise(F.coalesce(_bytes_text(string_hex), F.lit(""))))


def call_answers(calls: DataFrame) -> DataFrame:
    """Distinct successful, non-empty answers: ``target, method, data``."""
    return (calls.filter(F.col("success") & F.col("data").isNotNull() & (F.lower("data") != "0x"))
            .select(F.lower("target").alias("target"), "method", "data").distinct())


def clean_token_names(calls: DataFrame) -> DataFrame:
    """``target, method, text_value`` for every symbol and name answer."""
    ans = call_answers(calls).filter(F.col("method").isin("symbol", "name"))
    return ans.select("target", "method", decode_text(F.col("data")).alias("text_value")).distinct()


def _one_answer(method: str, value: Column, alias: str) -> Column:
    # Repeated calls normally agree; if they differ, take a deterministic one.
    return F.max(F.when(F.col("method") == method, value)).alias(alias)


def token_fields(calls: DataFrame) -> DataFrame:
    """Per token with any decodable answer: ``token_address, symbol, name, decimals``."""
    ans = call_answers(calls).filter(F.col("method").isin(*TOKEN_METHODS))
    w = hx.data_word(F.col("data"), 0)
    dec = hx.try_cast(hx.word_text(w, False), "int")
    return (ans.groupBy(F.col("target").alias("token_address"))
            .agg(_one_answer("symbol", decode_text(F.col("data")), "symbol"),
                 _one_answer("name", decode_text(F.col("data")), "name"),
                 _one_answer("decimals", dec, "decimals")))


def pool_fields(calls: DataFrame) -> DataFrame:
    """Per target answering token0 or token1: tokens, fee, tick spacing, design (pairs have neither fee nor spacing)."""
    ans = call_answers(calls).filter(F.col("method").isin(*POOL_METHODS))
    w = hx.data_word(F.col("data"), 0)
    agg = (ans.groupBy(F.col("target").alias("pair_address"))
           .agg(_one_answer("token0", hx.word_address(w), "token0_address"),
                _one_answer("token1", hx.word_address(w), "token1_address"),
                _one_answer("fee", hx.small_int(w, 24, False), "fee_tier"),
                _one_answer("tickSpacing", hx.small_int(w, 24, True), "tick_spacing"),
                F.max(F.col("method").isin("fee", "tickSpacing").cast("int")).alias("has_fee")))
    return (agg.filter(F.col("token0_address").isNotNull() | F.col("token1_address").isNotNull())
            .withColumn("design", F.when(F.col("has_fee") == 1, F.lit("pool")).otherwise(F.lit("pair")))
            .drop("has_fee"))


def _with_token(df: DataFrame, tokens: DataFrame, side: str) -> DataFrame:
    t = tokens.select(F.col("token_address").alias(f"{side}_address"),
                      F.col("symbol").alias(f"{side}_symbol"), F.col("decimals").alias(f"{side}_decimals"))
    return df.join(t, f"{side}_address", "left")


def assemble_pair_metadata(calls: DataFrame) -> DataFrame:
    """Pool rows from call answers alone, with both tokens' symbols and decimals."""
    pools = pool_fields(calls)
    tokens = token_fields(calls)
    df = _with_token(_with_token(pools, tokens, "token0"), tokens, "token1")
    complete = (F.col("token0_address").isNotNull() & F.col("token1_address").isNotNull()
                & F.col("token0_decimals").isNotNull())
    return df.select("pair_address", "token0_address", "token1_address", "fee_tier", "tick_spacing",
                     "token0_symbol", "token1_symbol", "token0_decimals", "token1_decimals",
                     complete.alias("complete"))


def discover_pools(factory_events: DataFrame) -> DataFrame:
    """Pool registry from creation logs, one row per pool; the earliest creation wins.

    ``factory_events`` is the union of the two factory tables (see route).
    """
    rec = F.struct("pair_address", "design", "token0", "token1", "fee", "tick_spacing", "block_number")
    order = F.struct("block_number", "log_index", "transaction_hash")
    df = factory_events.withColumn("design", F.when(F.col("event_table") == "factory_pool_created", "pool")
                                   .otherwise("pair"))
    return (df.groupBy("pair_address").agg(F.min_by(rec, order).alias("r"))
            .select(F.col("pair_address").alias("pool_address"), "r.design", "r.token0", "r.token1", "r.fee",
                    "r.tick_spacing", F.col("r.block_number").alias("created_block")))


def refresh_pool_metadata(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """The pool metadata table: calls first, creation logs as fallback.

    ``registry`` is ``discover_pools`` output.  ``usable`` says both decimals are
    known, i.e. the pool's amounts can be scaled.
    """
    pools = pool_fields(calls)
    reg = registry.select(F.col("pool_address").alias("pair_address"), F.col("token0").alias("r_token0"),
                          F.col("token1").alias("r_token1"), F.col("fee").alias("r_fee"),
                          F.col("tick_spacing").alias("r_tick"), "created_block",
                          F.col("design").alias("r_design"))
    df = pools.join(reg, "pair_address", "full_outer").select(
        "pair_address",
        F.coalesce("token0_address", "r_token0").alias("token0_address"),
        F.coalesce("token1_address", "r_token1").alias("token1_address"),
        F.coalesce("fee_tier", "r_fee").alias("fee_tier"),
        F.coalesce("tick_spacing", "r_tick").alias("tick_spacing"),
        "created_block",
        F.coalesce("r_design", "design").alias("design"))
    tokens = token_fields(calls)
    df = _with_token(_with_token(df, tokens, "token0"), tokens, "token1")
    pair = F.col("design") == "pair"
    return df.select("pair_address", "token0_address", "token1_address", "token0_symbol", "token1_symbol",
                     "token0_decimals", "token1_decimals",
                     F.when(~pair, F.col("fee_tier")).alias("fee_tier"),
                     F.when(~pair, F.col("tick_spacing")).alias("tick_spacing"),
                     "created_block",
                     (F.col("token0_decimals").isNotNull() & F.col("token1_decimals").isNotNull()).alias("usable"))


def merge_token_lookups(stored: DataFrame, calls: DataFrame) -> DataFrame:
    """Merge read-call outcomes into a token table.

    ``stored`` has ``token_address, symbol, name, decimals, is_valid``.  A token
    whose symbol, name and decimals calls all returned data is a success: its
    decoded fields overwrite and it becomes valid.  Any other looked-up token is
    a failure: stored fields stay, validity is cleared.
    """
    c = calls.filter(F.col("method").isin(*TOKEN_METHODS)).withColumn("target", F.lower("target"))
    ok = F.col("success") & F.col("data").isNotNull() & (F.lower("data") != "0x")
    outcome = (c.groupBy(F.col("target").alias("token_address"))
               .agg(F.countDistinct(F.when(ok, F.col("method"))).alias("answered")))
    fresh = token_fields(calls)
    res = (outcome.join(fresh.select("token_address", F.col("symbol").alias("n_symbol"),
                                     F.col("name").alias("n_name"), F.col("decimals").alias("n_decimals")),
                        "token_address", "left")
           .withColumn("success", F.col("answered") == len(TOKEN_METHODS)))
    merged = stored.join(res, "token_address", "full_outer")
    success = F.coalesce(F.col("success"), F.lit(False))
    looked_up = F.col("success").isNotNull()
    out = merged.select(
        "token_address",
        F.when(success, F.col("n_symbol")).otherwise(F.col("symbol")).alias("symbol"),
        F.when(success, F.col("n_name")).otherwise(F.col("name")).alias("name"),
        F.when(success, F.col("n_decimals")).otherwise(F.col("decimals")).alias("decimals"),
        F.when(looked_up, success).otherwise(F.coalesce(F.col("is_valid"), F.lit(False))).alias("is_valid"))
    return out.withColumn("usable", F.col("is_valid") & F.col("decimals").isNotNull())


def stored_tokens(calls: DataFrame) -> DataFrame:
    """The token table as first stored: every token with any answer, marked valid."""
    c = (calls.filter(F.col("method").isin(*TOKEN_METHODS))
         .select(F.lower("target").alias("token_address")).distinct())
    return (c.join(token_fields(calls), "token_address", "left")
            .select("token_address", "symbol", "name", "decimals", F.lit(True).alias("is_valid")))


def enrich_pools(pools: DataFrame, names: DataFrame) -> DataFrame:
    """Registry rows with both tokens' names and symbols (Unknown / UNKNOWN by default).

    ``names`` is ``clean_token_names`` output.
    """
    piv = (names.groupBy(F.col("target").alias("token"))
           .agg(F.max(F.when(F.col("method") == "name", F.col("text_value"))).alias("name"),
                F.max(F.when(F.col("method") == "symbol", F.col("text_value"))).alias("symbol")))
    df = pools
    for side in ("token0", "token1"):
        t = piv.select(F.col("token").alias(side), F.col("name").alias(f"{side}_name"),
                       F.col("symbol").alias(f"{side}_symbol"))
        df = df.join(t, side, "left")
    return df.select("pool_address", "token0", "token1",
                     F.coalesce("token0_name", F.lit("Unknown")).alias("token0_name"),
                     F.coalesce("token0_symbol", F.lit("UNKNOWN")).alias("token0_symbol"),
                     F.coalesce("token1_name", F.lit("Unknown")).alias("token1_name"),
                     F.coalesce("token1_symbol", F.lit("UNKNOWN")).alias("token1_symbol"),
                     "fee", "tick_spacing", "created_block")


def backfill_pool_symbols(pools: DataFrame, symbols: DataFrame, skip_existing: bool = True) -> DataFrame:
    """Fill pool symbols from looked-up token symbols.

    ``pools``: ``pool_address, token0, token1, token0_symbol, token1_symbol``;
    ``symbols``: ``token_address, symbol``.  With ``skip_existing`` only pools
    with a null or empty symbol on either side change.  For a changed pool a
    non-empty looked-up symbol wins, else the old value stays.  ``UNKNOWN``
    counts as a present symbol.
    """
    df = pools
    for side in ("token0", "token1"):
        s = symbols.select(F.col("token_address").alias(side), F.col("symbol").alias(f"{side}_lookup"))
        df = df.join(s, side, "left")

    def empty(c):
        return F.col(c).isNull() | (F.col(c) == "")

    update = F.lit(True) if not skip_existing else (empty("token0_symbol") | empty("token1_symbol"))
    out = []
    for side in ("token0", "token1"):
        look = F.col(f"{side}_lookup")
        new = F.when(look.isNotNull() & (look != ""), look).otherwise(F.col(f"{side}_symbol"))
        out.append(F.when(update, new).otherwise(F.col(f"{side}_symbol")).alias(f"{side}_symbol"))
    return df.select("pool_address", *out)


def upsert_replace(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Merge where the batch row replaces the stored row for its key, nulls included."""
    return target.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def upsert_coalesce(target: DataFrame, batch: DataFrame, key: str, prefer_batch: list[str],
                    keep_first: list[str]) -> DataFrame:
    """Merge where non-null batch values win for ``prefer_batch`` and stored values win for ``keep_first``."""
    t = target.select(key, *[F.col(c).alias(f"t_{c}") for c in prefer_batch + keep_first],
                      F.lit(True).alias("t_present"))
    b = batch.select(key, *[F.col(c).alias(f"b_{c}") for c in prefer_batch + keep_first])
    df = t.join(b, key, "full_outer")
    cols = [F.coalesce(f"b_{c}", f"t_{c}").alias(c) for c in prefer_batch]
    cols += [F.when(F.col("t_present"), F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in keep_first]
    return df.select(key, *cols)
