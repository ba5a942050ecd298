"""Decoding raw logs into named events.

The decoder is a broadcast join of the logs against the fixed table of
standard event layouts (13 rows, see ``functions.events``) on ``topics[0]``,
followed by pure column expressions that slice 32-byte words out of
``topics`` and ``data``.  A log decodes only when its topic is known and its
indexed words fill ``topics[1..]`` and its other words fill ``data`` exactly;
everything else keeps its row with a null event, so nothing is lost.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import hexwords as hx
from ..functions.events import MAX_TOPIC_ARGS, N_SLOTS, SPEC_SCHEMA, spec_rows
from .route import event_table_name

KEY = ["transaction_hash", "log_index"]


def event_specs(spark: SparkSession) -> DataFrame:
    """The standard event layouts as a (fixed, 13-row) lookup table."""
    return spark.createDataFrame(spec_rows(), SPEC_SCHEMA)


def clean_logs(logs: DataFrame) -> DataFrame:
    """Drop reorged logs, lower-case emitters and give a null log index 0."""
    return (logs.filter(~F.coalesce(F.col("removed"), F.lit(False)))
            .withColumn("address", F.lower("address"))
            .withColumn("log_index", F.coalesce("log_index", F.lit(0))))


def classify_logs(logs: DataFrame, specs: DataFrame) -> DataFrame:
    """Attach the matching standard layout; ``event`` is null unless it fits.

    ``logs`` should already be cleaned.  The spec table has a fixed size, so it
    is broadcast explicitly and the logs are never shuffled here.
    """
    topic0 = F.lower(F.get("topics", 0))
    joined = logs.join(F.broadcast(specs), topic0 == specs.topic0, "left")
    fits = (F.col("spec_design").isNotNull()
            & hx.is_hex(F.col("data"))
            & (F.size("topics") == F.col("n_indexed") + 1)
            & (hx.n_words(F.col("data")) == F.col("n_data")))
    return (joined.withColumn("decoded", F.coalesce(fits, F.lit(False)))
            .withColumn("topic_known", F.col("spec_design").isNotNull())
            .withColumn("event", F.when(F.col("decoded"), F.col("event")))
            .withColumn("spec_design", F.when(F.col("decoded"), F.col("spec_design"))))


def _slot_word(i: int) -> Column:
    """Slot i: topics[i+1] for the first three slots, else data word i-3 (lower-case hex, no 0x)."""
    if i < MAX_TOPIC_ARGS:
        return F.lower(hx.strip0x(F.get(F.col("topics"), i + 1)))
    return F.lower(F.substring(F.col("data"), 3 + (i - MAX_TOPIC_ARGS) * hx.WORD, hx.WORD))


@lru_cache(maxsize=4)
def _argument_columns(application: str) -> tuple[list[Column], Column, Column]:
    """The slots' words, their named values, and the argument map, as expressions over classified logs.

    They are the same for every batch of logs, and building their thousands of
    nodes takes seconds, so they are built once for each Spark ``application``.
    """
    words = [_slot_word(i).alias(f"_w{i}") for i in range(N_SLOTS)]
    entries = []
    for i in range(N_SLOTS):
        kind, name, w = F.get(F.col("slot_kinds"), i), F.get(F.col("slot_names"), i), F.col(f"_w{i}")
        value = (F.when(kind == "address", hx.word_address(w))
                 .when(kind.isin("int", "uint"), hx.short_text(w, kind == "int")))
        entries.append(F.when(name.isNotNull(), F.struct(name.alias("k"), value.alias("v"), kind.alias("kind"), w.alias("w"))))
    ordered = F.array(*[F.get(F.col("_by_slot"), F.get(F.col("arg_order"), p)) for p in range(N_SLOTS)])
    # the few integers beyond 38 digits are written here, by one expression for all slots
    exact = F.transform(F.array_compact(ordered), lambda e: F.struct(e["k"].alias("k"), F.coalesce(
        e["v"], F.when(e["kind"].isin("int", "uint"), hx.long_text(e["w"], e["kind"] == "int"))).alias("v")))
    return words, F.array(*entries), F.when(F.col("decoded") & F.col("slot_names").isNotNull(), F.map_from_entries(exact))


def slot_values(df: DataFrame) -> DataFrame:
    """Add ``args``: argument name -> text, for decoded rows (null otherwise).

    Addresses become ``0x`` + 40 lower-case hex digits, integers exact base-10
    text (two's complement for signed types).  The eight argument slots are a
    static loop: each slot's word is selected once as a column and its value is
    a plain expression, and ``arg_order[p]`` (the slot of argument p) puts the
    entries back in argument order by index.  Only integers beyond 38 digits are
    left to a lambda, which keeps the slots' generated code small.
    """
    words, by_slot, args = _argument_columns(df.sparkSession.sparkContext.applicationId)
    return (df.select("*", *words).withColumn("_by_slot", by_slot).withColumn("args", args)
            .drop("_by_slot", *[f"_w{i}" for i in range(N_SLOTS)]))


def decode_logs(logs: DataFrame, specs: DataFrame) -> DataFrame:
    """Every non-removed log with ``event`` and ``args`` (null when undecodable).

    Repeated rows are kept; see ``unique_logs`` for the de-duplicated form.
    """
    df = slot_values(classify_logs(clean_logs(logs), specs))
    return df.select("transaction_hash", "log_index", "block_number", "address", "event", "args")


def unique_logs(logs: DataFrame, specs: DataFrame, registry: DataFrame | None = None,
                only_stored: bool = False) -> DataFrame:
    """One decoded row per log key ``(transaction_hash, log_index)``.

    Copies collapse to one, a decodable copy winning.  Different logs can share
    a key, since a null log index reads as 0.  When ``registry`` (``address,
    design`` of every pool and pair) is given, a log that has an event table wins
    over every log that has none, so no stored event is lost to another log.
    Among equally good rows the smallest address wins, then the earliest block,
    the event name and the payload text, so the result is deterministic.  The
    aggregation is partial per partition before the shuffle, so replayed
    stretches shrink map-side.  Only the raw log columns cross the shuffle: the
    layout columns (signature, slot names and kinds) are attached again after it
    by the same broadcast join, and arguments are decoded after de-duplication,
    with a ``registry`` only for logs that have an event table: turning 256-bit
    words into text is most of the work, and nothing reads it for the others.

    ``only_stored`` keeps just the logs with an event table before the
    shuffle.  For every key that has such a log the winner is the same as in the
    full de-duplication (those rows rank first), so jobs that only read stored
    events skip shuffling all other traffic.
    """
    cleaned = clean_logs(logs)
    df = classify_logs(cleaned, specs)
    out = KEY + [c for c in df.columns if c not in KEY]
    rank = [(~F.col("decoded")).alias("undecoded")]
    if registry is not None:
        df = df.join(registry, "address", "left").withColumn("_table", event_table_name())
        rank.insert(0, F.col("_table").isNull().alias("not_stored"))
        if only_stored:
            df = df.filter(F.col("_table").isNotNull())
    df = df.withColumn("_read", F.lit(True) if registry is None else F.col("_table").isNotNull())
    payload = [c for c in cleaned.columns if c not in KEY] + ["_read"]
    best = F.min_by(F.struct(*payload), F.struct(*rank, "address", "block_number", "event", "data"))
    dedup = df.groupBy(*KEY).agg(best.alias("r")).select(*KEY, "r.*")
    found = classify_logs(dedup, specs).withColumn("slot_names", F.when(F.col("_read"), F.col("slot_names")))
    return slot_values(found.select(*out))
