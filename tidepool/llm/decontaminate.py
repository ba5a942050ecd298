"""Finding benchmark passages in training documents by a prefix-filtered set join.

An item is looked for in windows of ``WINDOW`` consecutive words, and a window
is a set of shingles of ``SHINGLE`` words.  A document that holds the window
holds all of its shingles, so it is enough to look for one of them: the one
that is rarest in the documents.  A window with a shingle that occurs nowhere is
dropped.  Where the rarest shingle occurs, its place gives the place of the
whole window, which must fit into the document.  The window occurs if the
shingles that cover it side by side stand there too, compared word by word.

The documents are exploded into shingles and joined with those of the items.
Spark broadcasts the items' hashes while they are small and shuffles both
sides otherwise; after that join only shared shingles are left.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .stage import staged

WINDOW, SHINGLE = 10, 5
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # everything below 0x80 but digits and letters


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case: runs of ASCII letters, digits and all characters from 0x80; null has none."""
    lower = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(text))
    return _split(lower)


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _runs(tokens: Column, size: Column | int) -> Column:
    """Every run of ``size`` consecutive entries, in order; none for shorter arrays."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(1), F.size(tokens) - size + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.slice(tokens, i, size))


def _explode_shingles(tokens: DataFrame, size: int) -> DataFrame:
    """``id, n, at, gram, run``: every ``size`` words in a row of ``tokens(id, n, tokens)``, their place and hash.

    The words are laid beside themselves shifted by 1, 2, ... places, so no function runs per entry of an array.
    The outer form keeps Spark from building the arrays a second time to test them for emptiness.
    """
    names = [f"w{k}" for k in range(size)]
    shifted = F.arrays_zip(*[(F.slice("tokens", k + 1, F.col("n")) if k else F.col("tokens")).alias(names[k]) for k in range(size)])
    return (tokens.select("id", "n", F.posexplode_outer(shifted).alias("at", "run")).filter(F.col(f"run.{names[-1]}").isNotNull())
            .select("id", "n", "at", F.array(*[f"run.{name}" for name in names]).alias("run")).withColumn("gram", F.xxhash64("run")))


def windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of ``items(item_id, text)`` as ``window, owners``: their words, and a key of the set of items that have them."""
    tokens = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("tokens")).filter("size(tokens) > 0")
    each = tokens.select("item_id", F.explode(_runs(F.col("tokens"), F.least(F.lit(window), F.size("tokens")))).alias("window"))
    return each.groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("items")).withColumn("owners", F.md5(F.to_json("items")))


def _shingles(wanted: DataFrame, size: int) -> DataFrame:
    """``window, place, run, gram``: the shingles of each window, or the whole window where it is shorter than ``size``."""
    runs = _runs(F.col("window"), F.least(F.lit(size), F.size("window")))
    return wanted.select("window", F.posexplode(runs).alias("place", "run")).withColumn("gram", F.xxhash64("run"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Where ``docs(doc_id, text)`` repeat passages of ``items(item_id, text)``.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter item.  Returns one row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``hits`` (the sorted places of all words inside a passage, from 0) and
    ``items`` (the sorted ids, as text, of the items whose passages occur).
    Null and wordless texts have no words, and such items occur nowhere;
    items without an id mark words but are not listed.  Rows repeated under one
    doc_id, or without any, are each judged by their own text.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.struct("doc_id", F.xxhash64("text")).alias("id"), F.col("text").cast("string").alias("text"))
    wanted = staged(windows(items, window), "windows")
    parts = staged(_shingles(wanted, shingle), "window-shingles")
    sizes = [r[0] for r in parts.select(F.size("run")).distinct().collect()]  # at most ``shingle`` numbers
    n_words = F.size(_split(F.col("text"))).alias("n_words")
    no_hits, no_items = F.array().cast("array<int>"), F.array().cast("array<string>")
    if not sizes:
        return docs.select("doc_id", n_words, no_hits.alias("hits"), no_items.alias("items"))

    # Places of the items' shingles in the documents; a pass for each length, of which short items alone add any.
    tokens = docs.select("id", words(F.col("text")).alias("tokens")).select("id", F.size("tokens").alias("n"), "tokens")
    grams = staged(parts.select("gram").distinct(), "shingle-hashes")
    places = staged(reduce(DataFrame.union, [_explode_shingles(tokens, size).join(grams, "gram", "left_semi") for size in sizes]), "shingle-places")

    uses = places.groupBy("gram").agg(F.count("*").alias("uses"))
    rarest = staged(parts.join(uses, "gram", "left").groupBy("window")
                    .agg(F.min_by(F.struct("gram", "place"), F.struct("uses", "place")).alias("r"), F.bool_and(F.col("uses").isNotNull()).alias("possible"))
                    .filter("possible").select("window", "r.gram", "r.place"), "rarest-shingles")
    start, size = F.col("at") - F.col("place"), F.size("window")
    candidates = (places.join(rarest, "gram").filter((start >= 0) & (start + size <= F.col("n")))
                  .select("id", "window", start.alias("start")))

    # Shingles that cover a window side by side; it occurs where the document has each of them in its place.
    step = F.least(F.lit(shingle), size)
    cover = F.array_distinct(F.concat(F.sequence(F.lit(0), size - step, step), F.array(size - step)))
    needed = (candidates.select("id", "window", "start", F.size(cover).alias("parts"), F.explode(cover).alias("place"))
              .select("id", "window", "start", "parts", (F.col("start") + F.col("place")).alias("at"),
                      F.slice("window", F.col("place") + 1, step).alias("run")))
    found = (needed.join(places.select("id", "at", "run"), ["id", "at", "run"]).groupBy("id", "window", "start", "parts")
             .agg(F.count_distinct("at").alias("seen")).filter("seen = parts").join(wanted.select("window", "owners"), "window"))
    found = staged(found.groupBy("id").agg(
        F.collect_set("owners").alias("owners"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + size - 1))))).alias("hits")), "passages")

    groups = wanted.groupBy("owners").agg(F.first("items").alias("items"))
    named = (found.select("id", F.explode("owners").alias("owners")).join(groups, "owners").groupBy("id")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    found = staged(found.select("id", "hits").join(named, "id"), "contaminated")
    return (docs.select("doc_id", "id", n_words).join(found, "id", "left")
            .select("doc_id", "n_words", F.coalesce("hits", no_hits).alias("hits"), F.coalesce("items", no_items).alias("items")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_passages(docs, items).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
