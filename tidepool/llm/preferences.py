"""Preference pairs: one prompt and two masked completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUP = 1000  # conversations among which replies are exchanged
TURN = "concat('<|', coalesce({0}.role, ''), '|>\n', coalesce({0}.text, ''), '\n')"


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render ``pairs(pair_id, chosen, rejected)``, whose conversations are arrays of ``role, text`` in order.

    The longest common prefix of turns becomes ``prompt``.  What follows becomes
    ``chosen`` and ``rejected``: arrays of ``text, trained``, one for each turn,
    where only turns of the assistant are trained on.  A null conversation has no
    turns, null roles and texts equal each other and render empty, and equal
    conversations leave no completion.  Other columns are ignored.
    """
    pairs = pairs.select("pair_id", *(F.expr(f"coalesce({c}, array())").alias(c) for c in ("chosen", "rejected")))
    differs = F.expr("""array_position(transform(arrays_zip(chosen, rejected), t -> NOT (t.chosen IS NOT NULL AND t.rejected IS NOT NULL
        AND t.chosen.role <=> t.rejected.role AND t.chosen.text <=> t.rejected.text)), true)""")
    shared = pairs.withColumn("n", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = "transform(slice({0}, n + 1, size({0})), t -> struct(" + TURN.format("t") + " AS text, coalesce(t.role = 'assistant', false) AS trained))"
    return shared.select("pair_id", F.expr(f"array_join(transform(slice(chosen, 1, n), t -> {TURN.format('t')}), '')").alias("prompt"),
                         F.expr(rest.format("chosen")).alias("chosen"), F.expr(rest.format("rejected")).alias("rejected"))


def preference_pairs(turns: DataFrame) -> DataFrame:
    """Pairs for ``format_preferences`` from plain conversations ``turns(conv_id, turn, role, text)``.

    Each conversation that ends with a reply of the assistant is the chosen one
    under its ``conv_id``.  The rejected one has the same turns, but ends with the
    last reply of another conversation.  Conversations exchange replies in hashed groups
    of about ``GROUP``, each taking that of the next; one that is alone keeps
    its own.  Turns without a conv_id are left out.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL")
    talks = turns.groupBy("conv_id").agg(F.expr("transform(array_sort(collect_list(struct(turn, role, text))), t -> struct(t.role AS role, t.text AS text))").alias("chosen"))
    last = F.max(F.struct("turn", "role", "text"))
    replies = turns.groupBy("conv_id").agg(last.alias("t")).filter("t.role = 'assistant'").select("conv_id", F.struct("t.role", "t.text").alias("reply"))
    groups = max(1, turns.select("conv_id").distinct().count() // GROUP)
    order = Window.partitionBy(F.pmod(F.xxhash64("conv_id"), F.lit(groups))).orderBy("conv_id")
    others = replies.select("conv_id", F.coalesce(F.lead("reply").over(order), F.first("reply").over(order)).alias("other"))
    return talks.join(others, "conv_id").select(F.col("conv_id").alias("pair_id"), "chosen",
                                                F.expr("concat(slice(chosen, 1, size(chosen) - 1), array(other))").alias("rejected"))


def conversation_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference pairs from all ``conversations``, each with the turns before its last reply as prompt."""
    return format_preferences(preference_pairs(spark.read.parquet(f"{data_dir}/conversations.parquet")))
