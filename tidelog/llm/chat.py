"""Chat formatting after collapsing cumulative snapshots.

Chat services log a conversation anew after each turn, so most logs hold many
prefixes of one exchange.  Every turn gets a rolling hash of the conversation
up to it.  A conversation whose last hash stands inside a longer one, or at the
end of an equal one with a smaller id, is a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, written

BLOCK_TURNS = 256


def rolling_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``nth`` (from 1) and ``so_far``, the hash of the conversation up to the turn.

    The hash sums, over the turns so far, a 64-bit hash of position, role and
    text, twice with different seeds.  Being sums, both are carried over blocks
    of turn numbers, so a conversation of any length spreads over many tasks.
    """
    block = F.floor(F.coalesce("turn", F.lit(0)) / BLOCK_TURNS)
    turns = turns.withColumn("block", block)
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def carried(df: DataFrame, value: str, total: str) -> DataFrame:
        sums = df.groupBy("conv_id", "block").agg(F.sum(value).alias("_sum"))
        before = sums.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"),
                             F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
        same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
        return (df.join(before, same).drop("_conv", "_block")
                .withColumn(total, F.col("_before") + F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .drop("_before", value))

    numbered = carried(turns.withColumn("one", F.lit(1)), "one", "nth")
    for seed in (1, 2):
        hashed = F.xxhash64(F.lit(seed), "nth", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        # 38 digits hold the sum of any number of 64-bit values.
        numbered = carried(numbered.withColumn("hash", hashed.cast("decimal(38,0)")), "hash", f"sum{seed}")
    return numbered.withColumn("so_far", F.struct("nth", "sum1", "sum2")).drop("sum1", "sum2")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Rendered text of each maximal conversation: ``conv_id, part, n_turns, text``.

    A conversation's turns are read in order of turn, role and text; equal rows
    are one turn, and a null text is an empty message of its role.  A
    conversation of more than BLOCK_TURNS turn numbers comes in several
    parts, which joined in order are its text.  Turns with a null ``conv_id``
    form one conversation, and null turn numbers come first.  Other columns are
    not read.  An empty table gives no rows.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").distinct()
    turns = written(rolling_turns(turns), "rolling_turns")
    last = turns.groupBy("conv_id").agg(F.max("so_far").alias("so_far"))
    # The smallest id among the conversations that end with a hash stays, unless another runs on from it.
    ends = last.groupBy("so_far").agg(F.min("conv_id").alias("conv_id"))
    lengths = last.select(F.col("conv_id").alias("_conv"), F.col("so_far.nth").alias("n"))
    inner = (turns.join(lengths, F.col("conv_id").eqNullSafe(F.col("_conv"))).filter("nth < n")
             .select("so_far").distinct())
    maximal = written(ends.join(inner, "so_far", "left_anti").select(F.col("conv_id").alias("kept")), "maximal_conversations")

    rendered = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    return (turns.join(maximal, turns["conv_id"].eqNullSafe(maximal["kept"]), "left_semi")
            .groupBy("conv_id", F.col("block").alias("part"))
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("nth", rendered.alias("said")))).alias("said"))
            .select("conv_id", "part", "n_turns", F.array_join("said.said", "").alias("text")))


def format_chats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged conversations without snapshots, rendered."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
