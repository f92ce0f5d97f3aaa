"""Mixing sources to target weights by hierarchical budgeting.

Sources form a tree: domain, language, source.  A token budget runs down the
tree by weight.  A child that has too little text for its share is given all
it has, and its siblings take up the shortage; only when a whole branch runs
short does the shortage reach the branch's own siblings.  Each leaf then reads
its documents in seeded epochs, each in an order of its own, up to its budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, written


@dataclass(frozen=True)
class Level:
    """One level of the tree: how a document finds its node, and the nodes'
    weights among their siblings; ``default`` is the weight of any other."""

    name: str
    node: Column
    weights: dict[str, float] = field(default_factory=dict)
    default: float = 1.0

    def weight(self, node: Column) -> Column:
        weight = F.lit(float(self.default))
        for name, value in self.weights.items():
            weight = F.when(node == name, float(value)).otherwise(weight)
        return weight


def tokens(text: Column) -> Column:
    """Length of a text in tokens: its runs of characters that are not white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def documents_tree(text: Column) -> list[Level]:
    """Long and short texts, then languages, then sources."""
    return [
        Level("domain", F.when(F.length(text) >= 8000, "long").otherwise("short"), {"long": 0.3, "short": 0.7}),
        Level("lang", F.coalesce(F.col("lang"), F.lit("")), {"en": 0.55}, 0.15),
        Level("source", F.coalesce(F.col("source"), F.lit(""))),
    ]


def share_out(nodes: DataFrame, parent: Sequence[str], name: str) -> DataFrame:
    """``nodes`` with ``budget``, their part of ``parent_budget`` by ``weight`` within ``capacity``.

    The siblings that fill up first are those with the least capacity for their
    weight.  The level is what a unit of weight gets once they have theirs.
    """
    siblings = Window.partitionBy(*parent)
    by_room = siblings.orderBy("room", name)
    fuller = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(0, Window.unboundedFollowing)
    nodes = (nodes.withColumn("room", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")))
             .withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
             .withColumn("level", (F.col("parent_budget") - F.coalesce(F.sum("capacity").over(fuller), F.lit(0.0)))
                         / F.nullif(F.sum("weight").over(rest), F.lit(0.0))))
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(siblings)["level"]
    return (nodes.withColumn("level", level)
            .withColumn("budget", F.least("capacity", F.coalesce(F.col("weight") * F.col("level"), F.col("capacity"))))
            .drop("room", "level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[Level], budget_share: float, epochs: int) -> DataFrame:
    """Budgets of the leaves, in tokens; ``leaves`` has a row per leaf with its ``tokens``.

    The whole budget is ``budget_share`` of all tokens there are.
    """
    names = [level.name for level in levels]
    given = leaves.agg((F.sum("tokens") * budget_share).alias("parent_budget"))
    for depth, level in enumerate(levels):
        parent, name = names[:depth], names[depth]
        nodes = (leaves.groupBy(*names[:depth + 1]).agg((F.sum("tokens") * float(epochs)).alias("capacity"))
                 .withColumn("weight", level.weight(F.col(name))))
        nodes = nodes.join(given, parent) if parent else nodes.join(F.broadcast(given))  # one row
        given = share_out(nodes, parent or [F.lit(0)], name).select(*names[:depth + 1], F.col("budget").alias("parent_budget"))
    return leaves.join(given, names).withColumnRenamed("parent_budget", "budget")


def place_in_epoch(id_column: Column, epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch, id_column)


def mix_plan(docs: DataFrame, levels: Sequence[Level], budget_share: float, epochs: int, seed: int,
             id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The documents' leaves and lengths, and per leaf how many whole epochs it
    gives (``whole``) and up to which place in the next one (``last_place``)."""
    names = [level.name for level in levels]
    text = F.col(text_col).cast("string")
    sized = written(docs.select(F.col(id_col).alias("doc_id"), *[level.node.alias(level.name) for level in levels],
                                tokens(text).alias("tokens")), "sized_documents")
    leaves = leaf_budgets(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")), levels, budget_share, epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0)
    leaves = written(leaves.withColumn("whole", whole)
                     .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
                     .select(*names, "whole", "rest"), "leaf_budgets")

    # An epoch's order is cut into blocks, of which only the one the budget ends in is sorted.
    placed = (sized.join(leaves, names).withColumn("place", place_in_epoch(F.col("doc_id"), F.col("whole"), seed))
              .withColumn("block", F.shiftright("place", 50)))
    earlier = Window.partitionBy(*names).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy(*names, "block", "rest").agg(F.sum("tokens").alias("held"))
              .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
              .filter("before < rest").groupBy(*names).agg(F.max(F.struct("block", "before")).alias("end"))
              .select(*names, "end.block", "end.before"))
    in_order = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (placed.join(blocks, [*names, "block"]).withColumn("upto", F.col("before") + F.sum("tokens").over(in_order))
            .filter("upto <= rest").groupBy(*names).agg(F.max("place").alias("last_place")))
    starts = blocks.select(*names, (F.shiftleft("block", 50) - 1).alias("block_start"))
    plan = (leaves.join(starts, names, "left").join(ends, names, "left")
            .select(*names, "whole", F.coalesce("last_place", "block_start").alias("last_place")))
    return sized, written(plan, "mix_plan")


def repeat_by_plan(docs: DataFrame, plan: DataFrame, levels: Sequence[Level], seed: int, id_column: Column) -> DataFrame:
    """Rows of ``docs`` once per epoch that takes them, with the number of that ``_epoch``."""
    leaf = F.struct(*[level.node.alias(level.name) for level in levels])
    plan = plan.select(F.struct(*[level.name for level in levels]).alias("_leaf"), "whole", "last_place")
    plan = plan.toDF("_leaf", "_whole", "_last")
    taken = F.when(place_in_epoch(id_column, F.col("_whole"), seed) <= F.col("_last"), 1).otherwise(0)
    times = F.col("_whole") + taken
    return (docs.withColumn("_leaf", leaf).join(plan, "_leaf").withColumn("_times", times).filter("_times > 0")
            .withColumn("_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_times") - 1)))
            .drop("_leaf", "_whole", "_last", "_times"))


def mix_documents(docs: DataFrame, levels: Sequence[Level] | None = None, budget_share: float = 1.0,
                  epochs: int = 2, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that make up the mix, a row for each epoch it is read in.

    The mix holds ``budget_share`` of the tokens there are, and no document
    more than ``epochs`` times; it falls short only if no branch with weight has
    text left.  A leaf ends before the document that would pass its budget.
    Null languages and sources are nodes of their own, null texts have no
    tokens, and rows with equal ids share their fate.  An empty table gives an
    empty mix.
    """
    levels = levels or documents_tree(F.col(text_col))
    _, plan = mix_plan(docs, levels, budget_share, epochs, seed, id_col, text_col)
    return repeat_by_plan(docs, plan, levels, seed, F.col(id_col)).drop("_epoch")


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mix takes, in which epoch, with their leaf and length."""
    docs = read_table(spark, tables_dir, "documents")
    levels = documents_tree(F.col("text"))
    sized, plan = mix_plan(docs, levels, 1.0, 2, 1, "doc_id", "text")
    known = [Level(level.name, F.col(level.name)) for level in levels]
    return repeat_by_plan(sized, plan, known, 1, F.col("doc_id")).select(
        "doc_id", F.col("_epoch").alias("epoch"), *[level.name for level in levels], "tokens")
