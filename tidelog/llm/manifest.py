"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a source, in order of their ids, form a
tree in which each run of ``FAN_OUT`` nodes is hashed into its parent; the
tops of the sources form a tree in the same way.  A row's proof is the digests
beside its path to the root: whoever holds the row and the proof can compute
the root again, and any change to the row gives another root.

Each level is one equijoin of its nodes with themselves.  The first node of a
run (slot zero) knows its siblings' places by their offsets, the join brings
their digests, and the slot-zero row becomes the parent.  On the way back down
the digests beside a parent's path are shared by its whole run, so a proof is
put together once per run and never shuffled per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, written

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH = "array<struct<before:string,after:string>>"
# How Spark composes row numbers of the partition (upper bits) and the place in it.
PLACE_BITS = 33


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 byte count, a colon and the value; nulls are ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``idx``, their place in their group from 0, and ``n``, the group's size.

    The rows are dealt out by ranges of ``(group, order)`` and written sorted;
    how many rows of each group the ranges before hold gives the rest.  So no
    task sorts more than one range, however large a group is.
    """
    placed = written(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    spans = placed.groupBy(group, F.shiftright("_at", PLACE_BITS).alias("_part")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col(group).alias("_group"), "_part", "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("n"))
    same = (placed[group] == spans["_group"]) & (F.shiftright(placed["_at"], PLACE_BITS) == spans["_part"])
    return (placed.join(spans, same)
            .withColumn("idx", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_group", "_part", "_first", "_before", "_at"))


def runs_of(nodes: DataFrame) -> DataFrame:
    """``group, idx, n, digest, members`` of the parents of ``nodes``.

    ``nodes`` has ``group, idx, n, digest`` and ``item``, anything that a node
    carries along; ``members`` are a run's digests and items in order.
    """
    first = nodes.filter(F.col("idx") % FAN_OUT == 0)
    places = first.select(F.col("group").alias("_group"), F.col("idx").alias("_first"),
                          F.explode(F.sequence(F.lit(0), F.lit(FAN_OUT - 1))).alias("_slot"))
    sibling = (places["_group"] == nodes["group"]) & (places["_first"] + places["_slot"] == nodes["idx"])
    runs = places.join(nodes, sibling).groupBy("group", F.col("_first").alias("first")).agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("_slot", "digest", "item"))).alias("members"))
    return runs.select(
        "group", F.expr(f"first div {FAN_OUT}").alias("idx"), F.ceil(F.col("n") / FAN_OUT).alias("n"),
        F.sha2(F.concat_ws("", "members.digest"), 256).alias("digest"), "members")


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level of the groups' trees, and ``group, digest`` of their tops.

    A group is at its top when one node is left; a lone node is its own top.
    """
    largest = nodes.agg(F.max("n")).first()[0] or 0
    levels, tops = [], nodes.filter("n = 1").select("group", "digest")
    while largest > 1:
        runs = written(runs_of(nodes.filter("n > 1")), "manifest_level")
        levels.append(runs)
        tops = tops.unionByName(runs.filter("n = 1").select("group", "digest"))
        nodes = runs.select("group", "idx", "n", "digest", F.lit(None).cast("string").alias("item"))
        largest = -(-largest // FAN_OUT)
    return levels, tops


def descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``group, digest, item, top, path`` of every node at the bottom.

    ``path`` lists, level by level, the digests before and after the node or
    its ancestor.  ``tops`` has ``group, top, path``: how it goes on above.
    """
    above = None
    for level, runs in reversed(list(enumerate(levels))):
        # The parents: tops of their groups, and members of the runs one level up.
        parents = runs.filter("n = 1").join(tops, "group").select("group", "idx", "top", "path")
        if above is not None:
            parents = parents.unionByName(above)
        down = runs.select("group", "idx", "members").join(parents, ["group", "idx"])
        members = down.select("group", F.col("idx").alias("_run"), "top", F.col("path").alias("_above"),
                              "members.digest", F.posexplode("members").alias("_slot", "_member"))
        beside = F.struct(
            F.concat_ws("", F.slice("digest", F.lit(1), F.col("_slot"))).alias("before"),
            F.concat_ws("", F.slice("digest", F.col("_slot") + 2, F.lit(FAN_OUT))).alias("after"))
        above = members.select(
            "group", (F.col("_run") * FAN_OUT + F.col("_slot")).alias("idx"), "top",
            F.concat(F.array(beside), "_above").alias("path"), "_member.digest", "_member.item")
        if level:
            above = above.select("group", "idx", "top", "path")
    alone = nodes.filter("n = 1").join(tops, "group").select("group", "digest", "item", "top", "path")
    return alone if above is None else alone.unionByName(above.select(*alone.columns))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf's level to the root's."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda p: F.concat(p["before"], p["after"]))), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the digests of its path."""
    return F.aggregate(path, leaf, lambda digest, p: F.sha2(F.concat(p["before"], digest, p["after"]), 256))


def merkle_proofs(docs: DataFrame, leaf: Column, item: Column, group_col: str = "source",
                  order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``item, leaf, subroot, root, path`` per row of ``docs``.

    ``leaf`` is a row's digest and ``item`` what is to be known of the row
    beside its proof.  Rows of a null group come first, then groups by the
    bytes of their names; an empty name is a group of its own.  Rows that are
    equal in ``order`` stand in order of their digests.  Rows repeated whole are
    leaves of their own.  An empty table gives no rows.
    """
    # One text for a nullable name: nulls sort before the empty name.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(group.alias("group"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       leaf.alias("digest"), item.alias("item"))
    by = [f"_o{i}" for i in range(len(order))]
    leaves = written(numbered(rows, "group", [*by, "digest"]).drop(*by), "leaves")
    levels, tops = climb(leaves)

    sources = written(numbered(tops.select(F.lit("").alias("group"), F.col("group").alias("item"), "digest"),
                               "group", ["item"]), "sources")
    upper, root = climb(sources)
    above = descend(sources, upper, root.select("group", F.col("digest").alias("top"), F.array().cast(PATH).alias("path")))
    subroots = written(above.select(F.col("item").alias("group"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root"))
                                    .alias("top"), "path"), "subroots")
    return descend(leaves, levels, subroots).select(
        "item", F.col("digest").alias("leaf"), "top.subroot", "top.root", "path")


def verified_manifest(docs: DataFrame, tampered: Column) -> DataFrame:
    """Per document its leaf, proof digest and whether it still verifies.

    The manifest is that of ``docs``.  Each document is then checked with the
    text ``tampered`` in place of its own, under the proof it was given.
    """
    *others, text = [F.col(c) for c in FIELDS]
    changed = ~tampered.eqNullSafe(text)
    item = F.struct("doc_id", F.when(changed, leaf_digest([*others, tampered])).alias("now"))
    proofs = merkle_proofs(docs, leaf_digest([*others, text]), item)
    return proofs.select(
        "item.doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("item.now", "leaf"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every
    document whose id has a CRC-32 divisible by 5 lost its capital letters."""
    hit = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", UPPER, LOWER)
    return verified_manifest(read_table(spark, tables_dir, "documents"),
                             F.when(hit, lowered).otherwise(F.col("text")))
