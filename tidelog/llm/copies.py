"""Exact duplicate removal by content-defined chunk recipes.

A text is cut where its own content says so, so equal passages give equal
chunks wherever they stand.  Chunks are deduplicated to identifiers, and a
document becomes the ordered list of its chunks' identifiers: its recipe.
Two texts are equal when their recipes are, and comparing recipes moves a
few bytes per chunk where comparing texts would move every long document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, written

# At least 1024 characters, up to a space or line end after one of these letters; 8192 at most.
CHUNK = r"(?s).{1023,8190}?[aoundrAOUNDR]\s|.{1,8192}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_sha256, recipe`` per document.

    A chunk's identifier is its 64-bit hash and a number that tells apart
    different chunks with one hash.  That number comes from the dictionary
    of distinct chunks, where equality is verified by SHA-256.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("text_sha"),
                        F.posexplode_outer(chunks(text)).alias("pos", "chunk"))
    parts = written(parts.select("doc_id", "text_sha", "pos", F.xxhash64("chunk").alias("hash"),
                                 F.unhex(F.sha2("chunk", 256)).alias("sha")), "chunks")
    dictionary = parts.filter("pos is not null").select("hash", "sha").distinct()
    numbered = dictionary.withColumn("number", F.row_number().over(Window.partitionBy("hash").orderBy("sha")))
    # Only hashes that several chunks share need the number; as a rule there are none.
    shared = numbered.filter("number > 1")
    named = parts.join(shared, ["hash", "sha"], "left")
    identifier = F.struct("pos", "hash", F.coalesce("number", F.lit(1)).alias("number"))
    return (named.groupBy("doc_id", "text_sha")
            .agg(F.array_sort(F.collect_set(F.when(F.col("pos").isNotNull(), identifier))).alias("recipe"))
            .select("doc_id", F.lower(F.hex("text_sha")).alias("text_sha256"), "recipe"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of documents with equal texts the one with the largest id stays.  A null
    text counts as empty, and empty texts are equal.  Rows equal in id and
    text are one document and give one row.  A null id is smaller than any
    other: such a row stays only in a group without ids.  Other columns are
    not read.  An empty table gives no rows.
    """
    recipes = written(chunk_recipes(docs, id_col, text_col), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    dropped = written(exact_copies(docs, id_col, text_col).filter("not kept")
                      .select(F.col("doc_id").alias("_dropped"), "text_sha256"), "dropped_copies")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    gone = (docs[id_col].cast("long").eqNullSafe(dropped["_dropped"])
            & (F.sha2(text, 256) == dropped["text_sha256"]))
    return docs.join(dropped, gone, "left_anti")


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
