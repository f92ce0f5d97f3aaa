"""From raw documents to packed training sequences.

``STAGES`` are the steps in order.  Each takes the session, the documents that
the step before it kept, and the folder of the input tables.  All but the last
return rows with the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidelog.llm.copies import drop_exact_copies
from tidelog.llm.jaccard import drop_near_copies
from tidelog.llm.mixing import mix_documents
from tidelog.llm.packing import RANKS_FILE, pack_documents
from tidelog.llm.tables import read_table, written
from tidelog.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, as learned from the labels table."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mixed to the target weights of domains, languages and sources."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
