"""Ranked lexical search: the best documents for each query, term at a time.

Two passes over the documents answer a block of queries.  The first turns each
document into its length and the counts of the queries' terms in it; Spark sums
these into document frequencies.  The second scores the documents of each
partition and hands on the best of every query, which Spark ranks.

Within a batch of documents a query takes its rarest term first and keeps an
accumulator for each document that holds it.  Before each further term the
most that the remaining terms can add is known.  Once that is less than the
k-th best score so far, a document without an accumulator can no longer be among
the best, so no new ones are made; the others are updated to their exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.hashing import NOT_WORDS, text_blocks, word_hashes
from tidelog.llm.tables import read_table, written

BEST = 50
# Bytes of query text answered in one pass; what a pass sends to every task is bounded by it.
BLOCK_BYTES = 8_000_000
# Ranges of document ids that are ranked before the whole.
SLICES = 256
RESULT = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, the hashes of all their terms in order,
    and per query the places of its terms among them."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def read_queries(rows: pa.Table) -> Queries:
    """Queries of a table of ids and texts; texts under one id are one query."""
    found: dict[int | None, list[np.ndarray]] = {}
    ids = rows[0].to_pylist()
    for start, _, data, offsets in text_blocks(rows[1].combine_chunks()):
        hashes, first = word_hashes(data, offsets, NOT_WORDS)
        for i, (a, b) in enumerate(zip(first, first[1:])):
            found.setdefault(ids[start + i], []).append(hashes[a:b])
    terms = [np.unique(np.concatenate(parts)) for parts in found.values()]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    return Queries(list(found), vocabulary, [np.searchsorted(vocabulary, t) for t in terms])


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term.

    ``n`` is the number of all its terms, ``terms`` are the places in
    ``vocabulary`` (64-bit hashes) of those found there, each with its count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch[1]):
                hashes, first = word_hashes(data, offsets, NOT_WORDS)
                place = np.searchsorted(vocabulary, hashes)
                place[place == len(vocabulary)] = 0
                known = np.flatnonzero(vocabulary[place] == hashes)
                doc = np.searchsorted(first, known, "right") - 1
                keys, counts = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
                doc, terms = np.divmod(keys, len(vocabulary))
                lists = pa.array(np.searchsorted(doc, np.arange(end - start + 1)), pa.int32())
                rows = pa.RecordBatch.from_arrays([
                    batch[0].slice(start, end - start), pa.array(np.diff(first), pa.int64()),
                    pa.ListArray.from_arrays(lists, pa.array(terms, pa.int32())),
                    pa.ListArray.from_arrays(lists, pa.array(counts, pa.int64()))],
                    names=["doc_id", "n", "terms", "counts"])
                yield rows.filter(pa.array(np.diff(first) > 0))

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def term_weights(found: DataFrame, size: int) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Documents, their terms, and per place in the vocabulary its weight and document frequency."""
    documents, total = found.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(size, np.int64)
    # One row per term of the queries at most.
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()]
    return documents, total or 0, np.array(weights, np.int64), holding


class Batch:
    """Documents of one batch with their postings in order of terms."""

    def __init__(self, rows: pa.RecordBatch, documents: int, total: int, size: int) -> None:
        self.doc_ids = rows[0]
        length = np.asarray(rows[1])
        norm = 50 + 50 * length * documents // total
        lists, counts = rows[2], np.asarray(rows[3].flatten())
        terms = np.asarray(lists.flatten())
        doc = np.repeat(np.arange(len(length)), np.asarray(lists.value_lengths()))
        order = np.argsort(terms, kind="stable")
        self.doc = doc[order]
        impact = 1_000_000_000 * counts // (1000 * counts + 20 * norm[doc])
        self.impact = impact[order]
        self.start = np.searchsorted(terms[order], np.arange(size + 1))
        self.most = np.zeros(size, np.int64)
        held = np.flatnonzero(np.diff(self.start))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.impact, self.start[held])

    def scores(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, with their exact scores.

        ``terms`` come rarest first.  ``floor`` is a score that ``k`` documents
        elsewhere reach.
        """
        here = self.most[terms] > 0
        terms = terms[here]
        bounds = weights[terms] * self.most[terms]
        rest = bounds[::-1].cumsum()[::-1] - bounds
        partial = np.zeros(len(self.doc_ids), np.int64)
        docs = None
        for term, left in zip(terms, rest):
            span = slice(self.start[term], self.start[term + 1])
            holders, gain = self.doc[span], weights[term] * self.impact[span]
            if docs is None:
                partial[holders] += gain
                if left >= floor and len(partial) > k:
                    floor = max(floor, int(np.partition(partial, -k)[-k]))
                if left < floor:
                    docs = np.flatnonzero(partial)
                    scores = partial[docs]
            else:
                at = np.searchsorted(holders, docs)
                at[at == len(holders)] = 0
                scores += np.where(holders[at] == docs, gain[at], 0)
        if docs is None:
            docs = np.flatnonzero(partial)
            scores = partial[docs]
        enough = scores >= max(floor, 1)
        return docs[enough], scores[enough]


def best_of(found: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``item_id, doc_id, score``: each partition's ``k`` best documents per query."""
    documents, total, weights, holding = term_weights(found, len(queries.vocabulary))
    plans = [t[np.argsort(holding[t], kind="stable")] for t in queries.terms]
    ids, size = queries.ids, len(queries.vocabulary)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        for rows in batches:
            batch = Batch(rows, documents, total, size)
            names = np.asarray(batch.doc_ids)
            for i, terms in enumerate(plans):
                scores, docs = best[i]
                floor = int(scores[-1]) if len(scores) == k else 0
                more, gained = batch.scores(terms, weights, k, floor)
                if len(more):
                    scores, docs = np.append(scores, gained), np.append(docs, names[more])
                    order = np.lexsort((docs, -scores))[:k]
                    best[i] = scores[order], docs[order]
        for item, (scores, docs) in zip(ids, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(docs), pa.int64()), pa.array(docs), pa.array(scores)],
                                             names=["item_id", "doc_id", "score"])

    return found.mapInArrow(rank, RESULT)


def ranked(scores: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best; equal scores by ascending document."""
    for keys in (["item_id", F.pmod("doc_id", F.lit(SLICES))], ["item_id"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        scores = scores.withColumn("rank", place).filter(F.col("rank") <= k)
    return scores.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every query.

    Terms are runs of letters and digits (every character outside ASCII is
    one), with A-Z lower-cased.  Null texts have none.  Rows with one
    ``item_id`` are one query; a query without terms, or whose terms no document
    holds, has no result.  Repeated documents are ranked each; rows without a
    document id are left out.  Other columns are not read.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(query_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .filter("doc_id is not null")
    results = [spark.createDataFrame([], RESULT)]
    for block in range(blocks):
        queries = read_queries(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if len(queries.vocabulary):
            found = written(postings(docs, queries.vocabulary), "postings")
            results.append(best_of(found, queries, k))
    return ranked(reduce(DataFrame.unionByName, results), k)


def search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
