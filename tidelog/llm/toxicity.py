"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's words and the beginnings of its words, so inflected and
compound forms of an insult count as well.  The machine weighs each term and,
through a short vector per term, each pair of terms: an insult beside a group's
name can weigh more than both alone.  It learns from a bounded sample of
labelled texts, and scoring reads each whole text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.hashing import NOT_WORDS, LOWER, running_hash, span_hash, text_blocks
from tidelog.llm.tables import read_table, written

BUCKET_BITS = 18
PREFIX_BYTES = (4, 5, 6, 7, 8)
SAMPLE_ROWS = 20_000  # labelled texts that the machine learns from, at most
TERMS = 1024  # terms that it weighs
RANK = 8
THRESHOLD = 0.7


def term_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed terms of each text."""
    for _, _, data, offsets in text_blocks(texts):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~NOT_WORDS[data]
        # Texts are parted by nothing but their offsets.
        starts = inside[:-1] & ~np.append(False, inside[:-2])[:len(data)]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        starts[first] = inside[first]
        ends = inside[:-1] & (~inside[1:] | np.append(starts[1:], False)[:len(data)])
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        running = running_hash(LOWER[data])
        terms = [span_hash(running, start, end)]
        owner = np.searchsorted(offsets, start, "right") - 1
        owners = [owner]
        for size in PREFIX_BYTES:
            longer = end - start > size
            terms.append(span_hash(running, start[longer], start[longer] + size) ^ np.uint64(size))
            owners.append(owner[longer])
        terms = np.concatenate(terms) >> np.uint64(64 - BUCKET_BITS)
        keys = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(BUCKET_BITS)) + terms)
        bounds = np.searchsorted(keys >> np.uint64(BUCKET_BITS), np.arange(len(offsets), dtype=np.uint64))
        buckets = (keys & np.uint64(2**BUCKET_BITS - 1)).astype(np.int64)
        for a, b in zip(bounds, bounds[1:]):
            yield buckets[a:b]


@dataclass
class Machine:
    """A fitted factorization machine; ``column`` gives each bucket's term number, or -1."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        at = self.column[terms]
        at = at[at >= 0]
        vectors = self.vectors[at]
        pairs = 0.5 * ((vectors.sum(0) ** 2).sum() - (vectors**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def fit(terms: np.ndarray, labels: np.ndarray, column: np.ndarray, rounds: int = 40, decay: float = 3e-4,
        step: float = 0.02, seed: int = 7) -> Machine:
    """Fit a machine to 0/1 rows of ``terms`` by logistic loss with Adam steps."""
    rng = np.random.default_rng(seed)
    rate = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    state = [np.array([np.log(rate / (1 - rate))]), np.zeros(terms.shape[1]),
             rng.normal(0, 0.01, (terms.shape[1], RANK))]
    means, squares, t = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state], 0
    for _ in range(rounds):
        order = rng.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // 256)):
            bias, weights, vectors = state
            x = terms[rows].astype(np.float64)
            sums = x @ vectors
            logit = bias + x @ weights + 0.5 * ((sums**2).sum(1) - x @ (vectors**2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[rows]) / max(1, len(rows))
            slopes = [np.array([error.sum()]), x.T @ error + decay * weights,
                      x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * vectors + decay * vectors]
            t += 1
            for p, m, s, g in zip(state, means, squares, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= step * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
    return Machine(column, float(state[0][0]), state[1], state[2])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Machine:
    """A machine fitted to at most SAMPLE_ROWS labelled texts, picked by a hash of their id.

    Rows without an id or with a label other than 0 and 1 are left out.  The
    terms it weighs are those whose share differs most between the labels,
    measured in standard errors.  Without labelled texts all scores are low.
    """
    sample = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
              .filter("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # The sample is bounded, so it may go to every executor.
    texts = written(texts.join(F.broadcast(sample), "id").select("label", "text"), "labelled_texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 2**BUCKET_BITS), np.int64)
        with np.errstate(over="ignore"):
            for batch in batches:
                for label, terms in zip(batch[0].to_pylist(), term_sets(batch[1])):
                    seen[label, terms] += 1
        at = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0, at]), pa.array(seen[1, at])],
                                         names=["bucket", "clean", "toxic"])

    clean, toxic = (texts.filter(F.col("label") == k).count() for k in (0, 1))
    counts = (texts.mapInArrow(count, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    share = (F.col("clean") + F.col("toxic") + 1) / (clean + toxic + 2)
    error = F.sqrt(share * (1 - share) * (1 / (clean + 1) + 1 / (toxic + 1)))
    distance = F.abs(F.col("toxic") / max(1, toxic) - F.col("clean") / max(1, clean)) / error
    telling = counts.filter("clean + toxic > 1").orderBy(distance.desc(), "bucket").limit(TERMS)
    buckets = np.array([r["bucket"] for r in telling.select("bucket").collect()], np.int64)
    column = np.full(2**BUCKET_BITS, -1, np.int64)
    column[buckets] = np.arange(len(buckets))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                kept = [column[t][column[t] >= 0].astype(np.int16).tobytes() for t in term_sets(batch[1])]
                yield pa.RecordBatch.from_arrays([batch[0], pa.array(kept, pa.binary())], names=["label", "terms"])

    rows = texts.mapInArrow(pick, "label int, terms binary").orderBy("label", "terms").collect()
    matrix = np.zeros((len(rows), max(1, len(buckets))), np.uint8)
    for at, row in enumerate(rows):
        matrix[at, np.frombuffer(row["terms"], np.int16)] = 1
    return fit(matrix, np.array([r["label"] for r in rows], float), column)


def toxicity(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row; null and empty texts get the base score.

    ``predicted`` is 1 from THRESHOLD on.  Repeated rows repeat, a null id stays
    null, and other columns are not read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                scores = np.array([machine.score(t) for t in term_sets(batch[1])], float)
                yield pa.RecordBatch.from_arrays(
                    [batch[0], pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        judge, "doc_id long, score double, predicted int")


def held_out(id_column: Column) -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not predicted to be toxic, with all their columns."""
    machine = learn(docs, labels.filter(~held_out(F.col(id_col))), id_col, text_col)

    @F.pandas_udf("boolean")
    def clean(texts):
        with np.errstate(over="ignore"):
            return texts.__class__([machine.score(t) < THRESHOLD for t in term_sets(pa.array(texts, pa.string()))], dtype=bool)

    return docs.filter(clean(F.col(text_col).cast("string")))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from the labels outside the held-out third."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    machine = learn(docs, labels.filter(~held_out(F.col("doc_id"))))
    return toxicity(docs, machine).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
