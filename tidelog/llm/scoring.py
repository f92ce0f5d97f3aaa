"""How likely each text is under a language model learned from the corpus.

The model is a causal self-attention network on subword ids
(``tidelog.llm.attention``).  It starts from counts of subwords and of their
successors over all training documents; its weights are fitted on every window of
them, once each.  The windows are dealt to rounds and, within a round, to shards:
every shard takes training steps from the common weights, and Spark averages the
results.  So the training grows with the corpus and no task sees more than one shard.

Beside it stands a base score from smoothed word counts over the same
documents.  Common words are counted in the task that reads a text; only the
others are looked up by a join.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import attention
from tidelog.llm.hashing import SPACES, text_blocks, word_hashes
from tidelog.llm.packing import RANKS_FILE, encoder
from tidelog.llm.tables import read_table, written

IDS, END_OF_TEXT = 50257, 50256
SHARD_WINDOWS = 32_768
RATES = (0.01, 0.003)  # one round each
COMMON_WORDS = 65_536
BLOCK_IDS = 500_000
CHUNK = 4096  # weights averaged together
# The end of a text counts as a word; as its hash stands a number.
END_WORD = np.uint64(1)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, offsets)`` of the words of blocks of texts, each text with its end."""
    for start, _, data, offsets in text_blocks(texts):
        hashes, first = word_hashes(data, offsets, SPACES)
        yield start, np.insert(hashes, first[1:], END_WORD).view(np.int64), first + np.arange(len(first))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, count`` over all texts: 64-bit hashes and how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, _ in hashed_words(batch[0]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a) for a in np.unique(words, return_counts=True)], names=["word", "count"])

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def read_texts(docs: DataFrame, common: np.ndarray, weights: np.ndarray, ranks_file: str) -> DataFrame:
    """Each document's subword ids, and its words held against the ``common`` ones.

    ``common`` are hashes in order, ``weights`` what each adds to the base
    score.  ``rare`` are the hashes of the document's other words.
    """
    names = ["doc_id", "held_out", "ids", "n_tokens", "n_common", "common_score", "rare"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file).encode_ordinary
        for batch in batches:
            for start, words, first in hashed_words(batch[2]):
                rows = len(first) - 1
                text = np.repeat(np.arange(rows), np.diff(first))
                at = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
                known = common[at] == words if len(common) else np.zeros(len(words), bool)
                ids = [np.array([*encode(t.as_py() or ""), END_OF_TEXT], "<u2").tobytes()
                       for t in batch[2].slice(start, rows)]
                rare = np.append(0, np.bincount(text[~known], minlength=rows).cumsum())
                yield pa.RecordBatch.from_arrays([
                    batch[0].slice(start, rows), batch[1].slice(start, rows), pa.array(ids, pa.binary()),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(np.bincount(text[known], minlength=rows), pa.int64()),
                    pa.array(np.bincount(text[known], weights[at[known]], rows), pa.float64()),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~known]))], names=names)

    rows = docs.select("doc_id", "held_out", "text").mapInArrow(
        read, "doc_id long, held_out boolean, ids binary, n_tokens long, n_common long, common_score double, rare array<long>")
    return written(rows.withColumn("row", F.monotonically_increasing_id()), "read_texts")


def id_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, ids, starts)`` of runs of texts, about ``BLOCK_IDS`` ids each."""
    size = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]) // 2
    block = (size.cumsum() - size) // BLOCK_IDS
    for start, end in zip(first := np.flatnonzero(np.diff(block, prepend=-1)), [*first[1:], len(size)]):
        ids = np.frombuffer(b"".join(column.slice(start, end - start).to_pylist()), "<u2")
        yield start, ids, size[start:end].cumsum() - size[start:end]


def totals(texts: DataFrame, size: int, numbers) -> np.ndarray:
    """How often each number below ``size`` occurs among those that ``numbers`` gives for a batch's ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, ids, starts in id_blocks(batch[0]):
                total += np.bincount(numbers(ids, starts), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["number", "count"])

    # At most ``size`` rows, whatever the number of documents.
    counts = texts.select("ids").mapInArrow(count, "number long, count long").groupBy("number").agg(
        F.sum("count").alias("count")).toPandas()
    return np.bincount(counts["number"].to_numpy(np.int64), counts["count"].to_numpy(np.float64), size)


def successor_counts(texts: DataFrame, symbols: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one; a text's first follows the end of a text."""
    def pairs(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        seen = symbols[ids]
        before = np.roll(seen, 1)
        before[starts] = symbols[END_OF_TEXT]
        return before * attention.SYMBOLS + seen

    return totals(texts, attention.SYMBOLS ** 2, pairs).reshape(attention.SYMBOLS, -1)


def symbols_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per id its symbol, and the log-probability of the id among those of its symbol.

    The commonest ids have symbols of their own, in order of the ids; all
    others share the last one, by their smoothed counts.
    """
    own = np.sort(np.argsort(-counts, kind="stable")[:attention.SYMBOLS - 1])
    symbols = np.full(IDS, attention.SYMBOLS - 1)
    symbols[own] = np.arange(len(own))
    share = np.log((counts + 0.5) / np.delete(counts + 0.5, own).sum())
    share[own] = 0
    return symbols, share


def shard_step(common: np.ndarray, start: attention.Start, rate: float, turn: int):
    """A function that takes one shard's training steps from the ``common`` weights."""
    def learn(shard):
        rows = np.frombuffer(b"".join(shard["symbols"].to_pylist()), "<i2").reshape(-1, attention.WINDOW + 1)
        rows = rows[np.lexsort(rows.T)].astype(np.int64)  # the same steps however the rows arrive
        flat = attention.pack(attention.train(attention.unpack(common), start, rows, rate, turn)).astype(np.float64)
        parts = np.array_split(flat, -(-len(flat) // CHUNK))
        return pa.table({"part": pa.array(range(len(parts)), pa.int32()), "weights": pa.array(list(parts)),
                         "rows": pa.array([float(len(rows))] * len(parts))})
    return learn


def trained(texts: DataFrame, start: attention.Start, symbols: np.ndarray) -> np.ndarray:
    """Weights of the attention model after all rounds over the texts' windows."""
    weights = attention.pack(attention.first_weights())
    before = symbols[END_OF_TEXT]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, starts in id_blocks(batch[0]):
                rows = attention.training_windows(symbols[ids], starts, before).astype("<i2")
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["symbols"])

    # Two bytes an id; a text's last window may be shorter.
    number = texts.agg(F.sum(F.ceil(F.length("ids") / (2 * attention.WINDOW)))).first()[0]
    if not number:
        return weights
    rounds = len(RATES)
    shards = -(-number // (SHARD_WINDOWS * rounds))
    windows = written(texts.select("ids").mapInArrow(cut, "symbols binary").withColumn(
        "shard", F.pmod(F.xxhash64("symbols", F.monotonically_increasing_id()), F.lit(shards * rounds))), "windows")
    for turn, rate in enumerate(RATES):
        results = windows.filter(F.col("shard") % rounds == turn).groupBy("shard").applyInArrow(
            shard_step(weights, start, rate, turn), "part int, weights array<double>, rows double")
        means = results.groupBy("part").agg(vector_to_array(
            Summarizer.mean(array_to_vector("weights"), F.col("rows"))).alias("mean"))
        # A few windows may all fall to one round.
        weights = np.concatenate([np.array(r["mean"]) for r in means.orderBy("part").collect()] or [weights])
    return weights.astype(np.float32)


def model_scores(texts: DataFrame, flat: np.ndarray, start: attention.Start, symbols: np.ndarray, share: np.ndarray) -> DataFrame:
    """``texts`` without their ids but with ``score``, the model's log10 probability."""
    flat = flat.astype(np.float32)
    before = symbols[END_OF_TEXT]
    kept = [f for f in texts.schema if f.name not in ("ids", "rare")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = attention.unpack(flat)
        for batch in batches:
            for first, ids, starts in id_blocks(batch[0]):
                total = attention.log_probabilities(weights, start, symbols[ids], starts, before)
                total += np.add.reduceat(share[ids], starts)
                rows = batch.slice(first, len(starts))
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(total / math.log(10))],
                                                 names=[*rows.schema.names[1:], "score"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return texts.select("ids", *[f.name for f in kept]).mapInArrow(score, f"{schema}, score double")


def text_scores(docs: DataFrame, held_out: Column, ranks_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row.

    Both scores are log10 probabilities of the whole text and its end, learned
    from the rows that are not ``held_out`` (null counts as false).  Words of
    the base score are parted by white space, with A-Z lower-cased;
    ``n_known`` of a text's ``n_tokens`` occur in the ``train_tokens`` words
    learned from.  A null text is empty: its only word is its end.  Repeated
    rows are scored each.  Other columns are not read.  An empty table gives no
    rows; if every row is held out, all subwords are equally likely at first.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("string").alias("text"))
    counts = written(word_counts(docs.filter("not held_out")), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    scale = math.log10(total + 0.5 * (distinct + 1))
    top = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toPandas().sort_values("word")
    common = top["word"].to_numpy(np.int64)
    texts = read_texts(docs, common, np.log10(top["count"].to_numpy(np.float64) + 0.5), ranks_file)

    learned = texts.filter("not held_out")
    symbols, share = symbols_of(totals(learned, IDS, lambda ids, starts: ids))
    start = attention.successors(successor_counts(learned, symbols))
    scored = model_scores(texts, trained(learned, start, symbols), start, symbols, share)

    rare = texts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("count").alias("n_rare"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_score"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        "score")


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; those whose id has a CRC-32 of 1 modulo 5 are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return text_scores(read_table(spark, tables_dir, "documents"), held_out,
                       os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
