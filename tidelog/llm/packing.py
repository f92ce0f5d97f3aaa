"""Packing documents into fixed-length training sequences.

Documents are tokenized once into a written table of pieces.  How well they
can be packed depends only on how many pieces there are of each length, and
there are at most ``capacity`` lengths, so the packing is planned on that
small histogram by bin completion: take the largest piece left, enumerate the
undominated ways to fill the rest of its sequence, and repeat the chosen
filling for as long as pieces of its lengths last.  Each piece then finds its
place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, written

CAPACITY = 1024
END_OF_DOCUMENT = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's special token; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
# How the vocabulary's texts are cut before pairs are merged.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Fillings looked at for one largest piece, and steps of the whole search.
FILLINGS, SEARCH_STEPS = 64, 20_000

Pattern = tuple[tuple[int, ...], int]


@lru_cache(maxsize=1)
def encoder(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of each document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids and then ``end``.  One longer than ``capacity`` is
    cut into pieces of ``capacity`` ids, of which the first may be shorter.
    The name of the vocabulary's special token in a text is that token.  ``task`` and ``nth``
    tell a piece from the others of its length.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoder(ranks_file).encode, allowed_special={END_OF_TEXT})
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch[0].to_pylist(), batch[1]):
                ids = np.array([*encode(text.as_py() or ""), end], "<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[a:b]), task, seen[b - a]))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long")


def fillings(left: Counter, room: int, limit: int = FILLINGS) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room`` with the lengths in ``left``, least waste first.

    A filling is dominated if a length left out could stand in for one or two
    of its pieces and waste less: the other filling can do all it can.
    """
    sizes = sorted((s for s, n in left.items() if n and s <= room), reverse=True)
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = 0

    def extend(at: int, room: int, chosen: tuple[int, ...]) -> bool:
        nonlocal steps
        steps += 1
        while at < len(sizes) and sizes[at] > room:
            at += 1
        if at == len(sizes):
            used = Counter(chosen)
            parts = {*chosen, *(a + b for i, a in enumerate(chosen) for b in chosen[i + 1:])}
            if not room or not any(p < s <= p + room for p in parts for s in sizes if used[s] < left[s]):
                found.append((room, chosen))
            return not room or steps > limit
        for i in range(at, len(sizes)):
            size = sizes[i]
            if chosen.count(size) < left[size] and extend(i, room - size, (*chosen, size)):
                return True
        # No piece fits any more because those that would are used up.
        if all(chosen.count(s) >= left[s] for s in sizes[at:]):
            found.append((room, chosen))
        return steps > limit

    extend(0, room, ())
    return [chosen for _, chosen in sorted(found, key=lambda f: (f[0], len(f[1])))] or [()]


def best_fit(counts: Counter, capacity: int) -> list[Pattern]:
    """The packing that always takes the filling with the least waste."""
    left, patterns = Counter({s: n for s, n in counts.items() if n}), []
    while left:
        largest = max(left)
        left[largest] -= 1
        pattern = (largest, *fillings(left, capacity - largest)[0])
        left[largest] += 1
        times = min(left[s] // n for s, n in Counter(pattern).items())
        patterns.append((pattern, times))
        for s in pattern:
            left[s] -= times
        left = +left
    return patterns


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY,
                   steps: int = SEARCH_STEPS) -> list[Pattern]:
    """Patterns of lengths, each with how many sequences follow it.

    Branch and bound over the fillings around the largest piece.  The best-fit
    packing is the first incumbent; a branch ends when its sequences so far
    and the least number the rest can need, all waste gone, do not beat it.
    The search stops at the proven optimum or after ``steps`` steps, with the
    best packing found.
    """
    counts = Counter({int(s): int(n) for s, n in counts.items() if n})
    total = sum(s * n for s, n in counts.items())
    best = best_fit(counts, capacity)
    fewest, bound = sum(n for _, n in best), -(-total // capacity)
    stack = [(counts, 0, total, None)] if fewest > bound else []
    while stack and steps > 0 and fewest > bound:
        steps -= 1
        left, used, rest, chain = stack.pop()
        if used + -(-rest // capacity) >= fewest:
            continue
        if not left:
            best, fewest = [], used
            while chain:
                pattern, times, chain = chain
                best.append((pattern, times))
            continue
        largest = max(left)
        others = left - Counter([largest])
        steps -= len(left) // 32
        for filling in reversed(fillings(others, capacity - largest)[:4]):
            pattern = (largest, *filling)
            times = min(left[s] // n for s, n in Counter(pattern).items())
            after = left - Counter({s: n * times for s, n in Counter(pattern).items()})
            stack.append((after, used + times, rest - times * sum(pattern), (pattern, times, chain)))
    return best


def places(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """For each length and run of ranks: the first sequence, how many pieces of
    the length each sequence takes, and the offset of the first of them."""
    runs, ranks, sequence = [], Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for size, n in sorted(Counter(pattern).items(), reverse=True):
            runs.append((size, ranks[size], sequence, n, offset))
            ranks[size] += n * times
            offset += n * size
        sequence += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "each", "offset"), columns))


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of ``token_pieces`` with their ``sequence_id`` and ``offset``.

    Null and empty texts are a document of one id.  Every row is packed, so a
    repeated row is packed as often as it stands there, and a null id stays
    null.  Other columns are not read.  An empty table gives no pieces.
    """
    pieces = written(token_pieces(docs, ranks_file, capacity, end, id_col, text_col), "token_pieces")
    per_task = pieces.groupBy("length", "task").count()
    # At most ``capacity`` rows, whatever the number of documents.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    at = places(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys = (at["length"] << 48) + at["rank"]
        run = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        nth = rank.to_numpy() - at["rank"][run]
        return pd.DataFrame({"sequence_id": at["sequence"][run] + nth // at["each"][run],
                             "offset": at["offset"][run] + nth % at["each"][run] * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    return (ranked.withColumn("at", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as the search finds."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
