"""Removal of byte strings that repeat anywhere earlier in a corpus.

Every 100-byte string has an anchor: the place in it whose 24 bytes hash lowest.
Equal strings have equal anchors, so strings can be dealt out by anchor and
still meet their copies.  Neighbouring strings with one anchor form a unit.  A
unit that occurs earlier repeats as a whole, which settles the inside of long
repeats by one hash per unit.  Only where units with one anchor differ, at the
edges of repeats, are their texts compared, by suffix arrays.  An anchor with
very many such texts, as at the edge of a common passage, has its strings dealt
out one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.hashing import POWERS, mix, running_hash, span_hash, text_blocks
from tidelog.llm.tables import read_table, written

LENGTH = 100
ANCHOR_BYTES = 24
SHARD_TEXTS = 16_000  # texts that are sorted together, about 2 MB
ANCHOR_TEXTS = 2_000  # most texts of one anchor among them


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def anchor_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units of the texts in a block: text number, start, end, anchor hash, unit hash."""
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    running = running_hash(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    grams = span_hash(running, at, at + ANCHOR_BYTES)
    low = np.uint64(0xFFFFFFFF)
    anchors = (sliding_min((grams & ~low) | at.astype(np.uint64), LENGTH - ANCHOR_BYTES + 1) & low).astype(np.int64)
    owner = np.searchsorted(offsets, np.arange(starts), "right") - 1
    inside = np.arange(starts) + LENGTH <= offsets[owner + 1]
    new = np.ones(starts, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    last = np.append(np.flatnonzero(new), starts)
    last = np.minimum(last[np.searchsorted(last, first, "right")] - 1, offsets[owner[first] + 1] - LENGTH)
    end = last + LENGTH
    return owner[first], first, end, grams[anchors[first]].view(np.int64), span_hash(running, first, end).view(np.int64)


def merged_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans sorted by owner and start, with touching and overlapping ones joined."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    # Offsets keep each owner's ends below the next owner's starts.
    _, group = np.unique(owner, return_inverse=True)
    base = group * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + base)
    new = np.append(True, start[1:] + base[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
    return owner[new], start[new], reach[last] - base[last]


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            ids, parts = batch[0].to_numpy(zero_copy_only=False), []
            for row, _, data, offsets in text_blocks(batch[1]):
                owner, start, end, anchor, unit = anchor_units(data, offsets)
                parts.append((ids[row + owner], start - offsets[owner], end - offsets[owner], anchor, unit))
            if not parts:
                continue
            ids, start, end, anchor, unit = (np.concatenate(p) for p in zip(*parts))
            order = np.lexsort((start, ids, unit))
            ids, start, end, anchor, unit = (x[order] for x in (ids, start, end, anchor, unit))
            lead = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])[:len(unit)])
            lead = np.repeat(lead, np.diff(np.append(lead, len(unit))))
            again = np.arange(len(unit)) != lead
            # What a batch has seen earlier is settled here, so that copies are not gathered.
            later = again & ((ids != ids[lead]) | (start != start[lead]))
            spans = merged_spans(ids[later], start[later], end[later])
            alone = mix(spans[0].astype(np.uint64) * np.uint64(31) + spans[1].astype(np.uint64)).view(np.int64)
            kept = ~again
            columns = [np.concatenate(pair) for pair in zip(
                (ids[kept], start[kept], end[kept], anchor[kept]), (*spans, alone))]
            hashes = pa.concat_arrays([pa.array(unit[kept]), pa.nulls(len(alone), pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0].astype(np.int64)), *[pa.array(c.astype(np.int32)) for c in columns[1:3]],
                 pa.array(columns[3]), hashes], names=["doc_id", "start", "end", "anchor", "unit"])


def induce(text: np.ndarray, is_small: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """Suffix order induced from the order of the leftmost-smaller suffixes ``seeds``.

    Suffixes larger than their successor follow from those before them, letter
    by letter upwards, and smaller ones from those after them, downwards.  All
    suffixes that one letter settles at once are moved at once.
    """
    def pass_over(order: range, ready: list[list[np.ndarray]], last: list[np.ndarray], small: bool) -> list[list[np.ndarray]]:
        done: list[list[np.ndarray]] = [[] for _ in range(letters)]

        def hand_on(found: np.ndarray, letter: int) -> np.ndarray:
            before = found[found > 0] - 1
            before = before[is_small[before] == small]
            to = text[before]
            here = to == letter
            rest, to = before[~here], to[~here]
            by_letter = np.argsort(to, kind="stable")
            rest, to = rest[by_letter], to[by_letter]
            cuts = np.flatnonzero(to[1:] != to[:-1]) + 1
            if len(to):
                for part, target in zip(np.split(rest, cuts), to[np.append(0, cuts)]):
                    ready[target].append(part)
            return before[here]

        for letter in order:
            wave = np.concatenate(ready[letter]) if ready[letter] else seeds[:0]
            while len(wave):
                done[letter].append(wave)
                wave = hand_on(wave, letter)
            hand_on(last[letter], letter)
        return done

    none = seeds[:0]
    first = text[seeds]
    by_letter = [none] * letters
    for letter in np.unique(first):
        by_letter[letter] = seeds[first == letter]
    large = pass_over(range(letters), [[] for _ in range(letters)], by_letter, False)
    large = [np.concatenate(parts) if parts else none for parts in large]
    start = [[] for _ in range(letters)]
    start[0] = [np.array([len(text) - 1])]  # the closing letter has no successor to follow from
    small = pass_over(range(letters - 1, -1, -1), start, [part[::-1] for part in large], True)
    small = [np.concatenate(parts)[::-1] if parts else none for parts in small]
    return np.concatenate([part for pair in zip(large, small) for part in pair])


def suffix_array(text: np.ndarray, letters: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of at least their first LENGTH letters.

    The text ends with its only 0.  Leftmost-smaller substrings are sorted by
    inducing, numbered, and their numbers sorted by doubling until they cover
    LENGTH letters; the whole order is then induced from theirs.
    """
    rises = np.append(text[:-1] < text[1:], True)
    flat = np.append(text[:-1] == text[1:], False)
    decided = np.where(flat, len(text), np.arange(len(text)))
    is_small = rises[np.minimum.accumulate(decided[::-1])[::-1]]
    lows = np.flatnonzero(is_small[1:] & ~is_small[:-1]) + 1
    order = induce(text, is_small, lows, letters)
    number = np.full(len(text), -1)
    number[lows] = np.arange(len(lows))
    order = number[order]
    order = order[order >= 0]
    with np.errstate(over="ignore"):
        values = mix(text.astype(np.uint64) + np.uint64(1))
        ends = np.minimum(np.append(lows[1:], len(text) - 1) + 1, len(text))
        sums = _letter_spans(values, lows, ends)
    rank = np.empty(len(lows), np.int64)
    rank[order] = np.cumsum(np.append(0, sums[order[1:]] != sums[order[:-1]]))[:len(order)]
    step = 1
    while step * 2 < LENGTH and step < len(lows):  # a substring moves on by two letters at least
        after = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))[:len(rank)]
        order = np.lexsort((after, rank))
        changes = (rank[order[1:]] != rank[order[:-1]]) | (after[order[1:]] != after[order[:-1]])
        rank = rank.copy()
        rank[order] = np.cumsum(np.append(0, changes))
        step *= 2
    return induce(text, is_small, lows[np.argsort(rank, kind="stable")], letters)


def _letter_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    up, down = POWERS.upto(len(values) + 1)
    running = np.append(np.zeros(1, np.uint64), np.cumsum(values * up[:-1]))
    return mix((running[end] - running[start]) * down[start] + (end - start).astype(np.uint64))


def repeated_strings(texts: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans ``doc, start, end`` of the LENGTH-byte strings in ``texts`` that also start
    earlier; text k comes from document ``doc[k]``, byte ``start[k]``."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    letters = data.astype(np.int64) + 2
    letters[ends] = 1
    array = suffix_array(np.append(letters, 0), 258)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    array = array[array < len(data)]
    array = array[array + LENGTH <= ends[owner[array]]]
    with np.errstate(over="ignore"):
        strings = span_hash(running_hash(data), array, array + LENGTH)
    # Neighbours in the array with a common prefix of LENGTH are copies.
    group = np.cumsum(np.append(0, strings[1:] != strings[:-1]))[:len(array)]
    where = owner[array]
    at = array - (ends - sizes)[where] + start[where]
    order = np.lexsort((at, doc[where], group))
    group, at, of = group[order], at[order], doc[where][order]
    lead = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
    lead = np.repeat(lead, np.diff(np.append(lead, len(group))))
    later = (of != of[lead]) | (at != at[lead])
    return merged_spans(of[later], at[later], at[later] + LENGTH)


def _edge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch[0].to_pylist(), batch[1], batch[2].to_pylist()):
            data = text.as_buffer()
            rows += [(span["anchor"], doc, span["start"], data[span["start"]:span["end"]].to_pybytes()) for span in spans]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
            names=["anchor", "doc_id", "start", "edge"])


def _edge_repeats(table: pa.Table) -> pa.Table:
    doc, start = (table[name].to_numpy() for name in ("doc_id", "start"))
    doc, start, end = repeated_strings(table["edge"].to_pylist(), doc, start)
    return pa.table({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())})


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first place of each string in a batch, with its hash, and without one the spans that repeat within the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch["edge"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        counts = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        at = within + (np.cumsum(sizes) - sizes)[owner]
        with np.errstate(over="ignore"):
            strings = span_hash(running_hash(np.frombuffer(b"".join(texts), np.uint8)), at, at + LENGTH).view(np.int64)
        doc, start = batch["doc_id"].to_numpy()[owner], batch["start"].to_numpy()[owner] + within
        order = np.lexsort((start, doc, strings))
        strings, doc, start = strings[order], doc[order], start[order]
        first = np.append(True, strings[1:] != strings[:-1])
        lead = np.flatnonzero(first)[np.cumsum(first) - 1]
        later = (doc != doc[lead]) | (start != start[lead])
        spans = merged_spans(doc[later], start[later], start[later] + LENGTH)
        columns = [np.concatenate(pair) for pair in zip((doc[first], start[first], start[first] + LENGTH), spans)]
        hashes = pa.concat_arrays([pa.array(strings[first]), pa.nulls(len(spans[0]), pa.int64())])
        yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *[pa.array(c.astype(np.int32)) for c in columns[1:]], hashes],
                                         names=["doc_id", "start", "end", "string"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch[0].to_pylist(), batch[1], batch[2].to_pylist()):
            data = (text.as_py() or "").encode()
            sha, at, removed = hashlib.sha256(), 0, 0
            spans = np.array([(s["start"], s["end"]) for s in spans or ()], np.int64).reshape(-1, 2)
            _, start, end = merged_spans(np.zeros(len(spans), np.int64), spans[:, 0], spans[:, 1])
            for a, b in zip(start.tolist(), end.tolist()):
                sha.update(data[at:a])
                at, removed = b, removed + b - a
            sha.update(data[at:])
            rows.append((doc, len(data), removed, len(start), sha.hexdigest()))
        kinds = [*[pa.int64()] * 4, pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans ``doc_id, start, end`` of ``docs(doc_id, text)`` that cover every 100-byte
    string which also starts earlier; spans of one document may overlap."""
    by_unit, by_anchor = Window.partitionBy("anchor", "unit"), Window.partitionBy("anchor")
    here = F.struct("doc_id", "start")
    units = docs.mapInArrow(_units, "doc_id long, start int, end int, anchor long, unit long")
    again = F.col("unit").isNull() | (here > F.col("first"))
    # Units that were settled in their batch have an anchor value of their own.
    matched = written(units.withColumn("first", F.min(here).over(by_unit))
                      .withColumn("low", F.min("unit").over(by_anchor)).withColumn("high", F.max("unit").over(by_anchor))
                      .withColumn("again", again).filter("again or low < high")
                      .select("doc_id", "start", "end", "anchor", "again"), "matched_units")

    edges = (matched.filter("not again").groupBy("doc_id")
             .agg(F.collect_set(F.struct("anchor", "start", "end")).alias("spans")))
    texts = docs.filter("text is not null").hint("merge").join(edges, "doc_id").select("doc_id", "text", "spans")
    texts = written(texts.mapInArrow(_edge_texts, "anchor long, doc_id long, start int, edge binary"), "edge_texts")
    common = written(texts.groupBy("anchor").count().filter(F.col("count") > ANCHOR_TEXTS).select("anchor"), "common_anchors")
    strings = written(texts.join(common, "anchor", "left_semi").select("doc_id", "start", "edge")
                      .mapInArrow(_strings, "doc_id long, start int, end int, string long"), "edge_strings")
    copied = (strings.filter("string is not null").withColumn("first", F.min(here).over(Window.partitionBy("string")))
              .filter(here > F.col("first")).unionByName(strings.filter("string is null"), allowMissingColumns=True)
              .select("doc_id", "start", "end"))
    shards = texts.count() // SHARD_TEXTS + 1
    found = (texts.join(common, "anchor", "left_anti").select("anchor", "doc_id", "start", "edge").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
             .applyInArrow(_edge_repeats, "doc_id long, start int, end int"))
    return matched.filter("again").select("doc_id", "start", "end").unionByName(written(found.unionByName(copied), "edge_repeats"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Texts are UTF-8 bytes, null ones empty.  A byte goes if a 100-byte string
    over it also starts earlier: in a document of smaller id, or sooner in its own.
    Strings never cross documents and are judged on the text as it came.
    ``n_spans`` counts the removed runs.  Rows equal in id and text are one
    document and give equal rows.  Rows without an id neither lose bytes nor
    count as earlier.  Other columns are not read.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    spans = (repeated_spans(docs.filter("doc_id is not null")).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return docs.hint("merge").join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated strings of all documents."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
