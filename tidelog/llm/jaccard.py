"""Near-duplicate texts: an exact Jaccard join on word shingles.

Signatures follow PartEnum.  Sets are put into bands of similar size.  Each
band parts the shingle domain into so many parts that two sets of the wanted
similarity agree in several whole parts, and a set's signatures are the
hashes of its parts.  So similar sets share signatures, where sets that only
share a common passage share few, and the join never compares all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.components import components
from tidelog.llm.hashing import SPACES, mix, text_blocks, word_hashes
from tidelog.llm.tables import read_table, written

WORDS = 5
SIMILARITY = 0.8

# Two similar sets agree in at least AGREE parts, but for this chance (beside which 64-bit
# hashes err as often).
AGREE, MISSED = 3, 1e-9
STEP = np.uint64(0xD1342543DE82EF95)


@cache
def parts_of_band(largest: int, similarity: float = SIMILARITY) -> int:
    """How many parts the domain needs for sets of up to ``largest`` shingles.

    At worst one set holds all of the other, and the rest of the larger one
    spoils the parts it falls into.
    """
    spoilers = largest * (1 / similarity - 1)
    parts = AGREE + 5 + int(spoilers / 3)
    while True:
        agree = math.exp(-spoilers / parts) * (1 - math.exp(-similarity * largest / parts))
        few = sum(math.comb(parts, k) * agree**k * (1 - agree) ** (parts - k) for k in range(AGREE))
        if few <= MISSED:
            return parts
        parts += max(1, parts // 50)


@cache
def fewest_agreeing(size: int, band: int, similarity: float = SIMILARITY) -> int:
    """In how many parts of ``band`` a set of ``size`` shingles agrees with any similar one that it meets there, but for MISSED.

    Sets too large for the band meet only sets of the band there, whose size then limits how far the two differ.
    """
    if 2**band < 32:
        return 1
    size = min(size, 2 ** (band + 1) - 1)
    parts, spoilers = parts_of_band(2 ** (band + 1), similarity), size * (1 / similarity - 1)
    agree = math.exp(-spoilers / parts) * (1 - math.exp(-similarity * size / parts))
    fewer, count = 0.0, 0
    while True:
        fewer += math.exp(math.lgamma(parts + 1) - math.lgamma(count + 1) - math.lgamma(parts - count + 1)
                          + count * math.log(agree) + (parts - count) * math.log1p(-agree))
        if fewer > MISSED:
            return max(1, count)
        count += 1


BANDS: dict[int, int] = {}


def band_signatures(hashes: np.ndarray, band: int, similarity: float) -> np.ndarray:
    """Signatures of a sorted set in a band: the hash of each part that is not empty."""
    if band not in BANDS:
        # Sets this small get parts of about one shingle, so that they agree in most of them.
        BANDS[band] = parts_of_band(2 ** (band + 1), similarity) if 2**band >= 32 else 256
    part = (hashes >> np.uint64(32)) * np.uint64(BANDS[band]) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    return mix(np.add.reduceat(mix(hashes), starts) + (part[starts] + np.uint64(band << 32)) * STEP)


def signatures(hashes: np.ndarray, similarity: float = SIMILARITY) -> dict[int, np.ndarray]:
    """All signatures of a sorted set by band: its own band's, and those of the
    band below if a similar set can lie there."""
    band = len(hashes).bit_length() - 1
    found = {band: band_signatures(hashes, band, similarity)}
    if band and math.ceil(similarity * len(hashes)) < 2**band:
        found[band - 1] = band_signatures(hashes, band - 1, similarity)
    return found


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (none for a text without words)."""
    for _, _, data, offsets in text_blocks(texts):
        hashes, first = word_hashes(data, offsets, SPACES)
        shingles = hashes[:max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            shingles = shingles * STEP + hashes[k:k + len(shingles)]
        shingles = mix(shingles)
        for a, b in zip(first, first[1:]):
            if b - a >= words:
                yield np.unique(shingles[a:b - words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = (whole + h) * STEP
                yield mix(np.array([whole]))
            else:
                yield hashes[:0]


def set_key(hashes: np.ndarray) -> int:
    total = np.add.reduce(mix(hashes ^ STEP), keepdims=True) + np.uint64(len(hashes))
    return int(mix(total).view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            found = [(len(s), set_key(s)) for s in shingle_sets(batch[1])]
            sizes, keys = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                                             names=["doc_id", "n_shingles", "set_key"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: set[int] = set()
    with np.errstate(over="ignore"):
        for batch in batches:
            found, bands, keys = [], [], []
            for hashes in shingle_sets(batch[0]):
                key = set_key(hashes)
                # A set signs once per task, however many copies of its text there are.
                if len(hashes) and key not in done:
                    done.add(key)
                    for band, signed in signatures(hashes).items():
                        found.append(signed)
                        bands.append(band)
                        keys.append(key)
            if found:
                counts = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(bands, np.int32), counts)),
                     pa.array(np.repeat(np.array(keys, np.int64), counts))], names=["signature", "band", "set_key"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            # Where several texts share an id, only one of them is the wanted set.
            found = [(key, s.tobytes()) for key, s in zip(batch[0].to_pylist(), shingle_sets(batch[1])) if set_key(s) == key]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for key, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())],
                names=["set_key", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch[2], batch[3]):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= round(100 * SIMILARITY) * (len(a) + len(b) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to look up of each set to find its partners, with how many of the rarest features suffice.

    Without a hub these are the set's shingles: of a partner it shares at
    least SIMILARITY of its own, so one lies among the rarest others and one more.

    With a hub these are the shingles that only one of set and hub has.  Sets
    that differ from each other less than from the hub share differences.
    Say ``x`` differs from the hub in ``d``.  If its partner is no near-copy of the
    hub, they share more than ``(d + c * (len(hub) - len(x))) / 2`` of them, with
    ``c = (1 - SIMILARITY) / (1 + SIMILARITY)``; any partner shares ``d`` less what
    similar sets may differ in.  ``apart`` and ``any`` are the two numbers.
    """
    like = round(100 * SIMILARITY)
    for batch in batches:
        found, rows = [], []
        for x, hub, linked in zip(batch["shingles"], batch["of_hub"], batch["linked"].to_pylist()):
            x = np.frombuffer(x.as_buffer(), np.uint64)
            if hub.is_valid:
                hub = np.frombuffer(hub.as_buffer(), np.uint64)
                features = np.setxor1d(x, hub, assume_unique=True)
                size = len(features)
                common = ((100 + like) * size + (100 - like) * (len(hub) - len(x))) // (2 * (100 + like)) + 1
                apart = size - max(1, common) + 1
                most = apart if linked else max(apart, size - max(1, size - len(x) * (100 - like) // like) + 1)
            else:
                features, size = x, len(x)
                apart = most = size - -(-like * size // 100) + 1
            found.append(features)
            rows.append((size, apart, most))
        if found:
            of = np.repeat(np.arange(len(found)), [len(f) for f in found])
            size, apart, most = np.array(rows, np.int32)[of].T
            yield pa.RecordBatch.from_arrays(
                [batch["family"].take(pa.array(of)), pa.array(np.concatenate(found).view(np.int64)),
                 batch["set_key"].take(pa.array(of)), batch["linked"].take(pa.array(of)),
                 *(pa.array(np.ascontiguousarray(c)) for c in (size, apart, most))],
                names=["family", "feature", "set_key", "linked", "size", "apart", "any"])


def partners(apart: DataFrame, contents: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that may be similar among ``apart(set_key, component, home, linked, n)``, whose components differ.

    Sets with the same ``home``, a hub that each was compared with, meet by
    their differences from it, and others by their shingles.  A set is looked
    up by its rarest features only, so what a large group has in common makes no pairs.
    """
    whole = (apart.join(contents, "set_key")
             .select(F.lit(None).cast("long").alias("family"), "set_key", F.lit(False).alias("linked"), "shingles",
                     F.lit(None).cast("binary").alias("of_hub")))
    families = apart.groupBy("home").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    changes = (apart.filter("set_key <> home").join(families, "home").join(contents, "set_key")
               .join(contents.toDF("home", "of_hub"), "home")
               .select(F.col("home").alias("family"), "set_key", "linked", "shingles", "of_hub"))
    kinds = "family long, feature long, set_key long, linked boolean, size int, apart int, any int"
    features = written(whole.unionByName(changes).mapInArrow(_features, kinds), "features")

    # Features of one set alone come first in its order and match nothing.
    features = features.withColumn("family", F.coalesce("family", F.lit(0)))
    frequent = features.groupBy("family", "feature").agg(F.count("*").alias("sharers")).filter("sharers > 1")
    of_set = Window.partitionBy("family", "set_key")
    place = (F.col("size") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("sharers", "feature")))
    group = Window.partitionBy("family", "feature")
    rare = (features.join(frequent, ["family", "feature"]).withColumn("place", place).filter("place <= any")
            .select("family", "feature", "set_key", "linked", (F.col("place") <= F.col("apart")).alias("early"))
            .join(apart.select("set_key", "component", "home", "n"), "set_key")
            .withColumn("low", F.min("component").over(group)).withColumn("high", F.max("component").over(group))
            .filter("low < high").drop("low", "high"))
    rare = written(rare, "rare_features")
    x, y = rare.alias("x"), rare.alias("y")
    like = round(100 * SIMILARITY)
    return (x.join(y, (F.col("x.family") == F.col("y.family")) & (F.col("x.feature") == F.col("y.feature"))
                   & F.expr(f"""x.set_key < y.set_key and x.component <> y.component
                       and 100 * least(x.n, y.n) >= {like} * greatest(x.n, y.n)
                       and (x.family <> 0 or x.home <> y.home)
                       and (x.early and y.early or x.linked or y.linked)"""))
            .select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).distinct())


def similar_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose whole shingle sets, in ``contents(set_key, shingles)``, are similar."""
    both = (pairs.join(contents.toDF("a", "of_a"), "a").join(contents.toDF("b", "of_b"), "b")
            .select("a", "b", "of_a", "of_b"))
    return both.mapInArrow(_similar, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``.

    Words are runs of characters other than space and tab to carriage return,
    with A-Z in lower case; a set holds a text's distinct five-word shingles,
    or its whole sequence if it has fewer words.  Two documents link when their
    sets' intersection is at least 0.8 of their union.  ``component_id`` is the
    smallest id that links reach.  A null text or one without words has an
    empty set, which links with nothing.  Every row gives a row, so repeated
    rows repeat.  A text that stands only under null ids links with equal sets
    alone, and its component is null.  Other columns are not read.

    First each set is compared with the hub of each of its signatures: the set
    that shares most, as the text does that others were copied from.  That
    joins large groups of near-copies by one pair per copy and hub.  Sets that
    are then still apart from others of their signatures are compared with
    those that share one of their rarest features (see ``partners``).
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = written(docs.mapInArrow(_sets, "doc_id long, n_shingles long, set_key long"), "shingle_sets")
    signed = docs.select("text").mapInArrow(_signatures, "signature long, band int, set_key long")
    group = Window.partitionBy("signature")
    shared = written(signed.withColumn("least", F.min("set_key").over(group))
                     .withColumn("most", F.max("set_key").over(group)).withColumn("sharers", F.count("*").over(group))
                     .filter("least < most").select("signature", "band", "set_key", "sharers"), "shared_signatures")

    # A set that agrees with others in too few parts of each band, as by a common passage, has no partner.
    parts = (shared.distinct().groupBy("set_key", "band")
             .agg(F.count("*").alias("parts"), F.sum("sharers").alias("weight")))
    first = sets.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
    needed = F.udf(fewest_agreeing, "int")  # once per set and band, not per pair
    candidates = written(first.join(parts, "set_key").withColumn("needed", needed("n", "band"))
                         .groupBy("set_key", "doc_id", "n")
                         .agg(F.max_by("needed", "band").alias("needed"), F.sum("weight").alias("weight"),
                              F.max(F.col("parts") >= F.col("needed")).alias("enough"))
                         .filter("enough").drop("enough"), "candidate_sets")
    shared = shared.select("signature", "set_key").distinct().join(candidates.select("set_key", "weight"), "set_key")
    # One shuffle of the texts at any size, so that the plan does not change with the data.
    texts = docs.hint("merge").join(candidates.select("doc_id", "set_key"), "doc_id").select("set_key", "text")
    contents = written(texts.mapInArrow(_contents, "set_key long, shingles binary"), "shingles")

    hub = F.max(F.struct("weight", "set_key")).over(group)["set_key"]
    stars = (shared.withColumn("hub", hub).filter("set_key <> hub")
             .groupBy(F.col("set_key").alias("a"), F.col("hub").alias("b")).agg(F.countDistinct("signature").alias("parts")))
    of_a, of_b = (candidates.select(F.col("set_key").alias(k), F.struct("n", "needed", "weight").alias(f"of_{k}")) for k in "ab")
    like = round(100 * SIMILARITY)
    stars = written(stars.join(of_a, "a").join(of_b, "b").filter("parts >= least(of_a.needed, of_b.needed)")
                    .filter(f"100 * least(of_a.n, of_b.n) >= {like} * greatest(of_a.n, of_b.n)")
                    .select("a", "b", F.col("of_b.weight").alias("weight")), "star_pairs")
    links = written(similar_pairs(stars.select("a", "b"), contents), "star_links")
    found = components(links, "star_components")

    placed = (shared.select("signature", "set_key").join(found.toDF("set_key", "component"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    apart = (placed.withColumn("low", F.min("component").over(group)).withColumn("high", F.max("component").over(group))
             .filter("low < high").select("set_key", "component").distinct())
    homes = (stars.join(links.withColumn("linked", F.lit(True)), ["a", "b"], "left").groupBy(F.col("a").alias("set_key"))
             .agg(F.max(F.struct("weight", F.col("b").alias("home"), F.coalesce("linked", F.lit(False)).alias("linked"))).alias("of")))
    apart = written(apart.join(homes, "set_key", "left").join(candidates.select("set_key", "n"), "set_key")
                    .select("set_key", "component", F.coalesce("of.home", "set_key").alias("home"),
                            F.coalesce("of.linked", F.lit(False)).alias("linked"), "n"), "apart")
    rest = written(partners(apart, contents), "rest_pairs")
    found = components(links.unionByName(similar_pairs(rest, contents)), "components")

    firsts = sets.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    placed = (firsts.join(found.toDF("set_key", "component"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "component").select("set_key", "component_id")
    return (sets.join(named, (sets["set_key"] == named["set_key"]) & (sets["n_shingles"] > 0), "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each group of near-copies: that of the smallest id."""
    dropped = written(near_copies(docs, id_col, text_col).filter("doc_id <> component_id")
                      .select(F.col("doc_id").alias("_dropped")).distinct(), "dropped_near_copies")
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return near_copies(read_table(spark, tables_dir, "documents"))
