"""Near-duplicate vectors by small-world graphs, one per shard.

Vectors of one label are dealt into shards of bounded size.  Each shard gets a
hierarchical navigable small-world graph, and every shard's vectors are looked
up in every graph of their label.  A beam that comes back full of links is
widened for that vector, and an audit against a full comparison widens all beams
of a lookup until hardly a link is missed.  Links are confirmed by cosine in
double precision, counted, and joined into components.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.components import components
from tidelog.llm.tables import read_table, written

SIMILARITY = 0.98
SHARD_ROWS = 4096
NEIGHBOURS = 12  # per node and layer; twice as many in the lowest
BEAM, WIDEST_BEAM = 24, 192
AUDITED, PROBED, RECALL = 64, 256, 0.999
BATCH = 128


@dataclass
class Graph:
    """Unit vectors and, per layer, each node's neighbours (-1: none); node 0 is in all layers."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def beam_search(graph: Graph, layer: int, queries: np.ndarray, entries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, and their cosines, best first."""
    neighbours, rows = graph.layers[layer], np.arange(len(queries))
    entries = np.sort(entries, 1)
    seen = np.zeros((len(queries), len(graph.vectors) + 1), bool)
    seen[:, -1] = True  # neighbour -1
    seen[rows[:, None], entries] = True
    nodes = np.full((len(queries), beam), -1)
    scores = np.full((len(queries), beam), -np.inf)
    width = min(beam, entries.shape[1])
    nodes[:, :width] = entries[:, :width]
    scores[:, :width] = np.einsum("qed,qd->qe", graph.vectors[entries[:, :width]], queries)
    nodes[:, 1:width][entries[:, 1:width] == entries[:, :width - 1]] = -1  # each entry once
    scores[nodes < 0] = -np.inf
    open_ = nodes >= 0
    while True:
        best = np.where(open_, scores, -np.inf).argmax(1)
        active = np.flatnonzero(open_[rows, best])
        if not len(active):
            break
        open_[active, best[active]] = False
        near = neighbours[nodes[active, best[active]]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        found = np.where(fresh, np.einsum("qed,qd->qe", graph.vectors[near], queries[active]), -np.inf)
        all_scores = np.concatenate((scores[active], found), 1)
        keep = np.argpartition(-all_scores, beam - 1, 1)[:, :beam]
        scores[active] = np.take_along_axis(all_scores, keep, 1)
        nodes[active] = np.take_along_axis(np.concatenate((nodes[active], near), 1), keep, 1)
        open_[active] = np.take_along_axis(np.concatenate((open_[active], fresh), 1), keep, 1) & (scores[active] > -np.inf)
    order = np.argsort(-scores, 1)
    return np.take_along_axis(np.where(scores > -np.inf, nodes, -1), order, 1), np.take_along_axis(scores, order, 1)


def spread(graph: Graph, nodes: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of each row's nodes, none nearer to a chosen one than to the query,
    so that links also lead out of a dense group; then the nearest of the rest."""
    vectors = graph.vectors[nodes]
    between = np.einsum("qad,qbd->qab", vectors, vectors)
    chosen = np.zeros(nodes.shape, bool)
    for at in range(nodes.shape[1]):
        nearer = (between[:, at] > scores[:, at, None]) & chosen
        chosen[:, at] = (nodes[:, at] >= 0) & ~nearer.any(1) & (chosen.sum(1) < count)
    rank = np.argsort(~chosen, 1, kind="stable")[:, :count]
    return np.take_along_axis(nodes, rank, 1)


def build_graph(vectors: np.ndarray, seed: int = 1) -> Graph:
    """Insert vectors in batches: find each one's neighbours from the top layer down, then link both ways."""
    count = len(vectors)
    heights = np.floor(-np.log(np.random.default_rng(seed).uniform(1e-9, 1, count)) / np.log(NEIGHBOURS)).astype(int)
    heights[0] = heights.max(initial=0)
    width = [2 * NEIGHBOURS if layer == 0 else NEIGHBOURS for layer in range(heights.max(initial=0) + 1)]
    graph = Graph(vectors, [np.full((count, w), -1) for w in width])
    for first in range(1, count, BATCH):
        new = np.arange(first, min(first + BATCH, count))
        entries = np.zeros((len(new), 1), int)
        for layer in range(len(width) - 1, -1, -1):
            nodes, scores = beam_search(graph, layer, vectors[new], entries, 2 * NEIGHBOURS)
            entries = np.where(nodes >= 0, nodes, 0)[:, :4]
            here = np.flatnonzero(heights[new] >= layer)
            # The batch's own members are not in the graph yet.
            among = np.where(here[None, :] < here[:, None], vectors[new[here]] @ vectors[new[here]].T, -np.inf)
            nodes = np.concatenate((nodes[here], np.where(among > -np.inf, new[here][None, :], -1)), 1)
            scores = np.concatenate((scores[here], among), 1)
            order = np.argsort(-scores, 1)[:, :3 * NEIGHBOURS]
            nodes, scores = np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
            chosen = spread(graph, nodes, scores, NEIGHBOURS)
            table = graph.layers[layer]
            table[new[here], :chosen.shape[1]] = chosen
            for node, its in zip(new[here], chosen):
                for other in its[its >= 0]:
                    free = np.flatnonzero(table[other] < 0)
                    if len(free):
                        table[other, free[0]] = node
                        continue
                    full = np.append(table[other], node)
                    near = vectors[full] @ vectors[other]
                    order = np.argsort(-near)
                    kept = spread(graph, full[order][None], near[order][None], len(full) - 1)[0]
                    table[other] = kept
    return graph


def look_up(graph: Graph, queries: np.ndarray, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For batches of queries, which query links to which node."""
    for first in range(0, len(queries), BATCH):
        rows = np.arange(first, min(first + BATCH, len(queries)))
        width = beam
        while len(rows):
            entries = np.zeros((len(rows), 1), int)
            for layer in range(len(graph.layers) - 1, 0, -1):
                nodes, _ = beam_search(graph, layer, queries[rows], entries, 4)
                entries = np.where(nodes >= 0, nodes, 0)
            nodes, scores = beam_search(graph, 0, queries[rows], entries, width)
            linked = scores >= SIMILARITY
            full = linked.all(1)
            at, which = np.nonzero(linked & ~full[:, None])
            yield rows[at], nodes[at, which]
            rows, width = rows[full], 2 * width
            if width > WIDEST_BEAM and len(rows):
                # A group this dense is compared with the whole shard, which is bounded.
                at, node = np.nonzero(queries[rows] @ graph.vectors.T >= SIMILARITY)
                yield rows[at], node
                break


def probes(graph: Graph, queries: np.ndarray) -> np.ndarray:
    """Queries for an audit: some of ``queries``, and shifted copies of the graph's own
    vectors, so that there are always links to find, also where links are rare."""
    own = graph.vectors[np.linspace(0, len(graph.vectors) - 1, min(PROBED, len(graph.vectors))).astype(int)]
    aside = np.random.default_rng(len(own)).standard_normal(own.shape)
    aside -= (aside * own).sum(1, keepdims=True) * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    near = (1 + SIMILARITY) / 2
    shifted = near * own + np.sqrt(1 - near ** 2) * aside
    return np.concatenate((queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)], shifted))


def links_between(graph: Graph, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked (query, node) pairs, with beams widened until the audit passes.

    The audit weighs every probe alike, whether it has one link or thousands,
    so that a dense group cannot hide the missed links of others.
    """
    audited = probes(graph, queries)
    expected = (audited @ graph.vectors.T >= SIMILARITY).sum(1)
    linked, beam = expected > 0, BEAM
    while beam <= WIDEST_BEAM:
        found = np.bincount(np.concatenate([q for q, _ in look_up(graph, audited, beam)]).astype(int), minlength=len(audited))
        if not linked.any() or (found[linked] / expected[linked]).mean() >= RECALL:
            break
        beam *= 2
    if beam > WIDEST_BEAM:
        return np.nonzero(queries @ graph.vectors.T >= SIMILARITY)
    found = list(look_up(graph, queries, beam))
    return np.concatenate([q for q, _ in found]), np.concatenate([n for _, n in found])


def local_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest node that each of ``count`` nodes reaches by links a-b."""
    root = np.arange(count)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return pd.DataFrame({"label": rows["label"].iloc[:1], "size": len(vectors[0]), "shard": rows["shard"].iloc[:1],
                         "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "graph": [pickle.dumps(build_graph(vectors))]})


def _link(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in pairs:
        for row in frame.itertuples():
            ids, other_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.other_ids, np.int64)
            graph, same = pickle.loads(row.other_graph), row.shard == row.other_shard
            a, b = links_between(graph, graph.vectors if same else pickle.loads(row.graph).vectors)
            if same:
                a, b, nodes = np.minimum(a, b), np.maximum(a, b), ids
            else:
                b, nodes = b + len(ids), np.concatenate((ids, other_ids))
            # A search may meet a node by two ways; a link counts once.
            a, b = np.unique(np.stack((a, b))[:, a != b], axis=1)
            links = np.bincount(np.concatenate((a, b)).astype(int), minlength=len(nodes))
            linked = np.flatnonzero(links)
            roots = local_roots(a, b, len(nodes))
            yield pd.DataFrame({"vec_id": nodes[linked], "links": links[linked], "root": nodes[roots[linked]]})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Per vector ``vec_id, n_links, component_id, kept``.

    Vectors link when their labels are equal and their cosine is at least 0.98.
    A null label, or a vector that is null, empty or zero or holds null or
    non-finite numbers, links with nothing, as do vectors of unequal length and
    rows without an id.  Rows equal in id, label and vector are one vector.
    ``component_id`` is the smallest id that links reach, and ``kept`` marks
    the vectors that have it.  Other columns are not read.  An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"),
                          F.col(label_col).alias("label")).distinct()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                         & F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    shards = usable.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_ROWS * 1.2).alias("shards"))
    dealt = usable.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")))
    kind = usable.schema["label"].dataType.simpleString()
    graphs = written(dealt.groupBy("label", "size", "shard").applyInPandas(
        _shard, f"label {kind}, size int, shard long, ids binary, graph binary"), "vector_graphs")
    others = graphs.toDF("label", "size", "other_shard", "other_ids", "other_graph")
    pairs = graphs.join(others, ["label", "size"]).filter("shard <= other_shard")
    pairs = pairs.withColumn("graph", F.when(F.col("shard") < F.col("other_shard"), F.col("graph")))
    found = written(pairs.repartition("label", "shard", "other_shard").mapInPandas(
        _link, "vec_id long, links long, root long"), "vector_links")

    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), "vector_components")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
