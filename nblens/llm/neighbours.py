"""Approximate nearest neighbours by inner product, with a navigable small-world graph per shard.

Distinct vectors are spread over shards.  In each, a hierarchy of graphs is built, every layer
over a sixteenth of the nodes below it (near the top, a quarter), and stored as flat arrays of
neighbours.  Every shard is searched for all queries, block by block, and the shards' results are
merged.  Building and searching both follow many nodes or queries through the graph at once.

A further coordinate gives all vectors of a shard the same length, which makes the largest inner
product the smallest angle and so keeps long vectors from hiding the rest of the graph.  Shards hold
vectors of similar magnitude, each on its own scale, so that this coordinate never drowns the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nblens.sources.store import stored

SHARD_ROWS = 16_384
LINKS = 24
BEAM = 64
BLOCK = 512
# So many queries travel together with one copy of a shard's graph.
QUERY_ROWS = 8192
# The largest components within a shard differ by a factor below two to this power.
BAND_BITS = 6
LAYER_SHARE = 16
FIRST_BLOCK_SHARE = 4


class Graph(NamedTuple):
    """Layers from the top down: nodes in order of insertion, and per node its neighbours, -1 for none."""

    layers: list[tuple[np.ndarray, np.ndarray]]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int
         ) -> tuple[np.ndarray, np.ndarray]:
    """Beam search of one layer for many queries at once; -1 fills up short results."""
    n = len(queries)
    rows = np.arange(n)
    ids = np.full((n, beam), -1, dtype=np.int64)
    scores = np.full((n, beam), -np.inf, dtype=np.float32)
    ids[:, 0], scores[:, 0] = entry, np.einsum("qd,qd->q", vectors[entry], queries)
    open_ = np.zeros((n, beam), dtype=bool)
    open_[:, 0] = True
    seen = np.zeros((n, len(vectors) + 1), dtype=bool)  # the last column is for missing neighbours
    seen[:, -1] = True
    seen[rows, entry] = True
    while len(rows):
        at = np.where(open_[rows], scores[rows], -np.inf).argmax(axis=1)
        live = open_[rows, at]
        rows, at = rows[live], at[live]
        if not len(rows):
            break
        open_[rows, at] = False
        near = links[ids[rows, at]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        found = np.where(new, np.einsum("qmd,qd->qm", vectors[near], queries[rows]), -np.inf)
        both = np.concatenate([scores[rows], found], axis=1)
        order = np.argpartition(-both, beam - 1, axis=1)[:, :beam]
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near], axis=1), order, 1)
        scores[rows] = np.take_along_axis(both, order, 1)
        still = np.concatenate([open_[rows], new], axis=1)
        open_[rows] = np.take_along_axis(still, order, 1)
    return _best(np.where(np.isfinite(scores), ids, -1), scores, beam)


def _spread_out(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, links: int) -> np.ndarray:
    """Of each node's candidates, nearest first, those nearer to the node than to any already chosen."""
    near = vectors[ids]
    between = near @ near.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, dtype=bool)
    for k in range(ids.shape[1]):
        hidden = (chosen[:, :k] & (between[:, k, :k] > scores[:, k, None])).any(axis=1)
        chosen[:, k] = (ids[:, k] >= 0) & ~hidden & (chosen.sum(axis=1) < links)
    # Free places go to the nearest of the others, so that no node is left with few links.
    order = np.argsort(~chosen * 2 + (ids < 0), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(ids, order, 1)


def _connect(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> None:
    """Set the links of new ``nodes``, and link back, each node keeping its nearest."""
    width = near.shape[1]
    links[nodes, :width] = near
    new, old = near.ravel(), np.repeat(nodes, width)
    new, old = new[new >= 0], old[new >= 0]
    touched = np.unique(new)
    known = links[touched]
    source = np.concatenate([new, np.repeat(touched, known.shape[1])])
    target = np.concatenate([old, known.ravel()])
    source, target = source[target >= 0], target[target >= 0]
    pairs = np.unique(source * len(vectors) + target)
    source, target = np.divmod(pairs, len(vectors))
    score = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-score, source))
    source, target = source[order], target[order]
    first = np.flatnonzero(np.append(True, source[1:] != source[:-1]))
    rank = np.arange(len(source)) - np.repeat(first, np.diff(np.append(first, len(source))))
    keep = rank < links.shape[1]
    links[touched] = -1
    links[source[keep], rank[keep]] = target[keep]


def build(vectors: np.ndarray, seed: int = 7) -> Graph:
    """The graph of a shard; each layer begins with the nodes of the one above."""
    n = len(vectors)
    shuffled = np.random.default_rng(seed).permutation(n)
    sizes = [n]
    # All nodes of the top layer see each other.  Below it, a cluster of more than BEAM nodes in the
    # first block has no links to others, so enough of that block is in the layer above to lead there.
    while sizes[-1] > BEAM:
        sizes.append(max(sizes[-1] // LAYER_SHARE, min(sizes[-1], BLOCK) // FIRST_BLOCK_SHARE))
    layers: list[tuple[np.ndarray, np.ndarray]] = []
    for size in reversed(sizes):
        nodes, links, at = shuffled[:size], np.full((n, 2 * LINKS), -1, dtype=np.int64), 0
        while at < size:
            own = nodes[at:at + BLOCK]
            # Nodes of one block meet each other directly, and older ones through the graph.
            scores = vectors[own] @ vectors[own].T
            np.fill_diagonal(scores, -np.inf)
            ids = np.broadcast_to(own, scores.shape)
            if at:
                entry = descend(vectors, layers, vectors[own]) if layers else np.full(len(own), nodes[0])
                older = walk(vectors, links, vectors[own], entry, BEAM)
                ids, scores = np.concatenate([ids, older[0]], axis=1), np.concatenate([scores, older[1]], axis=1)
            ids, scores = _best(ids, scores, BEAM)
            ids = np.where(np.isfinite(scores), ids, -1)
            _connect(vectors, links, own, _spread_out(vectors, ids, scores, LINKS))
            at += BLOCK
        layers.append((nodes, links))
    return Graph(layers)


def descend(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> np.ndarray:
    """The node at which each query enters the layer below ``layers``."""
    entry = np.full(len(queries), layers[0][0][0])
    for _, links in layers:
        entry = walk(vectors, links, queries, entry, 8)[0][:, 0]
    return entry


def search(vectors: np.ndarray, graph: Graph, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nodes nearest to each query that the graph leads to."""
    above = graph.layers[:-1]
    entry = descend(vectors, above, queries) if above else np.full(len(queries), graph.layers[-1][0][0])
    return walk(vectors, graph.layers[-1][1], queries, entry, beam)[0]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([x.values.to_numpy(zero_copy_only=False) for x in column]).astype(np.float64)


def _lifted(vectors: np.ndarray, band: int) -> np.ndarray:
    """A shard's vectors scaled to about one, with the coordinate that makes their lengths equal."""
    scaled = np.ldexp(vectors, -BAND_BITS * (band + 1))
    norm2 = np.einsum("nd,nd->n", scaled, scaled)
    return np.column_stack([scaled, np.sqrt(norm2.max() - norm2)]).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, dims, band`` of vectors that are not null or zero and have finite numbers only.

    Vectors of one ``band`` have largest components of similar magnitude.
    """
    vector = F.col("embedding").cast("array<double>")
    largest = F.array_max(F.transform(vector, F.abs))
    finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))  # null if any number is; NaN is above infinity
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & (largest > 0))
    return rows.select("vec_id", vector.alias("vector"), F.size("embedding").alias("dims"),
                       F.floor(F.log2(largest) / BAND_BITS).cast("int").alias("band"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row its ``k`` nearest other rows found.

    ``vectors`` has ``vec_id, embedding``.  Scores are inner products in double precision; ties go
    to the smaller id.  Vectors of another length than the query's are no candidates.  Of equal
    vectors the ``k + 1`` smallest ids are enough for any result; one graph node stands for them.
    """
    rows = stored(usable(vectors), "vectors")
    of_equal = F.row_number().over(Window.partitionBy("dims", "vector").orderBy("vec_id"))
    nodes = (rows.withColumn("n", of_equal).where(F.col("n") <= k + 1)
             .groupBy("dims", "band", "vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    nodes = stored(nodes, "distinct-vectors")
    # One row per vector length and band, of which there are at most 2,100 / BAND_BITS.
    shards = F.broadcast(nodes.groupBy("dims", "band").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards")))
    nodes = nodes.join(shards, ["dims", "band"]).withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))

    def index(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        dims, band, shard = (table[c][0].as_py() for c in ("dims", "band", "shard"))
        own = _matrix(table["vector"].chunk(0))
        graph = build(_lifted(own, band))
        row = {"dims": dims, "band": band, "shard": shard, "vectors": own.tobytes(),
               "ids": table["ids"].to_pylist(), "nodes": [x.astype("i4").tobytes() for x, _ in graph.layers],
               "links": [x.astype("i4").tobytes() for _, x in graph.layers]}
        return pa.Table.from_pylist([row], schema=schema)

    schema = pa.schema([("dims", pa.int32()), ("band", pa.int32()), ("shard", pa.int32()), ("vectors", pa.binary()),
                        ("ids", pa.list_(pa.list_(pa.int64()))), ("nodes", pa.list_(pa.binary())),
                        ("links", pa.list_(pa.binary()))])
    graphs = stored(nodes.groupBy("dims", "band", "shard").applyInArrow(
        index, "dims int, band int, shard int, vectors binary, ids array<array<long>>, nodes array<binary>, "
               "links array<binary>"), "graphs")

    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", "dims")
    # Queries travel to every shard in blocks of even size.
    n_blocks = F.broadcast(queries.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("n_blocks")))
    blocks = (queries.join(n_blocks, "dims").groupBy("dims", F.pmod(F.xxhash64("query_id"), "n_blocks").alias("block"))
              .agg(F.collect_list(F.struct("query_id", "vector")).alias("queries")))
    every_shard = F.explode(F.sequence(F.lit(0), F.col("shards").cast("int") - 1))
    blocks = blocks.join(shards, "dims").withColumn("shard", every_shard)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = np.frombuffer(batch["vectors"][i].as_buffer()).reshape(-1, batch["dims"][i].as_py())
                lifted = _lifted(own, batch["band"][i].as_py())
                graph = Graph([(np.frombuffer(a.as_buffer(), "i4"),
                                np.frombuffer(b.as_buffer(), "i4").reshape(len(own), -1))
                               for a, b in zip(batch["nodes"][i], batch["links"][i], strict=True)])
                ids = batch["ids"][i].as_py()
                asked = batch["queries"][i].values
                vectors_, query_ids = _matrix(asked.field("vector")), asked.field("query_id").to_pylist()
                # A query's own length doesn't change the order of its neighbours.
                flat = vectors_ / np.abs(vectors_).max(axis=1, keepdims=True)
                flat = np.column_stack([flat, np.zeros(len(flat))]).astype(np.float32)
                for at in range(0, len(flat), BLOCK):
                    found = search(lifted, graph, flat[at:at + BLOCK], max(2 * BEAM, 2 * k))
                    out: list[tuple[int, int, float]] = []
                    for q, near in enumerate(found, start=at):
                        near = near[near >= 0]
                        scores = (own[near] * vectors_[q]).sum(axis=1)
                        pairs = [(query_ids[q], v, s) for node, s in zip(near, scores.tolist(), strict=True)
                                 for v in ids[node] if v != query_ids[q]]
                        out += sorted(pairs, key=lambda x: (-x[2], x[1]))[:k]
                    columns = list(zip(*out, strict=True)) or [[], [], []]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(
                        columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", "vec_id", "score"])

    found = (blocks.join(graphs, ["dims", "band", "shard"])
             .select("dims", "band", "vectors", "ids", "nodes", "links", "queries")
             .mapInArrow(look_up, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
