"""Approximate nearest neighbours by largest inner product.

Vectors are dealt to cells around centroids, and large cells are split, so a
shard is small enough for one task.  Each shard builds a hierarchical
navigable small-world graph once, kept as one flat array of neighbours per
layer in a table.  A query first asks the shard that promises most.  The last
of the neighbours found there is a bound: shards that cannot hold anything
better are left out, and the others return only what reaches it.  The answers
of all shards are merged.

Only the smallest ids of equal vectors can be among the nearest, ties going to
the smaller id, so further repeats are left out of the index without loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemix.llm.staging import read_table, staged

#: Vectors of a shard, about; the number of cells is bounded, so that their centroids stay small.
SHARD_VECTORS, MAX_CELLS = 32_768, 1024
#: Vectors on which the centroids are fitted, at most.  All vectors are indexed.
CENTROID_SAMPLE = 20_000
#: Neighbours per node, breadth of the search, and share of nodes in the next layer.
LINKS, BREADTH, LAYER_SHARE = 16, 160, 16
QUERY_BLOCK = 1000
#: Nodes that are compared with each other when links are chosen, about, and groups that a node belongs to.
GROUP_NODES, OVERLAP = 2000, 8


def near_nodes(points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``width`` near nodes of every node, nearest first, and their inner products; -1 pads.

    Nodes are compared within overlapping groups around some of them, so the
    work grows with their number and not with its square.
    """
    count, rng = len(points), np.random.default_rng(1)
    pivot = np.zeros((count, 1), int)
    if count > 2 * GROUP_NODES:
        centres = points[rng.choice(count, OVERLAP * count // GROUP_NODES, replace=False)]
        pivot = np.concatenate([np.argpartition(-(points[at:at + QUERY_BLOCK] @ centres.T), OVERLAP - 1, axis=1)[:, :OVERLAP]
                                for at in range(0, count, QUERY_BLOCK)])
    found = np.full((count, pivot.shape[1], width), -1)
    score = np.full(found.shape, -np.inf)
    for group in range(pivot.max() + 1):
        members = rng.permutation(np.argwhere(pivot == group))
        for part in np.array_split(members, max(1, len(members) // (2 * GROUP_NODES))):
            nodes, slots = part.T
            size = min(width, len(nodes) - 1)
            for at in range(0, len(nodes) if size > 0 else 0, QUERY_BLOCK):
                own, slot = nodes[at:at + QUERY_BLOCK], slots[at:at + QUERY_BLOCK]
                near = points[own] @ points[nodes].T
                near[np.arange(len(own)), np.arange(at, at + len(own))] = -np.inf
                top = np.argpartition(-near, size - 1, axis=1)[:, :size]
                found[own, slot, :size] = nodes[top]
                score[own, slot, :size] = np.take_along_axis(near, top, 1)
    found, score = found.reshape(count, -1), score.reshape(count, -1)
    by_node = np.argsort(found, axis=1)
    found, score = np.take_along_axis(found, by_node, 1), np.take_along_axis(score, by_node, 1)
    again = found[:, 1:] == found[:, :-1]  # met in two groups
    found[:, 1:][again], score[:, 1:][again] = -1, -np.inf
    best = np.argsort(-score, axis=1)[:, :width]
    return np.take_along_axis(found, best, 1), np.take_along_axis(score, best, 1)


def _layer(points: np.ndarray) -> np.ndarray:
    """Flat neighbour array of one layer: diverse near nodes, and the reverse links; -1 pads."""
    count = len(points)
    width = min(3 * LINKS, count - 1)
    every, scores = near_nodes(points, width)
    links: list[list[int]] = []
    for at in range(0, count, QUERY_BLOCK):
        order, score = every[at:at + QUERY_BLOCK], scores[at:at + QUERY_BLOCK]
        between = points[order] @ points[order].transpose(0, 2, 1)
        kept = np.zeros(order.shape, bool)
        for j in range(width):
            # A node is linked unless one already linked is nearer to it than the base is.
            kept[:, j] = (order[:, j] >= 0) & ~(kept[:, :j] & (between[:, j, :j] > score[:, j, None])).any(axis=1)
        first = np.argsort(~kept, axis=1, kind="stable")[:, :LINKS]
        links += [[n for n in near if n >= 0] for near in np.take_along_axis(order, first, 1).tolist()]
    both = [set(x) for x in links]
    for node, near in enumerate(links):
        for other in near:
            if len(both[other]) < 3 * LINKS:
                both[other].add(node)
    flat = np.full((count, 3 * LINKS), -1, np.int32)
    for node, near in enumerate(both):
        flat[node, :len(near)] = sorted(near)
    return flat


class SmallWorld:
    """Layers of neighbour arrays over ``points``; each upper layer holds a part of the one below."""

    def __init__(self, points: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.points, self.layers = points, layers
        self.entry = int(layers[-1][0][0])

    @classmethod
    def build(cls, points: np.ndarray) -> SmallWorld:
        order = np.random.default_rng(0).permutation(len(points))
        layers: list[tuple[np.ndarray, np.ndarray]] = []
        count = len(points)
        while count > LAYER_SHARE or not layers:
            nodes = np.sort(order[:count])
            layers.append((nodes, _layer(points[nodes])))
            count //= LAYER_SHARE
        return cls(points, layers)

    def search(self, queries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and inner products found for each query, nearest first; -1 pads."""
        start = np.full(len(queries), self.entry)
        for nodes, links in self.layers[:0:-1]:
            start = nodes[self._walk(queries, nodes, links, start, 4)[0][:, 0]]
        return self._walk(queries, *self.layers[0], start, breadth)

    def _walk(self, queries, nodes, links, start, breadth):
        points, rows = self.points[nodes], np.arange(len(queries))
        found = np.full((len(queries), breadth), -1)
        score = np.full((len(queries), breadth), -np.inf)
        done = np.zeros(found.shape, bool)
        seen = np.zeros((len(queries), len(nodes) + 1), bool)
        seen[:, -1] = True  # where the padding points
        found[:, 0] = np.searchsorted(nodes, start)
        score[:, 0] = np.einsum("qd,qd->q", queries, points[found[:, 0]])
        seen[rows, found[:, 0]] = True
        while True:
            open_score = np.where(done, -np.inf, score)
            best = open_score.argmax(axis=1)
            active = np.flatnonzero(open_score[rows, best] > -np.inf)
            if not len(active):
                order = np.argsort(-score, axis=1, kind="stable")
                return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
            done[active, best[active]] = True
            near = links[found[active, best[active]]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            value = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], points[near]), -np.inf)
            all_score = np.concatenate([score[active], value], axis=1)
            top = np.argpartition(-all_score, breadth - 1, axis=1)[:, :breadth]
            score[active] = np.take_along_axis(all_score, top, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], near], axis=1), top, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), top, 1)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as the rows of a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy() for c in chunks]).reshape(len(column), -1)


#: A shard as stored: its distinct vectors, the ids that share each one, and the layers of its graph.
GRAPH = "cell int, shard int, ids binary, begins binary, points binary, nodes array<binary>, links array<binary>"


def build_shard(rows: pa.Table, radius: float) -> pa.Table:
    """The graph of one shard as a row of ``GRAPH``."""
    ids = rows["vec_id"].to_numpy()
    points, member = np.unique(matrix(rows["v"]), axis=0, return_inverse=True)
    order = np.lexsort((ids, member.ravel()))
    begins = np.searchsorted(member.ravel()[order], np.arange(len(points) + 1))
    # One more dimension gives all points the same length, so inner products rank like distances.
    lift = np.sqrt(np.maximum(radius ** 2 - (points ** 2).sum(axis=1), 0))
    points = np.column_stack([points, lift])
    layers = SmallWorld.build(points).layers
    packed = pa.list_(pa.binary())
    return pa.table({
        "cell": rows["cell"][:1], "shard": rows["shard"][:1], "ids": [ids[order].tobytes()],
        "begins": [begins.astype(np.int64).tobytes()], "points": [points.tobytes()],
        "nodes": pa.array([[nodes.astype(np.int64).tobytes() for nodes, _ in layers]], packed),
        "links": pa.array([[links.tobytes() for _, links in layers]], packed)})


def search_shard(graph: dict, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, nearest: int) -> Iterator[tuple]:
    """(query_id, vec_id, score) of the ``nearest`` rows of one stored shard that reach each query's floor."""
    ids, begins = np.frombuffer(graph["ids"], np.int64), np.frombuffer(graph["begins"], np.int64)
    points = np.frombuffer(graph["points"]).reshape(len(begins) - 1, -1)
    world = SmallWorld(points, [(np.frombuffer(n, np.int64), np.frombuffer(x, np.int32).reshape(-1, 3 * LINKS))
                                for n, x in zip(graph["nodes"], graph["links"])])
    for at in range(0, len(queries), QUERY_BLOCK):
        block = queries[at:at + QUERY_BLOCK]
        nodes, _ = world.search(np.column_stack([block, np.zeros(len(block))]), min(BREADTH, 4 * len(points)))
        for own, query, floor, row in zip(query_ids[at:at + QUERY_BLOCK], block, floors[at:at + QUERY_BLOCK], nodes):
            row = row[row >= 0]
            exact = points[row, :-1] @ query
            keep = [(-s, int(i)) for s, n in zip(exact, row) if s >= floor for i in ids[begins[n]:begins[n + 1]] if i != own]
            yield from ((int(own), i, -s) for s, i in sorted(keep)[:nearest])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, v): vectors in double precision that are not null, zero or partly non-finite."""
    wide = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return wide.where(finite & F.exists("v", lambda x: x != 0))


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of ``count`` cells by k-means on the sampled vectors."""
    centres = sample[np.random.default_rng(0).choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        cell = nearest_cell(sample, centres)
        centres = np.array([sample[cell == c].mean(axis=0) if (cell == c).any() else centres[c] for c in range(len(centres))])
    return centres


def nearest_cell(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The cell nearest to each vector, by distance."""
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``nearest`` other rows found for each query row.

    Both tables have ``vec_id`` and ``embedding``.  Unusable vectors take no
    part.  Repeated rows count once.  A query never finds its own id.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("v").orderBy("vec_id")
    usable = staged(usable_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    index = staged(usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= nearest + 1).drop("copy"), "index")
    total, radius = index.agg(F.count("*"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()
    result = "query_id long, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(index.orderBy(F.xxhash64("vec_id")).limit(CENTROID_SAMPLE).select("v").toArrow()["v"])
    cells = min(MAX_CELLS, math.ceil(total / SHARD_VECTORS))
    centres = fit_centroids(sample, cells)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            points = matrix(batch["v"])
            cell = nearest_cell(points, centres)
            away = np.sqrt(((points - centres[cell]) ** 2).sum(axis=1))
            yield pa.record_batch([*batch.columns, pa.array(cell, pa.int32()), pa.array(away)], names=["vec_id", "v", "cell", "away"])

    placed = staged(index.mapInArrow(deal, "vec_id long, v array<double>, cell int, away double"), "placed")
    # One row per cell, 1,024 at most: into how many shards it is split, and how far its vectors reach.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"), F.max("away").alias("reach"))
    cell, shards, reach = (np.array(c) for c in zip(*sizes.orderBy("cell").collect()))
    part = lambda whole: F.pmod(F.xxhash64("vec_id"), whole).cast("int")
    split = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(cell, shards) for x in pair]), F.col("cell"))
    graphs = staged(placed.select("vec_id", "v", "cell", part(split).alias("shard")).groupBy("cell", "shard").applyInArrow(
        lambda rows: build_shard(rows, radius), GRAPH), "graphs")

    def send(first: bool):
        """Rows for the most promising shard of each query, or for all others that may reach its floor."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b for b in batches if len(b)):
                points, ids = matrix(batch["v"]), batch["vec_id"].to_numpy()
                likely = points @ centres[cell].T
                home = likely.argmax(axis=1)
                most = likely + np.sqrt((points ** 2).sum(axis=1))[:, None] * reach
                open_cells = most + 1e-9 * np.abs(most) >= batch["floor"].to_numpy()[:, None]
                for k in range(len(cell)):
                    for shard in range(shards[k]):
                        at_home = (home == k) & (ids % shards[k] == shard)
                        rows = pa.array(np.flatnonzero(at_home if first else open_cells[:, k] & ~at_home))
                        if len(rows):
                            place = [pa.array(np.full(len(rows), x), pa.int32()) for x in (cell[k], shard)]
                            yield pa.record_batch([*batch.take(rows).columns, *place], names=[*batch.schema.names, "cell", "shard"])
        return run

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(wanted):
            [graph] = rows.to_pylist()
            found = list(search_shard(graph, wanted["vec_id"].to_numpy(), matrix(wanted["v"]), wanted["floor"].to_numpy(), nearest))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    def answers(queries: DataFrame, first: bool) -> DataFrame:
        """What the shards return; a shard asked by many queries is read by several tasks."""
        sent = queries.select("vec_id", "v", "floor").mapInArrow(
            send(first), "vec_id long, v array<double>, floor double, cell int, shard int")
        blocks = staged(sent.groupBy("cell", "shard").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("blocks")), "blocks")
        keys = ["cell", "shard", "block"]
        copies = graphs.join(blocks, ["cell", "shard"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        asked = sent.join(blocks, ["cell", "shard"]).withColumn("block", part(F.col("blocks")))
        return staged(copies.drop("blocks").groupBy(*keys).cogroup(asked.drop("blocks").groupBy(*keys)).applyInArrow(search, result), "found")

    asked = staged(usable_vectors(queries).dropDuplicates(["vec_id"]), "queries")
    near = answers(asked.withColumn("floor", F.lit(float("-inf"))), True)
    # With fewer rows than wanted, anything is an improvement.
    floors = near.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= nearest, F.min("score")).otherwise(float("-inf")).alias("floor"))
    rest = asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    found = near.union(answers(rest, False))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other rows of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
