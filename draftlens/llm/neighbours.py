"""Nearest vectors through hierarchical navigable small-world graphs.

The distinct vectors are dealt over shards of a bounded size. Each shard gets a graph of its own, kept as flat arrays
of neighbour numbers: sparse layers to come near a query in a few steps, and a base layer with all vectors to find
the nearest ones. A query walks the graph of every shard, and the best of all shards are its neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table, written

SHARD_VECTORS = 3_000
LINKS, BASE_LINKS = 16, 32
#: How many nearest earlier vectors a new one picks its links from, and how many a search keeps in view.
BUILD_WIDTH, SEARCH_WIDTH = 48, 96
#: Queries that meet a shard together, and groups that shards are dealt over.
QUERY_BLOCK, MOST_GROUPS = 2_000, 256
NEIGHBOURS, QUERY_STEP = 10, 100


def diverse(near: np.ndarray, to_node: np.ndarray, between: np.ndarray, most: int) -> list[int]:
    """Of vectors in order of their distance to a node, those that are closer to it than to any one taken before."""
    taken: list[int] = []
    for at in near.tolist():
        if len(taken) == most:
            break
        if not taken or to_node[at] < between[at, taken].min():
            taken.append(at)
    return taken


def build_layer(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbour numbers of each vector, filled up with -1, as if the vectors came one after the other."""
    n = len(vectors)
    norms = (vectors ** 2).sum(1)
    between = np.maximum(norms[:, None] + norms - 2 * vectors @ vectors.T, 0)
    linked: list[set[int]] = [set() for _ in range(n)]
    for node in range(1, n):
        to_node = between[node, :node]
        near = np.argpartition(to_node, BUILD_WIDTH)[:BUILD_WIDTH] if node > BUILD_WIDTH else np.arange(node)
        for other in diverse(near[np.argsort(to_node[near])], to_node, between, links // 2):
            linked[node].add(other)
            linked[other].add(node)
    graph = np.full((n, links), -1, dtype=np.int32)
    for node, others in enumerate(linked):
        near = np.fromiter(others, dtype=np.int64, count=len(others))
        near = near[np.argsort(between[node, near], kind="stable")]
        own = near.tolist() if len(near) <= links else diverse(near, between[node], between, links)
        graph[node, :len(own)] = own
    return graph


@dataclass(frozen=True)
class Graph:
    """The layers of one shard, the base first. Layer i holds the first ``len(layers[i])`` vectors."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """The vectors must come in random order, so that a layer's first ones are a sample of it."""
        layers, n = [build_layer(vectors, BASE_LINKS)], len(vectors) // LINKS
        while n > 1:
            layers.append(build_layer(vectors[:n], LINKS))
            n //= LINKS
        return cls(vectors, layers)

    def search(self, query: np.ndarray, width: int = SEARCH_WIDTH) -> list[int]:
        """About the ``width`` nearest vectors, in no order."""
        starts = [0]
        for layer in reversed(self.layers[1:]):
            starts = self._walk(query, layer, starts, 4)
        return self._walk(query, self.layers[0], starts, width)

    def _walk(self, query: np.ndarray, layer: np.ndarray, starts: list[int], width: int) -> list[int]:
        seen = np.zeros(len(layer), dtype=bool)
        seen[starts] = True
        distances = ((self.vectors[starts] - query) ** 2).sum(1).tolist()
        ahead = list(zip(distances, starts, strict=True))
        heapq.heapify(ahead)
        best = [(-d, at) for d, at in ahead]
        heapq.heapify(best)
        while ahead:
            distance, node = heapq.heappop(ahead)
            if len(best) >= width and distance > -best[0][0]:
                break
            near = layer[node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for d, at in zip(((self.vectors[near] - query) ** 2).sum(1).tolist(), near.tolist(), strict=True):
                if len(best) < width:
                    heapq.heappush(best, (-d, at))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, at))
                else:
                    continue
                heapq.heappush(ahead, (d, at))
        return [at for _, at in best]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared: no null or non-finite components, not all zero.

    Repeated rows count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    ).distinct()


def build_index(vectors: DataFrame, copies: int = NEIGHBOURS + 1) -> DataFrame:
    """One row per shard: its number, the vectors' width, and vectors, layers and ids as flat arrays.

    Equal vectors are one node, which names the ``copies`` smallest of their ids. Vectors of different widths go to
    different shards.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = written(usable(vectors).withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= copies)
                    .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "nodes")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    dealt = nodes.select(F.size("embedding").alias("width"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"),
                         "embedding", "ids")

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["ids"].combine_chunks()
        width = key[0].as_py()
        stacked = rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float32).reshape(-1, width)
        order = np.random.default_rng(3).permutation(np.lexsort(stacked.T))
        graph = Graph.build(stacked[order])
        return pa.table({"width": pa.array([width], pa.int32()), "shard": [key[1].as_py()], "vectors": [graph.vectors.tobytes()],
                         "layers": [[layer.tobytes() for layer in graph.layers]],
                         "ids": pa.array([ids.take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64())))})

    return written(dealt.groupBy("width", "shard").applyInArrow(
        build, "width int, shard long, vectors binary, layers array<binary>, ids array<array<long>>"), "index")


def meetings(index: DataFrame, packed: DataFrame) -> DataFrame:
    """Every shard with every block of queries of its width.

    Shards are dealt over groups, and each block goes to every group. Rows are few but long to work on, so the number of
    tasks follows the number of shards, not their bytes. The copies of the blocks are never broadcast: they are as many
    times larger than the queries as there are groups.
    """
    groups = max(1, min(MOST_GROUPS, index.count()))
    # Twice as many tasks as groups leave few tasks with several groups.
    place = (2 * groups, "width", "group")
    dealt = index.withColumn("group", F.pmod("shard", F.lit(groups)).cast("int")).repartition(*place)
    sent = packed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(*place)
    return dealt.join(sent.hint("merge"), ["width", "group"]).select("width", "vectors", "layers", "ids", "queries")


def nearest(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of about the k nearest vectors to each query.

    A query's own row is not its neighbour, its copies are. Ties go to the smaller vec_id. Rows that cannot be compared
    take no part, nor do vectors of another width than the query's.
    """
    asked = usable(queries).withColumn("width", F.size("embedding"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    packed = (asked.groupBy("width", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width = batch["width"][row].as_py()
                vectors = np.frombuffer(batch["vectors"][row].as_py(), dtype=np.float32).reshape(-1, width)
                layers = [np.frombuffer(layer, dtype=np.int32).reshape(-1, LINKS if i else BASE_LINKS)
                          for i, layer in enumerate(batch["layers"][row].as_py())]
                graph, ids, found = Graph(vectors, layers), batch["ids"][row].as_py(), []
                for query in batch["queries"][row].as_py():
                    vector = np.array(query["embedding"], dtype=np.float64)
                    at = graph.search(vector.astype(np.float32))
                    distances = np.sqrt(((vectors[at].astype(np.float64) - vector) ** 2).sum(1)).tolist()
                    own = sorted((d, i) for d, node in zip(distances, at, strict=True) for i in ids[node]
                                 if i != query["vec_id"])
                    found += [(query["vec_id"], i, d) for d, i in own[:k]]
                if found:
                    columns = [pa.array(c) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (meetings(index, packed).mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = corpus_table(spark, root, "embeddings")
    return nearest(build_index(vectors), vectors.where(F.col("vec_id") % QUERY_STEP == 0))
