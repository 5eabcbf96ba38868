"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample, and then every vector is filed under a leaf.
A query walks the tree best bin first: a priority queue holds the branches seen so far
and always opens the one whose centre promises the largest inner product.  How many
leaves to visit is calibrated: some queries are answered by brute force over all
vectors, and visits widen until the share of true neighbours reached is high enough.

Inner products become distances by one more component that gives all vectors the same
length, so vectors of any length are searched rightly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.session import ship_package, stored
from chargegrid.sources.tables import read_table

BRANCHES = 12
LEAF_SAMPLES = 256
BLOCK = 8192
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Centres of all nodes; ``children`` of a leaf are empty and ``leaf`` numbers the leaves."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray
    longest: float

    def leaves_for(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre on every level."""
        wide = widened(vectors, self.longest)
        node = np.zeros(len(wide), np.int64)
        moving = np.arange(len(wide)) if len(self.children[0]) else np.zeros(0, np.int64)
        while len(moving):
            for n in np.unique(node[moving]):
                own = moving[node[moving] == n]
                node[own] = self.children[n][_nearest(wide[own], self.centres[self.children[n]])]
            moving = moving[[len(self.children[n]) > 0 for n in node[moving]]]
        return self.leaf[node]

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first search opens them."""
        reach = self.centres[:, :-1] @ query - 0.5 * np.einsum("ij,ij->i", self.centres, self.centres)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not len(self.children[node]):
                yield int(self.leaf[node])
            for child in self.children[node].tolist():
                heapq.heappush(queue, (-reach[child], child))


def widened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, so that all have length ``longest``."""
    rest = np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - 0.5 * np.einsum("ij,ij->i", centres, centres), 1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(12):
        own = _nearest(points, centres)
        used = np.unique(own)
        centres = np.stack([points[own == c].mean(0) for c in used])
    return centres, _nearest(points, centres)


def fit_tree(sample: np.ndarray, longest: float, seed: int = 1) -> Tree:
    """Split the sample by k-means until a node holds at most ``LEAF_SAMPLES`` vectors."""
    rng = np.random.default_rng(seed)
    points = widened(sample, longest)
    centres, children, waiting = [points.mean(0)], [np.zeros(0, np.int64)], [(0, np.arange(len(points)))]
    while waiting:
        node, own = waiting.pop()
        if len(own) <= LEAF_SAMPLES:
            continue
        found, part = _k_means(points[own], min(BRANCHES, len(own) // 8), rng)
        used = np.unique(part)
        if len(used) < 2:
            continue
        children[node] = np.arange(len(centres), len(centres) + len(used))
        for c in used:
            waiting.append((len(centres), own[part == c]))
            centres.append(found[c])
            children.append(np.zeros(0, np.int64))
    ends = np.array([not len(c) for c in children])
    return Tree(np.array(centres), children, np.where(ends, np.cumsum(ends) - 1, -1), longest)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)


def best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, k: int) -> list[tuple[int, float]]:
    """The ``k`` largest inner products with ``query``, ties to the smaller id, without the query itself."""
    rough = vectors @ query
    if len(rough) > k + 1:
        bound = np.partition(rough, -(k + 1))[-(k + 1)]
        near = np.flatnonzero(rough >= bound - 1e-9 * (1 + abs(bound)))
    else:
        near = np.arange(len(rough))
    # Summed row by row, equal vectors give equal products whatever block they are in.
    exact, own = (vectors[near] * query).sum(1), ids[near]
    order = [i for i in np.lexsort((own, -exact)) if own[i] != query_id][:k]
    return [(int(own[i]), float(exact[i])) for i in order]


def _answers(queries: pa.Table | dict, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.Table:
    rows = [
        (q, *hit)
        for q, query in zip(queries["query_id"].to_pylist(), _matrix(queries["vector"]))
        for hit in best(vectors, ids, query, q, k)
    ]
    columns = list(zip(*rows)) or [(), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as packed doubles, with their lengths."""
    for batch in batches:
        ids, packed, dims, lengths = [], [], [], []
        for i, row in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
            values = row.values.to_numpy(zero_copy_only=False).astype(float) if row.is_valid and i is not None else np.zeros(0)
            length = float(np.sqrt(values @ values)) if len(values) else 0.0
            if length > 0 and np.isfinite(length):
                ids.append(i)
                packed.append(values.tobytes())
                dims.append(len(values))
                lengths.append(length)
        arrays = [pa.array(ids, pa.int64()), pa.array(packed, pa.binary()), pa.array(dims, pa.int32()), pa.array(lengths, pa.float64())]
        yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "vector", "dims", "length"])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.95,
    sample_rows: int = 20_000,
    calibration_queries: int = 128,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner products.

    ``is_query`` picks the queries by ``vec_id``; candidates are all rows but the query's own.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do
    rows without an id or with another number of components than most.  Rows that repeat an
    id and vector count once.  An empty table gives no rows.

    The tree is fitted on ``sample_rows`` vectors and calibrated on ``calibration_queries``
    queries, both the first in the order of a hash; every vector is filed and searched.  Of
    equal vectors, only the ``k + 1`` with the least ids can be among anyone's nearest, so the
    others are not compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    usable = stored(rows.mapInArrow(_clean, "vec_id long, vector binary, dims int, length double"), "vectors")
    sizes = usable.groupBy("dims").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest"))
    common = sizes.orderBy(F.desc("n"), "dims").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.col("dims") == common.dims).select("vec_id", "vector").distinct()
    by_hash = F.xxhash64("vec_id")
    tree = fit_tree(_matrix(usable.orderBy(by_hash, "vec_id").limit(sample_rows).toArrow()["vector"]), common.longest)

    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaves_for(_matrix(batch.column("vector"))) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.int32()), *batch.columns], ["leaf", "vec_id", "vector"])

    filed = stored(candidates.select("vec_id", "vector").mapInArrow(file, "leaf int, vec_id long, vector binary"), "leaves")
    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")

    tests = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(calibration_queries).toArrow()

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield from _answers(tests, _matrix(batch.column("vector")), batch.column("vec_id").to_numpy(), k).to_batches()

    truth = _top(filed.mapInArrow(search_all, FOUND), k).join(filed.select("vec_id", "leaf"), "vec_id")
    visits = widen(tree, tests, [(r.query_id, r.leaf) for r in truth.select("query_id", "leaf").collect()], recall)

    blocks = {r.leaf: -(-r.n // BLOCK) for r in filed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = _matrix(batch.column("vector")) if len(batch) else []
            opened = [[leaf for _, leaf in zip(range(visits), tree.visits(query))] for query in asked]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(opened, pa.list_(pa.int32()))], ["query_id", "vector", "leaves"])

    walked = stored(queries.mapInArrow(walk, "query_id long, vector binary, leaves array<int>"), "visits")
    asking = walked.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
    slices = {r.leaf: -(-r.n // BLOCK) for r in asking.collect()}
    if not slices:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table([[], [], []], schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
        return _answers(asked, _matrix(held["vector"]), held["vec_id"].to_numpy(), k)

    def per_leaf(counts: dict[int, int]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for item in counts.items() for x in item]), F.col("leaf"))

    # Every slice of a leaf's queries meets every block of its vectors, so a task holds one of each;
    # leaves that no query opens, or that hold no vectors, have no rows here.
    asked = (
        walked.select("query_id", "vector", F.explode("leaves").alias("leaf"))
        .withColumn("slice", F.pmod(F.xxhash64("query_id", "vector"), per_leaf(slices)).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), per_leaf(blocks) - 1)))
    )
    held = filed.withColumn("part", F.pmod(F.xxhash64("vec_id"), per_leaf(blocks)).cast("int")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), per_leaf(slices) - 1))
    )
    task = ["leaf", "part", "slice"]
    found = asked.groupBy(*task).cogroup(held.groupBy(*task)).applyInArrow(search, FOUND)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def widen(tree: Tree, tests: pa.Table, truth: list[tuple[int, int]], recall: float) -> int:
    """The least number of leaf visits that reaches a ``recall`` share of the true neighbours."""
    place = {
        q: {leaf: i for i, leaf in enumerate(tree.visits(query), 1)}
        for q, query in zip(tests["query_id"].to_pylist(), _matrix(tests["vector"]))
    }
    needed = np.sort([place[q][leaf] for q, leaf in truth])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
