"""Nearest neighbours by inner product, through low-dimensional projections.

Random projections to a few dimensions keep distances up to noise of a known
law: the squared length of a projected difference, over that of the real one,
follows a chi-square distribution.  Vectors are therefore visited by projected
distance, from near to far, and compared in full; once the next ones are so
far that a closer vector would hardly ever be projected there, the search
stops.  A kd-tree over the projections gives the order of the visits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.tables import read_table

FOUND = "query_id long, vec_id long, score double"


def chi_square_bound(confidence: float, dimensions: int) -> float:
    """The value that a chi-square variable exceeds with probability
    ``1 - confidence``, for an even number of dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dimensions // 2))
        low, high = (low, x) if tail < 1 - confidence else (x, high)
    return high


class Projection:
    """Turns inner products into distances and projects them.

    A vector is extended by one component that brings all to the same length
    ``norm``; for a query that component is 0.  The closest vector is then the
    one with the largest inner product.
    """

    def __init__(self, size: int, norm: float, dimensions: int, seed: int = 7):
        self.norm = norm
        self.axes = np.random.default_rng(seed).standard_normal((size + 1, dimensions))

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        return vectors @ self.axes[:-1] + rest[:, None] * self.axes[-1]

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return queries @ self.axes[:-1]

    def distance(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Squared distances that belong to inner products."""
        return np.maximum(self.norm**2 + (queries**2).sum(axis=1) - 2 * products, 0)


class KdTree:
    """Points cut at medians of their widest dimension into leaves of at most
    ``leaf`` points (more only where points are equal)."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.cuts: list[tuple[int, float, int, int]] = []  # dimension, value, lower part, upper part
        self.leaves: list[np.ndarray] = []
        self.root = self._cut(points, np.arange(len(points)), leaf)
        boxes = [(points[i].min(axis=0), points[i].max(axis=0)) for i in self.leaves if len(i)]
        self.low, self.high = (np.stack(b) for b in zip(*boxes)) if boxes else (np.zeros((0, 0)),) * 2

    def _cut(self, points: np.ndarray, own: np.ndarray, leaf: int) -> int:
        """Number of a cut, or -1 minus that of a leaf."""
        spread = np.ptp(points[own], axis=0) if len(own) > leaf else np.zeros(1)
        if not spread.max() > 0:
            self.leaves.append(own)
            return -len(self.leaves)
        axis = int(spread.argmax())
        values = points[own, axis]
        value = np.median(values)
        if value == values.min():  # points equal to the median stay together, below
            value = values[values > value].min()
        number = len(self.cuts)
        self.cuts.append((axis, value, 0, 0))
        below = values < value
        self.cuts[number] = (axis, value, self._cut(points, own[below], leaf), self._cut(points, own[~below], leaf))
        return number

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf whose part of space holds each point."""
        out = np.zeros(len(points), dtype=np.int64)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, own = stack.pop()
            if node < 0:
                out[own] = -1 - node
            elif len(own):
                axis, value, lower, upper = self.cuts[node]
                below = points[own, axis] < value
                stack += [(lower, own[below]), (upper, own[~below])]
        return out

    def regions(self) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each leaf's part of space, without gaps between them."""
        size = self.low.shape[1]
        low, high = np.full((len(self.leaves), size), -np.inf), np.full((len(self.leaves), size), np.inf)
        stack = [(self.root, np.full(size, -np.inf), np.full(size, np.inf))]
        while stack:
            node, a, b = stack.pop()
            if node < 0:
                low[-1 - node], high[-1 - node] = a, b
            else:
                axis, value, lower, upper = self.cuts[node]
                cut_b, cut_a = b.copy(), a.copy()
                cut_b[axis] = cut_a[axis] = value
                stack += [(lower, a, cut_b), (upper, cut_a, b)]
        return low, high


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from points to boxes, one row per point."""
    total = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        x = points[:, d : d + 1]
        total += np.maximum(np.maximum(low[:, d] - x, x - high[:, d]), 0) ** 2
    return total


class Block:
    """A searchable part of the vectors, held by one task."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection, leaf: int = 256):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        again = np.concatenate([[False], (ids[1:] == ids[:-1]) & (vectors[1:] == vectors[:-1]).all(axis=1)])
        self.ids, self.vectors, self.projection = ids[~again], vectors[~again], projection
        self.repeats = int(np.unique(self.ids, return_counts=True)[1].max())  # of one id, with different vectors
        self.tree = KdTree(projection.of_vectors(self.vectors), leaf)
        self.by_leaf = [self.vectors[own] for own in self.tree.leaves]
        self.unit = projection.norm**2 * 2.0**-44  # products of equal vectors can differ by less

    def search(self, ids: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int, stop: float) -> Iterator[tuple]:
        """The ``k`` best of the block for each query, or fewer if others are
        known to be better.

        ``reach`` holds squared distances within which ``k`` vectors are known.
        Leaves are visited by projected distance.  Each visit serves all
        queries that come to the same leaf at the same step.
        """
        k *= self.repeats
        near = box_distance(self.projection.of_queries(queries), self.tree.low, self.tree.high)
        order = np.argsort(near, axis=1)
        near = np.take_along_axis(near, order, axis=1)
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), len(self.ids))
        alive = np.arange(len(queries))
        for step in range(order.shape[1]):
            known = np.where(np.isfinite(best[alive, -1]), self.projection.distance(queries[alive], best[alive, -1]), np.inf)
            alive = alive[near[alive, step] <= stop * np.minimum(known, reach[alive])]
            if not len(alive):
                break
            leaves = order[alive, step]
            by_leaf = np.argsort(leaves, kind="stable")
            for group in np.split(alive[by_leaf], np.flatnonzero(np.diff(leaves[by_leaf])) + 1):
                self._visit(order[group[0], step], group, ids, queries, best, rows)
        for query_id, query, products, found in zip(ids.tolist(), queries, best, rows):
            found = found[np.isfinite(products)]
            yield query_id, self.ids[found], (self.vectors[found] * query).sum(axis=1)

    def _visit(self, leaf: int, group: np.ndarray, ids: np.ndarray, queries: np.ndarray, best: np.ndarray, rows: np.ndarray) -> None:
        """Compare a leaf's vectors with some queries and keep the best; equal
        ones by row, which is by id."""
        for start in range(0, len(self.by_leaf[leaf]), 4096):  # equal vectors can make a leaf long
            own = self.tree.leaves[leaf][start : start + 4096]
            vectors = self.by_leaf[leaf][start : start + 4096]
            for at in range(0, len(group), 256):
                part = group[at : at + 256]
                products = np.rint(queries[part] @ vectors.T / self.unit) * self.unit
                products[ids[part][:, None] == self.ids[own]] = -np.inf
                together = np.concatenate([best[part], products], axis=1)
                all_rows = np.concatenate([rows[part], np.broadcast_to(own, products.shape)], axis=1)
                top = np.lexsort((all_rows, -together), axis=1)[:, : best.shape[1]]
                best[part] = np.take_along_axis(together, top, axis=1)
                rows[part] = np.take_along_axis(all_rows, top, axis=1)


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    dimensions: int = 8,
    confidence: float = 0.97,
    sample: int = 8192,
    block: int = 16384,
) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is no
    candidate.  Returns ``query_id``, ``rank`` (from 1; ties to smaller ids),
    ``vec_id`` and ``score``, the exact inner product in double precision.
    Each of a query's true neighbours is found with a probability of about
    ``confidence``.

    Vectors that are null or zero, or hold null or non-finite components, take
    no part; nor do those with another number of components than most have.
    Of rows with the same id the best counts.

    About ``sample`` vectors, drawn by a hash of their id, shape the kd-tree's
    upper part and give each query a first bound.  Its leaves deal all vectors
    out into blocks of about ``block`` rows, and queries only go to blocks
    within their bound.  A task holds one block; queries stream past it.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    vectors, queries = clean(vectors), clean(queries)
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("square"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (df.where(F.size("embedding") == most["size"]) for df in (vectors, queries))

    drawn = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(most["n"])) < sample).toPandas()
    if not len(drawn):
        drawn = vectors.limit(1).toPandas()
    ids, known = drawn["vec_id"].to_numpy(), np.stack(drawn["embedding"])
    projection = Projection(most["size"], math.sqrt(most["square"]), dimensions)
    stop = chi_square_bound(confidence, dimensions)
    n_leaves = -(-most["n"] // block)
    tree = KdTree(projection.of_vectors(known), max(8, -(-len(known) // n_leaves)))
    low, high = tree.regions()

    @F.pandas_udf("int")
    def leaf_of(parts: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(projection.of_vectors(np.stack(parts))) if len(parts) else [], dtype="int32")

    placed = vectors.withColumn("leaf", leaf_of("embedding"))
    counts = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}  # one row per leaf
    parts = np.array([-(-counts.get(leaf, 0) // block) for leaf in range(len(tree.leaves))])
    first_block = np.concatenate([[0], np.cumsum(parts)])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                own, points = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
                products = points @ known.T
                products[own[:, None] == ids] = -np.inf
                reach = np.full(len(own), np.inf)
                if len(ids) > k:
                    reach = projection.distance(points, np.partition(products, -k, axis=1)[:, -k])
                near = box_distance(projection.of_queries(points), low, high)
                rows, leaves = np.nonzero((near <= stop * reach[:, None]) & (parts > 0))
                number = parts[leaves]
                rows = np.repeat(rows, number)
                blocks = np.repeat(first_block[leaves], number) + np.concatenate([np.arange(n) for n in number] or [[]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(blocks, pa.int32()),
                        batch.column("vec_id").take(pa.array(rows)),
                        batch.column("embedding").take(pa.array(rows)),
                        pa.array(reach[rows]),
                    ],
                    ["block", "vec_id", "embedding", "reach"],
                )

    bounds = F.array(*[F.lit(int(b)) for b in first_block[:-1]])
    widths = F.array(*[F.lit(int(max(1, p))) for p in parts])
    leaf = F.col("leaf")
    held = placed.select(
        (F.get(bounds, leaf) + F.pmod(F.xxhash64("vec_id"), F.get(widths, leaf))).cast("int").alias("block"),
        "vec_id",
        "embedding",
        F.lit(None).cast("double").alias("reach"),
    )
    asked = queries.mapInArrow(visits, held.schema)
    n_blocks = int(max(1, first_block[-1]))
    together = held.union(asked).repartitionById(n_blocks, F.col("block"))
    together = together.sortWithinPartitions("block", F.col("reach").asc_nulls_first())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: list[pa.RecordBatch] = []
        searched = None
        for batch in batches:
            n_own = batch.column("reach").null_count
            if n_own:
                own.append(batch.slice(0, n_own))
            batch = batch.slice(n_own)
            if not batch.num_rows or not own and searched is None:
                continue
            if searched is None:
                searched = Block(
                    np.concatenate([b.column("vec_id").to_numpy() for b in own]),
                    np.concatenate([_matrix(b.column("embedding")) for b in own]),
                    projection,
                )
                own = []
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                found = list(
                    searched.search(
                        part.column("vec_id").to_numpy(), _matrix(part.column("embedding")), part.column("reach").to_numpy(), k, stop
                    )
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                        pa.array(np.concatenate([f[1] for f in found])),
                        pa.array(np.concatenate([f[2] for f in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = together.mapInArrow(search, FOUND).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
