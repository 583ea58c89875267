"""Hard negatives for training embeddings.

A model learns most from rows of another label that lie almost as near to an
anchor as the anchor's own kind.  Near a very close positive a negative must be
close too, so each positive has a window of scores of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.session import materialized

BLOCK = 1 << 16  # rows, and anchors, that a task compares at most, about


def _units(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors as whole numbers; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(scale * flat)
    return out


def _scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond 63 bits they stay at the largest number."""
    width = min(one.shape[1], other.shape[1])
    one, other, most = one[:, :width], other[:, :width], np.iinfo(np.int64).max
    if np.abs(one).max(initial=0) * np.abs(other).max(initial=0) * width < 1 << 53:
        return (one @ other.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(one) @ whole(other).T, -most, most).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, of equal ones the smaller ids."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _lowest(positive: int, percent: int) -> int:
    return -(-percent * positive // 100)


def _compare(choose, scale: int):
    """Each anchor of a block against its rows.  ``choose`` takes the scores,
    the rows' ids, which rows have the anchor's label, the anchor's id and its
    positives' scores, and returns places of rows."""

    def run(table: pa.Table) -> pa.Table:
        anchor = table.column("anchor").to_numpy()
        anchors, rows = table.filter(pa.array(anchor)), table.filter(pa.array(~anchor))
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        vectors, found = _units(rows.column("embedding"), scale), []
        for start in range(0, anchors.num_rows if len(ids) else 0, 64):
            part = anchors.slice(start, 64)
            scores = _scores(_units(part.column("embedding"), scale), vectors)
            for own, label, bounds, row in zip(part.column("vec_id").to_pylist(), part.column("label").to_pylist(), part.column("bounds").to_pylist(), scores):
                at = choose(row, ids, labels == label, own, bounds)
                found.append((np.full(len(at), own), row[at], ids[at]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "score", "vec_id"), columns)))

    return run


def _positives(k: int):
    def choose(scores, ids, same, own, bounds):
        at = np.flatnonzero(same & (ids != own))
        return at[_first(scores[at], ids[at], k)]

    return choose


def _negatives(k: int, percent: int):
    """All rows that can be among a window's first ``k``."""

    def choose(scores, ids, same, own, bounds):
        least = min((_lowest(b, percent) for b in bounds if b >= 0), default=1)
        near = np.flatnonzero(~same & (scores >= least) & (scores <= max(bounds)))
        chosen = [near[:0]]
        for bound in set(bounds):
            inside = near[(scores[near] <= bound) & (scores[near] >= _lowest(bound, percent))]
            chosen.append(inside[_first(scores[inside], ids[inside], k)])
        return np.unique(np.concatenate(chosen))

    return choose


def _blocks(n: int) -> int:
    """Blocks that ``n`` rows are dealt into: enough to share the work, and
    none too large for a task."""
    return max(min(64, -(-n // 1024)), -(-n // BLOCK))


def _against_all(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, choose, scale: int) -> DataFrame:
    """Every block of anchors meets every block of rows in a task of its own."""
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    over, along = max(1, -(-n_anchors // BLOCK)), max(1, _blocks(n_rows))
    columns = ["vec_id", "label", "embedding", "bounds", "anchor"]
    one = anchors.withColumn("anchor", F.lit(True)).select(deal(over).alias("over"), every(along).alias("along"), *columns)
    other = rows.withColumns({"anchor": F.lit(False), "bounds": F.lit(None).cast("array<long>")})
    other = other.select(every(over).alias("over"), deal(along).alias("along"), *columns)
    pairs = one.union(other).groupBy("over", "along")
    return pairs.applyInArrow(_compare(choose, scale), "anchor_id long, score long, vec_id long")


def _open_windows(k: int, percent: int):
    """Reads each anchor's rows from the highest score down.  A positive opens
    a window, which closes after ``k`` negatives or below its lowest score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for own, score, negative, id_ in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "negative", "vec_id"))):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([id_, score, _lowest(score, percent), 0])
                    continue
                windows = [w for w in windows if score >= w[2] and w[3] < k]
                for window in windows:
                    window[3] += 1
                    found.append((own, window[0], window[3], id_, window[1], score))
            columns = zip(*found) if found else [()] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id``, ``label``,
    ``embedding``) for which ``is_anchor`` holds.

    Scores are inner products of the vectors in whole units of 1/``scale``,
    rounded down, so they are exact and ties are real; those go to the smaller
    ``vec_id``.  An anchor's positives are the nearest other rows of its label.
    For each, its negatives are the nearest rows of other labels that score no
    more than the positive and at least ``percent`` per cent of it.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector, or with a null or non-finite
    component, take no part.  Of rows that share an id the one with the
    smallest label, then vector, counts.  Shorter vectors are filled up with
    zeros.  Anchors without positives or negatives return no rows.

    Anchors are compared with all rows block by block, first for positives,
    then for negatives.  From each block an anchor keeps only what can still be
    among its first ones, so a label with very many rows, or many equal
    vectors, never gathers anywhere.  These rows are shuffled by anchor, sorted
    by score and id, and read as a stream.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row")).select("vec_id", "row.*")
    rows = materialized(rows)
    anchors = rows.where("is_anchor")
    n_anchors, n_rows = anchors.count(), rows.count()

    unbounded = anchors.withColumn("bounds", F.lit(None).cast("array<long>"))
    near = _against_all(unbounded, rows, n_anchors, n_rows, _positives(positives), scale)
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    own = materialized(near.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= positives).drop("place"))

    bounds = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("bounds"))
    others = _against_all(anchors.join(bounds, "vec_id"), rows, n_anchors, n_rows, _negatives(negatives, percent), scale)
    both = own.withColumn("negative", F.lit(False)).union(others.withColumn("negative", F.lit(True)))
    in_order = both.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return in_order.mapInArrow(_open_windows(negatives, percent), schema)
