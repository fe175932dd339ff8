"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed in a leaf. A query walks
the tree best bin first: a priority queue holds the branches not taken, nearest first, and
gives the leaves in the order to visit. How many leaves a query visits is widened until
sample queries, compared with all vectors, find the wanted share of their neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import written

NEIGHBOURS = 5
RECALL = 0.95
#: Vectors that the tree is fitted on, and queries that set the number of leaves to visit.
FIT_SAMPLE, TRIAL_QUERIES = 20_000, 200
BRANCHES, LEAF_SAMPLE = 8, 100
#: Vectors of a leaf that one task holds at a time; a fuller leaf is shared by several.
SHARE = 20_000


def _kmeans(x: np.ndarray, k: int, draw: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centres = x[draw.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-12), centres)
    return centres, (x @ centres.T).argmax(1)


class Tree:
    """Centres of each inner node, and a child per centre: an inner node, or -1 - leaf."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF_SAMPLE, seed: int = 3):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        draw = np.random.default_rng(seed)
        self.root = self._grow(sample, branches, leaf, draw)

    def _grow(self, x: np.ndarray, branches: int, leaf: int, draw: np.random.Generator) -> int:
        if len(x) > leaf:
            centres, near = _kmeans(x, branches, draw)
            sizes = np.bincount(near, minlength=branches)
            if sizes.max() < len(x):  # else all are alike and can't be told apart
                node = len(self.centres)
                self.centres.append(centres)
                self.children.append([])
                self.children[node] = [self._grow(x[near == k], branches, leaf, draw) for k in range(branches)]
                return node
        self.leaves += 1
        return -self.leaves

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector, always down the nearest branch."""
        at = np.full(len(x), self.root)
        while (inner := np.unique(at[at >= 0])).size:
            for node in inner:
                rows = np.flatnonzero(at == node)
                at[rows] = np.array(self.children[node])[(x[rows] @ self.centres[node].T).argmax(1)]
        return -1 - at

    def visits(self, query: np.ndarray, n: int) -> list[int]:
        """The first ``n`` leaves for a query, best bin first."""
        queue, out, turn = [(0.0, 0, self.root)], [], 0
        while queue and len(out) < n:
            _, _, node = heapq.heappop(queue)
            while node >= 0:
                near = self.centres[node] @ query
                best = int(near.argmax())
                for k, child in enumerate(self.children[node]):
                    if k != best:
                        turn += 1
                        heapq.heappush(queue, (-float(near[k]), turn, child))
                node = self.children[node][best]
            out.append(-1 - node)
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, id, cosine) of each query's k nearest rows, ties to the smaller id.

    A product of matrices finds the candidates; their cosines are then worked out one by
    one, so that equal vectors score equal wherever they stand.
    """
    out: list[tuple] = []
    norms = np.sqrt((rows * rows).sum(1))
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256]
        rough = (some @ rows.T) / norms / np.sqrt((some * some).sum(1))[:, None]
        rough[query_ids[at : at + 256, None] == ids] = -np.inf
        kth = np.partition(rough, -k, 1)[:, -k] if k < len(ids) else np.full(len(some), -2.0)
        q, r = np.nonzero(rough >= np.maximum(kth, -2)[:, None] - 1e-12)
        if not len(q):
            continue
        exact = (some[q] * rows[r]).sum(1) / (np.sqrt((some * some).sum(1))[q] * norms[r])
        order = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept = place < k
        out.append((query_ids[at + q[kept]], ids[r[kept]], exact[kept]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (ids[:0], ids[:0], np.zeros(0))


def _table(found: tuple[np.ndarray, ...]) -> pa.Table:
    return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query, combined on the map side."""
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), F.col("vec_id"), F.col("score"))))
    some = found.groupBy("query_id", F.pmod(F.xxhash64("vec_id"), F.lit(8)).alias("part")).agg(F.slice(best, 1, k).alias("near"))
    whole = some.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return whole.select("query_id", F.posexplode("near").alias("at", "x")).select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")


def _in_leaves(filed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Compare the rows and queries that meet in a leaf's share."""

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return _table(((), (), ()))
        rows, queries = rows.combine_chunks(), queries.combine_chunks()
        column = lambda t, c: t.column(c).combine_chunks()
        return _table(nearest(_matrix(column(queries, "vector")), column(queries, "id").to_numpy(), _matrix(column(rows, "vector")), column(rows, "id").to_numpy(), k))

    meet = filed.groupBy("leaf", "share").cogroup(asked.groupBy("leaf", "share"))
    return meet.applyInArrow(compare, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    seed: int = 3,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each row that ``queries`` selects.

    ``score`` is the cosine in double precision, ranks run from 1 and ties go to the smaller
    id. Vectors that are null, empty, zero, of another length than most, or hold null or
    non-finite numbers take no part, nor do rows without an id. If there are k other rows or
    fewer, all are returned. Repeated ids are rows of their own, but a query never finds a
    row of its own id.

    Every row is filed and sent once; a query goes only to the leaves that it visits. Full
    leaves are shared out over several tasks.
    """
    spark = vectors.sparkSession
    numbers = F.col(vector_col).cast("array<double>")
    odd = F.exists(numbers, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda v: v != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not length:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == length[0].n)

    draw = lambda some, n, salt: some.orderBy(F.xxhash64(F.lit(seed + salt), "id"), "id").limit(n).toArrow()
    sample = draw(rows.select("id", "vector"), FIT_SAMPLE, 0)
    tree = Tree(_unit(_matrix(sample.column("vector").combine_chunks())))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf(_unit(_matrix(batch.column("vector")))) if batch.num_rows else np.zeros(0, np.int64)
            yield batch.append_column("leaf", pa.array(leaf, pa.int64()))

    filed = written(rows.mapInArrow(file, "id long, vector array<double>, asks boolean, leaf long"), "filed")
    sizes = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row per leaf of the tree
    shares = {leaf: -(-n // SHARE) for leaf, n in sizes.items()}

    visits = _calibrated(filed, tree, k, recall, draw, sizes)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unit(_matrix(batch.column("vector")))
            to = [(i, leaf, share) for i, q in enumerate(x) for leaf in tree.visits(q, visits) for share in range(shares.get(leaf, 0))]
            for at in range(0, len(to), 4096):
                i, leaf, share = map(list, zip(*to[at : at + 4096]))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(i)) for c in ("id", "vector")), pa.array(leaf, pa.int64()), pa.array(share, pa.int64())], names=["id", "vector", "leaf", "share"])

    asked = filed.filter("asks").select("id", "vector").mapInArrow(ask, "id long, vector array<double>, leaf long, share long")
    share = F.lit(0).cast("long")
    for leaf, n in shares.items():
        if n > 1:
            share = F.when(F.col("leaf") == leaf, F.pmod(F.xxhash64("id"), F.lit(n))).otherwise(share)
    return _top(_in_leaves(filed.withColumn("share", share), asked, k), k)


def _calibrated(filed: DataFrame, tree: Tree, k: int, recall: float, draw, sizes: dict) -> int:
    """The number of leaves to visit so that trial queries find the wanted share of neighbours."""
    trial = draw(filed.filter("asks").select("id", "vector"), TRIAL_QUERIES, 1)
    if not trial.num_rows or tree.leaves == 1:
        return tree.leaves
    ids, x = trial.column("id").to_numpy(), _matrix(trial.column("vector").combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _table(nearest(x, ids, _matrix(batch.column("vector")), batch.column("id").to_numpy(), k)).to_batches()

    found = filed.select("id", "vector").mapInArrow(compare, "query_id long, vec_id long, score double")
    true = _top(found, k).join(filed.select(F.col("id").alias("vec_id"), "leaf"), "vec_id").select("query_id", "leaf").toArrow()
    order = {i: {leaf: n for n, leaf in enumerate(tree.visits(q, tree.leaves), 1)} for i, q in zip(ids.tolist(), _unit(x))}
    needed = sorted(order[q][leaf] for q, leaf in zip(true.column("query_id").to_pylist(), true.column("leaf").to_pylist()))
    least = needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1] if needed else 1
    # enough leaves that any query meets k other rows
    smallest, rows = sorted(sizes.get(leaf, 0) for leaf in range(tree.leaves)), 0
    for n, size in enumerate(smallest, 1):
        rows += size
        if rows > k:
            return max(least, n)
    return tree.leaves


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
