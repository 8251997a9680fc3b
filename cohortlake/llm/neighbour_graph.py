"""Exact links from vectors to their nearest neighbours.

Every query is compared with every vector, so no neighbour is missed, however
large the table or close together its vectors. The work is queries times
vectors; one matrix product does it for a block of both. Where rounding could
hide a neighbour, the distance is taken from the differences of the
components.

The vectors stay where they are read. Queries are sent to them, as many at a
time as fit in a fixed amount of memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers in the query vectors that are sent out at a time.
SENT = 1 << 20
# Queries and vectors in one matrix product, and pairs measured at a time.
QUERIES = 256
VECTORS = 1024
PAIRS = 1 << 15


def _vectors(column: pa.Array, length: int) -> np.ndarray:
    if (np.diff(np.asarray(column.offsets)) != length).any():
        raise ValueError(f"a vector does not have {length} components")
    return np.asarray(column.flatten(), np.float64).reshape(len(column), length)


def _candidates(q: np.ndarray, x: np.ndarray, same: np.ndarray, limit: np.ndarray, k: int):
    """Pairs (query, vector) that can be among the query's ``k`` nearest, by bounds on the rounding error.

    ``same`` marks pairs to leave out; ``limit`` holds square distances within
    which each query already has ``k`` neighbours. Sums that overflow compare
    as false, which keeps their pairs.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        sizes = (q**2).sum(axis=1)[:, None] + (x**2).sum(axis=1)
        slack = 4 * (q.shape[1] + 4) * np.finfo(float).eps * sizes
        d = sizes - 2 * (q @ x.T)
        if len(x) > k:
            limit = np.minimum(limit, np.partition(np.where(same, np.inf, d + slack), k - 1, axis=1)[:, k - 1])
        return np.nonzero(~(d - slack > limit[:, None] * (1 + 1e-12)) & ~same)


def _distances(q: np.ndarray, x: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    parts = [slice(at, at + PAIRS) for at in range(0, len(i), PAIRS)]
    return np.concatenate([np.zeros(0), *[np.sqrt(((q[i[p]] - x[j[p]])**2).sum(axis=1)) for p in parts]])


class _Nearest:
    """The nearest vectors so far of a block of queries, as rows (query, score, id) in this order."""

    def __init__(self, ids: np.ndarray, q: np.ndarray, k: int):
        self.ids, self.q, self.k = ids, q, k
        self.at, self.score, self.near = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.limit = np.full(len(ids), np.inf)

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        i, j = _candidates(self.q, x, self.ids[:, None] == ids, self.limit, self.k)
        at, near = np.append(self.at, i), np.append(self.near, ids[j])
        score = np.append(self.score, _distances(self.q, x, i, j))
        order = np.lexsort((near, score, at))
        rank = np.arange(len(at)) - np.searchsorted(at[order], at[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.at, self.score, self.near = at[order], score[order], near[order]
        last = rank == self.k - 1
        self.limit[self.at[last]] = self.score[last]**2

    def rows(self) -> pa.RecordBatch:
        ends = np.searchsorted(self.at, np.arange(len(self.ids) + 1)).astype(np.int32)
        found = pa.StructArray.from_arrays([pa.array(self.score), pa.array(self.near)], ["score", "id"])
        return pa.RecordBatch.from_arrays([pa.array(self.ids), pa.ListArray.from_arrays(pa.array(ends), found)],
                                          ["query_id", "found"])


def _scan(shared, k: int):
    """The ``k`` nearest of each query among the vectors of one partition."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, q = shared.value
        blocks = [_Nearest(query_ids[at:at + QUERIES], q[at:at + QUERIES], k) for at in range(0, len(q), QUERIES)]
        for batch in batches:
            ids, x = np.asarray(batch.column(0)), _vectors(batch.column(1), q.shape[1])
            for at in range(0, len(x), VECTORS):
                for block in blocks:
                    block.add(ids[at:at + VECTORS], x[at:at + VECTORS])
        for block in blocks:
            yield block.rows()
    return run


def nearest_neighbours(table: DataFrame, is_query, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query row by Euclidean distance.

    ``is_query`` is a condition on id_col. Returns query_id, rank (from 1),
    id_col and score, the distance between the original vectors; ties go to
    the smaller id. Vectors that are null, empty, zero or hold a null or
    non-finite component take no part, nor do rows without an id. Repeated
    rows are neighbours of each other at distance 0. All vectors must have one
    length.
    """
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = table.where(F.col(id_col).isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists(vector_col, lambda x: x != 0))
    valid = valid.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
    queries = valid.where(is_query(F.col("id"))).distinct()
    count, length = queries.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    turns = max(1, -(-count * length // SENT))
    found = []
    for turn in range(turns if count else 0):
        sent = queries.where(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn).toArrow().combine_chunks()
        if not len(sent):
            continue
        ids, x = (column.combine_chunks() for column in sent.columns)
        shared = table.sparkSession.sparkContext.broadcast((np.array(ids), _vectors(x, length)))
        found.append(valid.mapInArrow(_scan(shared, k), "query_id long, found array<struct<score: double, id: long>>"))
    if not found:
        found = [valid.limit(0).selectExpr("id AS query_id", "array(struct(0D AS score, id)) AS found")]
    best = reduce(DataFrame.union, found).groupBy("query_id").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return best.select("query_id", F.posexplode("found").alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias(id_col), F.col("near.score").alias("score"))
