"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are scaled to unit length and turned by fast pseudo-random rotations
(signs, then a Hadamard transform, three times). A table's bucket is the signed
axis that lies nearest. A query looks into the buckets of the axes nearest to
it, in every table, and what it finds there is ranked exactly.

Rows are dealt evenly into blocks with tables of their own and every query asks
every block, so a vector that a third of all rows share fills no task, and no
bucket has a cap.

Nearness is the inner product of the original vectors in double precision.
Longer vectors have larger products in any direction, so vectors get one more
component that brings them all to the same length, which makes the nearest by
angle the nearest by product. Vectors that are NULL, zero or have NULL or
non-finite components take no part. Vectors of different dimensions don't meet.
Of rows with the same id one counts, that with the largest vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384  # vectors with tables of their own; 8 MB for each 64 dimensions
AT_ONCE = 512  # queries whose scores are held together, 64 MB


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; rows are as long as a power of two."""
    n, size = vectors.shape
    for flips in signs:
        vectors = vectors * flips
        step = 1
        while step < size:
            pairs = vectors.reshape(n, -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
    return vectors


def _padded(vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Vectors with one more component, then zeros up to a power of two."""
    n, size = vectors.shape
    out = np.zeros((n, 1 << (size).bit_length()), np.float32)
    out[:, :size], out[:, size] = vectors, last
    return out


class Tables:
    """Hash tables over the distinct vectors of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tables: int) -> None:
        by_id = np.argsort(ids, kind="stable")
        self.vectors, which = np.unique(vectors[by_id], axis=0, return_inverse=True)
        which = which.ravel()
        order = np.argsort(which, kind="stable")
        self.ids, self.starts = ids[by_id][order], np.searchsorted(which[order], np.arange(len(self.vectors) + 1))
        lengths = np.linalg.norm(self.vectors, axis=1)
        points = _padded(self.vectors / lengths.max(), np.sqrt(np.maximum(1 - (lengths / lengths.max()) ** 2, 0)))
        random = np.random.default_rng(0)
        self.tables = []
        for _ in range(tables):
            signs = random.choice(np.array([-1, 1], np.float32), (3, points.shape[1]))
            turned = _rotated(points, signs)
            axis = np.abs(turned).argmax(axis=1)
            bucket = 2 * axis + (turned[np.arange(len(turned)), axis] < 0)
            members = np.argsort(bucket, kind="stable")
            self.tables.append((signs, members, np.searchsorted(bucket[members], np.arange(2 * points.shape[1] + 1))))

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, probes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and the ids and exact scores of the ``k`` nearest that it finds."""
        scores = np.full((len(queries), len(self.vectors)), -np.inf)
        asked = _padded(queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries)))
        for signs, members, starts in self.tables:
            near = _rotated(asked, signs)
            near = np.stack([near, -near], axis=2).reshape(len(near), -1)
            probed = np.argpartition(-near, min(probes, near.shape[1]) - 1, axis=1)[:, :probes]
            for b in np.unique(probed):
                inside = members[starts[b]:starts[b + 1]]
                if len(inside):
                    asking = np.flatnonzero((probed == b).any(axis=1))
                    scores[np.ix_(asking, inside)] = queries[asking] @ self.vectors[inside].T
        few = np.isfinite(scores).sum(axis=1) <= k  # these look into every bucket
        scores[few] = queries[few] @ self.vectors.T
        # Products of whole matrices differ in the last bits, so all within that of the last place are multiplied one by one.
        last = min(k + 1, len(self.vectors)) - 1  # the query itself may take a place
        least = -np.partition(-scores, last, axis=1)[:, last]
        error = 4 * queries.shape[1] * np.finfo(float).eps * np.linalg.norm(queries, axis=1) * np.linalg.norm(self.vectors, axis=1).max()
        for i, (row, bound) in enumerate(zip(scores, least - error)):
            chosen = np.flatnonzero(row >= bound)
            exact = (self.vectors[chosen] * queries[i]).sum(axis=1)
            # Of equal vectors, the smallest ids come first and the query's own may be among them.
            spans = [self.ids[self.starts[c]:self.starts[c + 1]][:k + 1] for c in chosen]
            ids, exact = np.concatenate(spans), np.repeat(exact, [len(x) for x in spans])
            other = ids != own[i]
            ids, exact = ids[other], exact[other]
            first = np.lexsort((ids, -exact))[:k]
            yield own[i], ids[first], exact[first]


def _matrix(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 16, probes: int = 12,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``vectors`` with another id.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``. Equal
    scores are ranked by id. More tables and probes find more of the true ones.
    """
    def rows(df: DataFrame) -> DataFrame:
        usable = df.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col)))
        return (usable.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(vector_col).alias("v"))
                .withColumn("size", F.size("v")))

    index, asked = rows(vectors), rows(queries)
    blocks, parts = (max(1, -(-df.count() // size)) for df, size in ((index, BLOCK), (asked, BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ["size", "block", "part"]
    index = index.withColumn("block", own(blocks)).withColumn("part", every(parts))
    asked = asked.withColumn("part", own(parts)).withColumn("block", every(blocks))

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and wanted.num_rows:
            built = Tables(block["id"].to_numpy(), _matrix(block), tables)
            ids, points = wanted["id"].to_numpy(), _matrix(wanted)
            for i in range(0, len(ids), AT_ONCE):
                found += built.search(ids[i:i + AT_ONCE], points[i:i + AT_ONCE], k, probes)
        sizes = [len(x) for _, x, _ in found]
        joined = lambda i, kind: np.concatenate([np.zeros(0, kind), *(x[i] for x in found)])
        return pa.table({"query_id": np.repeat(np.array([x[0] for x in found], np.int64), np.array(sizes, np.int64)),
                         "id": joined(1, np.int64), "score": joined(2, np.float64)})

    found = (index.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(search, "query_id bigint, id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
