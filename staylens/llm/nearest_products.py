"""Nearest neighbours by inner product: a block matrix join on 8-bit numbers, exact in the end.

Queries and candidates are dealt into blocks, and each pair of blocks meets in
one task.  There, vectors are rounded to whole numbers from -127 to 127 and
multiplied as matrices.  What rounding took from a vector is known, and bounds
how far such a product can be off (Cauchy and Schwarz).  A pair whose product
can't reach the query's k best so far is done with; the others are multiplied
again in double precision and merged into the query's heap.  A task returns k
pairs for each of its queries at most, however many vectors are alike.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.tables import saved

#: Vectors of a block, about.
QUERY_ROWS, CANDIDATE_ROWS = 8192, 16384
#: Queries and candidates of one product of matrices.
TILE = 512, 4096
LEVELS = 127
#: Up to this many dimensions, sums of products of whole numbers are exact in single precision.
EXACT_SINGLE = 2**24 // LEVELS**2


class Rounded(NamedTuple):
    """Vectors as ``scale`` times whole numbers, and the lengths of those and of what rounding took away."""

    whole: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    lost: np.ndarray


def rounded(vectors: np.ndarray) -> Rounded:
    scale = np.maximum(np.abs(vectors).max(axis=1) / LEVELS, np.finfo(float).tiny)
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    back = whole * scale[:, None]
    return Rounded(whole, scale, np.linalg.norm(back, axis=1), np.linalg.norm(vectors - back, axis=1))


def product_bounds(a: Rounded, b: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Products of all rows of a and b from their whole numbers, and how far each can be off."""
    kind = np.float32 if a.whole.shape[1] <= EXACT_SINGLE else np.float64
    about = (a.whole.astype(kind) @ b.whole.T.astype(kind)) * a.scale[:, None] * b.scale
    # a.b = (a' + da).(b' + db), so what is missing is a'.db + da.b' + da.db; a little more covers the sums' own rounding.
    off = np.outer(a.length, b.lost) + np.outer(a.lost, b.length + b.lost)
    return about, off * (1 + 1e-9) + 1e-12 * np.outer(a.length, b.length)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query the k best (-product, id), least first; ids equal to the query's don't count."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    candidates = rounded(vectors)
    for top in range(0, len(queries), TILE[0]):
        some = rounded(queries[top : top + TILE[0]])
        for left in range(0, len(vectors), TILE[1]):
            here = slice(left, left + TILE[1])
            about, off = product_bounds(some, Rounded(*(x[here] for x in candidates)))
            own = query_ids[top : top + TILE[0], None] == ids[here]
            least = np.where(own, -np.inf, about - off)
            # k candidates of this tile reach this product for certain, or k found before.
            limit = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] >= k else np.full(len(least), -np.inf)
            known = [-heap[-1][0] if len(heap) == k else -np.inf for heap in heaps[top : top + TILE[0]]]
            alive = (about + off >= np.maximum(limit, known)[:, None]) & ~own
            for i in np.flatnonzero(alive.any(axis=1)):
                at = left + np.flatnonzero(alive[i])
                products = (vectors[at] * queries[top + i]).sum(axis=1)  # row by row, so that equal vectors get equal products
                first = np.lexsort((ids[at], -products))[:k]
                found = zip((-products[first]).tolist(), ids[at[first]].tolist(), strict=True)
                heaps[top + i] = [x for x, _ in zip(heapq.merge(heaps[top + i], found), range(k), strict=False)]
    return heaps


def _usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return finite & F.exists(vector, lambda x: x != 0)


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; queries are those of its rows that
    ``is_query`` (a condition on vec_id) names, and each is compared with every
    other row.  Equal products go by the smaller vec_id.  Vectors that are null,
    empty or zero, or hold a null or non-finite component, take no part, nor do
    rows without vec_id.  Vectors are compared with those of their own length.
    Of several rows with one vec_id the least vector counts.  The work is that of
    all queries times all rows; what travels is each query once for every
    16384 candidates, and each candidate once for every 8192 queries.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = saved(rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("length"), is_query.alias("query")), "vectors")
    n, queries = rows.agg(F.count("*"), F.count_if("query")).first()
    across, down = n // CANDIDATE_ROWS + 1, queries // QUERY_ROWS + 1
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = rows.where("query").withColumn("row", deal(down)).withColumn("column", each(across))
    offered = rows.withColumn("query", F.lit(False)).withColumn("column", deal(across)).withColumn("row", each(down))

    def meet(block: pa.Table) -> pa.Table:
        query = np.asarray(block["query"])
        ids = np.asarray(block["vec_id"])
        values = np.asarray(pa.chunked_array([x.flatten() for x in block["embedding"].chunks], pa.float64())).reshape(len(ids), -1)
        found = _best(values[query], ids[query], values[~query], ids[~query], k)
        query_id = np.repeat(ids[query], [len(x) for x in found])
        pairs = [x for heap in found for x in heap]
        return pa.table({"query_id": query_id, "vec_id": pa.array([x[1] for x in pairs], pa.int64()), "score": pa.array([-x[0] for x in pairs], pa.float64())})

    found = asked.unionByName(offered).groupBy("length", "row", "column").applyInArrow(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
