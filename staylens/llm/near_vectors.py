"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors with a cosine of 0.9 or more lie within a squared distance of 0.2.
Rotated vectors are split into blocks of dimensions, and each block gets a share
of that budget in proportion to its variance.  Two such vectors must keep to the
budget in one block at least, so joining each block by range finds every pair.

Vectors are dealt into groups, and each pair of groups meets in one task of
bounded size, which does this join for all blocks.  Within a block, vectors go to
the cell of their nearest pivot, and also to each further cell whose border lies
within the range.  Cells exist only inside a task, so a vector is sent once per
group, not once per block and cell.  Tasks check what they find exactly, in
double precision, and return counts and the links that hold groups together,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.components import connected_components
from staylens.llm.tables import read_table, saved

COSINE = 0.9
BLOCKS = 4
#: Vectors of a group, about.  Small tables get up to ``SMALL_GROUPS`` groups of at least ``CELL_ROWS``, to keep all tasks busy.
GROUP_ROWS, SMALL_GROUPS = 65_536, 5
#: Vectors of a table for each pivot.
CELL_ROWS = 4096
#: Vectors that the rotation and the pivots are taken from, and pivots per block, at most.
SAMPLE_ROWS, PIVOTS = 4096, 8
#: Coordinates are rounded to this grid before the rotation.  All its sums are then exact in double precision,
#: so a vector is rotated to the same bits in every task, whatever rows are with it.
GRID = 2.0**25


class Subspaces:
    """The rotation, the dimensions and budget of each block, and its pivots."""

    def __init__(self, sample: np.ndarray, rows: int):
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        variance, axes = np.linalg.eigh(unit.T @ unit)
        self.axes = np.rint(axes[:, ::-1] * GRID) / GRID
        variance = np.maximum(variance[::-1], 1e-12)
        # Deal the axes out in turn, so that all blocks hold strong and weak ones.
        self.blocks = [np.arange(i, len(variance), BLOCKS) for i in range(min(BLOCKS, len(variance)))]
        # A little more than the exact budget, for rounding.
        self.budgets = [2.0 * (1 - COSINE) * variance[b].sum() / variance.sum() + 1e-5 for b in self.blocks]
        pivots = (unit @ self.axes)[: max(1, min(PIVOTS, rows // CELL_ROWS))]
        self.pivots = [pivots[:, b] for b in self.blocks]

    def rotated(self, unit: np.ndarray) -> np.ndarray:
        return (np.rint(unit * GRID) / GRID) @ self.axes

    def within(self, block: int, rotated: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether the rows x and y keep to the block's budget: the same answer in every task, in either order."""
        total = np.zeros(len(x), rotated.dtype)
        for column in self.blocks[block]:  # one by one, so that the order of the sum never changes
            total += (rotated[x, column] - rotated[y, column]) ** 2
        return total <= self.budgets[block]

    def cells(self, rotated: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Each row's own cell, and which later cells may hold a partner."""
        part, pivots = rotated[:, self.blocks[block]], self.pivots[block]
        square = (part**2).sum(1)[:, None] - 2 * part @ pivots.T + (pivots**2).sum(1)
        home = square.argmin(axis=1)
        apart = np.linalg.norm(pivots[:, None] - pivots, axis=2)[home]
        border = (square - square[np.arange(len(home)), home][:, None]) / np.maximum(2 * apart, 1e-12)
        return home, (border <= np.sqrt(self.budgets[block]) + 1e-6) & (np.arange(len(pivots)) > home[:, None])


def _vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.float32).reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def members_of(rows: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and vector (32-bit numbers as bytes) of each usable vector."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, found = [], []
            for i, x in enumerate(batch["embedding"]):
                vector = np.array(x.as_py() if x.is_valid else [], dtype=np.float32)  # a null inside becomes not a number
                if len(vector) == dimensions and np.isfinite(vector).all() and vector.any():
                    keep.append(i)
                    found.append((vector + np.float32(0)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(keep, pa.int64())), pa.array(found, pa.binary())], ["vec_id", "vector"])

    return rows.select("vec_id", "embedding").mapInArrow(pack, "vec_id long, vector binary")


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the groups of each a and b; labels point to smaller places."""
    while True:
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        one, other = labels[a], labels[b]
        apart = one != other
        if not apart.any():
            return labels
        labels[np.maximum(one, other)[apart]] = np.minimum(one, other)[apart]


def _compare(rows: pd.DataFrame, spaces: Subspaces) -> pd.DataFrame:
    """Links between the owners and the guests of a cell: ids with link counts, and one link per joined id."""
    block = int(rows.part.iloc[0])
    rows = rows.sort_values("id", ignore_index=True)
    unit = _unit(_vectors(rows.vector))
    rotated = spaces.rotated(unit).astype(np.float32)
    owner, guest = np.flatnonzero(rows.owner), np.flatnonzero(~rows.owner)
    home, copies, ids = rows.home.to_numpy(), rows.copies.to_numpy(), rows.id.to_numpy()
    counts, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
    part = rotated[:, spaces.blocks[block]]
    square = (part**2).sum(1)
    # The search rounds otherwise than ``within``; this is more than both can be off.
    reach = spaces.budgets[block] + (part.shape[1] + 8) * 2.0**-22
    step = max(16, 2**20 // max(1, len(guest)))  # so many that a table of distances stays in the processor's cache
    for at in range(0, len(owner), step):
        some = owner[at : at + step]
        near = square[some][:, None] - 2 * part[some] @ part[guest].T + square[guest] <= reach
        a, b = np.nonzero(near)
        for cut in range(0, len(a), 100_000):
            x, y = some[a[cut : cut + 100_000]], guest[b[cut : cut + 100_000]]
            # Two owners of one cell meet twice; count them once.  A pair found in an earlier block is counted there.
            new = (~home[y] | (ids[x] < ids[y])) & spaces.within(block, rotated, x, y)
            for earlier in range(block):
                new &= ~spaces.within(earlier, rotated, x, y)
            x, y = x[new], y[new]
            linked = np.einsum("ij,ij->i", unit[x], unit[y]) >= COSINE
            x, y = x[linked], y[linked]
            np.add.at(counts, x, copies[y])
            np.add.at(counts, y, copies[x])
            labels = _join(labels, x, y)
    found = np.flatnonzero((counts > 0) | (labels != np.arange(len(rows))))
    return pd.DataFrame({"a": ids[found], "b": ids[labels[found]], "links": counts[found]})


def _deal(rows: pd.DataFrame, spaces: Subspaces) -> dict[tuple[int, int], pd.DataFrame]:
    """The rows of each cell by block and cell; ``home`` tells whether it is their own."""
    found = {}
    rotated = spaces.rotated(_unit(_vectors(rows.vector))) if len(rows) else None
    for part in range(len(spaces.blocks) if len(rows) else 0):
        home, others = spaces.cells(rotated, part)
        for cell in range(others.shape[1]):
            own = home == cell
            at = np.flatnonzero(own | others[:, cell])
            found[part, cell] = rows.iloc[at].assign(part=part, home=own[at])
    return found


def _meet(rows: pd.DataFrame, spaces: Subspaces) -> pd.DataFrame:
    """Links between two groups of vectors, or within one."""
    ends = {int(rows.i.iloc[0]), int(rows.j.iloc[0])}
    sides = [_deal(rows[rows.side == x], spaces) for x in sorted(ends)]
    found = [pd.DataFrame({"a": [], "b": [], "links": []}, dtype=np.int64)]
    for one, other in [(sides[0], sides[0])] if len(sides) == 1 else [sides, sides[::-1]]:
        for cell in one.keys() & other.keys():
            owners = one[cell][one[cell].home]
            if len(owners) and len(other[cell]):
                found.append(_compare(pd.concat([owners.assign(owner=True), other[cell].assign(owner=False)]), spaces))
    return pd.concat(found)


def near_vectors(rows: DataFrame) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more.

    ``rows`` has vec_id (unique) and embedding; other columns are not read.
    Returns vec_id, n_links, component_id (smallest vec_id that links reach)
    and kept (vec_id is component_id).  A vector that is null or zero, holds a
    null or non-finite number, or has another length than most links with
    nothing and is kept.  An empty table gives an empty result.
    """
    rows = rows.select("vec_id", "embedding")
    sizes = rows.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    members = members_of(rows, sizes.n if sizes else 0)
    distinct = saved(members.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("vec_id").alias("copies")), "vectors")
    count = distinct.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    spaces = Subspaces(_vectors(distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toPandas().vector), count)

    groups = max(-(-count // GROUP_ROWS), min(SMALL_GROUPS, -(-count // CELL_ROWS)))
    dealt = distinct.withColumn("side", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    dealt = dealt.select("vector", "id", "copies", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    found = dealt.groupBy("i", "j").applyInPandas(lambda x: _meet(x, spaces), "a long, b long, links long")
    found = saved(found, "vector-links")
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found)
    named = distinct.join(linked, "id", "left").join(groups, "id", "left")
    named = named.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    members = members.join(named, "vector").select("vec_id", "n_links", "component_id")
    out = rows.select("vec_id").join(members, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
