"""Reproducible, partitioning-independent splits and folds.

Rows are ordered by a seeded 64-bit hash of their key (ties by the key), so
the order depends only on the seed and the data.  An exact global rank in
that order is built without a single-partition window: the hash range is cut
into buckets by its top bits (monotone in the hash), each bucket is ranked
by a window partitioned by bucket, and bucket offsets come from a running sum
over the small per-bucket count table.  Hashes of distinct keys are uniform,
so buckets are balanced whatever the key distribution.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Target number of rows per rank bucket.  A bucket stays in one task, and the
# fits that follow a split run where its rows are: small ones use every core.
ROWS_PER_BUCKET = 5_000


def seeded_hash(key: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key))


def global_rank(df: DataFrame, key: str, seed: int, rows: int | None = None, out: str = "rank") -> DataFrame:
    """Add ``out``: the 0-based position of each row in seeded-hash order.

    ``key`` must be unique.  ``rows`` (the row count) may be passed when
    already known, to size the buckets.
    """
    n = rows if rows is not None else df.count()
    bits = max(0, min(20, math.ceil(math.log2(max(1, n / ROWS_PER_BUCKET)))))
    h = seeded_hash(key, seed)
    # The top ``bits`` bits of the signed hash, shifted to 0 .. 2^bits - 1.
    bucket = (F.shiftright(h, 64 - bits) + F.lit(2 ** (bits - 1))) if bits > 0 else F.lit(0)
    keyed = df.withColumn("_h", h).withColumn("_bucket", bucket.cast("int"))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket", (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, subset=["_off"])
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", key)) - 1
    # At most 2^20 buckets (bits <= 20), so the offset table is small enough to broadcast.
    ranked = keyed.withColumn("_within", within).join(F.broadcast(offsets), "_bucket")
    return ranked.withColumn(out, (F.col("_off") + F.col("_within")).cast("long")).drop("_h", "_bucket", "_within", "_off")


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 357, out: str = "split") -> DataFrame:
    """Add ``out`` = 'test' for exactly ceil(test_size·n) rows, else 'train'."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    ranked = global_rank(df, key, seed, rows=n, out="_rank")
    return ranked.withColumn(out, F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train"))).drop("_rank")


def kfold_assign(df: DataFrame, key: str, folds: int = 10, seed: int = 42, out: str = "fold") -> DataFrame:
    """Add ``out`` in 0..folds-1; fold sizes differ by at most one."""
    ranked = global_rank(df, key, seed, out="_rank")
    return ranked.withColumn(out, F.pmod(F.col("_rank"), F.lit(folds)).cast("int")).drop("_rank")
