"""Packing tokenised documents into as few fixed-length sequences as possible.

The linear grouping scheme: large pieces are sorted by length, cut into groups
of equal size, and each counts as long as the longest of its group.  Few sizes
remain, so good fillings of a sequence are found on counts alone, on the
driver, whatever the number of documents.  The tasks then put actual pieces in
the planned places, and small pieces go where they leave the least room.

Only length counts (at most one per possible length) reach the driver.  A
piece finds its place by its rank among pieces of its size, and ranks are
counted in many buckets, so no size is handled by a single task.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm import text_arrays as ta
from staylens.llm.tables import read_table, saved
from staylens.llm.token_ids import encoder

SEQUENCE = 1024
#: Id that ends each document.
END = 2
#: Pieces up to this length are small: they are not planned but fill what is left.
SMALL = 96
#: Groups of equal size that the large pieces are cut into.
GROUPS = 512
#: Buckets in which the pieces of one size are ranked.
BUCKETS = 256


class Places(NamedTuple):
    """Runs of ranks: pieces of class ``size`` from rank ``start`` on go to ``target`` + k·1, counted in ``pool``."""

    size: np.ndarray
    start: np.ndarray
    pool: np.ndarray
    target: np.ndarray


def token_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise every whole text, end it with id 2 and cut it into pieces of at most 1024 ids.

    Only the first piece of a cut document may be shorter.  A null or empty
    text is the single id 2.  ``ids_crc32`` is of the ids as little-endian
    32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            docs_at, piece_no, starts, lengths, sums = [], [], [], [], []
            for piece in ta.text_slices(batch["text"]):
                ids, counts = encode.encode_slice(piece)
                ends = np.cumsum(counts)
                whole = np.insert(ids.astype("<u4"), ends, END)
                ends = ends + np.arange(1, len(ends) + 1)
                counts = counts + 1
                parts = -(-counts // SEQUENCE)
                at = np.repeat(np.arange(len(counts)), parts)
                number = ta.ragged(np.zeros(len(parts), np.int64), parts)
                short = counts - (parts - 1) * SEQUENCE
                start = np.where(number > 0, short[at] + (number - 1) * SEQUENCE, 0)
                length = np.where(number > 0, SEQUENCE, short[at])
                first = (ends - counts)[at] + start
                sums += [zlib.crc32(whole[a : a + n]) for a, n in zip(first, length, strict=True)]
                docs_at.append(piece.first + at)
                piece_no.append(number)
                starts.append(start)
                lengths.append(length)
            if docs_at:
                columns = [batch["doc_id"].take(pa.array(np.concatenate(docs_at))), pa.array(np.concatenate(piece_no).astype(np.int32)), *(pa.array(np.concatenate(x).astype(np.int64)) for x in (starts, lengths)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def size_groups(counts: np.ndarray) -> np.ndarray:
    """For each length, the longest length of its group; counts[n] pieces have length n."""
    rounded = np.arange(len(counts))
    each = max(1.0, counts[SMALL + 1 : SEQUENCE].sum() / GROUPS)
    top, held = SEQUENCE - 1, 0
    for length in range(SEQUENCE - 1, SMALL, -1):
        if held >= each:
            top, held = length, 0
        rounded[length] = top
        held += counts[length]
    return rounded


def plan_large(counts: np.ndarray) -> tuple[Places, int]:
    """Fill sequences with the few sizes; counts[s] pieces have rounded size s.

    Each time the largest size left is joined by the set of sizes that fills
    the sequence best, as often as the counts allow.
    """
    left = counts.copy()
    taken = np.zeros(len(counts), np.int64)
    rows, sequences = [], 0
    while left.any():
        largest = int(np.flatnonzero(left)[-1])
        room = SEQUENCE - largest
        left[largest] -= 1
        sizes = np.flatnonzero(left[: room + 1])[::-1]
        # last[r]: the size put in last to fill exactly r; larger sizes are tried first.
        last = np.zeros(room + 1, np.int64)
        reached = np.zeros(room + 1, bool)
        reached[0] = True
        for size in sizes:
            for _ in range(min(int(left[size]), room // size)):
                new = np.zeros_like(reached)
                new[size:] = reached[:-size] & ~reached[size:]
                if not new.any():
                    break
                last[new] = size
                reached |= new
            if reached[room]:
                break
        left[largest] += 1
        fill, need = int(np.flatnonzero(reached)[-1]), defaultdict(int, {largest: 1})
        while fill:
            need[int(last[fill])] += 1
            fill -= int(last[fill])
        if any(left[s] < n for s, n in need.items()):
            need = {largest: 1}
        times = min(int(left[s]) // n for s, n in need.items())
        for size, n in need.items():
            for _ in range(n):
                rows.append((size, taken[size], 0, sequences))
                taken[size] += times
            left[size] -= n * times
        sequences += times
    return _places(rows), sequences


def plan_small(counts: np.ndarray, gaps: np.ndarray) -> Places:
    """Best fit on counts: counts[n] small pieces of length n, gaps[g] sequences with g places free.

    A place is a rank among the sequences of one gap; pool 0 are new sequences.
    """
    free: list[list[tuple[int, int, int]]] = [[] for _ in range(SEQUENCE + 1)]  # by room left: pool, first rank, how many
    for gap in range(1, SEQUENCE):
        if gaps[gap]:
            free[gap].append((gap, 0, int(gaps[gap])))
    rows, new = [], 0
    for size in range(min(SMALL, len(counts) - 1), 0, -1):
        left, rank = int(counts[size]), 0
        room = size
        while left:
            while room < SEQUENCE and not free[room]:
                room += 1
            if room == SEQUENCE and not free[room]:
                opened = -(-left // (SEQUENCE // size))
                free[room].append((0, new, opened))
                new += opened
            pool, first, many = free[room].pop()
            used = min(many, left)
            rows.append((size, rank, pool, first))
            if used < many:
                free[room].append((pool, first + used, many - used))
            free[room - size].append((pool, first, used))
            if room - size >= size:
                room = size
            left -= used
            rank += used
    return _places(rows)


def _places(rows: list[tuple]) -> Places:
    return Places(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)


def ranked(df: DataFrame, size: str, *key: str) -> DataFrame:
    """Add ``rank``: 0, 1, ... among the rows of each ``size``, in buckets of hashed keys.

    ``size`` has at most 1025 values, so the table of bucket sizes is bounded.
    """
    cut = df.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(BUCKETS)))
    before = Window.partitionBy(size).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(size, "bucket").count().select(size, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(size, "bucket").orderBy(*key)) - 1
    return cut.withColumn("within", within).join(F.broadcast(sizes), [size, "bucket"]).withColumn("rank", F.col("before") + F.col("within")).drop("bucket", "before", "within")


def placed(df: DataFrame, places: Places, size: str) -> DataFrame:
    """Add ``pool`` and ``target`` of the run of ranks that each row falls in."""

    keys = places.size * (1 << 44) + places.start

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = batch[size].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, sizes * (1 << 44) + ranks, side="right") - 1
            target = places.target[at] + ranks - places.start[at]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places.pool[at]), pa.array(target)], [*batch.schema.names, "pool", "target"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(find, f"{schema}, pool long, target long")


def _counts(df: DataFrame, size: str | Column) -> np.ndarray:
    """How many rows have each size from 0 to 1024."""
    counts = np.zeros(SEQUENCE + 1, np.int64)
    for row in df.groupBy(F.col(size).alias("size") if isinstance(size, str) else size.alias("size")).count().collect():
        counts[row["size"]] = row["count"]
    return counts


def pack(pieces: DataFrame) -> DataFrame:
    """Give every piece a sequence and a place in it, without gaps.

    ``pieces`` has doc_id, piece and length (1 to 1024), and is read several
    times, so it should be a saved table; further columns are kept.  The pair
    of doc_id and piece must be unique.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    key = ("doc_id", "piece", "length")
    lengths = _counts(pieces, "length")
    rounded = size_groups(lengths)
    sizes = np.zeros(SEQUENCE + 1, np.int64)
    np.add.at(sizes, rounded[SMALL + 1 : SEQUENCE], lengths[SMALL + 1 : SEQUENCE])
    plan, planned = plan_large(sizes)
    size = F.element_at(F.array(*(F.lit(int(x)) for x in rounded)), F.col("length").cast("int") + 1).cast("long")
    large = pieces.where((F.col("length") > SMALL) & (F.col("length") < SEQUENCE)).select(*key, size.alias("size"))
    large = placed(ranked(large, "size", "doc_id", "piece"), plan, "size").select(*key, F.col("target").alias("sequence_id"))
    large = saved(large, "packed-large")
    room = large.groupBy("sequence_id").agg((SEQUENCE - F.sum("length")).alias("gap"))
    gaps = _counts(room, "gap")
    filling = plan_small(lengths[: SMALL + 1], gaps)
    small = placed(ranked(pieces.where(F.col("length") <= SMALL).select(*key), "length", "doc_id", "piece"), filling, "length")
    used = ranked(room.where("gap > 0"), "gap", "sequence_id").select(F.col("gap").alias("pool"), F.col("rank").alias("target"), "sequence_id")
    small = small.join(used, ["pool", "target"], "left")
    small = small.select(*key, F.coalesce("sequence_id", F.col("target") + planned).alias("sequence_id"))
    fresh = planned + int(lengths[: SMALL + 1].sum())
    # Full pieces have a sequence of their own, numbered after all others within each task.
    full = pieces.where(F.col("length") == SEQUENCE).select(*key, (F.monotonically_increasing_id() + fresh).alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    shared = large.unionByName(small).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    result = shared.unionByName(full.withColumn("offset", F.lit(0).cast("long"))).drop("length")
    return pieces.join(result, ["doc_id", "piece"])


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and say where each piece goes.

    ``tokenizer`` is the path of a byte-level BPE file; the default is
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = saved(token_pieces(docs, path), "token-pieces")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as token pieces in sequences of 1024 ids: where each piece goes."""
    return pack_documents(read_table(spark, base_dir, "documents"))
