"""Removing repeated runs of lines across all documents.

A line goes if it is part of a run that stands earlier as a whole and is long
enough.  Each such line also is in a shortest one of these runs: one that is too
short without its last line, or without its first.  A position starts at most
one run of the first kind and ends at most one of the second, so all lengths
are covered by two runs a line.

The documents are one long sequence of line ids.  As in the construction of a
suffix array, every position gets a rank for the line that starts there, and
each round doubles the number of lines that ranks compare: the rank of 2n lines
comes from the ranks of its two halves, found by a join.  A run of n to 2n lines
is named by the ranks of its first and its last n lines.  Among runs of the same
name the first is the original and all others are later copies, whose lines are
deleted.

Ranks are 64-bit hashes of line contents.  Only equality matters here, so
positions are never sorted, and a position whose rank is unique is dropped at
once: it can't be part of a longer repeat either.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tables import read_table, saved

#: A run counts if its lines have so many characters together, so blank lines and closing brackets stay.
MIN_CHARS = 40


def shortest_runs(chars: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines of the shortest run with ``min_chars`` that starts at each line, and of the one that ends there (0: none).

    A run that is both is given by its start only.
    """
    at, end = np.arange(len(chars)), np.cumsum(chars)
    last = np.maximum(np.searchsorted(end, end - chars + min_chars), at)
    ahead = np.where(last < len(chars), last - at + 1, 0)
    first = np.minimum(np.searchsorted(end - chars, end - min_chars, side="right") - 1, at)
    return ahead, np.where((first >= 0) & (ahead[first] != at - first + 1), at - first + 1, 0)


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each line of each text: doc_id, line (from 0), rank, chars, and ahead and back as in ``shortest_runs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [shortest_runs(x.values.to_numpy(), min_chars) for x in batch["chars"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x, pa.list_(pa.int64())) for x in zip(*runs, strict=True))] if runs else [*batch.columns, *[pa.array([], pa.list_(pa.int64()))] * 2], ["doc_id", "rank", "chars", "ahead", "back"])

    lines = docs.where("text is not null").select("doc_id", F.split("text", "\n", -1).alias("lines"))
    lines = lines.select("doc_id", F.transform("lines", lambda x: F.xxhash64(x)).alias("rank"), F.transform("lines", lambda x: F.length(x).cast("long")).alias("chars"))
    measured = lines.mapInArrow(measure, "doc_id long, rank array<long>, chars array<long>, ahead array<long>, back array<long>")
    return measured.select("doc_id", F.posexplode(F.arrays_zip("rank", "chars", "ahead", "back")).alias("line", "found")).select("doc_id", "line", "found.*")


def repeated(positions: DataFrame) -> DataFrame:
    """Keep positions whose rank occurs again; ``later`` tells all but the first of each rank."""
    ranks = positions.groupBy("rank").agg(F.count("rank").alias("copies"), F.min(F.struct("doc_id", "line")).alias("first"))
    joined = positions.join(ranks.where("copies > 1").select("rank", "first"), "rank")
    return joined.withColumn("later", F.struct("doc_id", "line") != F.col("first")).drop("first")


def _doubled(ranks: DataFrame, lines: int, min_chars: int) -> DataFrame:
    """Ranks of twice as many lines.  Where both halves are long enough, no shortest run goes that far."""
    after = ranks.select("doc_id", (F.col("line") - lines).alias("line"), F.col("rank").alias("next"), F.col("chars").alias("more"))
    both = ranks.join(after, ["doc_id", "line"]).where(F.least("chars", "more") < min_chars)
    both = both.select("doc_id", "line", F.xxhash64("rank", "next").alias("rank"), (F.col("chars") + F.col("more")).alias("chars"))
    return saved(repeated(both).drop("later"), "line-ranks")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Shortest runs of ``min_chars`` characters that repeat an earlier one: doc_id, line (its first) and lines (how many).

    Doubling goes on for as long as there are runs of more lines that may repeat.
    """
    ranks = saved(repeated(document_lines(docs, min_chars)), "line-ranks")
    found = [ranks.where("later and ahead = 1").select("doc_id", "line", F.lit(1).cast("long").alias("lines"))]
    starts = ranks.where("ahead > 1").select("doc_id", "line", F.col("ahead").alias("lines"))
    ends = ranks.where("back > 1").select("doc_id", (F.col("line") - F.col("back") + 1).cast("int").alias("line"), F.col("back").alias("lines"))
    runs, size = starts.unionByName(ends), 1
    while not runs.isEmpty():
        ranks, size = _doubled(ranks, size, min_chars), 2 * size
        first = ranks.select("doc_id", "line", F.col("rank").alias("first"))
        last = ranks.select("doc_id", F.col("line").alias("_last"), F.col("rank").alias("last"))
        runs = saved(runs.join(first, ["doc_id", "line"]), "line-runs")
        named = runs.where(F.col("lines") < 2 * size).withColumn("_last", (F.col("line") + F.col("lines") - size).cast("int")).join(last, ["doc_id", "_last"])
        named = named.select("doc_id", "line", "lines", F.xxhash64("lines", "first", "last").alias("rank"))
        found.append(saved(repeated(named).where("later").select("doc_id", "line", "lines"), "line-runs"))
        runs = runs.where(F.col("lines") >= 2 * size).drop("first")
    return functools.reduce(DataFrame.unionByName, found)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Delete later copies of repeated line runs from every text.

    A line goes if it is part of a run that stands earlier as a whole (in a
    document of smaller id, or above in its own) and has ``min_chars``
    characters or more.
    Returns doc_id, text (what is left), n_lines, n_removed and longest_run
    (most neighbouring lines removed).  A null text stays null and has no
    lines; an empty text has one empty line.  ``doc_id`` must be unique; other
    columns are not read.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    runs = repeated_lines(docs, min_chars).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("line", "lines"))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, found in zip(batch["text"], batch["runs"], strict=True):
                text, found = text.as_py(), found.as_py()
                lines = [] if text is None else text.split("\n")
                gone = np.zeros(len(lines), bool)
                for run in found or ():
                    gone[run["line"] : run["line"] + run["lines"]] = True
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                texts.append("\n".join(x for x, out in zip(lines, gone, strict=True) if not out) if found else text)
                counts.append((len(lines), int(gone.sum()), int((edges[1::2] - edges[::2]).max(initial=0))))
            numbers = np.array(counts, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), *(pa.array(x) for x in numbers.T)], ["doc_id", "text", "n_lines", "n_removed", "longest_run"])

    return docs.join(runs, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_lines long, n_removed long, longest_run long")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the later copies of repeated line runs."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents"))
