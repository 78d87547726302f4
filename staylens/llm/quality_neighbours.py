"""Text quality by a vote of the nearest labelled documents.

Every text becomes a vector of hashed character patterns; a truncated singular
value decomposition of labelled vectors gives a small latent space.  The
labelled vectors are few and bounded, so every task holds them all and compares
its documents with each of them, exactly and in blocks.  The nearest ones vote,
each with its cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import text_arrays as ta
from staylens.llm.tables import labelled_sample, read_table, remainder

#: Labelled documents that are compared with every document, at most.
SAMPLE_ROWS = 4096
LATENT = 48
NEIGHBOURS = 15
#: Hashed patterns: the first half for letters as they are, the rest for kinds of characters.
PATTERNS = 1024

_LETTERS = np.random.default_rng(11).integers(0, 2**16, (3, 256), dtype=np.uint32)
#: Kinds of characters: lower case, upper case, digit, beyond ASCII; any other byte is its own kind.
_KINDS = np.arange(256, dtype=np.uint32)
for _kind, _range in enumerate(((0x61, 0x7A), (0x41, 0x5A), (0x30, 0x39), (0x80, 0xFF))):
    _KINDS[_range[0] : _range[1] + 1] = _kind + 256


class Voters(NamedTuple):
    """The fitted space and the labelled vectors in it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def pattern_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows, one per text: how often each hashed pattern occurs in the whole text."""
    half = PATTERNS // 2
    for piece in ta.text_slices(column):
        n, data = len(piece.starts), piece.data
        counts = np.zeros((n, PATTERNS), dtype=np.float32)
        if len(data) > 2:
            text = np.repeat(np.arange(n), piece.ends - piece.starts)[:-2]
            same = np.repeat(piece.ends, piece.ends - piece.starts)[:-2] > np.arange(len(data) - 2) + 2
            letters = (_LETTERS[0][data[:-2]] ^ _LETTERS[1][data[1:-1]] ^ _LETTERS[2][data[2:]]) % half
            kinds = _KINDS[data]
            shapes = (kinds[:-2] * 73 + kinds[1:-1] * 1009 + kinds[2:] * 9176) % half
            for at, values in ((0, letters), (half, shapes)):
                counts[:, at : at + half] = np.bincount((text * half + values)[same], minlength=n * half).reshape(n, half)
        yield counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_voters(sample: DataFrame) -> Voters:
    """Fit the latent space on labelled texts (text, label), a bounded number of rows."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in pattern_counts(batch["text"]):
                rows = pa.array([x.tobytes() for x in block], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][at : at + len(block)], batch["label"][at : at + len(block)], rows], ["doc_id", "label", "counts"])
                at += len(block)

    rows = sample.select("doc_id", "label", "text").mapInArrow(counts, "doc_id long, label int, counts binary").toArrow().sort_by("doc_id")
    labels = rows["label"].to_numpy().astype(np.float32)
    if not len(labels):
        return Voters(np.ones(PATTERNS, np.float32), np.zeros((PATTERNS, LATENT), np.float32), np.zeros((0, LATENT), np.float32), labels)
    found = np.frombuffer(b"".join(rows["counts"].to_pylist()), dtype=np.float32).reshape(-1, PATTERNS)
    weights = np.log((1 + len(found)) / (1 + np.count_nonzero(found, axis=0))).astype(np.float32) + 1
    vectors = _unit(np.log1p(found) * weights)
    _, axes = np.linalg.eigh((vectors.T @ vectors).astype(np.float64))
    axes = axes[:, ::-1][:, :LATENT].astype(np.float32)
    return Voters(weights, axes, _unit(vectors @ axes), labels)


def vote(voters: Voters, counts: np.ndarray) -> np.ndarray:
    """Share of similarity that the nearest labelled vectors give to label 1."""
    prior = float(voters.labels.mean()) if len(voters.labels) else 0.5
    if not len(voters.labels):
        return np.full(len(counts), prior)
    vectors = _unit(_unit(np.log1p(counts) * voters.weights) @ voters.axes)
    cosines = vectors @ voters.vectors.T
    k = min(NEIGHBOURS, len(voters.labels))
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, None).astype(np.float64) ** 8
    total = weight.sum(axis=1)
    score = (weight * voters.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-300)
    return np.where((counts.sum(axis=1) > 0) & (total > 1e-300), np.clip(score, 0, 1), prior)


def score_quality(docs: DataFrame, voters: Voters) -> DataFrame:
    """Score every whole text: doc_id, score from 0 to 1, predicted 0 or 1.

    Null, empty and one- or two-byte texts get the share of good documents
    among the labelled ones.  Repeated rows are scored each; an empty table
    gives an empty result.  Other columns of ``docs`` are not read.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vote(voters, block[i : i + 512]) for block in pattern_counts(batch["text"]) for i in range(0, len(block), 512)]
            score = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, voters: Voters) -> DataFrame:
    """The rows of ``docs`` that the vote accepts, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vote(voters, block[i : i + 512]) for block in pattern_counts(batch["text"]) for i in range(0, len(block), 512)]
            yield batch.filter(pa.array(np.concatenate(found) >= 0.5)) if found else batch

    return docs.mapInArrow(keep, docs.schema)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Voters:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out third."""
    return fit_voters(labelled_sample(docs, labels, "quality", remainder("doc_id", 3) != 1, sample_rows))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    voters = learn_quality(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, voters).select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
