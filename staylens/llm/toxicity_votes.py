"""Toxicity by weak supervision.

Many weak voters look at each text: lists of abusive words, word beginnings
(so inflected forms count) and writing patterns.  A generative label model
looks only at how the votes fall together over all documents and estimates how
often each voter fires on toxic and on clean texts.  Voters that agree more
than such a model explains are modelled jointly, so their evidence is not
counted twice.  A linear classifier over words then learns the model's
posterior labels and scores every text.

The word lists come from labelled documents, and a short list of plain English
insults is always there.  Words are compared in lower case by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import text_arrays as ta
from staylens.llm.tables import labelled_sample, read_table, remainder, saved

#: Labelled documents used to find word lists, and documents used to train the classifier, at most.
SAMPLE_ROWS = 16_000
#: Words or word beginnings kept as features, at most.
FEATURES = 3_000
#: Least log likelihood ratio of a feature: so strong that none of a million unrelated words should reach it.
EVIDENCE = 12.0
#: Lists that the found words are dealt to, one voter each; word beginnings likewise.
WORD_LISTS, STEM_LISTS = 8, 2
STEM_BYTES = 5
#: Plain English insults; one voter of its own.
INSULTS = "bastard bitch clown creep disgusting dumb filthy fool idiot imbecile jerk loser moron pathetic pig scum stupid trash ugly vermin worthless".split()
VOTERS = WORD_LISTS + STEM_LISTS + 3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_STEM_MARK = np.uint64(0x5DEECE66D)


class LabelModel(NamedTuple):
    """Share of toxic texts, and per group of voters the chance of each joint vote by class."""

    prior: float
    groups: list[list[int]]
    tables: list[np.ndarray]


class Classifier(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(piece: ta.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each distinct word and word beginning of each text."""
    words = ta.words_of(piece._replace(data=_LOWER[piece.data]), ta.ALPHANUMERIC)
    if not len(words.text):
        return words.text, words.hash
    long = words.end - words.start > STEM_BYTES
    first = words.start[long]
    stems = ta.span_hashes(_LOWER[piece.data], first, first + STEM_BYTES - 1) ^ _STEM_MARK
    return np.concatenate([words.text, words.text[long]]), np.concatenate([words.hash, stems])


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single lower-case words, as texts are hashed."""
    return np.sort(np.concatenate([ta.words_of(p, ta.ALPHANUMERIC).hash for p in ta.text_slices(pa.array(words))]))


def _found(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in a sorted table, and where."""
    if not len(table):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return table[at] == hashes, at


def marked_features(sample: DataFrame, most: int = FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Features that occur in clearly more of the positive texts: hashes, log odds, strongest first.

    ``sample`` has text and label (0 to 1, fractions allowed), a bounded number of rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy(zero_copy_only=False)
            for piece in ta.text_slices(batch["text"]):
                text, hashes = _features(piece)
                rows = pd.DataFrame({"text": text, "hash": hashes.view(np.int64)}).drop_duplicates()
                rows["positive"] = label[piece.first + rows.text.to_numpy(np.int64)]
                sums = rows.groupby("hash").positive.agg(["sum", "size"]).reset_index()
                yield pa.RecordBatch.from_arrays([pa.array(sums["hash"]), pa.array(sums["sum"], pa.float64()), pa.array(sums["size"], pa.int64())], ["hash", "positive", "texts"])

    totals = sample.agg(F.sum("label").alias("positive"), F.count("label").alias("texts")).first()
    if not totals.texts or not 0 < totals.positive < totals.texts:
        return np.zeros(0, np.uint64), np.zeros(0)
    share = totals.positive / totals.texts
    clean = totals.texts - totals.positive
    sums = sample.select("text", F.col("label").cast("double").alias("label")).mapInArrow(counted, "hash long, positive double, texts long")
    sums = sums.groupBy("hash").agg(F.sum("positive").alias("p"), F.sum("texts").alias("n")).withColumn("q", F.col("n") - F.col("p"))
    odds = F.log((F.col("p") + 0.25) / (totals.positive + 0.5)) - F.log((F.col("q") + 0.25) / (clean + 0.5))
    # Log likelihood ratio against the overall share of positive texts.
    evidence = F.col("p") * F.log(F.greatest("p", F.lit(1e-9)) / F.col("n") / share) + F.col("q") * F.log(F.greatest("q", F.lit(1e-9)) / F.col("n") / (1 - share))
    best = sums.withColumn("odds", odds).withColumn("evidence", evidence).where((F.col("odds") > 1.5) & (F.col("evidence") > EVIDENCE))
    top = best.orderBy(F.col("evidence").desc(), "hash").limit(most).toPandas()
    return top["hash"].to_numpy(np.int64).view(np.uint64), top["odds"].to_numpy(float)


def one_of_copies(sample: DataFrame) -> DataFrame:
    """Keep one of each group of copies or near copies, so no copied text looks like evidence.

    Texts are alike if the smallest hash of their five-word runs is the same in
    one of two orders.  Texts of under five words are kept.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.arange(2 * batch.num_rows, dtype=np.int64).reshape(2, -1)
            for piece in ta.text_slices(batch["text"]):
                words = ta.words_of(piece)
                grams = ta.gram_hashes(words.hash, 5)
                whole = words.text[: len(grams)] == words.text[4 : 4 + len(grams)]
                text, grams = words.text[: len(grams)][whole], grams[whole]
                if len(text):
                    heads = np.flatnonzero(np.diff(text, prepend=-1))
                    for order, values in enumerate((grams, ta.mix(grams))):
                        found[order, piece.first + text[heads]] = np.minimum.reduceat(values, heads).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[0]), pa.array(found[1])], [*batch.schema.names, "a", "b"])

    keyed = sample.select("doc_id", "text", "label").mapInArrow(keys, "doc_id long, text string, label int, a long, b long")
    for key in ("a", "b"):  # of near copies the one with the smallest doc_id stays
        keyed = keyed.groupBy(F.col(key).alias("key")).agg(F.min(F.struct(*keyed.columns)).alias("row")).select("row.*")
    return keyed.drop("a", "b")


def cast_votes(docs: DataFrame, marked: np.ndarray) -> DataFrame:
    """One row per document: doc_id and its votes, one bit per voter."""
    voter = np.concatenate([np.arange(len(marked)) % (WORD_LISTS + STEM_LISTS)])
    order = np.argsort(marked)
    table, voter = marked[order], voter[order]
    insults = hash_words(INSULTS)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros(batch.num_rows, dtype=np.int64)
            for piece in ta.text_slices(batch["text"]):
                text, hashes = _features(piece)
                hit, at = _found(table, hashes)
                np.bitwise_or.at(bits, piece.first + text[hit], np.int64(1) << voter[at[hit]] if len(table) else 0)
                hit, _ = _found(insults, hashes)
                bits[piece.first + text[hit]] |= 1 << (WORD_LISTS + STEM_LISTS)
                size = np.maximum(piece.ends - piece.starts, 1)
                for bit, kind in ((1, (piece.data >= 0x41) & (piece.data <= 0x5A)), (2, piece.data == 0x21)):
                    sums = np.concatenate([[0], np.cumsum(kind)])
                    often = (sums[piece.ends] - sums[piece.starts]) > size * (0.3 if bit == 1 else 0.03)
                    bits[piece.first : piece.first + len(size)] |= often.astype(np.int64) << (WORD_LISTS + STEM_LISTS + bit)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "votes"])

    return docs.select("doc_id", "text").mapInArrow(votes, "doc_id long, votes long")


def _posterior(model: LabelModel, votes: np.ndarray) -> np.ndarray:
    chance = np.log([[1 - model.prior], [model.prior]]) + np.zeros(len(votes))
    for group, table in zip(model.groups, model.tables, strict=True):
        joint = sum(((votes >> v) & 1) << i for i, v in enumerate(group))
        chance = chance + np.log(table[:, joint])
    return 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, prior: float = 0.1, rounds: int = 60) -> LabelModel:
    """Estimate voters from how often each combination of votes occurs, without labels.

    First all voters count as independent within a class.  Then the pairs whose
    votes still go together within a class are joined, and the model is fitted anew.
    """
    groups = [[v] for v in range(VOTERS)]
    for joined in (False, True):
        fired = np.array([bin(int(v) & ((1 << (WORD_LISTS + STEM_LISTS + 1)) - 1)).count("1") for v in votes])
        toxic = np.where(fired >= 2, 0.95, np.where(fired == 1, 0.4, 0.01)) if not joined else toxic
        for _ in range(rounds):
            weight = np.stack([(1 - toxic) * counts, toxic * counts])
            tables = []
            for group in groups:
                joint = sum(((votes >> v) & 1) << i for i, v in enumerate(group))
                table = np.stack([np.bincount(joint, w, 1 << len(group)) for w in weight]) + 0.5
                tables.append(table / table.sum(axis=1, keepdims=True))
            prior = float(np.clip(weight[1].sum() / max(weight.sum(), 1e-9), 0.001, 0.5))
            model = LabelModel(prior, groups, tables)
            toxic = _posterior(model, votes)
        if not joined:
            bits = ((votes[:, None] >> np.arange(VOTERS)) & 1).astype(float)
            excess = np.zeros((VOTERS, VOTERS))
            for w in weight:
                centred = bits - (w @ bits) / max(w.sum(), 1e-9)
                cov = (centred * w[:, None]).T @ centred / max(w.sum(), 1e-9)
                scale = np.sqrt(np.maximum(np.diag(cov), 1e-6))
                excess = np.maximum(excess, np.abs(cov) / np.outer(scale, scale) * (w.sum() / counts.sum()) ** 0.5)
            free = set(range(VOTERS))
            groups = []
            for a, b in sorted(((a, b) for a in range(VOTERS) for b in range(a)), key=lambda p: -excess[p]):
                if excess[a, b] > 0.15 and {a, b} <= free:
                    groups.append([b, a])
                    free -= {a, b}
            groups += [[v] for v in sorted(free)]
    return model


def train_classifier(sample: DataFrame, steps: int = 400) -> Classifier:
    """Logistic regression on marked features, from texts with posterior labels (bounded rows)."""
    features, odds = marked_features(sample)
    order = np.argsort(features)
    table, start = features[order], odds[order]

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[bytes] = []
            for piece in ta.text_slices(batch["text"]):
                text, hashes = _features(piece)
                hit, at = _found(table, hashes)
                pairs = np.unique(text[hit] * np.int64(1 << 32) + at[hit])
                cuts = np.searchsorted(pairs >> 32, np.arange(len(piece.starts) + 1))
                ids = (pairs & 0xFFFFFFFF).astype(np.int32)
                rows += [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], ["label", "ids"])

    rows = sample.select("text", F.col("label").cast("double").alias("label")).mapInArrow(present, "label double, ids binary").toPandas()
    if not len(rows) or not len(table):
        return Classifier(table, start, -3.0)
    label = rows.label.to_numpy()
    ids = [np.frombuffer(x, np.int32) for x in rows.ids]
    row, col = np.repeat(np.arange(len(ids)), [len(x) for x in ids]), np.concatenate(ids)
    weights, bias = np.minimum(start, 3.0), -3.0
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[col], len(ids)) + bias, -50, 50))) - label
        weights = weights - 2.0 * (np.bincount(col, wrong[row], len(table)) / 50 + 1e-4 * weights)
        bias -= 2.0 * wrong.mean()
    return Classifier(table, weights, float(bias))


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Score every whole text: doc_id, score from 0 to 1, predicted 0 or 1.

    Null and empty texts hold no word and get the classifier's lowest evidence,
    a clean label.  Repeated rows are scored each; other columns are not read.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, model.bias)
            for piece in ta.text_slices(batch["text"]):
                text, hashes = _features(piece)
                hit, at = _found(model.features, hashes)
                pairs = np.unique(text[hit] * np.int64(1 << 32) + at[hit])
                total[piece.first : piece.first + len(piece.starts)] += np.bincount(pairs >> 32, model.weights[pairs & 0xFFFFFFFF] if len(pairs) else None, len(piece.starts))
            score = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double, predicted int")


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Find word lists, fit the label model on the votes of all documents, train on its posteriors.

    Labels are read from at most ``sample_rows`` documents outside the held-out fifth.
    """
    learnt = remainder("doc_id", 5) != 0
    sample = labelled_sample(docs, labels, "toxic", learnt, sample_rows)
    sample = saved(one_of_copies(sample), "toxicity-sample")
    marked, _ = marked_features(sample)
    votes = cast_votes(docs, marked).groupBy("votes").count().orderBy("votes").toPandas()  # at most 2^VOTERS rows
    if not len(votes):
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), -3.0)
    combination = votes.votes.to_numpy(np.int64)
    model = fit_label_model(combination, votes["count"].to_numpy(float))
    posterior = _posterior(model, combination)
    by_votes = docs.sparkSession.createDataFrame(pd.DataFrame({"votes": combination, "label": posterior}))
    voted = cast_votes(sample, marked).join(F.broadcast(by_votes), "votes").select("doc_id", "label")
    return train_classifier(sample.select("doc_id", "text").join(voted, "doc_id"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, base_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
