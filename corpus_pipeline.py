"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns a table
with the same columns; the last returns where each token piece goes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.line_runs import drop_repeated_lines
from staylens.llm.packing import pack_documents
from staylens.llm.passages import drop_repeated_passages
from staylens.llm.quality_neighbours import keep_good, learn_quality
from staylens.llm.tables import read_table, saved
from staylens.llm.weighted_minhash import near_duplicates


def _with_text(docs: DataFrame, cut: DataFrame) -> DataFrame:
    """``docs`` with the texts of ``cut``, without documents of which nothing is left."""
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select("doc_id", "text")
    joined = docs.drop("text", "n_chars").join(left, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return joined.select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled neighbours vote down."""
    return keep_good(docs, learn_quality(docs, read_table(spark, sf_dir, "labels")))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs."""
    return _with_text(docs, drop_repeated_lines(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that already stand in an earlier document."""
    return _with_text(docs, drop_repeated_passages(docs, keep_text=True))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into full sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("line dedup", distinct_lines),
    ("near-duplicate dedup", distinct_documents),
    ("substring dedup", distinct_passages),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, saving what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
