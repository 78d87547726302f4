"""Shared small steps: reading a table, saving an intermediate one, keyed splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import run_folder


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor never costs more than its own tasks.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remainder(key: str, parts: int) -> Column:
    """crc32 of a key written as text, modulo ``parts``: a split that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, learn_from: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts (doc_id, text, label), chosen by a hash of their id.

    ``learn_from`` says which ids may be learnt from.  Only ids are sorted; the
    texts of the chosen ones are picked by a broadcast of at most ``rows`` ids.
    """
    known = labels.where(F.col(target).isNotNull() & learn_from).select("doc_id", F.col(target).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    ids = docs.select("doc_id").join(known, "doc_id").orderBy(order, "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
