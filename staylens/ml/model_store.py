"""Saved models that are found again by what they were fitted on.

A model is stored under a fingerprint of its training rows and settings.  The
same rows, in any order and from any folder, find it; a changed, added or
removed row, or another setting, does not.  The entry is written after the
model, so a job that stops half way leaves nothing that could be loaded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import shared_dir


def fingerprint(rows: DataFrame, settings: str) -> str:
    """SHA-256 over the number of rows, two sums of their hashes, and ``settings``: one pass, no sort."""
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]  # a hash alone skips nulls
    total = lambda seed: F.coalesce(F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")), F.lit(0)).cast("string")
    text = F.concat_ws(" ", F.count(F.lit(1)).cast("string"), total(1), total(2), F.lit(settings))
    return rows.agg(F.sha2(text, 256)).first()[0]


def _entry(spark: SparkSession, kind: str, key: str) -> str:
    return f"{shared_dir(spark)}/staylens/models/{kind}/{key}"


def find_model(spark: SparkSession, kind: str, key: str) -> str | None:
    """Path of a model of this kind saved under ``key``, if there is one."""
    try:
        row = spark.read.schema("path string").parquet(_entry(spark, kind, key)).orderBy("path").first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row["path"]


def add_model(spark: SparkSession, kind: str, key: str, path: str) -> None:
    """Make the saved model at ``path`` known under ``key``.  Jobs that do so at once don't disturb each other."""
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(_entry(spark, kind, key))
