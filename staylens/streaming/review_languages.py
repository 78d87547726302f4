"""Streaming review languages: running review counts per language and month.

The review feed re-delivers rows and delivers some rows months late, so the
job must count each ``review_id`` once and never drop a late row.  Each batch
goes through ``foreachBatch``: its reviews are labelled with
:func:`staylens.operators.text.detect_language` and written to the labelled
table under their batch id, overwriting any partial output of an earlier
attempt of that batch.  Copies that arrive in different batches get the same
label, and the counts take each ``review_id`` once, so the stream itself has to
remember nothing but the files it has read.

The checkpoint records which files each batch committed, so a stop and restart
resumes after the last committed batch; with the idempotent per-batch write
this gives exactly-once counts.  The counts are an aggregation over the
labelled table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.cleaning import distinct_rows
from staylens.operators.text import detect_language
from staylens.session import run_folder
from staylens.sources import tables
from staylens.sources.schemas import REVIEWS


def _labelled_path(state_dir: str) -> str:
    return f"{state_dir}/labelled"


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a single delivered file is watched through a
    one-file glob (the last character in brackets), so new files written next
    to it under other names are not picked up by mistake.
    """
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def label_batch(batch: DataFrame, batch_id: int, profiles: DataFrame, state_dir: str) -> None:
    """Label the distinct reviews of one micro-batch and write them.

    The review's month rides along through the detection, so the batch is
    read once.
    """
    labelled = _labelled_path(state_dir)
    rows = distinct_rows(batch.select("review_id", "comments", F.trunc("date", "month").alias("month")))
    out = detect_language(rows, profiles, keep=("month",)).select("review_id", "language", "month")
    out.write.mode("overwrite").parquet(f"{labelled}/batch_id={batch_id}")


def start_language_stream(
    spark: SparkSession,
    reviews_path: str,
    profiles: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the labelling stream over the review files at ``reviews_path``.

    Runs until the files present at start are processed (``availableNow``);
    call it again later, with the same ``state_dir``, to pick up new files.
    """
    reader = spark.readStream.schema(REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(reviews_path))
    return (
        stream.writeStream.foreachBatch(lambda df, bid: label_batch(df, bid, profiles, state_dir))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def language_month_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Reviews per (language, month) over everything labelled so far."""
    labelled = spark.read.parquet(_labelled_path(state_dir))
    return labelled.groupBy("language", "month").agg(F.countDistinct("review_id").alias("reviews"))


def review_stream_language_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the review stream over the delivered review files and return the counts."""
    state = state_dir or run_folder(spark, "review_stream_language_counts")
    query = start_language_stream(spark, tables.table_path(base_dir, "reviews"), tables.language_profiles(spark, base_dir), state)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return language_month_counts(spark, state)
