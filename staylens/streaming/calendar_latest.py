"""The newest known state of every night, from calendar scrapes that arrive as a stream.

Scrapes come in any order, late or twice.  A night's state is that of its
latest scrape, which is a maximum: it can be taken per batch first and over all
batches later, with the same result in every order.  So the stream keeps no
state of its own.  Each batch writes its nights under its batch id, replacing
what an earlier attempt of that batch has left, and the checkpoint says which
files are done; a stopped stream goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.session import run_folder
from staylens.sources import tables
from staylens.streaming.review_languages import stream_source_path

_NIGHT = ["listing_id", "date"]


def latest_nights(scrapes: DataFrame) -> DataFrame:
    """One row per listing and date: scraped_on, available and price of its latest scrape, nulls as they are there."""
    last = F.max(F.struct("scraped_on", "available", "price")).alias("last")  # rows of one scrape are copies
    return scrapes.groupBy(*_NIGHT).agg(last).select(*_NIGHT, "last.*")


def start_calendar_stream(spark: SparkSession, scrapes_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Take in the scrape files at ``scrapes_path`` that ``state_dir`` doesn't know yet, then stop."""
    reader = spark.readStream.schema("listing_id long, scraped_on date, date date, available string, price double")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        latest_nights(batch).write.mode("overwrite").parquet(f"{state_dir}/nights/batch_id={batch_id}")

    stream = reader.parquet(stream_source_path(scrapes_path)).writeStream.foreachBatch(take_in)
    return stream.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()


def current_calendar(spark: SparkSession, state_dir: str) -> DataFrame:
    """The calendar as of all batches so far."""
    return latest_nights(spark.read.parquet(f"{state_dir}/nights"))


def calendar_stream_latest(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the stream over the delivered scrapes, write the current calendar as a table and return it.

    With the ``state_dir`` of an earlier run only new files are read.
    """
    state = state_dir or run_folder(spark, "calendar_stream_latest")
    start_calendar_stream(spark, tables.table_path(base_dir, "calendar_history"), state).awaitTermination()
    current_calendar(spark, state).write.mode("overwrite").parquet(f"{state}/calendar")
    return spark.read.parquet(f"{state}/calendar")
