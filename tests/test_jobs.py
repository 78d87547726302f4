"""Ingest jobs, batch refresh and the restartable review stream."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, duck_rows, spark_rows
from staylens.plans import calendar_reports, reference_sql
from staylens.sources import ingest, tables
from staylens.sources.schemas import REVIEWS
from staylens.streaming import calendar_latest, review_languages


def test_listing_ingest_quarantines_every_unusable_row(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    raw = tables.listings(spark, odd)
    curated, quarantine = ingest.ingest_listings(spark, raw, out)
    assert curated.count() + quarantine.count() == raw.count()
    assert quarantine.where(F.col("quarantine_reason").isNull()).count() == 0
    assert set(curated.columns) >= set(ingest.CURATED_LISTING_COLUMNS)


def test_calendar_ingest_is_partitioned_by_month(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    cal = ingest.ingest_calendar(spark, tables.calendar(spark, odd), out)
    months = [d for d in os.listdir(f"{out}/calendar") if d.startswith("month=")]
    assert len(months) == cal.select("month").distinct().count() > 1
    assert cal.groupBy("listing_id", "date").count().where("count > 1").count() == 0


def _split_reviews(spark, base, folder, parts):
    """Write the review table as several files, as a feed delivering in pieces."""
    rev = tables.reviews(spark, base).withColumn("_part", F.pmod(F.col("review_id"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        rev.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_reviews_that_arrive_again_in_a_later_batch_count_once(spark, tmp_path):
    # Made-up reviews; the second file repeats one of the first.
    profiles = spark.createDataFrame([("en", "the", 5), ("fr", "le", 5)], "language string, word string, weight long")
    row = lambda i, text: (i, 1, datetime.date(2023, 1, i), 1, "A", text)
    for name, rows in (("a", [row(1, "the flat"), row(2, "le lit"), row(2, "le lit")]), ("b", [row(1, "the flat"), row(3, "the bed")])):
        spark.createDataFrame(rows, REVIEWS).coalesce(1).write.mode("append").parquet(str(tmp_path / "reviews"))
        review_languages.start_language_stream(spark, str(tmp_path / "reviews"), profiles, str(tmp_path / "state")).awaitTermination()
    got = {r.language: r.reviews for r in review_languages.language_month_counts(spark, str(tmp_path / "state")).collect()}
    assert got == {"en": 2, "fr": 1}


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 0, 1, 1)])
def test_calendar_stream_keeps_the_latest_scrape_in_any_order(spark, odd, tmp_path, order):
    history = tables.read_table(spark, odd, "calendar_history")
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    for i, part in enumerate(order):  # one delivery comes twice, and the stream stops after every second one
        history.where(F.pmod(F.month("scraped_on"), F.lit(3)) == part).coalesce(2).write.mode("append").parquet(source)
        if i % 2:
            calendar_latest.start_calendar_stream(spark, source, state, max_files_per_trigger=1).awaitTermination()
    want = duck_rows(duck(odd), reference_sql("calendar_stream_latest"))
    assert_same_rows(spark_rows(calendar_latest.current_calendar(spark, state)), want)


def test_market_report_refresh_writes_every_report(spark, sf001):
    summary = {r.table_name: r.rows for r in tables_written(spark, sf001)}
    from staylens.plans.batch import DASHBOARD_REPORTS

    assert set(summary) == set(DASHBOARD_REPORTS)
    assert summary["daily_availability"] > 0


def tables_written(spark, base):
    from staylens.plans.batch import market_report_refresh

    return market_report_refresh(spark, base, tempfile.mkdtemp(prefix="run-")).collect()


@pytest.mark.parametrize("versions", [1, 2])
def test_refresh_shuffles_the_calendar_once_and_reports_stay_the_same(spark, tiny, tmp_path, monkeypatch, versions):
    from staylens.plans import batch

    base, out = str(tmp_path / "market"), str(tmp_path / "out")
    for name in ("listings", "reviews", "calendar"):
        tables.read_table(spark, tiny, name).write.parquet(f"{base}/{name}.parquet")
    if versions > 1:  # made-up second versions of some days, which the tables don't promise to be free of
        other = tables.calendar(spark, tiny).limit(50).withColumn("price", F.coalesce("price", F.lit(1.0)) + 7).withColumn("available", F.lit("t"))
        other.write.mode("append").parquet(f"{base}/calendar.parquet")
    names = ["daily_availability", "area_monthly_occupancy", "calendar_price_gap", "duplicate_delivery_report"]
    reports = {name: batch.DASHBOARD_REPORTS[name] for name in names}
    scans = []
    monkeypatch.setattr(batch, "DASHBOARD_REPORTS", reports)
    spread = calendar_reports.distinct_rows
    monkeypatch.setattr(calendar_reports, "distinct_rows", lambda *args: scans.append(args) or spread(*args))
    batch.market_report_refresh(spark, base, out).collect()
    assert bool(scans) == (versions > 1)
    for name, (report, _) in reports.items():
        assert_same_rows(spark_rows(spark.read.parquet(f"{out}/{name}")), spark_rows(report(spark, base)))


@pytest.mark.parametrize("name", ["review_sentiment_report"])
def test_review_sentiment_report_writes_tables(spark, sf001, name):
    from staylens.plans.text_reports import review_sentiment_report

    rows = {r.table_name: r.rows for r in review_sentiment_report(spark, sf001, tempfile.mkdtemp(prefix="run-")).collect()}
    assert rows["compound_histogram"] > 0 and rows["language_counts"] > 0
