"""Reports over the forward calendar (one row per listing and day).

The calendar feed re-delivers rows as exact copies; rows equal in
(listing_id, date) are copies, so removing exact copies is exact.  Days are
shuffled once, by listing, into parts of bounded size (see ``distinct_rows``);
copies are dropped there, and what a report sums up per listing is summed up
in the same tasks.

A job that makes several reports shuffles the calendar once: it keeps
``counted_days`` and passes them as ``days``, if no day has two versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.operators.cleaning import distinct_rows, spread_by_key
from staylens.sources import tables

CALENDAR_KEY = ["listing_id", "date"]


def distinct_calendar(calendar: DataFrame, *columns: str) -> DataFrame:
    """The calendar with re-delivered copies removed, keeping (listing_id, date) and ``columns``.

    With no ``columns`` every column is kept.  The key identifies a day, so
    de-duplicating the projection is exact, and unused columns never enter
    the shuffle (the planner cannot prune below a whole-row distinct).
    """
    if columns:
        calendar = calendar.select(*CALENDAR_KEY, *[c for c in columns if c not in CALENDAR_KEY])
    return distinct_rows(calendar, "listing_id")


def counted_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct rows of the calendar with their number of ``copies``, each listing's in one part."""
    calendar = tables.calendar(spark, base_dir)
    return spread_by_key(calendar, "listing_id").groupBy(*calendar.columns).agg(F.count(F.lit(1)).alias("copies"))


def _days(spark: SparkSession, base_dir: str, days: DataFrame | None, where: Column | None, *columns: str) -> DataFrame:
    """Distinct days that meet ``where``: from ``days``, which has each (listing_id, date) once, or else from the table."""
    cal = tables.calendar(spark, base_dir) if days is None else days
    if where is not None:
        cal = cal.where(where)
    return distinct_calendar(cal, *columns) if days is None else cal.select(*CALENDAR_KEY, *columns)


def weekday_name(date_col: str = "date"):
    """Full English day name (Monday … Sunday)."""
    return F.date_format(F.col(date_col), "EEEE")


def calendar_enrich(spark: SparkSession, base_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Every distinct calendar day with its listing's price, capacity and area."""
    cal = _days(spark, base_dir, days, None, "available", "price")
    lst = tables.listings(spark, base_dir).select(
        F.col("id").alias("listing_id"), F.col("price").alias("price_y"), "accommodates", "neighbourhood"
    )
    return cal.join(lst, "listing_id", "left").select(
        "listing_id", "date", "available", F.col("price").alias("price_x"), "price_y", "accommodates", "neighbourhood"
    )


def daily_availability(spark: SparkSession, base_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Listings open for booking per day; a re-delivered copy counts once."""
    cal = _days(spark, base_dir, days, F.col("available") == "t", "available")
    return (
        cal.groupBy("date")
        .agg(F.count("listing_id").alias("available"))
        .withColumn("weekday", weekday_name())
        .orderBy("date")
    )


def daily_mean_price(spark: SparkSession, base_dir: str, guests: int = 2, days: DataFrame | None = None) -> DataFrame:
    """Mean asked price per day of available ``guests``-guest listings, truncated.

    The listing filter is a semi-join, so the calendar never carries listing
    columns; the planner broadcasts the listing side when it is small.
    """
    cal = (tables.calendar(spark, base_dir) if days is None else days).where(F.col("available") == "t")
    sized = tables.listings(spark, base_dir).where(F.col("accommodates") == guests).select(F.col("id").alias("listing_id"))
    rows = cal.join(sized, "listing_id", "left_semi")
    if days is None:
        rows = distinct_calendar(rows, "price")
    return (
        rows.groupBy("date")
        .agg(F.avg("price").cast("long").alias("mean_price"), F.count(F.lit(1)).alias("rows"))
        .withColumn("weekday", weekday_name())
        .orderBy("date")
    )


def area_monthly_occupancy(spark: SparkSession, base_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Booked share of listing-days per area and month of the forward calendar.

    Days are counted per listing and month before the join to areas, so the
    join carries one row per listing-month instead of one per listing-day.
    """
    cal = _days(spark, base_dir, days, F.col("available").isin("t", "f"), "available")
    per_listing = cal.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("listing_days"),
        F.count(F.when(F.col("available") == "f", 1)).alias("booked_days"),
    )
    areas = tables.listings(spark, base_dir).select(F.col("id").alias("listing_id"), "neighbourhood")
    return (
        per_listing.join(areas, "listing_id", "inner")
        .groupBy("neighbourhood", "month")
        .agg(F.sum("listing_days").alias("listing_days"), F.sum("booked_days").alias("booked_days"))
        .withColumn("occupancy", F.col("booked_days") / F.col("listing_days"))
    )


def listing_availability_summary(spark: SparkSession, base_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Per listing: open and closed days, next open day, mean asked price when open."""
    cal = _days(spark, base_dir, days, None, "available", "price")
    is_open = F.col("available") == "t"
    return cal.groupBy("listing_id").agg(
        F.count(F.when(is_open, 1)).alias("open_days"),
        F.count(F.when(F.col("available") == "f", 1)).alias("closed_days"),
        F.min(F.when(is_open, F.col("date"))).alias("next_open"),
        F.avg(F.when(is_open, F.col("price"))).alias("mean_open_price"),
    )


def weekday_price_profile(spark: SparkSession, base_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Mean asked price of open days by weekday (the weekend premium)."""
    cal = _days(spark, base_dir, days, (F.col("available") == "t") & F.col("price").isNotNull(), "price")
    return (
        cal.groupBy(weekday_name().alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"), F.avg("price").alias("mean_price"))
    )


def calendar_price_gap(spark: SparkSession, base_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Advertised listing price against its mean calendar price (stale or wrong prices)."""
    cal = _days(spark, base_dir, days, F.col("price").isNotNull(), "price")
    means = cal.groupBy("listing_id").agg(F.avg("price").alias("calendar_mean"))
    lst = tables.listings(spark, base_dir).where(F.col("price").isNotNull()).select(
        F.col("id").alias("listing_id"), F.col("price").alias("listing_price")
    )
    return means.join(lst, "listing_id", "inner").select(
        "listing_id",
        "listing_price",
        "calendar_mean",
        (F.col("calendar_mean") - F.col("listing_price")).alias("gap"),
        F.try_divide(F.col("calendar_mean"), F.nullif(F.col("listing_price"), F.lit(0.0))).alias("ratio"),
    )


def seasonal_price_index(spark: SparkSession, base_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Seasonality of asked prices: mean open-day price per area and month against the area's year.

    One row per (neighbourhood, month) with open, priced days: ``open_days``,
    ``mean_price`` and ``price_index`` = that mean over the area's mean across
    all its open, priced days (1.0 = a typical month; above 1 = high season).
    Days of listings absent from the listing table are left out.

    Days are summed per listing and month before the join to areas, so the
    join carries one row per listing-month; the area-year means come from a
    window over the small (area × month) table.
    """
    cal = _days(spark, base_dir, days, (F.col("available") == "t") & F.col("price").isNotNull(), "price")
    per_listing = cal.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("open_days"), F.sum("price").alias("price_sum")
    )
    areas = tables.listings(spark, base_dir).select(F.col("id").alias("listing_id"), "neighbourhood")
    per_area = (
        per_listing.join(areas, "listing_id", "inner")
        .groupBy("neighbourhood", "month")
        .agg(F.sum("open_days").alias("open_days"), F.sum("price_sum").alias("price_sum"))
    )
    year = Window.partitionBy("neighbourhood")
    year_mean = F.sum("price_sum").over(year) / F.sum("open_days").over(year)
    mean_price = F.col("price_sum") / F.col("open_days")
    return per_area.select(
        "neighbourhood",
        "month",
        "open_days",
        mean_price.alias("mean_price"),
        (mean_price / year_mean).alias("price_index"),
    )
