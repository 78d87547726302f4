"""Reports over the review feed and feed-quality checks.

Reviews are the largest table.  One listing (a hostel) holds about a tenth of
all reviews, so nothing here shuffles raw reviews by ``listing_id`` alone:
copies are dropped map-side before the de-duplication shuffle (keyed by the
whole row), and per-listing or per-area counts aggregate map-side before
their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.functions.text import clean_comment
from staylens.operators.cleaning import distinct_rows
from staylens.plans.calendar_reports import CALENDAR_KEY
from staylens.sources import tables


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with re-delivered copies removed (rows equal in review_id are copies)."""
    return distinct_rows(reviews)


def review_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported review count of each listing against the reviews delivered for it."""
    delivered = (
        tables.reviews(spark, base_dir)
        .groupBy("listing_id")
        .agg(F.countDistinct("review_id").alias("delivered"))
    )
    lst = tables.listings(spark, base_dir).select(F.col("id").alias("listing_id"), F.col("number_of_reviews").alias("reported"))
    out = lst.join(delivered, "listing_id", "left").withColumn("delivered", F.coalesce("delivered", F.lit(0)).cast("long"))
    return out.select("listing_id", "reported", "delivered", (F.col("reported") - F.col("delivered")).alias("difference"))


def _row_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies.

    The aggregate combines map-side, so a row delivered many times reaches the
    shuffle at most once per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def _delivery_counts(counted: DataFrame, key: list[str], name: str) -> DataFrame:
    """Copies and conflicting keys of one feed, from its distinct rows with their ``copies``."""
    versions = counted.groupBy(*key).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return versions.agg(
        F.lit(name).alias("table_name"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("versions").cast("long").alias("distinct_rows"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("extra_copies"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("conflicting_keys"),
    )


def duplicate_delivery_report(spark: SparkSession, base_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Row counts, exact copies and conflicting keys of the calendar and review feeds.

    ``days`` are the calendar's ``counted_days``, if they are at hand.
    """
    cal = _delivery_counts(_row_copies(tables.calendar(spark, base_dir)) if days is None else days, CALENDAR_KEY, "calendar")
    rev = _delivery_counts(_row_copies(tables.reviews(spark, base_dir)), ["review_id"], "reviews")
    return cal.unionByName(rev)


def monthly_review_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, reviewed listings and reviewers per month."""
    rev = tables.reviews(spark, base_dir).withColumn("month", F.trunc("date", "month"))
    return (
        rev.groupBy("month")
        .agg(
            F.countDistinct("review_id").alias("reviews"),
            F.countDistinct("listing_id").alias("listings"),
            F.countDistinct("reviewer_id").alias("reviewers"),
        )
        .orderBy("month")
    )


def top_reviewers(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` guests by distinct reviews, ties to the smaller reviewer_id.

    ``orderBy().limit()`` runs as a distributed top-k (each partition keeps
    its best ``top`` rows); the rank window then sees only those rows.  Only
    the columns counted here are de-duplicated (``review_id`` among them),
    so the review text never enters the shuffle.
    """
    cols = ["review_id", "listing_id", "reviewer_id", "date"]
    per_guest = (
        distinct_reviews(tables.reviews(spark, base_dir).select(*cols))
        .groupBy("reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.countDistinct("listing_id").alias("listings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    best = per_guest.orderBy(F.desc("reviews"), "reviewer_id").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("reviews"), "reviewer_id"))
    return best.select(
        rank.cast("int").alias("rank"), "reviewer_id", "reviews", "listings", "first_date", "last_date"
    )


def area_reviewers_approx(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Exact reviews and approximate distinct guests per area.

    Each listing's distinct reviews are counted and its guests summarised in
    a mergeable HyperLogLog sketch (2^``lg_config_k`` buckets, about 0.8%
    relative standard error at 12) before the join, so the join and the area
    shuffle carry one row per listing and a hot listing costs no more than
    any other.  Area sketches are unions of their listings' sketches.
    """
    rev = distinct_reviews(tables.reviews(spark, base_dir).select("review_id", "listing_id", "reviewer_id"))
    per_listing = rev.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_agg("reviewer_id", lg_config_k).alias("guests"),
    )
    areas = tables.listings(spark, base_dir).select(F.col("id").alias("listing_id"), "neighbourhood")
    per_area = per_listing.join(areas, "listing_id", "inner").groupBy("neighbourhood").agg(
        F.sum("reviews").alias("reviews"),
        F.hll_union_agg("guests", True).alias("guests"),
    )
    return per_area.select("neighbourhood", "reviews", F.hll_sketch_estimate("guests").alias("reviewers"))


def comment_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review text without markup breaks, collapsed white space, blanks as null."""
    rev = distinct_reviews(tables.reviews(spark, base_dir).select("review_id", "comments"))
    clean = clean_comment("comments")
    return rev.select(
        "review_id", clean.alias("clean_text"), F.coalesce(F.char_length(clean), F.lit(0)).cast("int").alias("chars")
    )


def area_price_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of price per area (all listings).

    ``percentile_approx`` keeps a bounded sketch per group, so a huge area
    costs no more memory than a small one; rank error is at most n/accuracy.
    """
    lst = tables.listings(spark, base_dir).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return lst.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("listings"), q.alias("q")).select(
        "neighbourhood", "listings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
