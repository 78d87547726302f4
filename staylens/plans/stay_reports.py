"""Reports over finished guest stays and over the archive of calendar scrapes.

Both feeds deliver some rows twice as exact copies; each report drops them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.operators.cleaning import distinct_rows
from staylens.sources import tables


def _listing_areas(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return tables.listings(spark, base_dir).select(F.col("id").alias("listing_id"), "neighbourhood", *columns)


def stay_to_review_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from check-out to review per listing, and per area (null listing_id).

    Reviews dated before the check-out are entry errors: they are counted in
    ``early_reviews`` and left out of the delays.
    """
    stays = distinct_rows(tables.read_table(spark, base_dir, "stays")).where("check_out is not null and review_id is not null")
    reviews = distinct_rows(tables.reviews(spark, base_dir).select("review_id", F.col("date").alias("reviewed_on")))
    days = F.datediff("reviewed_on", "check_out")
    delays = (
        stays.join(reviews, "review_id")
        .join(_listing_areas(spark, base_dir), "listing_id")
        .select("neighbourhood", "listing_id", F.when(days >= 0, days).alias("days"), (days < 0).alias("early"))
    )
    by_listing_and_area = delays.groupingSets([["neighbourhood", "listing_id"], ["neighbourhood"]], "neighbourhood", "listing_id")
    return by_listing_and_area.agg(
        F.count("days").alias("reviewed_stays"),
        F.count_if("early").alias("early_reviews"),
        F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"),
    )


def listing_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of asked prices from one calendar scrape to the next, per area and month.

    Only nights that a listing offers at a price in both scrapes are compared.
    Each offer looks back at the same night's earlier price, and prices are
    summed per listing before they meet their area, so no join carries the nights.
    """
    history = tables.read_table(spark, base_dir, "calendar_history")
    # One row per scrape: a handful, so a single window over them is fine.
    scrapes, in_order = history.select("scraped_on").where("scraped_on is not null").distinct(), Window.orderBy("scraped_on")
    scrapes = scrapes.select("scraped_on", F.lag("scraped_on").over(in_order).alias("previous_scrape"), F.row_number().over(in_order).alias("scrape"))
    offers = distinct_rows(history, "listing_id").where("available = 't' and price is not null and date is not null")
    earlier = Window.partitionBy("listing_id", "date").orderBy("scrape").rangeBetween(-1, -1)
    pairs = offers.join(F.broadcast(scrapes), "scraped_on").select(
        "listing_id", F.trunc("date", "month").alias("month"), "scraped_on", "previous_scrape", "price",
        F.count("price").over(earlier).alias("nights"), F.sum("price").over(earlier).alias("before"),
    )
    group = ["month", "scraped_on", "previous_scrape"]
    per_listing = pairs.where("nights > 0").groupBy("listing_id", *group).agg(
        F.sum("nights").alias("nights"), F.sum("before").alias("before"), F.sum(F.col("price") * F.col("nights")).alias("after")
    )
    trend = per_listing.join(_listing_areas(spark, base_dir), "listing_id").groupBy("neighbourhood", *group).agg(
        F.sum("nights").alias("nights"), (F.sum("before") / F.sum("nights")).alias("price_before"), (F.sum("after") / F.sum("nights")).alias("price_after")
    )
    change = 100 * (F.col("price_after") - F.col("price_before")) / F.col("price_before")
    return trend.withColumn("change_percent", F.when(F.col("price_before") != 0, change))


def area_monthly_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nights sold and estimated turnover per area and month; a stay is split at a month's end."""
    stays = distinct_rows(tables.read_table(spark, base_dir, "stays")).where("check_in < check_out")
    first, last = F.trunc("check_in", "month"), F.trunc(F.date_sub("check_out", 1), "month")
    months = stays.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    nights = F.datediff(F.least("check_out", F.add_months("month", 1)), F.greatest("check_in", "month"))
    sold = months.withColumn("sold", nights).join(_listing_areas(spark, base_dir, "price"), "listing_id")
    return sold.groupBy("neighbourhood", "month").agg(
        F.count("*").alias("stays"),
        F.sum("sold").alias("nights"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("sold"))), F.lit(0)).alias("priced_nights"),
        F.sum(F.col("price") * F.col("sold")).alias("turnover"),
    )
