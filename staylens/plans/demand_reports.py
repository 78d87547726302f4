"""Reports for planning ahead: which stays guests can book, and how many reviews the coming year will bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.operators.cleaning import distinct_rows
from staylens.session import reliable_checkpoint
from staylens.sources import tables

#: Longest stay looked at, in nights.
LONGEST_STAY = 14
#: Limits on how much the number of reviews is expected to change within a year.
GROWTH = (0.5, 2.0)


def bookable_stays(spark: SparkSession, base_dir: str, guests: int = 2, longest: int = LONGEST_STAY) -> DataFrame:
    """Listings that ``guests`` guests can book per area, arrival and length of stay, with the lowest and median total price.

    Every night of a stay must be open and have a price, and the arrival day's
    minimum and maximum stay apply.  Equal totals are counted first, so the
    median of a large area comes from sums over its distinct totals.
    """
    fitting = tables.listings(spark, base_dir).where(F.col("accommodates") == guests).select(F.col("id").alias("listing_id"), "neighbourhood")
    days = distinct_rows(tables.calendar(spark, base_dir).select("listing_id", "date", "available", "price", "minimum_nights", "maximum_nights"))
    nights = days.where("available = 't' AND price IS NOT NULL AND date IS NOT NULL").join(fitting, "listing_id")
    # Within a run of neighbouring nights, the date less the row number stays the same.
    along = Window.partitionBy("listing_id").orderBy("date")
    runs = nights.withColumn("run", F.date_sub("date", F.row_number().over(along)))
    ahead = Window.partitionBy("listing_id", "run").orderBy("date").rowsBetween(0, longest - 1)
    arrivals = runs.select("neighbourhood", F.col("date").alias("arrival"), "minimum_nights", "maximum_nights", F.collect_list("price").over(ahead).alias("prices"))
    shortest = F.greatest(F.lit(1), F.col("minimum_nights"))  # an unknown limit is none
    most = F.least(F.size("prices"), F.col("maximum_nights"))
    stays = arrivals.withColumn("nights", F.explode(F.when(shortest <= most, F.sequence(shortest, most.cast("long")))))
    total = F.aggregate(F.slice("prices", F.lit(1), F.col("nights").cast("int")), F.lit(0.0), lambda a, b: a + b)
    key = ["neighbourhood", "arrival", "nights"]
    totals = stays.select("neighbourhood", "arrival", F.col("nights").cast("int").alias("nights"), total.alias("total")).groupBy(*key, "total").agg(F.count("*").alias("equal"))
    totals = totals.withColumn("up_to", F.sum("equal").over(Window.partitionBy(*key).orderBy("total"))).withColumn("all", F.sum("equal").over(Window.partitionBy(*key)))
    middle = [F.min(F.when(F.col("up_to") > F.floor((F.col("all") - i) / 2), F.col("total"))) for i in (1, 0)]
    return totals.groupBy(*key).agg(F.sum("equal").alias("listings"), F.min("total").alias("lowest_total"), ((middle[0] + middle[1]) / 2).alias("median_total"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def year_ahead(counts: DataFrame, start: Column) -> DataFrame:
    """Expected counts (neighbourhood, month, forecast) of the 12 months from number ``start`` on, learned from earlier months only.

    An area's last year is carried on with the growth of the whole market, and
    spread over the months as the market's last two years were.
    """
    past = counts.withColumn("ago", start - F.col("month")).where("ago BETWEEN 1 AND 24")
    last, before = (F.sum(F.when(F.col("ago").between(*span), F.col("reviews"))) for span in ((1, 12), (13, 24)))
    growth = F.greatest(F.least(F.coalesce(F.try_divide(last, before), F.lit(1.0)), F.lit(GROWTH[1])), F.lit(GROWTH[0]))
    market = past.agg(growth.alias("growth"))
    # One row per month of the year: its share of each past year, averaged.
    year = F.floor((F.col("ago") - 1) / 12)
    monthly = past.groupBy(year.alias("year"), F.pmod("month", F.lit(12)).alias("season")).agg(F.sum("reviews").alias("reviews"))
    shares = monthly.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy("year"))).withColumn("years", F.size(F.collect_set("year").over(Window.partitionBy())))
    season = shares.groupBy("season").agg((F.sum("share") / F.max("years")).alias("share"))
    areas = counts.groupBy("neighbourhood").agg(F.coalesce(F.sum(F.when((start - F.col("month")).between(1, 12), F.col("reviews"))), F.lit(0)).alias("recent"))
    months = areas.withColumn("month", F.explode(F.sequence(start, start + 11))).withColumn("season", F.pmod("month", F.lit(12)))
    expected = F.col("recent") * market.scalar() * F.coalesce("share", F.lit(0.0))
    return months.join(F.broadcast(season), "season", "left").select("neighbourhood", "month", F.coalesce(expected, F.lit(0.0)).alias("forecast"))


def review_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly reviews per area: the last 12 complete months forecast from what came before, and the 12 months after them.

    Reviews are counted per listing before they meet their area.
    """
    reviews = distinct_rows(tables.reviews(spark, base_dir).select("review_id", "listing_id", "date"))
    per_listing = reviews.where("date IS NOT NULL").groupBy("listing_id", _month_number(F.col("date")).alias("month")).agg(F.count("*").alias("reviews"))
    areas = tables.listings(spark, base_dir).where("neighbourhood IS NOT NULL").select(F.col("id").alias("listing_id"), "neighbourhood")
    counts = per_listing.join(areas, "listing_id").groupBy("neighbourhood", "month").agg(F.sum("reviews").alias("reviews"))
    # The month of the latest review is not over yet.  A few thousand rows at most: areas times months.
    counts = reliable_checkpoint(counts)
    current = counts.agg(F.max("month")).first()[0]
    complete = counts.where(F.col("month") < F.lit(current))
    test = year_ahead(complete, F.lit(current) - 12).join(complete, ["neighbourhood", "month"], "left").withColumn("kind", F.lit("test"))
    future = year_ahead(complete, F.lit(current)).withColumn("kind", F.lit("future")).withColumn("reviews", F.lit(None).cast("long"))
    actual = F.when(F.col("kind") == "test", F.coalesce("reviews", F.lit(0)))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.pmod("month", F.lit(12)) + 1, F.lit(1))
    return test.unionByName(future).select("neighbourhood", first_day.alias("month"), "kind", actual.alias("actual"), "forecast")
