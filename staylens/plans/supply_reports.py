"""How the market's supply moves: bookings, blocked nights, listings that come and go, gaps, cancellations and prices among peers.

Calendar scrapes and reviews deliver some rows twice as exact copies; each
report drops them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.operators.cleaning import distinct_rows
from staylens.sources import tables

_CANCELLED = r"(?iU)\bthe\s+reservation\s+was\s+cancelled\s+by\s+the\s+host\s+([0-9]+)\s+days?\s+before\s+arrival\b"


def _areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.listings(spark, base_dir).select(F.col("id").alias("listing_id"), "neighbourhood")


def _scrapes(history: DataFrame) -> DataFrame:
    """Scrape days with their number in order: a handful of rows, so a window over all of them is fine."""
    days = history.select("scraped_on").where("scraped_on IS NOT NULL").distinct()
    return days.withColumn("scrape", F.row_number().over(Window.orderBy("scraped_on")))


def booking_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nights booked and reopened from one calendar scrape to the next, per area and month.

    Each night looks back at its own earlier scrape, and nights are summed per
    listing before they meet their area, so no join carries the nights.
    """
    history = tables.read_table(spark, base_dir, "calendar_history")
    nights = history.select("listing_id", "date", "scraped_on", "available").where("available IN ('t', 'f') AND date IS NOT NULL")
    nights = distinct_rows(nights, "listing_id").join(F.broadcast(_scrapes(history)), "scraped_on").withColumn("open", F.col("available") == "t")
    earlier = Window.partitionBy("listing_id", "date").orderBy("scrape").rangeBetween(-1, -1)
    pairs = nights.select("*", F.count("open").over(earlier).alias("nights"), F.count_if("open").over(earlier).alias("open_before")).where("nights > 0")
    counts = {
        "nights": F.col("nights"),
        "open_before": F.col("open_before"),
        "booked": F.when(F.col("open"), 0).otherwise(F.col("open_before")),
        "reopened": F.when(F.col("open"), F.col("nights") - F.col("open_before")).otherwise(0),
    }
    month = F.trunc("date", "month").alias("month")
    per_listing = pairs.groupBy("listing_id", month, "scraped_on").agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    per_area = per_listing.join(_areas(spark, base_dir), "listing_id").groupBy("neighbourhood", "month", "scraped_on").agg(*[F.sum(c).alias(c) for c in counts])
    return per_area.withColumn("pickup", F.try_divide("booked", "open_before"))


def supply_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that entered, left or came back from one calendar scrape to the next, per area.

    Each listing tells its own scrape what is new about it, and the next one
    whether it is still there, so scrapes are never compared as a whole.
    Listings that are no longer in the listing table have a null area.
    """
    history = tables.read_table(spark, base_dir, "calendar_history")
    scrapes = _scrapes(history)
    present = history.select("listing_id", "scraped_on").distinct().join(F.broadcast(scrapes), "scraped_on").select("listing_id", "scrape")
    along = Window.partitionBy("listing_id").orderBy("scrape")
    previous, following = F.lag("scrape").over(along), F.lead("scrape").over(along)
    seen = present.select("listing_id", "scrape", previous.alias("previous"), following.alias("following"))
    names = ["before", "added", "returned", "gone", "present"]
    tells = lambda scrape, **found: F.struct(scrape.alias("scrape"), *[F.coalesce(found.get(c, F.lit(False)), F.lit(False)).cast("long").alias(c) for c in names])
    now = tells(F.col("scrape"), present=F.lit(True), added=F.col("previous").isNull(), returned=F.col("previous") < F.col("scrape") - 1)
    later = tells(F.col("scrape") + 1, before=F.lit(True), gone=~F.col("following").eqNullSafe(F.col("scrape") + 1))
    told = seen.select("listing_id", F.inline(F.array(now, later))).where("scrape > 1")
    areas = told.join(_areas(spark, base_dir), "listing_id", "left").join(F.broadcast(scrapes), "scrape")
    return areas.groupBy("neighbourhood", "scraped_on").agg(*[F.sum(c).alias(c) for c in names])


def sold_and_blocked_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past nights by what became of them: closed nights were sold only if a guest stayed, else the host blocked them."""
    history = tables.read_table(spark, base_dir, "calendar_history").select("listing_id", "date", "scraped_on", "available")
    past = history.where((F.col("date") < history.agg(F.max("scraped_on")).scalar()) & (F.col("scraped_on") <= F.col("date")))
    last = past.groupBy("listing_id", "date").agg(F.max_by("available", "scraped_on").alias("available")).where("available IN ('t', 'f')")
    stays = tables.read_table(spark, base_dir, "stays").where("check_in < check_out")
    sold = stays.select("listing_id", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("date")).distinct()
    nights = last.join(sold.withColumn("sold", F.lit(True)), ["listing_id", "date"], "left").join(_areas(spark, base_dir), "listing_id")
    is_sold, closed = F.col("sold").isNotNull(), F.col("available") == "f"
    counts = nights.groupBy("neighbourhood", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("nights"),
        F.count_if(closed & is_sold).alias("sold_closed"),
        F.count_if(closed & ~is_sold).alias("blocked"),
        F.count_if(~closed & is_sold).alias("sold_open"),
        F.count_if(~closed & ~is_sold).alias("unsold"),
    )
    return counts.withColumn("occupancy", F.try_divide(F.col("sold_closed") + F.col("sold_open"), F.col("nights") - F.col("blocked")))


def unbookable_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open nights between two closed ones that no guest can book, because every stay that fits is under the minimum.

    A listing's calendar is one year of days, so a window per listing is small.
    """
    days = distinct_rows(tables.calendar(spark, base_dir).select("listing_id", "date", "available", "minimum_nights", "price"))
    along = Window.partitionBy("listing_id").orderBy("date")
    beside = lambda f, step: F.when(f("date").over(along) == F.date_add("date", step), f("available").over(along))
    days = days.select("*", beside(F.lag, -1).alias("before"), beside(F.lead, 1).alias("after")).where("available = 't'")
    starts = ~F.col("before").eqNullSafe(F.lit("t"))
    runs = days.withColumn("run", F.sum(starts.cast("int")).over(along))
    # A stay from a night fits if that night's minimum ends by the last night of the gap.
    ends = F.date_add("date", (F.least("minimum_nights", F.lit(10_000)) - 1).cast("int"))
    gaps = runs.groupBy("listing_id", "run").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count("*").cast("int").alias("nights"),
        F.min("minimum_nights").alias("shortest_stay"), F.sum("price").alias("asked"), F.min(ends).alias("earliest_end"),
        F.min_by("before", "date").alias("before"), F.max_by("after", "date").alias("after"),
    )
    unbookable = gaps.where("before = 'f' AND after = 'f' AND earliest_end > last_night")
    return unbookable.select("listing_id", "first_night", "nights", "shortest_stay", "asked")


def host_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how late each host cancelled, from the platform's notes among the reviews.

    Reviews are counted per listing before they meet their host.
    """
    reviews = distinct_rows(tables.reviews(spark, base_dir).select("review_id", "listing_id", "comments"))
    notice = F.nullif(F.regexp_extract("comments", _CANCELLED, 1), F.lit("")).try_cast("long")
    per_listing = reviews.select("listing_id", notice.alias("notice")).groupBy("listing_id").agg(
        F.count("*").alias("reviews"), F.count("notice").alias("cancellations"), F.sum("notice").alias("days"), F.min("notice").alias("shortest")
    )
    hosts = tables.listings(spark, base_dir).select(F.col("id").alias("listing_id"), "host_id")
    per_host = per_listing.join(hosts, "listing_id").groupBy("host_id").agg(
        F.sum("reviews").alias("reviews"), F.sum("cancellations").alias("cancellations"), F.sum("days").alias("days"), F.min("shortest").alias("shortest_notice")
    )
    share, mean = F.col("cancellations") / F.col("reviews"), F.try_divide("days", "cancellations")
    return per_host.select("host_id", "reviews", "cancellations", share.alias("share"), mean.alias("mean_notice"), "shortest_notice")


def listing_price_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's price among listings of the same area, room type and capacity.

    Prices are counted per group first, and positions come from sums over the
    distinct prices, so a large group is never sorted row by row.
    """
    group = ["neighbourhood", "room_type", "accommodates"]
    priced = tables.listings(spark, base_dir).select("id", "price", *group).where("price IS NOT NULL")
    prices = priced.groupBy(*group, "price").agg(F.count("*").alias("equal"))
    whole, upward = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("price")
    prices = prices.withColumn("total", F.sum("equal").over(whole)).withColumn("up_to", F.sum("equal").over(upward))
    middle = [F.min(F.when(F.col("up_to") > F.floor((F.col("total") - i) / 2), F.col("price"))).over(whole) for i in (1, 0)]
    prices = prices.withColumn("median_price", (middle[0] + middle[1]) / 2)
    placed = priced.join(prices, [*group, "price"])
    return placed.select(
        "id", "price",
        (F.col("total") - 1).alias("comparables"),
        (F.col("up_to") - F.col("equal")).alias("cheaper"),
        (F.col("total") - F.col("up_to")).alias("dearer"),
        "median_price",
        F.try_divide("price", "median_price").alias("ratio"),
    )
