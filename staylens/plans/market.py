"""Listing reports of the market dashboard.

Every report starts from the listings within a radius of the city centre.
Most then apply the dashboard's zero-fill (null numbers as 0, null text as
'0'), which is why, for example, a null price lowers an area's mean price.
All of them are one scan, a filter, and at most one partial/final
aggregation keyed by a low-cardinality column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.functions.geo import CENTRE_LAT, CENTRE_LON
from staylens.operators.cleaning import fill_zero, radius_filter, sentinel_to_null, with_distance
from staylens.sources import tables

DEFAULT_KM = 25.0
DEFAULT_GUESTS = 2
MIN_REVIEWS = 10
BUSY_LISTINGS = 500


def dashboard_listings(listings: DataFrame, km: float = DEFAULT_KM, zero_fill: bool = True) -> DataFrame:
    """Listings inside the radius, optionally zero-filled as the dashboard does."""
    within = radius_filter(listings, km)
    return fill_zero(within) if zero_fill else within


def _dash(spark: SparkSession, base_dir: str, km: float, zero_fill: bool = True) -> DataFrame:
    return dashboard_listings(tables.listings(spark, base_dir), km, zero_fill)


# --- distance and radius ---------------------------------------------------


def haversine_distance(spark: SparkSession, base_dir: str, lat0: float = CENTRE_LAT, lon0: float = CENTRE_LON) -> DataFrame:
    """Distance in km from the centre for every listing with usable coordinates."""
    return with_distance(tables.listings(spark, base_dir), lat0, lon0).select(
        "id", "latitude", "longitude", "distance_km"
    )


def radius_search(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM) -> DataFrame:
    """Listings strictly within ``km`` of the centre (the filter behind every view)."""
    return radius_filter(tables.listings(spark, base_dir), km).select(
        "id", "neighbourhood", "latitude", "longitude", "distance_km", "price", "accommodates"
    )


def fill_zero_report(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM) -> DataFrame:
    """The zero-filled listings within the radius (a few representative columns)."""
    return _dash(spark, base_dir, km).select(
        "id",
        "price",
        "host_is_superhost",
        "host_response_rate",
        "host_response_time",
        "review_scores_location",
        "neighbourhood",
    )


def sentinel_to_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All listings with response rate 0 and price 0 read as unknown (null)."""
    df = tables.listings(spark, base_dir).select("id", "host_response_rate", "price")
    return sentinel_to_null(df, {"host_response_rate": 0.0, "price": 0.0})


# --- aggregates --------------------------------------------------------------


def area_mean_price(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM, guests: int = DEFAULT_GUESTS) -> DataFrame:
    """Mean nightly price of ``guests``-guest listings per area within ``km``.

    Null prices count as 0 (the dashboard zero-fills before this chart).
    """
    df = _dash(spark, base_dir, km).where(F.col("accommodates") == guests)
    return (
        df.groupBy("neighbourhood")
        .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("listings"))
        .orderBy("mean_price", "neighbourhood")
    )


def area_location_score(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Mean location score per area among listings with at least ``min_reviews`` reviews."""
    df = _dash(spark, base_dir, km).where(F.col("number_of_reviews") >= min_reviews)
    return (
        df.groupBy("neighbourhood")
        .agg(F.avg("review_scores_location").alias("mean_score"), F.count(F.lit(1)).alias("listings"))
        .orderBy("mean_score", "neighbourhood")
    )


def busy_areas(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM, threshold: int = BUSY_LISTINGS) -> DataFrame:
    """Areas with strictly more than ``threshold`` listings within ``km``."""
    df = _dash(spark, base_dir, km, zero_fill=False)
    return (
        df.groupBy("neighbourhood")
        .agg(F.count(F.lit(1)).alias("listings"))
        .where(F.col("listings") > threshold)
        .orderBy("listings", "neighbourhood")
    )


def room_type_counts(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM) -> DataFrame:
    """Listings per room type within ``km``, most common first."""
    df = _dash(spark, base_dir, km, zero_fill=False).where(F.col("room_type").isNotNull())
    return df.groupBy("room_type").agg(F.count(F.lit(1)).alias("listings")).orderBy(F.desc("listings"), "room_type")


def capacity_counts(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM) -> DataFrame:
    """Listings per guest capacity within ``km``, ordered by capacity."""
    df = _dash(spark, base_dir, km)
    return df.groupBy("accommodates").agg(F.count(F.lit(1)).alias("listings")).orderBy("accommodates")


def superhost_share(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM) -> DataFrame:
    """Percentage of listings per superhost flag; unknown flags form the class '0'.

    The total comes from a window over the already aggregated (tiny) table.
    """
    counts = _dash(spark, base_dir, km).groupBy("host_is_superhost").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy())
    return counts.select(
        "host_is_superhost", "listings", (F.lit(100.0) * F.col("listings") / total).alias("percent")
    ).orderBy(F.desc("listings"), "host_is_superhost")


def response_time_counts(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Listings per response-time label among well-reviewed listings within ``km``."""
    df = _dash(spark, base_dir, km).where(
        (F.col("number_of_reviews") >= min_reviews) & (F.col("host_response_time") != "0")
    )
    return (
        df.groupBy("host_response_time")
        .agg(F.count(F.lit(1)).alias("listings"))
        .orderBy(F.desc("listings"), "host_response_time")
    )


def price_extent(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM) -> DataFrame:
    """Lowest and highest price within ``km`` and the number of priced listings."""
    df = _dash(spark, base_dir, km, zero_fill=False)
    return df.agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count("price").alias("priced")
    )


def superhost_prices(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM) -> DataFrame:
    """Points of the superhost-versus-price scatter with their multiplicity."""
    df = _dash(spark, base_dir, km)
    return df.groupBy("host_is_superhost", "price").agg(F.count(F.lit(1)).alias("points"))


def host_portfolios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: portfolio size, entire homes, distinct areas, mean price.

    ``areas`` is an exact distinct count; a host with a third of all listings
    still aggregates map-side first, since distinct aggregation on
    (host_id, neighbourhood) is planned as two partial/final stages.
    """
    df = tables.listings(spark, base_dir)
    return df.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("room_type") == "Entire home/apt", 1)).alias("entire_homes"),
        F.countDistinct("neighbourhood").alias("areas"),
        F.avg("price").alias("mean_price"),
        F.max("host_listings_count").alias("reported_count"),
    )


def license_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration status of listings per area (all listings, no radius).

    A license text other than 'Exempt' counts as registered; 'Exempt' and a
    missing value are counted apart.  Blank text counts as missing.
    """
    df = tables.listings(spark, base_dir).withColumn("_lic", F.trim("license"))
    registered = F.col("_lic").isNotNull() & (F.col("_lic") != "") & (F.col("_lic") != "Exempt")
    return df.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(registered, 1)).alias("registered"),
        F.count(F.when(F.col("_lic") == "Exempt", 1)).alias("exempt"),
        F.count(F.when(F.col("_lic").isNull() | (F.col("_lic") == ""), 1)).alias("missing"),
    ).withColumn("registered_share", F.col("registered") / F.col("listings"))


# Upper bounds (in nights) of the short and mid minimum-stay bands; from
# LONG_STAY_NIGHTS on, a listing only takes monthly or longer stays.
SHORT_STAY_NIGHTS = 2
LONG_STAY_NIGHTS = 30


def minimum_stay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per area by minimum-stay band (all listings, no radius).

    Bands of ``minimum_nights``: short (at most 2 nights), mid (3 to 29) and
    long (30 or more, i.e. monthly rentals rather than short stays); a
    missing value is counted apart.  ``long_stay_share`` is long over the
    listings with a known minimum.
    """
    nights = F.col("minimum_nights")
    df = tables.listings(spark, base_dir)
    counts = df.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(nights <= SHORT_STAY_NIGHTS, 1)).alias("short_stay"),
        F.count(F.when((nights > SHORT_STAY_NIGHTS) & (nights < LONG_STAY_NIGHTS), 1)).alias("mid_stay"),
        F.count(F.when(nights >= LONG_STAY_NIGHTS, 1)).alias("long_stay"),
        F.count(F.when(nights.isNull(), 1)).alias("unknown"),
    )
    known = F.col("listings") - F.col("unknown")
    return counts.withColumn("long_stay_share", F.try_divide(F.col("long_stay"), F.nullif(known, F.lit(0))))


def amenity_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings offering each amenity, their share of all listings and their mean price.

    Amenity lists are exploded per listing (a repeated name in one list
    counts once); the counts combine map-side, so common amenities are cheap.
    """
    df = tables.listings(spark, base_dir).select("id", "price", F.array_distinct("amenities").alias("amenities"))
    total = df.select(F.count(F.lit(1))).scalar()
    per = df.select("id", "price", F.explode("amenities").alias("amenity"))
    return per.groupBy("amenity").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price")
    ).withColumn("share", F.col("listings") / total)


def property_room_pivot(spark: SparkSession, base_dir: str, km: float = DEFAULT_KM) -> DataFrame:
    """Listings per property type (rows) and room type (columns) within ``km``; empty cells are null.

    The room types become columns, so their (few) distinct values are read
    first and passed to ``pivot`` in sorted order; a null room type is not a
    column.
    """
    df = _dash(spark, base_dir, km, zero_fill=False)
    rooms = sorted(r[0] for r in df.where(F.col("room_type").isNotNull()).select("room_type").distinct().collect())
    return df.groupBy("property_type").pivot("room_type", rooms).count()


def common_property_types(
    spark: SparkSession, base_dir: str, km: float = DEFAULT_KM, total_columns: int | None = 3, min_total: int = 100
) -> DataFrame:
    """Property types whose listings over the first ``total_columns`` room types reach ``min_total``.

    Totals the pivot's first room-type columns in sorted order (all of them
    when ``total_columns`` is None), keeps totals of at least ``min_total``,
    orders by total and drops the total column, as the dashboard does.
    """
    pivot = property_room_pivot(spark, base_dir, km)
    rooms = [c for c in pivot.columns if c != "property_type"]
    summed = rooms if total_columns is None else rooms[:total_columns]
    total = sum((F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in summed), F.lit(0))
    return pivot.withColumn("_total", total).where(F.col("_total") >= min_total).orderBy("_total", "property_type").drop("_total")
