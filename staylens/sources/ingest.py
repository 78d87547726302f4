"""Ingest jobs: read a raw delivery, clean it, and write the curated table.

Each job reads with the declared schema, writes Parquet below ``out_dir``
(by default a fresh folder under the session's shared checkpoint folder),
and returns the curated table read back from storage, so later jobs start
from the written files rather than from the raw feed's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.cleaning import distinct_rows
from staylens.functions.geo import CENTRE_LAT, CENTRE_LON, haversine_km, parse_coordinate
from staylens.session import run_folder
from staylens.sources import tables

CURATED_LISTING_COLUMNS = [
    "id",
    "host_id",
    "neighbourhood",
    "latitude",
    "longitude",
    "distance_km",
    "property_type",
    "room_type",
    "accommodates",
    "minimum_nights",
    "price",
    "number_of_reviews",
    "host_is_superhost",
    "host_response_rate",
    "host_response_time",
    "review_scores_location",
    "review_scores_cleanliness",
]


def _coordinate_problem(raw: str, parsed: str, name: str):
    text = F.col(raw)
    return (
        F.when(text.isNull(), F.lit(f"{name} missing"))
        .when(F.trim(text) == "", F.lit(f"{name} empty"))
        .when(F.col(parsed).isNull(), F.lit(f"{name} not a dot-decimal number"))
    )


def split_listing_coordinates(listings: DataFrame, lat0: float = CENTRE_LAT, lon0: float = CENTRE_LON) -> DataFrame:
    """Parse coordinates and tag each row with a quarantine reason (null if usable)."""
    parsed = listings.withColumn("_lat", parse_coordinate("latitude")).withColumn("_lon", parse_coordinate("longitude"))
    reason = F.concat_ws(
        "; ", _coordinate_problem("latitude", "_lat", "latitude"), _coordinate_problem("longitude", "_lon", "longitude")
    )
    return parsed.withColumn("quarantine_reason", F.when(reason != "", reason)).withColumn(
        "distance_km", haversine_km("_lat", "_lon", lat0, lon0)
    )


def ingest_listings(spark: SparkSession, listings: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write curated listings and the quarantine; return both, read back."""
    tagged = split_listing_coordinates(listings)
    tagged.persist()
    curated = (
        tagged.where(F.col("quarantine_reason").isNull())
        .drop("latitude", "longitude", "quarantine_reason")
        .withColumnRenamed("_lat", "latitude")
        .withColumnRenamed("_lon", "longitude")
    )
    quarantine = tagged.where(F.col("quarantine_reason").isNotNull()).drop("_lat", "_lon", "distance_km")
    curated.write.mode("overwrite").parquet(f"{out_dir}/listings")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/listings_quarantine")
    tagged.unpersist()
    return spark.read.parquet(f"{out_dir}/listings"), spark.read.parquet(f"{out_dir}/listings_quarantine")


def listing_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated listing table: usable coordinates as doubles plus distance to the centre."""
    out = out_dir or run_folder(spark, "listing_ingest")
    curated, _ = ingest_listings(spark, tables.listings(spark, base_dir), out)
    return curated.select(*CURATED_LISTING_COLUMNS)


def ingest_calendar(spark: SparkSession, calendar: DataFrame, out_dir: str) -> DataFrame:
    """Drop re-delivered copies and write the calendar partitioned by month.

    Copies are dropped map-side and then across tasks (rows equal in
    (listing_id, date) are copies, so exact-row de-duplication is exact);
    rows are then gathered by month in tasks of even size, so the number of
    files follows the size of the data, and readers filtering on ``month``
    prune whole folders.
    """
    deduped = distinct_rows(calendar).withColumn("month", F.trunc("date", "month")).hint("rebalance", "month")
    deduped.write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/calendar")
    return spark.read.parquet(f"{out_dir}/calendar")


def calendar_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct calendar rows written as a month-partitioned table."""
    out = out_dir or run_folder(spark, "calendar_ingest")
    cal = ingest_calendar(spark, tables.calendar(spark, base_dir), out)
    return cal.select(
        "listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights", "month"
    )


def ingest_reviews(spark: SparkSession, reviews: DataFrame, out_dir: str) -> DataFrame:
    """Drop re-delivered reviews (equal review_id) and write the review table."""
    distinct_rows(reviews).write.mode("overwrite").parquet(f"{out_dir}/reviews")
    return spark.read.parquet(f"{out_dir}/reviews")


def review_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct review, text untouched, written for the text jobs."""
    out = out_dir or run_folder(spark, "review_ingest")
    return ingest_reviews(spark, tables.reviews(spark, base_dir), out).select(
        "review_id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments"
    )


def area_vertices(neighbourhoods: DataFrame) -> DataFrame:
    """One row per vertex: (area, polygon_no, ring_no, vertex_no, lon, lat)."""
    polys = neighbourhoods.select(
        "neighbourhood", "neighbourhood_group", F.posexplode("geometry").alias("polygon_no", "polygon")
    )
    rings = polys.select("*", F.posexplode("polygon").alias("ring_no", "ring")).drop("polygon")
    verts = rings.select("*", F.posexplode("ring").alias("vertex_no", "vertex")).drop("ring")
    return verts.select(
        "neighbourhood",
        "neighbourhood_group",
        F.col("polygon_no").cast("int"),
        F.col("ring_no").cast("int"),
        F.col("vertex_no").cast("int"),
        F.col("vertex")[0].alias("longitude"),
        F.col("vertex")[1].alias("latitude"),
    )


def neighbourhood_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Area polygons flattened to a vertex table, written for joins and maps."""
    out = out_dir or run_folder(spark, "neighbourhood_ingest")
    area_vertices(tables.neighbourhoods(spark, base_dir)).write.mode("overwrite").parquet(f"{out}/area_vertices")
    return spark.read.parquet(f"{out}/area_vertices")
