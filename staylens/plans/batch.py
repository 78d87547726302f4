"""Nightly batch behind the market dashboard.

Applies the radius filter and the dashboard zero-fill where a report calls for
them, and writes every listing, calendar, review and map report as a Parquet
table under one output folder.  The calendar, by far the longest table, is
shuffled and freed of copies once for all its reports; the other tables are
read by each report.  Small reports go to a single file in the order of the report;
large ones keep their partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from staylens.plans import calendar_reports, maps, market, profiles, review_reports
from staylens.session import run_folder

# Reports of the dashboard refresh: name → (report, small enough for one file).
DASHBOARD_REPORTS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], bool]] = {
    "radius_listings": (market.fill_zero_report, False),
    "area_mean_price": (market.area_mean_price, True),
    "area_location_score": (market.area_location_score, True),
    "busy_areas": (market.busy_areas, True),
    "room_type_counts": (market.room_type_counts, True),
    "capacity_counts": (market.capacity_counts, True),
    "superhost_share": (market.superhost_share, True),
    "response_time_counts": (market.response_time_counts, True),
    "price_extent": (market.price_extent, True),
    "superhost_prices": (market.superhost_prices, True),
    "property_room_pivot": (market.property_room_pivot, True),
    "common_property_types": (market.common_property_types, True),
    "response_rate_histogram": (profiles.response_rate_histogram, True),
    "host_response_report": (profiles.host_response_report, True),
    "review_score_histograms": (profiles.review_score_histograms, True),
    "point_clusters": (maps.point_clusters, True),
    "price_heat_grid": (maps.price_heat_grid, False),
    "hex_bins": (maps.hex_bins, False),
    "point_weights": (maps.point_weights, False),
    "listing_area_check": (maps.listing_area_check, False),
    "area_price_join": (maps.area_price_join, True),
    "area_price_lookup": (maps.area_price_lookup, True),
    "price_color_scale": (maps.price_color_scale, True),
    "daily_availability": (calendar_reports.daily_availability, True),
    "daily_mean_price": (calendar_reports.daily_mean_price, True),
    "area_monthly_occupancy": (calendar_reports.area_monthly_occupancy, True),
    "calendar_enrich": (calendar_reports.calendar_enrich, False),
    "listing_availability_summary": (calendar_reports.listing_availability_summary, False),
    "weekday_price_profile": (calendar_reports.weekday_price_profile, True),
    "calendar_price_gap": (calendar_reports.calendar_price_gap, False),
    "seasonal_price_index": (calendar_reports.seasonal_price_index, True),
    "host_portfolios": (market.host_portfolios, False),
    "license_coverage": (market.license_coverage, True),
    "amenity_frequencies": (market.amenity_frequencies, True),
    "minimum_stay_profile": (market.minimum_stay_profile, True),
    "area_price_quantiles_approx": (review_reports.area_price_quantiles_approx, True),
    "monthly_review_volume": (review_reports.monthly_review_volume, True),
    "review_count_check": (review_reports.review_count_check, False),
    "duplicate_delivery_report": (review_reports.duplicate_delivery_report, True),
    "top_reviewers": (review_reports.top_reviewers, True),
    "area_reviewers_approx": (review_reports.area_reviewers_approx, True),
    "comment_normalize": (review_reports.comment_normalize, False),
}

#: Reports that can start from distinct calendar days.
CALENDAR_REPORTS = {
    "daily_availability", "daily_mean_price", "area_monthly_occupancy", "calendar_enrich",
    "listing_availability_summary", "weekday_price_profile", "calendar_price_gap", "seasonal_price_index",
}


def market_report_refresh(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, parallelism: int = 8
) -> DataFrame:
    """Write every dashboard report under ``out_dir``; one row per written table.

    The duplicate report comes first.  It counts the copies of each calendar
    day, and the distinct days are kept on the executors' disks for the other
    calendar reports.  Should a day have several versions, those reports read
    the calendar themselves, as each drops copies by the columns it uses.

    The other reports are independent, so their write jobs are submitted from
    a small thread pool and Spark schedules them side by side.  Returns
    (table_name, path, rows), read back from the written files.
    """
    out = out_dir or run_folder(spark, "market_report_refresh")

    def write(name, **shared):
        report, small = DASHBOARD_REPORTS[name]
        df = report(spark, base_dir, **shared)
        (df.coalesce(1) if small else df).write.mode("overwrite").parquet(f"{out}/{name}")

    days = calendar_reports.counted_days(spark, base_dir).persist(StorageLevel.DISK_ONLY)
    try:
        first = "duplicate_delivery_report"
        write(first, days=days)
        one_version = spark.read.parquet(f"{out}/{first}").where("table_name = 'calendar' and conflicting_keys > 0").isEmpty()
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            shared = {name: {"days": days} for name in CALENDAR_REPORTS if one_version}
            list(pool.map(lambda name: write(name, **shared.get(name, {})), [name for name in DASHBOARD_REPORTS if name != first]))
    finally:
        days.unpersist()
    summary = None
    for name in DASHBOARD_REPORTS:
        written = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(f"{out}/{name}").alias("path"), "rows"
        )
        summary = written if summary is None else summary.unionByName(written)
    return summary
