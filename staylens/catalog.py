"""Catalog of the named reports and jobs, and a command-line runner.

Every entry takes ``(spark, base_dir)`` where ``base_dir`` holds the tables
as ``<name>.parquet`` or in the published file formats.  Run one from the shell with::

    python -m staylens area_mean_price /data/market --km 10 --show 20
    python -m staylens market_report_refresh /data/market

Jobs that write tables put them below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import (
    batch,
    calendar_reports,
    demand_reports,
    features,
    knn,
    license_reports,
    maps,
    market,
    price_guidance,
    price_models,
    profiles,
    radius_reports,
    review_reports,
    stay_reports,
    supply_reports,
    text_reports,
)
from staylens.sources import delivery, ingest, validation
from staylens.streaming import calendar_latest, review_languages

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    # listings within the radius (dashboard)
    "haversine_distance": market.haversine_distance,
    "radius_search": market.radius_search,
    "fill_zero": market.fill_zero_report,
    "sentinel_to_null": market.sentinel_to_null_report,
    "area_mean_price": market.area_mean_price,
    "area_location_score": market.area_location_score,
    "busy_areas": market.busy_areas,
    "room_type_counts": market.room_type_counts,
    "capacity_counts": market.capacity_counts,
    "superhost_share": market.superhost_share,
    "response_time_counts": market.response_time_counts,
    "price_extent": market.price_extent,
    "superhost_prices": market.superhost_prices,
    "host_portfolios": market.host_portfolios,
    "license_coverage": market.license_coverage,
    "amenity_frequencies": market.amenity_frequencies,
    "minimum_stay_profile": market.minimum_stay_profile,
    "property_room_pivot": market.property_room_pivot,
    "common_property_types": market.common_property_types,
    "dashboard_by_radius": radius_reports.dashboard_by_radius,
    "reused_licenses": license_reports.reused_licenses,
    # calendar
    "calendar_enrich": calendar_reports.calendar_enrich,
    "daily_availability": calendar_reports.daily_availability,
    "daily_mean_price": calendar_reports.daily_mean_price,
    "area_monthly_occupancy": calendar_reports.area_monthly_occupancy,
    "listing_availability_summary": calendar_reports.listing_availability_summary,
    "weekday_price_profile": calendar_reports.weekday_price_profile,
    "calendar_price_gap": calendar_reports.calendar_price_gap,
    "seasonal_price_index": calendar_reports.seasonal_price_index,
    # stays and calendar history
    "stay_to_review_delay": stay_reports.stay_to_review_delay,
    "listing_price_trend": stay_reports.listing_price_trend,
    "area_monthly_turnover": stay_reports.area_monthly_turnover,
    "booking_pickup": supply_reports.booking_pickup,
    "supply_changes": supply_reports.supply_changes,
    "sold_and_blocked_nights": supply_reports.sold_and_blocked_nights,
    "unbookable_gaps": supply_reports.unbookable_gaps,
    "host_cancellations": supply_reports.host_cancellations,
    "listing_price_position": supply_reports.listing_price_position,
    "bookable_stays": demand_reports.bookable_stays,
    "review_forecast": demand_reports.review_forecast,
    # reviews and feed quality
    "review_count_check": review_reports.review_count_check,
    "duplicate_delivery_report": review_reports.duplicate_delivery_report,
    "monthly_review_volume": review_reports.monthly_review_volume,
    "top_reviewers": review_reports.top_reviewers,
    "area_reviewers_approx": review_reports.area_reviewers_approx,
    "comment_normalize": review_reports.comment_normalize,
    "area_price_quantiles_approx": review_reports.area_price_quantiles_approx,
    # ingest
    "delivery_ingest": delivery.delivery_ingest,
    "delivery_validation": validation.delivery_validation,
    "listing_ingest": ingest.listing_ingest,
    "calendar_ingest": ingest.calendar_ingest,
    "review_ingest": ingest.review_ingest,
    "neighbourhood_ingest": ingest.neighbourhood_ingest,
    # maps
    "point_clusters": maps.point_clusters,
    "price_heat_grid": maps.price_heat_grid,
    "hex_bins": maps.hex_bins,
    "point_weights": maps.point_weights,
    "area_price_join": maps.area_price_join,
    "area_price_lookup": maps.area_price_lookup,
    "price_color_scale": maps.price_color_scale,
    "listing_area_check": maps.listing_area_check,
    # review text
    "detect_language": text_reports.detect_language,
    "language_counts": text_reports.language_counts,
    "sentiment_scores": text_reports.sentiment_scores,
    "polarity_buckets": text_reports.polarity_buckets,
    "polarity_series": text_reports.polarity_series,
    "compound_histogram": text_reports.compound_histogram,
    "word_frequencies": text_reports.word_frequencies,
    "complaint_words": text_reports.complaint_words,
    "area_sentiment": text_reports.area_sentiment,
    "review_sentiment_report": text_reports.review_sentiment_report,
    "calendar_stream_latest": calendar_latest.calendar_stream_latest,
    "review_stream_language_counts": review_languages.review_stream_language_counts,
    # feature preparation and profiles
    "label_encode": features.label_encode,
    "label_encode_null_class": features.label_encode_null_class,
    "mean_impute": features.mean_impute,
    "minmax_scale": features.minmax_scale,
    "standard_scale": features.standard_scale,
    "iqr_outlier_filter": features.iqr_outlier_filter,
    "train_test_split": features.train_test_split,
    "kfold_assign": features.kfold_assign,
    "missing_profile": profiles.missing_profile,
    "correlation_matrix": profiles.correlation_matrix,
    "column_quartiles": profiles.column_quartiles,
    "response_rate_histogram": profiles.response_rate_histogram,
    "review_score_histograms": profiles.review_score_histograms,
    "host_response_report": profiles.host_response_report,
    # nearest neighbours
    "knn_regression": knn.knn_regression,
    "knn_price_approx": knn.knn_price_approx,
    "knn_grid_search": knn.knn_grid_search,
    "best_fold_count": knn.best_fold_count,
    "knn_impute": knn.knn_impute,
    "knn_impute_chain": knn.knn_impute_chain,
    # price models
    "price_model_training": price_models.price_model_training,
    "ols_summary": price_models.ols_summary,
    "price_model_selection": price_models.price_model_selection,
    "price_model_holdout_ranking": price_models.price_model_holdout_ranking,
    "holdout_predict": price_models.holdout_predict,
    "quote_scoring": price_models.quote_scoring,
    "model_roundtrip": price_models.model_roundtrip,
    "auto_preprocess": price_models.auto_preprocess,
    "price_feature_importance": price_models.price_feature_importance,
    "quote_feature_drift": price_guidance.quote_feature_drift,
    "listing_price_range": price_guidance.listing_price_range,
    # batch jobs
    "market_report_refresh": batch.market_report_refresh,
}


def main(argv: list[str] | None = None) -> int:
    import argparse

    from staylens.session import local_session

    parser = argparse.ArgumentParser(prog="staylens", description="Run one rental market report or job.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("base_dir", help="folder holding the tables")
    parser.add_argument("--km", type=float, help="radius around the centre, for reports that look at one")
    parser.add_argument("--radii", type=lambda text: [int(km) for km in text.split(",")], help="radii in whole km, separated by commas, for reports that cover several")
    parser.add_argument("--state", help="folder where a streaming job keeps its progress; give the same one to go on after a stop")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="also write the result as Parquet to this path")
    args = parser.parse_args(argv)
    settings = {name: value for name, value in (("km", args.km), ("radii", args.radii), ("state_dir", args.state)) if value is not None}
    for name in settings.keys() - inspect.signature(REPORTS[args.report]).parameters.keys():
        parser.error(f"{args.report} has no { {'km': 'radius', 'radii': 'list of radii', 'state_dir': 'state to keep'}[name]}")
    spark = SparkSession.getActiveSession() or local_session()
    df = REPORTS[args.report](spark, args.base_dir, **settings)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    df.show(args.show, truncate=False)
    return 0
