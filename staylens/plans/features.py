"""Feature preparation of the price model over the listing table.

The model uses four label columns and four numeric columns, target price.
These reports expose each preparation step on its own, over all listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import encoding, scaling, splits
from staylens.session import run_folder
from staylens.sources import tables

LABEL_COLUMNS = ["neighbourhood", "property_type", "room_type", "host_is_superhost"]
NUMERIC_FEATURES = ["minimum_nights", "accommodates", "review_scores_cleanliness", "review_scores_location"]
TARGET = "price"
MODEL_NUMERIC = [*NUMERIC_FEATURES, TARGET]
FEATURES = ["neighbourhood", "property_type", "room_type", "minimum_nights", "accommodates",
            "review_scores_cleanliness", "review_scores_location", "host_is_superhost"]


def model_frame(listings: DataFrame) -> DataFrame:
    """The listing id, the eight model features and the target."""
    return listings.select("id", *FEATURES, TARGET)


def encoded_listings(spark: SparkSession, base_dir: str, null_class: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Model frame with label codes for all listings, plus the dictionary."""
    df = model_frame(tables.listings(spark, base_dir))
    return encoding.label_encode(df, LABEL_COLUMNS, null_class)


def label_encode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label codes of the four label columns; writes the dictionary table."""
    codes, dictionary = encoded_listings(spark, base_dir)
    out = out_dir or run_folder(spark, "label_encode")
    dictionary.write.mode("overwrite").parquet(f"{out}/label_dictionary")
    return codes.select("id", *LABEL_COLUMNS)


def label_encode_null_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label codes where a missing label is the class 'nan'."""
    codes, _ = encoded_listings(spark, base_dir, encoding.NULL_CLASS)
    return codes.select("id", *LABEL_COLUMNS)


def mean_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric model columns with nulls filled by the column mean."""
    df = tables.listings(spark, base_dir).select("id", *MODEL_NUMERIC)
    filled, _ = scaling.mean_impute(df, MODEL_NUMERIC)
    return filled


def minmax_scale(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numeric model columns scaled to 0..1; the fitted bounds are written."""
    df = tables.listings(spark, base_dir).select("id", *MODEL_NUMERIC)
    scaled, stats = scaling.minmax_scale(df, MODEL_NUMERIC)
    out = out_dir or run_folder(spark, "minmax_scale")
    scaling.stats_frame(spark, stats).write.mode("overwrite").parquet(f"{out}/minmax_bounds")
    return scaled


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric model columns standardised by mean and population σ."""
    df = tables.listings(spark, base_dir).select("id", *MODEL_NUMERIC)
    scaled, _ = scaling.standard_scale(df, MODEL_NUMERIC)
    return scaled


def iqr_outlier_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with no model value beyond 1.5 IQR of its column's quartiles."""
    codes, _ = encoded_listings(spark, base_dir)
    kept = scaling.iqr_outlier_filter(codes, [*LABEL_COLUMNS, *MODEL_NUMERIC])
    return kept.select("id", F.col("price").cast("double").alias("price"))


def train_test_split(spark: SparkSession, base_dir: str, test_size: float = 0.2, seed: int = 357) -> DataFrame:
    """Seeded split with exactly ceil(test_size·n) test listings."""
    df = tables.listings(spark, base_dir).select("id")
    return splits.train_test_split(df, "id", test_size, seed)


def kfold_assign(spark: SparkSession, base_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Shuffled folds of near-equal size (sizes differ by at most one)."""
    df = tables.listings(spark, base_dir).select("id")
    return splits.kfold_assign(df, "id", folds, seed)
