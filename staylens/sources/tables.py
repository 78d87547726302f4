"""Readers for the rental market tables stored under one folder.

A table is a Parquet file or folder, or comes as the platform publishes it:
headed CSV, plain or gzip, and GeoJSON for the areas.  Every report reads
through this module, so it runs on either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staylens.sources import files
from staylens.sources.schemas import SCHEMAS

#: Tables whose texts can hold line breaks; their CSV files are read by one task each.
MULTILINE = {"listings", "reviews"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _published(spark: SparkSession, name: str) -> dict[str, Callable[[str], DataFrame]]:
    """Readers of the published forms of a table by file ending."""
    if name == "neighbourhoods":
        return {"geojson": lambda path: files.geojson_scan(spark, path)}
    schema, multiline = SCHEMAS[name], name in MULTILINE
    return {
        "csv": lambda path: files.csv_scan(spark, path, schema, multiline, files.CSV_NULL),
        "csv.gz": lambda path: files.csv_gzip_scan(spark, path, schema, None, files.CSV_NULL, multiline),
    }


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema, or else the table's published file.

    Unknown table names are read with the schema stored in the files.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(base_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND" or schema is None:
            raise
        for ending, read in _published(spark, name).items():
            try:
                return read(f"{base_dir.rstrip('/')}/{name}.{ending}")
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
        raise


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings")


def calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "calendar")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviews")


def neighbourhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "neighbourhoods")


def quote_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quote_requests")


def lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon")


def language_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "language_profiles")


def stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stopwords")
