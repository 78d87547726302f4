"""Load a delivery as published into the tables that every report reads, and sum it up for comparison."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.session import run_folder
from staylens.sources import tables

DELIVERED = ["listings", "calendar", "reviews", "neighbourhoods"]


def ingest_delivery(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write each delivered file as a Parquet table below ``out_dir`` and return the tables read back.

    ``folder`` holds listings, calendar and reviews as ``.csv`` or ``.csv.gz``
    and neighbourhoods as ``.geojson``.  Nothing is cleaned: copies stay, and
    missing and empty values stay apart.  ``out_dir`` can then be given to any
    report as its folder of tables.
    """
    out = out_dir or run_folder(spark, "delivery")
    for name in DELIVERED:
        tables.read_table(spark, folder, name).write.parquet(tables.table_path(out, name))
    return {name: tables.read_table(spark, out, name) for name in DELIVERED}


def _elements(value: Column, kind: T.DataType) -> Column:
    """Number of innermost elements of a nested list."""
    if not isinstance(kind.elementType, T.ArrayType):
        return F.size(value)
    return F.aggregate(value, F.lit(0), lambda n, x: n + F.coalesce(_elements(x, kind.elementType), F.lit(0)))


def table_figures(found: Mapping[str, DataFrame]) -> DataFrame:
    """Figures by table and column that show whether two copies of a delivery are equal.

    rows and filled (not null); size: characters of a text column or innermost
    elements of a list column; total: sum of a number column.  Each table is
    read once.
    """

    def figures(f: T.StructField) -> Column:
        c, null = F.col(f.name), F.lit(None)
        size = F.char_length(c) if isinstance(f.dataType, T.StringType) else F.when(c.isNotNull(), _elements(c, f.dataType)) if isinstance(f.dataType, T.ArrayType) else None
        whole = isinstance(f.dataType, T.LongType)
        total = F.sum(c.cast("decimal(38,0)") if whole else c) if whole or isinstance(f.dataType, T.DoubleType) else null
        return F.struct(
            F.lit(f.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(c).alias("filled"),
            (null if size is None else F.sum(size)).cast("long").alias("size"),
            total.cast("double").alias("total"),
        )

    parts = [df.agg(F.array(*map(figures, df.schema.fields)).alias("f")).select(F.lit(name).alias("table_name"), F.inline("f")) for name, df in found.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def delivery_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a published delivery; returns the figures of the tables written."""
    return table_figures(ingest_delivery(spark, base_dir, out_dir))
