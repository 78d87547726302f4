"""File sources and sinks: headed CSV (plain or gzip), GeoJSON areas, review CSV, table sink.

Deliveries sometimes arrive as text files instead of Parquet.  These readers
take a declared schema (inference reads the data twice and guesses types),
and the sink writes any result as Parquet or headed CSV, optionally
partitioned so readers can prune folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.schemas import NEIGHBOURHOODS, REVIEWS


# Marker for a missing value in CSV written by :func:`table_sink`, so that a
# missing text and an empty text stay apart.  A text that reads like the marker
# gets one more backslash.
CSV_NULL = "\\N"
_LIKE_NULL = r"^(\\+)N$"


def as_csv_text(df: DataFrame) -> DataFrame:
    """Lists as JSON text, and texts that read like the null marker escaped: what CSV can hold without loss."""

    def text(f: T.StructField):
        if isinstance(f.dataType, T.StringType):
            return F.regexp_replace(f.name, _LIKE_NULL, r"$1\\N").alias(f.name)
        return F.to_json(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)

    return df.select(*[text(f) for f in df.schema.fields])


def from_csv_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from what :func:`as_csv_text` made; columns that are not there are null."""

    def value(f: T.StructField):
        if f.name not in df.columns:
            return F.lit(None).cast(f.dataType).alias(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.regexp_replace(f.name, r"^(\\+)\\N$", "$1N").alias(f.name)
        return F.from_json(f.name, f.dataType).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)

    return df.select(*[value(f) for f in schema.fields])


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = False,
    null_value: str = "",
) -> DataFrame:
    """Read headed CSV (plain or gzip) with double-quote escaping; a declared schema is preferred.

    Columns are matched to the schema by the names in the header, so their
    order doesn't matter, columns that are not declared are left out and
    missing ones are null.  Without a schema the types are inferred (an extra
    pass over the data).  Plain files are read in parallel blocks unless
    ``multiline`` allows line breaks inside fields.  ``null_value`` is the text
    standing for a missing value (``CSV_NULL`` for our own files); an empty
    field without quotes is missing too.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("nullValue", null_value)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    kinds = {f.name: T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType for f in schema.fields}
    header = reader.csv(path).columns
    found = reader.schema(T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in header])).csv(path)
    return from_csv_text(found, schema)


def csv_gzip_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    partitions: int | None = None,
    null_value: str = "",
    multiline: bool = False,
) -> DataFrame:
    """Read gzip-compressed headed CSV and spread it over ``partitions``.

    A gzip file cannot be split, so each file is read by one task; the
    round-robin repartition afterwards lets the following stages use the
    whole cluster.
    """
    df = csv_scan(spark, path, schema, multiline, null_value)
    n = partitions or spark.sparkContext.defaultParallelism
    return df.repartition(n)


def reviews_scan(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Read review CSV whose comments may span lines, with the declared review schema."""
    return csv_scan(spark, path, REVIEWS, multiline=True, null_value=null_value)


def geojson_scan(spark: SparkSession, path: str, name_property: str = "neighbourhood", group_property: str = "neighbourhood_group") -> DataFrame:
    """Area polygons from a GeoJSON FeatureCollection, one row per feature.

    Coordinates are read as JSON text and parsed by geometry type: a Polygon
    becomes a one-polygon MultiPolygon, so every row has the
    ``neighbourhoods`` schema (polygons → rings → [longitude, latitude]).
    """
    feature = T.StructType(
        [
            T.StructField(
                "properties",
                T.StructType([T.StructField(name_property, T.StringType()), T.StructField(group_property, T.StringType())]),
            ),
            T.StructField(
                "geometry",
                T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]),
            ),
        ]
    )
    schema = T.StructType([T.StructField("features", T.ArrayType(feature))])
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    features = raw.select(F.explode("features").alias("f"))
    polygon = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
    multi = T.ArrayType(polygon)
    coords = F.col("f.geometry.coordinates")
    geometry = F.when(F.col("f.geometry.type") == "Polygon", F.array(F.from_json(coords, polygon))).otherwise(
        F.from_json(coords, multi)
    )
    out = features.select(
        F.col(f"f.properties.{name_property}").alias("neighbourhood"),
        F.col(f"f.properties.{group_property}").alias("neighbourhood_group"),
        geometry.alias("geometry"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in NEIGHBOURHOODS.fields])


def table_sink(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), mode: str = "overwrite", compression: str | None = None
) -> str:
    """Write ``df`` as Parquet or headed CSV (no index column); returns the path.

    CSV output reads back exactly with ``csv_scan(..., null_value=CSV_NULL)``:
    lists, empty and missing texts, line breaks and outer blanks survive.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format: {fmt}")
    writer = (as_csv_text(df) if fmt == "csv" else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        # The CSV writer trims surrounding white space by default.
        writer = writer.options(header=True, escape='"', nullValue=CSV_NULL, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    getattr(writer, fmt)(path)
    return path
