"""Cleaning operators: coordinates, zero-fill, sentinels, copies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.geo import CENTRE_LAT, CENTRE_LON, haversine_km, latitude_band, parse_coordinate

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
#: Rows that one task drops copies from, about, when they are shuffled by a key.
TASK_ROWS = 500_000


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric columns, in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def with_coordinates(df: DataFrame, lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Replace coordinate text by doubles; unusable text becomes null."""
    return df.withColumn(lat_col, parse_coordinate(lat_col)).withColumn(lon_col, parse_coordinate(lon_col))


def with_distance(
    df: DataFrame,
    lat0: float = CENTRE_LAT,
    lon0: float = CENTRE_LON,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    out: str = "distance_km",
) -> DataFrame:
    """Parse coordinates, drop rows without usable ones, add the distance."""
    parsed = with_coordinates(df, lat_col, lon_col).where(F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull())
    return parsed.withColumn(out, haversine_km(lat_col, lon_col, lat0, lon0))


def radius_filter(
    df: DataFrame,
    km: float = 25.0,
    lat0: float = CENTRE_LAT,
    lon0: float = CENTRE_LON,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """Rows strictly closer than ``km`` to the centre, with ``distance_km``.

    A latitude band runs before the trigonometry; it is a necessary condition,
    so it only saves work.
    """
    with_dist = with_distance(df, lat0, lon0, lat_col, lon_col)
    return with_dist.where(latitude_band(lat_col, km, lat0) & (F.col("distance_km") < F.lit(float(km))))


def fill_zero(df: DataFrame) -> DataFrame:
    """Dashboard zero-fill: null numbers become 0 and null text the string '0'.

    Dates, lists and other types keep their nulls.
    """
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NUMERIC_TYPES):
            exprs.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            exprs.append(F.coalesce(F.col(f.name), F.lit("0")).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def sentinel_to_null(df: DataFrame, sentinels: dict[str, object]) -> DataFrame:
    """Turn a per-column sentinel value (such as 0 or -1) into null."""
    for name, value in sentinels.items():
        df = df.withColumn(name, F.nullif(F.col(name), F.lit(value)))
    return df


def distinct_rows(df: DataFrame, key: str | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """Exact copies once (all columns compared, nulls equal).

    Without ``key``, every task first drops the copies it holds, and the
    survivors are shuffled by all their columns.  No task receives a hot group
    of copies, but each one holds the distinct rows of its piece of the input,
    however many rows a compact file packs into it.

    Name a ``key`` for tables with many rows and few copies.  Rows are then
    shuffled by that column first, into as many parts as keep them to about
    ``task_rows`` each, so memory doesn't grow with the table.  Later steps
    that group by the key need no further shuffle.

    There are never more parts than ``spark.shuffle.sort.bypassMergeThreshold``
    (200).  Up to there a task that reads the table writes each row straight to
    its part; beyond, it would hold all its rows to sort them, and a compact file
    packs tens of millions into one task.  Raise the setting for tables of more
    than a billion rows.
    """
    return (df if key is None else spread_by_key(df, key, task_rows)).dropDuplicates()


def spread_by_key(df: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Rows shuffled by ``key`` into parts of about ``task_rows``, as ``distinct_rows`` describes."""
    parts = -(-df.count() // task_rows)
    if parts <= 1:
        return df.repartition(key)
    parts = max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    most = int(df.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    # With a number, small parts are not joined up again: by their compressed size, millions of rows look small.
    return df.repartition(max(1, min(parts, most)), key)
