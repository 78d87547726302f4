"""Registration numbers used by several listings.

The greatest distance between two listings of a number is found without
comparing all pairs: the two lie on the convex hull of the number's points.
Hulls of parts are merged into the hull of the whole, so a number on very many
listings is spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.geo import CENTRE_LAT, CENTRE_LON, EARTH_RADIUS_KM
from staylens.operators.cleaning import with_coordinates
from staylens.sources import tables

#: Points of one number that a task takes at once.
PART = 20_000
#: Hulls hold for points within an eighth of the globe's girth of the centre; others are all compared.
NEAR_DEGREES = 45.0


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, lam = np.radians(lat), np.radians(lon - CENTRE_LON)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)


def hull_points(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Positions of the points that can be an end of the greatest distance.

    Seen from the globe's centre, great circles are straight lines on a plane
    that touches the globe, so the hull is that of points in a plane.
    """
    if len(lat) < 3:
        return np.arange(len(lat))
    vectors, tilt = _unit_vectors(lat, lon), math.radians(CENTRE_LAT)
    depth = vectors[:, 0] * math.cos(tilt) + vectors[:, 2] * math.sin(tilt)
    if depth.min() < math.cos(math.radians(NEAR_DEGREES)):
        return np.arange(len(lat))
    x, y = vectors[:, 1] / depth, (vectors[:, 2] * math.cos(tilt) - vectors[:, 0] * math.sin(tilt)) / depth
    order = np.lexsort((y, x)).tolist()
    found = set()
    for way in (order, order[::-1]):
        chain = []
        for p in way:
            while len(chain) > 1 and (x[chain[-1]] - x[chain[-2]]) * (y[p] - y[chain[-2]]) <= (y[chain[-1]] - y[chain[-2]]) * (x[p] - x[chain[-2]]):
                chain.pop()
            chain.append(p)
        found.update(chain)
    return np.array(sorted(found))


def greatest_distance(lat: np.ndarray, lon: np.ndarray) -> float:
    """Greatest great-circle distance in km between any two points."""
    keep = hull_points(lat, lon)
    phi, lam = np.radians(lat[keep]), np.radians(lon[keep])
    most = 0.0
    for i in range(len(keep)):
        a = np.sin((phi[i:] - phi[i]) / 2) ** 2 + math.cos(phi[i]) * np.cos(phi[i:]) * np.sin((lam[i:] - lam[i]) / 2) ** 2
        most = max(most, float(a.max()))
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(most, 1.0)))


def _outline(points: pd.DataFrame) -> pd.DataFrame:
    return points.iloc[hull_points(points["latitude"].to_numpy(), points["longitude"].to_numpy())][["license", "latitude", "longitude"]]


def _spread(points: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"license": points["license"].iloc[:1], "spread_km": greatest_distance(points["latitude"].to_numpy(), points["longitude"].to_numpy())})


def reused_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration numbers on two or more listings, with their hosts, areas and greatest distance apart.

    Case and outer white space of a number don't matter.
    """
    number = F.upper(F.regexp_replace("license", r"^\s+|\s+$", ""))
    listings = with_coordinates(tables.listings(spark, base_dir)).withColumn("license", number).where("license NOT IN ('', 'EXEMPT')")
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    shared = listings.groupBy("license").agg(
        F.count("*").alias("listings"), F.countDistinct("host_id").alias("hosts"), F.countDistinct("neighbourhood").alias("areas"), F.sum(placed.cast("long")).alias("placed")
    ).where("listings > 1")
    points = listings.where(placed).select("license", "latitude", "longitude").distinct()
    points = points.join(shared.where("placed > 1").select("license", "placed"), "license")
    part = F.pmod(F.xxhash64("latitude", "longitude"), F.ceil(F.col("placed") / PART)).alias("part")
    outlines = points.select("license", "latitude", "longitude", part).groupBy("license", "part").applyInPandas(_outline, "license string, latitude double, longitude double")
    spreads = outlines.groupBy("license").applyInPandas(_spread, "license string, spread_km double")
    return shared.drop("placed").join(spreads, "license", "left")
