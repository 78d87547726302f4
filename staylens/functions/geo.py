"""Geospatial column expressions: coordinate parsing, distances and map cells.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# City centre of the market (degrees) and the mean Earth radius (km).
CENTRE_LAT = 41.1496
CENTRE_LON = -8.6109
EARTH_RADIUS_KM = 6371.0

# A plain dot-decimal number, optionally signed, with surrounding white space.
_DECIMAL_TEXT = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"


def parse_coordinate(text: Column | str) -> Column:
    """Parse decimal-degree text; null, empty, 'NaN' and comma forms give null."""
    c = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(c, _DECIMAL_TEXT, 1)
    return F.when(digits != "", digits.try_cast("double"))


def haversine_km(lat: Column | str, lon: Column | str, lat0: float = CENTRE_LAT, lon0: float = CENTRE_LON) -> Column:
    """Great-circle distance in km from (lat0, lon0): 2·R·asin(sqrt(a))."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    phi0 = math.radians(lat0)
    dphi = F.radians(lat) - F.lit(phi0)
    dlam = F.radians(lon) - F.lit(math.radians(lon0))
    a = F.pow(F.sin(dphi / 2), 2) + F.lit(math.cos(phi0)) * F.cos(F.radians(lat)) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def latitude_band(lat: Column | str, km: float, lat0: float = CENTRE_LAT) -> Column:
    """Cheap necessary condition for distance < km: |lat - lat0| within the arc.

    A point closer than km lies within km/R radians of latitude of the centre,
    wherever it is on the globe, so this never drops a true match.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    return F.abs(lat - F.lit(lat0)) <= F.lit(math.degrees(km / EARTH_RADIUS_KM) + 1e-9)


# Web Mercator tiles: the world is 256·2^zoom pixels wide; latitude clamps here.
MERCATOR_MAX_LAT = 85.05


def mercator_pixel_x(lon: Column, zoom: int) -> Column:
    world = 256.0 * (2**zoom)
    return F.lit(world) * (lon + F.lit(180.0)) / F.lit(360.0)


def mercator_pixel_y(lat: Column, zoom: int) -> Column:
    world = 256.0 * (2**zoom)
    clamped = F.when(lat > MERCATOR_MAX_LAT, F.lit(MERCATOR_MAX_LAT)).when(
        lat < -MERCATOR_MAX_LAT, F.lit(-MERCATOR_MAX_LAT)
    ).otherwise(lat)
    phi = F.radians(clamped)
    return F.lit(world) * (F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / F.lit(2.0)


def mercator_cell(lat: Column, lon: Column, zoom: int, cell_px: int) -> tuple[Column, Column]:
    """Square map cell (x, y) of ``cell_px`` pixels at ``zoom``."""
    cx = F.floor(mercator_pixel_x(lon, zoom) / F.lit(float(cell_px))).cast("long")
    cy = F.floor(mercator_pixel_y(lat, zoom) / F.lit(float(cell_px))).cast("long")
    return cx, cy


def hex_cell(lat: Column, lon: Column, radius_m: float, lat0: float = CENTRE_LAT, lon0: float = CENTRE_LON) -> tuple[Column, Column]:
    """Axial (q, r) of the pointy-top hexagon of ``radius_m`` holding the point.

    Points are projected to metres about the centre (equirectangular), turned
    into fractional cube coordinates, rounded, and the coordinate with the
    largest rounding change is rebuilt from the other two.
    """
    metres = EARTH_RADIUS_KM * 1000.0
    x = F.radians(lon - F.lit(lon0)) * F.lit(metres * math.cos(math.radians(lat0)))
    y = F.radians(lat - F.lit(lat0)) * F.lit(metres)
    fq = (x * F.lit(math.sqrt(3.0) / 3.0) - y / F.lit(3.0)) / F.lit(radius_m)
    fr = F.lit(2.0) * y / F.lit(3.0 * radius_m)
    fs = -fq - fr
    rq, rr, rs = (F.floor(v + F.lit(0.5)) for v in (fq, fr, fs))
    dq, dr, ds = F.abs(rq - fq), F.abs(rr - fr), F.abs(rs - fs)
    q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return q.cast("long"), r.cast("long")


def point_in_rings(lon: Column, lat: Column, rings: Column) -> Column:
    """Even-odd containment of a point in a list of closed rings.

    ``rings`` is array<array<array<double>>> (ring → vertex → [lon, lat]).
    Points on an edge count as inside.  Evaluated with higher-order functions,
    so the polygon never leaves the JVM.
    """

    def edge_count(ring: Column, test) -> Column:
        idx = F.sequence(F.lit(0), F.size(ring) - 2)
        return F.aggregate(
            F.when(F.size(ring) >= 2, idx).otherwise(F.array().cast("array<int>")),
            F.lit(0),
            lambda acc, i: acc + F.when(test(ring[i][0], ring[i][1], ring[i + 1][0], ring[i + 1][1]), 1).otherwise(0),
        )

    def crosses(x1, y1, x2, y2):
        return ((y1 > lat) != (y2 > lat)) & (lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1)

    def on_edge(x1, y1, x2, y2):
        cross = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)
        return (
            (cross == 0)
            & (lon >= F.least(x1, x2))
            & (lon <= F.greatest(x1, x2))
            & (lat >= F.least(y1, y2))
            & (lat <= F.greatest(y1, y2))
        )

    crossings = F.aggregate(rings, F.lit(0), lambda acc, ring: acc + edge_count(ring, crosses))
    touches = F.aggregate(rings, F.lit(0), lambda acc, ring: acc + edge_count(ring, on_edge))
    return (touches > 0) | (crossings % 2 == 1)
