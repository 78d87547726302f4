"""Column expressions used across operators and reports."""

from staylens.functions.geo import (
    CENTRE_LAT,
    CENTRE_LON,
    EARTH_RADIUS_KM,
    haversine_km,
    hex_cell,
    latitude_band,
    mercator_cell,
    parse_coordinate,
    point_in_rings,
)
from staylens.functions.numeric import (
    coerce_numeric,
    equal_width_bin,
    nan_to_null,
    round_half_even,
    round_half_up_int,
    truncate_to_long,
)
from staylens.functions.text import clean_comment, tokens

__all__ = [
    "CENTRE_LAT",
    "CENTRE_LON",
    "EARTH_RADIUS_KM",
    "clean_comment",
    "coerce_numeric",
    "equal_width_bin",
    "haversine_km",
    "hex_cell",
    "latitude_band",
    "mercator_cell",
    "nan_to_null",
    "parse_coordinate",
    "point_in_rings",
    "round_half_even",
    "round_half_up_int",
    "tokens",
    "truncate_to_long",
]
