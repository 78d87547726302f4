-- Listings per zoom-11 Web Mercator cell of 80 px, with centroids.
WITH parsed AS (
  SELECT *,
    CAST(NULLIF(regexp_extract(latitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS lat,
    CAST(NULLIF(regexp_extract(longitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS lon
  FROM listings
),
located AS (
  SELECT *,
    2 * 6371e0 * asin(sqrt(pow(sin((radians(lat) - radians(41.1496e0)) / 2), 2)
      + cos(radians(41.1496e0)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(-8.6109e0)) / 2), 2))) AS distance_km
  FROM parsed
  WHERE lat IS NOT NULL AND lon IS NOT NULL
),
within AS (
  SELECT * FROM located WHERE distance_km < 25
)
, px AS (
  SELECT lat, lon,
    256e0 * pow(2, 11) * (lon + 180) / 360 AS x,
    256e0 * pow(2, 11) * (1 - ln(tan(radians(least(greatest(lat, -85.05e0), 85.05e0))) + 1 / cos(radians(least(greatest(lat, -85.05e0), 85.05e0)))) / pi()) / 2 AS y
  FROM within
)
SELECT CAST(floor(x / 80) AS BIGINT) AS cell_x, CAST(floor(y / 80) AS BIGINT) AS cell_y, count(*) AS listings,
  avg(lat) AS center_lat, avg(lon) AS center_lon
FROM px GROUP BY 1, 2
