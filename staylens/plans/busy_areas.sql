-- Areas with more than 500 listings within 25 km.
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
SELECT neighbourhood, count(*) AS listings FROM within GROUP BY neighbourhood HAVING count(*) > 500
