-- Property types with 100+ listings over the first three room types (sorted), within 25 km.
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
),
cells AS (
SELECT property_type,
  nullif(count(*) FILTER (WHERE room_type = 'Entire home/apt'), 0) AS "Entire home/apt",
  nullif(count(*) FILTER (WHERE room_type = 'Hotel room'), 0) AS "Hotel room",
  nullif(count(*) FILTER (WHERE room_type = 'Private room'), 0) AS "Private room",
  nullif(count(*) FILTER (WHERE room_type = 'Shared room'), 0) AS "Shared room"
FROM within GROUP BY property_type
)
SELECT property_type, "Entire home/apt", "Hotel room", "Private room", "Shared room"
FROM cells
WHERE coalesce("Entire home/apt", 0) + coalesce("Hotel room", 0) + coalesce("Private room", 0) >= 100
