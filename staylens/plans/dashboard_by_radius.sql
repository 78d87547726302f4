-- Eight listing reports for every radius from 1 to 60 km.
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
radii AS (
  SELECT CAST(range AS INTEGER) AS km FROM range(1, 61)
),
within AS (
  SELECT km, l.* FROM radii JOIN located l ON distance_km < km
),
reviewed AS (
  SELECT * FROM within WHERE number_of_reviews >= 10
)
SELECT km, 'area_mean_price' AS report, coalesce(neighbourhood, '0') AS label, avg(coalesce(price, 0)) AS value
FROM within WHERE accommodates = 2 GROUP BY ALL
UNION ALL
SELECT km, 'area_location_score', coalesce(neighbourhood, '0'), avg(coalesce(review_scores_location, 0)) FROM reviewed GROUP BY ALL
UNION ALL
SELECT km, 'busy_areas', neighbourhood, count(*) FROM within GROUP BY ALL HAVING count(*) > 500
UNION ALL
SELECT km, 'room_type_counts', room_type, count(*) FROM within WHERE room_type IS NOT NULL GROUP BY ALL
UNION ALL
SELECT km, 'capacity_counts', CAST(coalesce(accommodates, 0) AS VARCHAR), count(*) FROM within GROUP BY ALL
UNION ALL
SELECT km, 'superhost_share', flag, 100e0 * count(*) / sum(count(*)) OVER (PARTITION BY km)
FROM (SELECT km, coalesce(host_is_superhost, '0') AS flag FROM within) GROUP BY km, flag
UNION ALL
SELECT km, 'response_time_counts', host_response_time, count(*) FROM reviewed WHERE host_response_time <> '0' GROUP BY ALL
UNION ALL
SELECT km, 'price_extent', 'min_price', min(price) FROM radii LEFT JOIN within USING (km) GROUP BY km
UNION ALL
SELECT km, 'price_extent', 'max_price', max(price) FROM radii LEFT JOIN within USING (km) GROUP BY km
UNION ALL
SELECT km, 'price_extent', 'priced', count(price) FROM radii LEFT JOIN within USING (km) GROUP BY km
