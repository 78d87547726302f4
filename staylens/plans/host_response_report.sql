-- Response-rate bins and response-time counts as one table.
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
well AS (
  SELECT coalesce(host_response_rate, 0) AS host_response_rate, coalesce(host_response_time, '0') AS host_response_time,
    coalesce(review_scores_location, 0) AS location, coalesce(review_scores_cleanliness, 0) AS cleanliness,
    coalesce(review_scores_value, 0) AS value, coalesce(review_scores_communication, 0) AS communication,
    coalesce(review_scores_checkin, 0) AS checkin, coalesce(review_scores_accuracy, 0) AS accuracy
  FROM within WHERE coalesce(number_of_reviews, 0) >= 10
),
rate AS (
  SELECT CAST(least(floor(host_response_rate * 35 / 100), 34) AS INTEGER) AS bin, count(*) AS listings
  FROM well WHERE host_response_rate <> 0 GROUP BY 1
)
SELECT 'response_rate' AS panel, CAST(bin AS VARCHAR) AS bucket, listings FROM rate
UNION ALL
SELECT 'response_time', host_response_time, count(*) FROM well WHERE host_response_time <> '0' GROUP BY 2
