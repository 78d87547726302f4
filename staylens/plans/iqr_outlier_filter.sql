-- Listings with no model value beyond 1.5 IQR of its column's quartiles.
WITH e AS (
SELECT id,
  CAST(CASE WHEN neighbourhood IS NOT NULL THEN dense_rank() OVER (PARTITION BY neighbourhood IS NULL ORDER BY neighbourhood) - 1 END AS INTEGER) AS neighbourhood,
  CAST(CASE WHEN property_type IS NOT NULL THEN dense_rank() OVER (PARTITION BY property_type IS NULL ORDER BY property_type) - 1 END AS INTEGER) AS property_type,
  CAST(CASE WHEN room_type IS NOT NULL THEN dense_rank() OVER (PARTITION BY room_type IS NULL ORDER BY room_type) - 1 END AS INTEGER) AS room_type,
  CAST(CASE WHEN host_is_superhost IS NOT NULL THEN dense_rank() OVER (PARTITION BY host_is_superhost IS NULL ORDER BY host_is_superhost) - 1 END AS INTEGER) AS host_is_superhost,
  CAST(minimum_nights AS DOUBLE) AS minimum_nights,
  CAST(accommodates AS DOUBLE) AS accommodates,
  CAST(review_scores_cleanliness AS DOUBLE) AS review_scores_cleanliness,
  CAST(review_scores_location AS DOUBLE) AS review_scores_location,
  CAST(price AS DOUBLE) AS price
FROM listings
), q AS (
SELECT
  quantile_cont(neighbourhood, 0.25) AS q1_0, quantile_cont(neighbourhood, 0.75) AS q3_0,
  quantile_cont(property_type, 0.25) AS q1_1, quantile_cont(property_type, 0.75) AS q3_1,
  quantile_cont(room_type, 0.25) AS q1_2, quantile_cont(room_type, 0.75) AS q3_2,
  quantile_cont(host_is_superhost, 0.25) AS q1_3, quantile_cont(host_is_superhost, 0.75) AS q3_3,
  quantile_cont(minimum_nights, 0.25) AS q1_4, quantile_cont(minimum_nights, 0.75) AS q3_4,
  quantile_cont(accommodates, 0.25) AS q1_5, quantile_cont(accommodates, 0.75) AS q3_5,
  quantile_cont(review_scores_cleanliness, 0.25) AS q1_6, quantile_cont(review_scores_cleanliness, 0.75) AS q3_6,
  quantile_cont(review_scores_location, 0.25) AS q1_7, quantile_cont(review_scores_location, 0.75) AS q3_7,
  quantile_cont(price, 0.25) AS q1_8, quantile_cont(price, 0.75) AS q3_8
FROM e
)
SELECT id, price FROM e, q
WHERE NOT (coalesce(neighbourhood < q1_0 - 1.5 * (q3_0 - q1_0) OR neighbourhood > q3_0 + 1.5 * (q3_0 - q1_0), false) OR coalesce(property_type < q1_1 - 1.5 * (q3_1 - q1_1) OR property_type > q3_1 + 1.5 * (q3_1 - q1_1), false) OR coalesce(room_type < q1_2 - 1.5 * (q3_2 - q1_2) OR room_type > q3_2 + 1.5 * (q3_2 - q1_2), false) OR coalesce(host_is_superhost < q1_3 - 1.5 * (q3_3 - q1_3) OR host_is_superhost > q3_3 + 1.5 * (q3_3 - q1_3), false) OR coalesce(minimum_nights < q1_4 - 1.5 * (q3_4 - q1_4) OR minimum_nights > q3_4 + 1.5 * (q3_4 - q1_4), false) OR coalesce(accommodates < q1_5 - 1.5 * (q3_5 - q1_5) OR accommodates > q3_5 + 1.5 * (q3_5 - q1_5), false) OR coalesce(review_scores_cleanliness < q1_6 - 1.5 * (q3_6 - q1_6) OR review_scores_cleanliness > q3_6 + 1.5 * (q3_6 - q1_6), false) OR coalesce(review_scores_location < q1_7 - 1.5 * (q3_7 - q1_7) OR review_scores_location > q3_7 + 1.5 * (q3_7 - q1_7), false) OR coalesce(price < q1_8 - 1.5 * (q3_8 - q1_8) OR price > q3_8 + 1.5 * (q3_8 - q1_8), false))
