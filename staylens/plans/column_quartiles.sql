-- Q1, Q3 and IQR of each numeric listing column.
WITH wide AS (SELECT id, CAST(host_response_rate AS DOUBLE) AS host_response_rate, CAST(host_listings_count AS DOUBLE) AS host_listings_count, CAST(accommodates AS DOUBLE) AS accommodates, CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(price AS DOUBLE) AS price, CAST(minimum_nights AS DOUBLE) AS minimum_nights, CAST(maximum_nights AS DOUBLE) AS maximum_nights, CAST(number_of_reviews AS DOUBLE) AS number_of_reviews, CAST(review_scores_rating AS DOUBLE) AS review_scores_rating, CAST(review_scores_accuracy AS DOUBLE) AS review_scores_accuracy, CAST(review_scores_cleanliness AS DOUBLE) AS review_scores_cleanliness, CAST(review_scores_checkin AS DOUBLE) AS review_scores_checkin, CAST(review_scores_communication AS DOUBLE) AS review_scores_communication, CAST(review_scores_location AS DOUBLE) AS review_scores_location, CAST(review_scores_value AS DOUBLE) AS review_scores_value FROM listings),
long AS (
  SELECT id, col, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (UNPIVOT wide ON host_response_rate, host_listings_count, accommodates, bedrooms, price, minimum_nights, maximum_nights, number_of_reviews, review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_location, review_scores_value INTO NAME col VALUE v)
)
, cols AS (SELECT unnest(['host_response_rate', 'host_listings_count', 'accommodates', 'bedrooms', 'price', 'minimum_nights', 'maximum_nights', 'number_of_reviews', 'review_scores_rating', 'review_scores_accuracy', 'review_scores_cleanliness', 'review_scores_checkin', 'review_scores_communication', 'review_scores_location', 'review_scores_value']) AS col)
SELECT c.col AS column_name, quantile_cont(l.v, 0.25) AS q1, quantile_cont(l.v, 0.75) AS q3,
  quantile_cont(l.v, 0.75) - quantile_cont(l.v, 0.25) AS iqr
FROM cols c LEFT JOIN long l ON l.col = c.col GROUP BY c.col
