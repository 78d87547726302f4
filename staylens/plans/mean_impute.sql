-- Numeric model columns with nulls filled by the column mean.
SELECT id,
  coalesce(CAST(minimum_nights AS DOUBLE), avg(minimum_nights) OVER ()) AS minimum_nights,
  coalesce(CAST(accommodates AS DOUBLE), avg(accommodates) OVER ()) AS accommodates,
  coalesce(CAST(review_scores_cleanliness AS DOUBLE), avg(review_scores_cleanliness) OVER ()) AS review_scores_cleanliness,
  coalesce(CAST(review_scores_location AS DOUBLE), avg(review_scores_location) OVER ()) AS review_scores_location,
  coalesce(CAST(price AS DOUBLE), avg(price) OVER ()) AS price
FROM listings
