-- Numeric model columns standardised by mean and population deviation.
SELECT id,
  CASE WHEN stddev_pop(minimum_nights) OVER () = 0 THEN CASE WHEN minimum_nights IS NOT NULL THEN 0e0 END
    ELSE (minimum_nights - avg(minimum_nights) OVER ()) / stddev_pop(minimum_nights) OVER () END AS minimum_nights,
  CASE WHEN stddev_pop(accommodates) OVER () = 0 THEN CASE WHEN accommodates IS NOT NULL THEN 0e0 END
    ELSE (accommodates - avg(accommodates) OVER ()) / stddev_pop(accommodates) OVER () END AS accommodates,
  CASE WHEN stddev_pop(review_scores_cleanliness) OVER () = 0 THEN CASE WHEN review_scores_cleanliness IS NOT NULL THEN 0e0 END
    ELSE (review_scores_cleanliness - avg(review_scores_cleanliness) OVER ()) / stddev_pop(review_scores_cleanliness) OVER () END AS review_scores_cleanliness,
  CASE WHEN stddev_pop(review_scores_location) OVER () = 0 THEN CASE WHEN review_scores_location IS NOT NULL THEN 0e0 END
    ELSE (review_scores_location - avg(review_scores_location) OVER ()) / stddev_pop(review_scores_location) OVER () END AS review_scores_location,
  CASE WHEN stddev_pop(price) OVER () = 0 THEN CASE WHEN price IS NOT NULL THEN 0e0 END
    ELSE (price - avg(price) OVER ()) / stddev_pop(price) OVER () END AS price
FROM listings
