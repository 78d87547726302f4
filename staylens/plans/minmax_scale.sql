-- Numeric model columns scaled by column minimum and maximum.
SELECT id,
  CASE WHEN max(minimum_nights) OVER () = min(minimum_nights) OVER () THEN CASE WHEN minimum_nights IS NOT NULL THEN 0e0 END
    ELSE (minimum_nights - min(minimum_nights) OVER ()) / CAST(max(minimum_nights) OVER () - min(minimum_nights) OVER () AS DOUBLE) END AS minimum_nights,
  CASE WHEN max(accommodates) OVER () = min(accommodates) OVER () THEN CASE WHEN accommodates IS NOT NULL THEN 0e0 END
    ELSE (accommodates - min(accommodates) OVER ()) / CAST(max(accommodates) OVER () - min(accommodates) OVER () AS DOUBLE) END AS accommodates,
  CASE WHEN max(review_scores_cleanliness) OVER () = min(review_scores_cleanliness) OVER () THEN CASE WHEN review_scores_cleanliness IS NOT NULL THEN 0e0 END
    ELSE (review_scores_cleanliness - min(review_scores_cleanliness) OVER ()) / CAST(max(review_scores_cleanliness) OVER () - min(review_scores_cleanliness) OVER () AS DOUBLE) END AS review_scores_cleanliness,
  CASE WHEN max(review_scores_location) OVER () = min(review_scores_location) OVER () THEN CASE WHEN review_scores_location IS NOT NULL THEN 0e0 END
    ELSE (review_scores_location - min(review_scores_location) OVER ()) / CAST(max(review_scores_location) OVER () - min(review_scores_location) OVER () AS DOUBLE) END AS review_scores_location,
  CASE WHEN max(price) OVER () = min(price) OVER () THEN CASE WHEN price IS NOT NULL THEN 0e0 END
    ELSE (price - min(price) OVER ()) / CAST(max(price) OVER () - min(price) OVER () AS DOUBLE) END AS price
FROM listings
