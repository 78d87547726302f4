-- Listings per area by minimum-stay band: at most 2 nights, 3 to 29, 30 or more, unknown.
SELECT neighbourhood,
  count(*) AS listings,
  count(*) FILTER (WHERE minimum_nights <= 2) AS short_stay,
  count(*) FILTER (WHERE minimum_nights > 2 AND minimum_nights < 30) AS mid_stay,
  count(*) FILTER (WHERE minimum_nights >= 30) AS long_stay,
  count(*) FILTER (WHERE minimum_nights IS NULL) AS unknown,
  CAST(count(*) FILTER (WHERE minimum_nights >= 30) AS DOUBLE)
    / nullif(count(*) - count(*) FILTER (WHERE minimum_nights IS NULL), 0) AS long_stay_share
FROM listings
GROUP BY neighbourhood
