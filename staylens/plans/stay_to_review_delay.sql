WITH delays AS (
  SELECT l.neighbourhood, s.listing_id, date_diff('day', s.check_out, r.date) AS days
  FROM (SELECT DISTINCT * FROM stays) s
  JOIN (SELECT DISTINCT review_id, date FROM reviews) r ON r.review_id = s.review_id
  JOIN listings l ON l.id = s.listing_id
  WHERE s.check_out IS NOT NULL
)
SELECT neighbourhood, listing_id,
  count(*) FILTER (days >= 0) AS reviewed_stays,
  count(*) FILTER (days < 0) AS early_reviews,
  avg(days) FILTER (days >= 0) AS mean_days,
  CAST(median(days) FILTER (days >= 0) AS DOUBLE) AS median_days
FROM delays
GROUP BY GROUPING SETS ((neighbourhood, listing_id), (neighbourhood))
