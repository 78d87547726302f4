-- The 100 guests with the most distinct reviews.
WITH g AS (
  SELECT reviewer_id, count(*) AS reviews, count(DISTINCT listing_id) AS listings,
    min(date) AS first_date, max(date) AS last_date
  FROM (SELECT DISTINCT * FROM reviews) GROUP BY reviewer_id
)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, reviewer_id) AS INTEGER) AS rank,
  reviewer_id, reviews, listings, first_date, last_date
FROM g ORDER BY reviews DESC, reviewer_id LIMIT 100
