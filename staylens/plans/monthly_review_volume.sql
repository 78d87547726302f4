-- Reviews, reviewed listings and reviewers per month.
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT review_id) AS reviews,
  count(DISTINCT listing_id) AS listings, count(DISTINCT reviewer_id) AS reviewers
FROM reviews GROUP BY 1
