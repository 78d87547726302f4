-- Reported against delivered review counts per listing.
SELECT l.id AS listing_id, l.number_of_reviews AS reported, coalesce(r.delivered, 0) AS delivered,
  l.number_of_reviews - coalesce(r.delivered, 0) AS difference
FROM listings l LEFT JOIN (SELECT listing_id, count(DISTINCT review_id) AS delivered FROM reviews GROUP BY 1) r
  ON r.listing_id = l.id
