-- Listing price against its mean calendar price.
SELECT l.id AS listing_id, l.price AS listing_price, c.calendar_mean,
  c.calendar_mean - l.price AS gap,
  CASE WHEN l.price <> 0 THEN c.calendar_mean / l.price END AS ratio
FROM listings l
JOIN (SELECT listing_id, avg(price) AS calendar_mean FROM (SELECT DISTINCT * FROM calendar WHERE price IS NOT NULL) GROUP BY listing_id) c
  ON c.listing_id = l.id
WHERE l.price IS NOT NULL
