-- Stays of 1 to 14 nights that two guests can book, per area and arrival, with total prices.
WITH days AS (
  SELECT DISTINCT c.listing_id, l.neighbourhood, c.date, c.available, c.price, c.minimum_nights, c.maximum_nights
  FROM calendar c JOIN listings l ON l.id = c.listing_id
  WHERE l.accommodates = 2
),
open_days AS (
  SELECT * FROM days WHERE available = 't' AND price IS NOT NULL
),
stays AS (
  SELECT a.listing_id, a.neighbourhood, a.date AS arrival, CAST(n.range AS INTEGER) AS nights, sum(b.price) AS total
  FROM open_days a
  JOIN range(1, 15) n ON n.range >= coalesce(a.minimum_nights, 1) AND n.range <= coalesce(a.maximum_nights, 14)
  JOIN open_days b ON b.listing_id = a.listing_id AND b.date >= a.date AND b.date < a.date + CAST(n.range AS INTEGER)
  GROUP BY ALL
  HAVING count(*) = nights
)
SELECT neighbourhood, arrival, nights, count(*) AS listings, min(total) AS lowest_total, median(total) AS median_total
FROM stays GROUP BY ALL
